"""DataFrame-to-DataFrame transformations, independent of stores and paths."""
