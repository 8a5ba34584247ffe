"""Jobs that produce table listings and grade reports."""
