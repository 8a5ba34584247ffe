"""Case- and accent-insensitive string comparison. Whitespace and punctuation are significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def with_collation(text: Column | str) -> Column:
    """Collate ``text`` for comparing, grouping, joining and sorting. Its value is unchanged."""
    return F.collate(text, COLLATION)


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``. No character is treated as a wildcard."""
    return F.contains(with_collation(text), F.lit(substring))


def substrings(text: Column) -> Column:
    """Return the distinct non-empty substrings of a short string (up to 1,275 for 50 chars)."""
    length = F.length(text)

    def get_substrings_at(start: Column) -> Column:
        sizes = F.sequence(F.lit(1), length - start + 1)
        return F.transform(sizes, lambda size: text.substr(start, size))

    all_substrings = F.flatten(
        F.transform(F.sequence(F.lit(1), length), get_substrings_at)
    )
    return F.when(length > 0, F.array_distinct(all_substrings))
