"""Text clean-up for categorical values and show names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_category(c: Column) -> Column:
    """Canonical spelling of a category: trimmed, each word capitalised, the rest lower case.

    `' comedy '` and `'COMEDY'` both become `'Comedy'`. Applying it twice changes nothing.
    """
    return F.initcap(strip_ws(c))


def podcast_key(c: Column) -> Column:
    """Grouping key of a show name: trimmed and compared without case."""
    return F.lower(strip_ws(c))
