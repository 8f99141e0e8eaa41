"""Text helpers: whitespace trimming, case folding, id text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes spaces only; emails, statuses and reasons also carry
# tabs and other white space, so trim with a Unicode-aware regex.
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_WS, "")


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text for status and description comparisons."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def id_text(c: Column | str) -> Column:
    """Numeric id as decimal text (for payloads and log references)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def like_any_case(c: Column, needle: str) -> Column:
    return F.lower(c).contains(needle.lower())
