"""Text helpers that follow Unicode whitespace rules.

Spark's ``trim`` removes only the ASCII space, so statements padded with tabs
or no-break spaces would keep their padding.  These helpers use Java regular
expressions in Unicode mode instead, and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def remove_spaces(col: Column) -> Column:
    """Remove every whitespace character."""
    return F.regexp_replace(col, _ANY_SPACE, "")


def fold_key(col: Column) -> Column:
    """Matching key for free text: stripped and Unicode lower-cased."""
    return F.lower(strip_unicode(col))


# Null-like words that statement exports put in empty description cells.
NULL_WORDS = ["nan", "none", "null"]


def _keep(part: Column) -> Column:
    return (part != "") & ~F.lower(part).isin(NULL_WORDS)


def merge_parts(parts: list[Column], sep: str = ": ") -> Column:
    """Join description parts, dropping empty and null-like ones.

    Each part is stripped of Unicode whitespace; parts that are then empty or
    whose lower-case form is exactly one of ``NULL_WORDS`` are dropped.  Inner
    text is kept as given.  The result is never null.
    """
    return merge_stripped([strip_unicode(p) for p in parts], sep)


def merge_stripped(parts: list[Column], sep: str = ": ") -> Column:
    """``merge_parts`` for parts that are already stripped."""
    return F.concat_ws(sep, *[F.when(_keep(p), p) for p in parts])


def normalize_email(col: Column) -> Column:
    """Email matching key: stripped of whitespace and lower-cased."""
    return F.lower(strip_unicode(col))


def normalize_phone(col: Column) -> Column:
    """Phone matching key: the digits, after a leading ``+`` if there is one."""
    stripped = strip_unicode(col)
    digits = F.regexp_replace(stripped, r"[^0-9]", "")
    return F.when(digits == "", F.lit(None)).otherwise(
        F.concat(F.when(stripped.startswith("+"), F.lit("+")).otherwise(F.lit("")), digits))
