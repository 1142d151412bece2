"""Scalar column expressions with the exact semantics the jobs rely on.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.  Spark's ``trim``
# only removes the ASCII space, so text cleaning strips this class instead.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Strip Unicode white space, lower-case, and turn an empty result into null."""
    return F.nullif(F.lower(strip_space(c)), F.lit(""))


def rnd(c: Column, digits: int = 0) -> Column:
    """Round half to even to ``digits`` decimals, the way NumPy rounds.

    ``rint(x * 10^d) / 10^d`` reproduces NumPy's rounding exactly, unlike
    Spark's ``round`` (half up) or ``bround`` (exact decimal arithmetic).
    Adding 0.0 turns a negative zero into zero.  Nulls propagate.
    """
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_div(a: Column, b: Column) -> Column:
    """Division that returns null for a zero or null divisor instead of failing."""
    return F.try_divide(a, b)


def growth(x: Column, base: Column) -> Column:
    """Relative change ``(x - base) / base``; 0 when either side is null or base is 0."""
    return (
        F.when(x.isNull() | base.isNull() | (base == 0), F.lit(0.0))
        .otherwise((x - base) / base)
        .cast("double")
    )


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def nan_to_null(c: Column) -> Column:
    """Treat a floating-point NaN as a missing value."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def normalize_header(name: str) -> str:
    """Normalise one column header.

    Strip, lower-case, turn each space into ``_`` and delete every other
    non-word character, in that order: ``" Unit Price (PLN) "`` becomes
    ``unit_price_pln``.
    """
    out = name.strip().lower().replace(" ", "_")
    return re.sub(r"[^\w]", "", out)
