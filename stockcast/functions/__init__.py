"""Column expressions shared by the operators."""

from stockcast.functions.scalars import (
    clean_text,
    growth,
    month_start,
    nan_to_null,
    normalize_header,
    rnd,
    safe_div,
    strip_space,
)

__all__ = [
    "clean_text",
    "growth",
    "month_start",
    "nan_to_null",
    "normalize_header",
    "rnd",
    "safe_div",
    "strip_space",
]
