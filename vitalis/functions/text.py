"""Text normalisation and number recognition."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal: optional sign, digits, optional fraction with at least one digit
# ('12', '-3.5', '.5'); no exponent, currency sign, comparator or thousands separator.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text (NULL stays NULL)."""
    return F.lower(F.trim(_c(c)))


def is_plain_decimal(c: Column | str) -> Column:
    return F.coalesce(F.trim(_c(c)).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal(c: Column | str) -> Column:
    """The value as a double when, trimmed, it is a plain decimal; else NULL."""
    t = F.trim(_c(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def collapse_spaces(c: Column | str) -> Column:
    return F.regexp_replace(F.trim(_c(c)), " {2,}", " ")
