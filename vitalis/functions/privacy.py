"""Masks and salted hashes for personal identifiers (PHI).

Two families:

* the silver masks: ``***-`` plus the last four characters and a SHA-256 hash of
  ``<row key>::<value>::<salt>`` (NULL parts skipped), so each hash is bound to its row;
* format-aware masks (SSN ``***-**-1234``, email ``***@domain``, phone
  ``***-***-1234``) and a value-only token that joins records of one person across
  tables.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_last4(c: Column | str) -> Column:
    """``***-`` followed by the last four characters (all of a shorter value); NULL stays NULL."""
    col = _c(c)
    return F.concat(F.lit("***-"), F.substring(col, -4, 4))


def row_hash(key: Column | str, value: Column | str, salt: str) -> Column:
    """Hex SHA-256 of key, value and salt joined by '::', skipping NULL parts."""
    return F.sha2(F.concat_ws("::", _c(key), _c(value), F.lit(salt)), 256)


def value_token(value: Column | str, salt: str) -> Column:
    """Hex SHA-256 of ``value::salt``; depends on the value alone. NULL stays NULL."""
    return F.sha2(F.concat(_c(value), F.lit("::" + salt)), 256)


# Accepted SSN shapes: three, two and four digits joined by '-', or nine digits.
SSN_PATTERN = r"^([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9})$"
# An email holds exactly one '@' with at least one character on each side.
EMAIL_PATTERN = r"^[^@]+@[^@]+$"


def mask_ssn(c: Column | str) -> Column:
    t = F.trim(_c(c))
    return F.when(t.isNull(), F.lit(None)).when(
        t.rlike(SSN_PATTERN), F.concat(F.lit("***-**-"), F.substring(t, -4, 4))
    ).otherwise(F.lit("***-**-****"))


def _domain(t: Column) -> Column:
    return F.lower(F.substring_index(t, "@", -1))


def mask_email(c: Column | str) -> Column:
    t = F.trim(_c(c))
    return F.when(t.isNull(), F.lit(None)).when(
        t.rlike(EMAIL_PATTERN), F.concat(F.lit("***@"), _domain(t))
    ).otherwise(F.lit("***"))


def email_domain(c: Column | str) -> Column:
    """Lower-cased domain of a well-formed email; NULL when NULL or malformed."""
    t = F.trim(_c(c))
    return F.when(t.rlike(EMAIL_PATTERN), _domain(t))


def mask_phone(c: Column | str) -> Column:
    t = F.trim(_c(c))
    digits = F.regexp_replace(t, "[^0-9]", "")
    ok = (F.length(digits) == 10) | ((F.length(digits) == 11) & digits.startswith("1"))
    return F.when(t.isNull(), F.lit(None)).when(
        ok, F.concat(F.lit("***-***-"), F.substring(digits, -4, 4))
    ).otherwise(F.lit("***"))
