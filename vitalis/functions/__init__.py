"""Column expressions shared by the operators; all are built-in Spark functions."""

from vitalis.functions.dates import as_date, on_or_before
from vitalis.functions.text import norm_lower, plain_decimal, is_plain_decimal
from vitalis.functions.privacy import (
    mask_last4,
    row_hash,
    value_token,
    mask_ssn,
    mask_email,
    mask_phone,
    email_domain,
)

__all__ = [
    "as_date",
    "on_or_before",
    "norm_lower",
    "plain_decimal",
    "is_plain_decimal",
    "mask_last4",
    "row_hash",
    "value_token",
    "mask_ssn",
    "mask_email",
    "mask_phone",
    "email_domain",
]
