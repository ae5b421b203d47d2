"""Replace PHI columns of a frame by masks and salted hashes, in one projection."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from vitalis.functions.privacy import mask_last4, row_hash


def mask_phi(df: DataFrame, phi_columns: Sequence[str], id_col: str, salt: str) -> DataFrame:
    """For each PHI column present: add ``masked_<c>`` and ``<c>_hash``, drop the raw value.

    The hash covers ``<id>::<value>::<salt>`` so it is bound to its row. ``salt`` is
    required; there is no built-in default.
    """
    if not salt:
        raise ValueError("a salt is required to hash PHI")
    present = [c for c in phi_columns if c in df.columns]
    keep = [F.col(c) for c in df.columns if c not in present]
    extra = []
    for c in present:
        extra.append(mask_last4(F.col(c)).alias(f"masked_{c}"))
        extra.append(row_hash(F.col(id_col), F.col(c), salt).alias(f"{c}_hash"))
    return df.select(*keep, *extra)
