"""Operators for hot keys: salted two-stage aggregation, salted joins and a broadcast
lookup guarded by a size check."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F


def row_salt(df: DataFrame, buckets: int, cols: Sequence[str] | None = None) -> F.Column:
    """Deterministic bucket 0..buckets-1 from a hash of the row (no random numbers)."""
    cols = list(cols) if cols is not None else df.columns
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def salted_aggregation(df: DataFrame, group_key: str, metric_col: str, salt_buckets: int = 16) -> DataFrame:
    """Count of non-NULL ``metric_col`` values and their sum per key, in two stages.

    The first stage groups by key and a hash bucket of the row, so a key holding a large
    share of rows is spread over ``salt_buckets`` reducers; the second combines at most
    ``salt_buckets`` partial rows per key. Equal to a plain grouping; the sum is NULL when
    a key has no non-NULL value.
    """
    partial = df.groupBy(group_key, row_salt(df, salt_buckets).alias("_salt")).agg(
        F.count(metric_col).alias("_n"), F.sum(metric_col).alias("_s")
    )
    return partial.groupBy(group_key).agg(
        F.sum("_n").cast("long").alias(f"{metric_col}_count"),
        F.sum("_s").alias(f"{metric_col}_sum"),
    )


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """All values of ``key`` that at least ``share`` of the rows hold, and perhaps a few others.

    A frequent-items sketch finds them in one pass over the column; there are at most ``1 / share``.
    """
    found = df.select(key).filter(F.col(key).isNotNull()).stat.freqItems([key], share).first()
    return list(found[0] or [])


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    buckets: int = 10,
    how: str = "inner",
    share: float = 0.01,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with its hot keys spread over ``buckets``.

    Keys that hold at least ``share`` of the rows of ``big`` are found first. Each of their rows gets
    one hash bucket, and only their rows of ``small`` are repeated once per bucket, so every pair
    still meets exactly once. Rows without a key match nothing and are spread as well. Inner and
    left joins only; the result equals the plain join as a multiset.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(big, key, share)
    spread = F.col(key).isNull() | F.col(key).isin(hot)
    b = big.withColumn("_salt", F.when(spread, row_salt(big, buckets)).otherwise(0))
    copies = F.when(F.col(key).isin(hot), buckets).otherwise(1)
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), copies - 1))).withColumnRenamed(key, "_s_key")
    cond = (b[key] == s["_s_key"]) & (b["_salt"] == s["_salt"])
    return b.join(s, cond, how).drop("_salt", "_s_key")


def broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, max_rows: int = 1_000_000, how: str = "left") -> DataFrame:
    """Enrich ``df`` from a code table, broadcasting it only when its size is proven small.

    The code table's row count is measured first; above ``max_rows`` the join is left
    to the planner (shuffle join).
    """
    n = dim.count()
    side = F.broadcast(dim) if n <= max_rows else dim
    return df.join(side, key, how)
