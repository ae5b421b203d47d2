"""Deduplication on business keys and latest-version selection.

Both keep one row per key with ``row_number() == 1`` over a window partitioned by the
key. Spark plans a per-partition top-1 (``WindowGroupLimit``) before the shuffle, so a
key repeated millions of times is cut to one row per map task before it moves.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def survivor_order(df: DataFrame, keys: Sequence[str], time_cols: Sequence[str] = (), newest_col: str | None = "source_file") -> list[Column]:
    """Default survivor order: earliest valid time first, then the newest drop, then all columns.

    Dates sort ascending with NULLs last, so a row with a usable date beats an undated
    or later-dated copy; ties prefer the latest drop file; the remaining columns make
    the choice total, so the same input always keeps the same rows.
    """
    order: list[Column] = [F.col(c).asc_nulls_last() for c in time_cols]
    if newest_col and newest_col in df.columns:
        order.append(F.col(newest_col).desc_nulls_last())
    used = set(keys) | set(time_cols) | ({newest_col} if newest_col else set())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    return order


def dedup_business_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None, time_cols: Sequence[str] = ()) -> DataFrame:
    """One row per business key (NULL keys form one group); the others are dropped."""
    order = list(order) if order is not None else survivor_order(df, keys, time_cols)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def greatest_row_order(columns: Sequence[str]) -> list[Column]:
    """Descending over the columns in order, NULL lowest: the greatest row first."""
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str], arrival_col: str = "arrival") -> DataFrame:
    """Per non-NULL key, its row from the latest-arriving file; ties go to the greatest row."""
    w = Window.partitionBy(key).orderBy(F.col(arrival_col).desc(), *greatest_row_order(columns))
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
