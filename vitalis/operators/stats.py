"""Exact and approximate order statistics that scale with a hot group.

Exact percentiles count rows per (group, value) first, so the work per group grows with
its number of distinct values, not its rows; a provider holding a third of all rows
costs no more than one with few. Approximate sketches bound their error explicitly.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    fractions: dict[str, tuple[int, int]],
) -> DataFrame:
    """Per group: ``n`` and, for each named fraction p = num/den, the nearest-rank value.

    The nearest-rank value is the smallest v with at least ceil(p * n) rows at or below
    it; the rank is computed in integers, so there is no floating-point edge.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    aggs = [F.first("_n").alias("n")]
    for name, (num, den) in fractions.items():
        rank = F.floor((F.col("_n") * num + den - 1) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def median_of(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Uses per-(group, value) counts and cumulative sums, so memory per group follows its
    distinct values.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    return cum.groupBy(group).agg(
        (
            (F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
             + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))) / 2
        ).alias(out)
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with rank error at most 1/accuracy of the count."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_results"), q.alias("_q"))
    return agg.select(group, "n_results", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
