"""Data-quality gates.

Every gate is a reason code plus a predicate that is never NULL. Tagging adds a
nullable ``quarantine_reason``; valid and rejected rows are two filters of that one
tagged frame, so a gate always conserves rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from vitalis.config import REASON_COLUMN, EntityContract
from vitalis.functions.dates import on_or_before

TEMPORAL_VIOLATION = "TEMPORAL_VIOLATION"
LIFECYCLE_ERROR = "LIFECYCLE_ERROR"
CORRUPT_RECORD = "CORRUPT_RECORD"


def orphan_reason(fk: str) -> str:
    return f"ORPHAN_KEY_{fk}"


def missing_reason(col: str) -> str:
    return f"MISSING_{col}"


def domain_reason(col: str) -> str:
    return f"INVALID_DOMAIN_{col}"


def split_tagged(tagged: DataFrame, reason: str = REASON_COLUMN) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it)."""
    return (
        tagged.filter(F.col(reason).isNull()).drop(reason),
        tagged.filter(F.col(reason).isNotNull()),
    )


# ---- temporal ---------------------------------------------------------------------

def temporal_ok(cols: Sequence[str], as_of: dt.date | str) -> Column:
    """Every listed column is non-NULL and dated on or before ``as_of`` (any time that day)."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & on_or_before(F.col(c), as_of)
    return ok


def temporal_gate(df: DataFrame, cols: Sequence[str], as_of: dt.date | str) -> DataFrame:
    """Tag rows whose dates are missing, unparseable or after ``as_of``."""
    return df.withColumn(
        REASON_COLUMN, F.when(~temporal_ok(cols, as_of), F.lit(TEMPORAL_VIOLATION))
    )


# ---- mandatory and domain -----------------------------------------------------------

def mandatory_checks(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, Column]]:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"mandatory columns absent from the frame: {missing}")
    return [(missing_reason(c), F.col(c).isNull()) for c in cols]


def domain_checks(domains: dict[str, Sequence[str]]) -> list[tuple[str, Column]]:
    return [
        (domain_reason(c), F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
        for c, allowed in domains.items()
    ]


def first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for reason, failed in checks:
        expr = (F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason)))
    return expr if expr is not None else F.lit(None).cast("string")


def all_reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the reasons of every failing check, in check order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(r)) for r, failed in checks]))


def mandatory_gate(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tag ``MISSING_<col>`` for the first mandatory column holding NULL."""
    return df.withColumn(REASON_COLUMN, first_reason(mandatory_checks(df, cols)))


def domain_gate(df: DataFrame, domains: dict[str, Sequence[str]]) -> DataFrame:
    """Tag ``INVALID_DOMAIN_<col>`` for values outside the allowed list (case-sensitive)."""
    return df.withColumn(REASON_COLUMN, first_reason(domain_checks(domains)))


# ---- referential ----------------------------------------------------------------------

def referential_valid(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose key exists among the parent's keys (semi join; never multiplies)."""
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.join(keys, child[fk] == keys["_pk"], "left_semi")


def referential_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose key is NULL or missing from the parent, tagged ``ORPHAN_KEY_<fk>``."""
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.join(keys, child[fk] == keys["_pk"], "left_anti").withColumn(
        REASON_COLUMN, F.lit(orphan_reason(fk))
    )


def key_presence(child: DataFrame, parent: DataFrame, fk: str, pk: str, flag: str) -> DataFrame:
    """Child rows with a boolean ``flag``: the key exists in the parent.

    The parent is reduced to distinct keys first (partial aggregation before the shuffle),
    so duplicate parent rows never multiply child rows.
    """
    keys = (
        parent.select(F.col(pk).alias("_pk"))
        .filter(F.col("_pk").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    joined = child.join(keys, child[fk] == keys["_pk"], "left").drop("_pk")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---- lifecycle ------------------------------------------------------------------------

def dated_result_tests(results: DataFrame, test_col: str = "test_id", date_col: str = "result_date") -> DataFrame:
    """Distinct test ids that have at least one dated result."""
    return (
        results.filter(F.col(test_col).isNotNull() & F.col(date_col).isNotNull())
        .select(F.col(test_col).alias("_tid"))
        .distinct()
    )


def lifecycle_check(tests: DataFrame, results: DataFrame) -> DataFrame:
    """Tests with ``_has_dated_result``; one row per test row, never multiplied."""
    dated = dated_result_tests(results).withColumn("_has_dated_result", F.lit(True))
    joined = tests.join(dated, tests["test_id"] == dated["_tid"], "left").drop("_tid")
    return joined.withColumn("_has_dated_result", F.coalesce(F.col("_has_dated_result"), F.lit(False)))


def lifecycle_failed(status: Column, has_dated: Column) -> Column:
    s = F.lower(status)
    return F.coalesce(
        ((s == "completed") & ~has_dated) | ((s == "cancelled") & has_dated), F.lit(False)
    )


def lifecycle_gate(tests: DataFrame, results: DataFrame) -> DataFrame:
    """Tag completed tests without a dated result and cancelled tests with one."""
    checked = lifecycle_check(tests, results)
    return checked.withColumn(
        REASON_COLUMN,
        F.when(lifecycle_failed(F.col("status"), F.col("_has_dated_result")), F.lit(LIFECYCLE_ERROR)),
    ).drop("_has_dated_result")


# ---- every declared rule at once --------------------------------------------------------

def contract_gates(
    df: DataFrame,
    contract: EntityContract,
    as_of: dt.date | str,
    parents: dict[str, DataFrame] | None = None,
    results: DataFrame | None = None,
) -> DataFrame:
    """Apply every declared rule; ``reasons`` lists all failures, the first is the reason.

    Order: mandatory columns, domains, temporal checks, foreign keys, lifecycle.
    """
    parents = parents or {}
    work = df
    checks: list[tuple[str, Column]] = []
    checks += mandatory_checks(df, contract.mandatory_columns)
    checks += domain_checks(dict(contract.valid_domains))
    for c in contract.temporal_checks:
        checks.append((TEMPORAL_VIOLATION, F.col(c).isNotNull() & ~on_or_before(F.col(c), as_of)))
    helper_cols: list[str] = []
    for i, fk in enumerate(contract.foreign_keys):
        if fk.parent_table not in parents:
            raise ValueError(f"parent table {fk.parent_table!r} is required")
        flag = f"_fk_ok_{i}"
        work = key_presence(work, parents[fk.parent_table], fk.foreign_key, fk.parent_key, flag)
        helper_cols.append(flag)
        checks.append((orphan_reason(fk.foreign_key), F.col(fk.foreign_key).isNotNull() & ~F.col(flag)))
    if contract.lifecycle_results:
        if results is None:
            raise ValueError("results table is required for the lifecycle rule")
        work = lifecycle_check(work, results)
        helper_cols.append("_has_dated_result")
        checks.append((LIFECYCLE_ERROR, lifecycle_failed(F.col("status"), F.col("_has_dated_result"))))
    reasons = all_reasons(checks)
    return work.withColumn("reasons", reasons).withColumn(
        REASON_COLUMN, F.get(F.col("reasons"), 0)
    ).drop(*helper_cols)
