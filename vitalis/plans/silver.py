"""The generic silver step and the per-entity silver jobs.

For any contract entity: deduplicate on the business key, replace PHI columns by masks
and salted hashes, then apply the temporal gate. Valid survivors are written to silver
(replacing it); invalid survivors are appended to the entity's quarantine table with a
run timestamp. The tagged survivors are computed once and checkpointed, so the silver
table, the quarantine and any mart built in the same run use the same survivors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from vitalis.config import EntityContract, contract as bundled_contract
from vitalis.operators.dedup import dedup_business_key
from vitalis.operators.gates import split_tagged, temporal_gate
from vitalis.operators.privacy import mask_phi
from vitalis.session import cut_lineage, lake_root
from vitalis.sinks.writers import read_partitioned, write_partitioned, write_quarantine
from vitalis.sources.tables import read_entity

# Run parameters of the published jobs: the as-of date and the PHI hashing salt.
AS_OF = dt.date(2024, 12, 31)
SALT = "EHS_2026"


def silver_tagged(
    df: DataFrame,
    contract: EntityContract,
    as_of: dt.date | str = AS_OF,
    salt: str | None = SALT,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Survivors of the business-key dedup, PHI masked, tagged by the temporal gate.

    Of the rows of one key the first in ``order`` survives (by default the earliest dated one).
    Columns that the contract doesn't know can take part in the order and are then dropped.
    """
    survivors = dedup_business_key(df, contract.business_keys, order, contract.temporal_checks)
    survivors = survivors.select(*[c for c in df.columns if c in contract.table_columns()])
    if contract.phi_columns and any(c in df.columns for c in contract.phi_columns):
        survivors = mask_phi(survivors, contract.phi_columns, contract.business_keys[0], salt or "")
    return temporal_gate(survivors, contract.temporal_checks, as_of)


def silver_entity(
    df: DataFrame,
    contract: EntityContract,
    as_of: dt.date | str = AS_OF,
    salt: str | None = SALT,
) -> tuple[DataFrame, DataFrame]:
    """(valid survivors, temporal rejects) of one entity, without any I/O."""
    return split_tagged(silver_tagged(df, contract, as_of, salt))


@dataclass(frozen=True)
class SilverOutput:
    silver_path: str
    quarantine_path: str  # "" when nothing was quarantined


def run_silver(
    df: DataFrame,
    contract: EntityContract,
    lake: str,
    as_of: dt.date | str = AS_OF,
    salt: str | None = SALT,
    run_ts: dt.datetime | None = None,
    order: Sequence[Column] | None = None,
    other_rejects: DataFrame | None = None,
) -> SilverOutput:
    """Write silver (replacing it) and append the quarantine for one entity.

    ``other_rejects`` are rows refused before, such as corrupt lines; they join the quarantine.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tagged = cut_lineage(silver_tagged(df, contract, as_of, salt, order))
    valid, rejects = split_tagged(tagged)
    if other_rejects is not None:
        rejects = rejects.unionByName(other_rejects, allowMissingColumns=True)
    silver_path = f"{lake}/{contract.silver_path}"
    write_partitioned(valid, silver_path, contract.silver_partition_by)
    q_path = write_quarantine(rejects, f"{lake}/quarantine/{contract.quarantine_name}", run_ts)
    return SilverOutput(silver_path, q_path)


def read_silver(spark: SparkSession, lake: str, contract: EntityContract, columns: list[str] | None = None) -> DataFrame:
    """Read a written silver table back under its declared types, also when it is empty."""
    df = read_partitioned(spark, f"{lake}/{contract.silver_path}", silver_schema(contract), contract.silver_partition_by)
    if columns is None:
        return df
    return df.select(*columns)


def silver_schema(contract: EntityContract) -> StructType:
    """The declared columns, with each PHI column replaced by its mask and hash."""
    kept = [f for f in contract.schema(lineage=True).fields if f.name not in contract.phi_columns]
    masked = [StructField(n, StringType()) for c in contract.phi_columns for n in (f"masked_{c}", f"{c}_hash")]
    return StructType(kept + masked)


def silver_columns(contract: EntityContract, df: DataFrame) -> list[str]:
    """Silver column order: the input columns with PHI columns replaced by mask and hash."""
    cols = [c for c in df.columns if c not in contract.phi_columns]
    for c in contract.phi_columns:
        if c in df.columns:
            cols += [f"masked_{c}", f"{c}_hash"]
    return cols


def silver_job(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    lake: str | None = None,
    as_of: dt.date | str = AS_OF,
    salt: str | None = SALT,
) -> DataFrame:
    """Clean one landed entity into silver and return the silver rows as written."""
    c = bundled_contract(entity)
    lake = lake or lake_root(spark)
    raw = read_entity(spark, data_dir, c)
    run_silver(raw, c, lake, as_of, salt)
    return read_silver(spark, lake, c, silver_columns(c, raw))


def silver_employee_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees: one row per emp_id, PHI masked and hashed, future-dated rows quarantined."""
    return silver_job(spark, data_dir, "employee_master")


def silver_test_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders: one row per test_id, undated or future orders quarantined; silver by status."""
    return silver_job(spark, data_dir, "test_master")


def silver_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results: one row per result_id, undated or future results quarantined."""
    return silver_job(spark, data_dir, "lab_results")


def silver_survey_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys through the same generic silver step."""
    return silver_job(spark, data_dir, "survey_master")


def silver_incident_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports through the same generic silver step."""
    return silver_job(spark, data_dir, "incident_master")
