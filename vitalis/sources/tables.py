"""Read landed tables as Parquet under their declared schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.config import EntityContract, contract as bundled_contract


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_entity(spark: SparkSession, base: str, entity: str | EntityContract) -> DataFrame:
    """One entity table with the contract's columns, types and lineage columns."""
    c = bundled_contract(entity) if isinstance(entity, str) else entity
    return spark.read.schema(c.schema(lineage=True)).parquet(table_path(base, c.name))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table without a bundled contract (code lists, landing events, raw lines)."""
    return spark.read.parquet(table_path(base, name))
