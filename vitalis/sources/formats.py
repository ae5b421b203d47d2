"""Read a drop in any Spark file format under a contract's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalis.config import CORRUPT_COLUMN, EntityContract

# Timestamps without zone in JSON drops, with optional fraction down to microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def scan_format(
    spark: SparkSession,
    path: str,
    fmt: str,
    contract: EntityContract,
    timestamp_format: str = JSON_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Contract columns plus ``_corrupt_record`` from files of format ``fmt``.

    JSON binds fields by name; a record whose value does not fit its declared type is
    kept whole in ``_corrupt_record``. Parquet carries its own types, so its corrupt
    column is always NULL. The scan is materialised (cached) so that which records count
    as corrupt does not depend on the columns a later query selects.
    """
    fmt = fmt.lower()
    if fmt == "json":
        df = (
            spark.read.schema(contract.schema(corrupt=True))
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("timestampNTZFormat", timestamp_format)
            .json(path)
        )
        return df.cache()
    if fmt == "parquet":
        from pyspark.sql import functions as F

        df = spark.read.schema(contract.schema()).parquet(path)
        return df.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    if fmt == "csv":
        df = (
            spark.read.schema(contract.schema(corrupt=True))
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .csv(path)
        )
        return df.cache()
    raise ValueError(f"unsupported format {fmt!r}")
