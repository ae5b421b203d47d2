"""Parquet writers for the lake layers.

* ``write_partitioned``: ``col=value`` directories. By default rows are grouped with a
  ``REBALANCE`` hint on the partition columns, so adaptive execution sizes the write
  tasks and splits a value that holds a large share of rows instead of sending it to one
  task. A fixed ``target_partitions`` hash-repartitions instead.
* ``write_compacted``: at most ``max_files`` files, merged without a shuffle.
* ``write_quarantine``: appends a non-empty reject set with one run timestamp.
* ``compact_to_size``: rewrites data into files of a target size.
* ``bronze_ingest``: lands raw rows with batch and ingestion-time audit columns.

All writes are Snappy Parquet.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitalis.sinks.commits import Tables

TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    mode: str = "overwrite",
    target_partitions: int | None = None,
) -> str:
    """Write ``df`` partitioned by ``partition_cols`` (NULL values go to the default partition).

    Directory names can't tell an empty text from NULL, so text columns are also kept in the
    files, as ``<column>_text``; ``read_partitioned`` puts them back.
    """
    cols = list(partition_cols)
    df = df.withColumns({f"{c}_text": F.col(c) for c in _text_columns(df.schema, cols)})
    if target_partitions is not None and target_partitions > 0:
        out = df.repartition(target_partitions, *cols) if cols else df.repartition(target_partitions)
    elif cols:
        out = df.hint("rebalance", *cols)
    else:
        out = df
    writer = out.write.mode(mode).option("compression", "snappy")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def _text_columns(schema: StructType, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if schema[c].dataType == StringType()]


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str]) -> DataFrame:
    """A table of ``write_partitioned`` with its texts as they were; ``schema`` is that of the rows."""
    texts = _text_columns(schema, partition_cols)
    kept = StructType([*schema.fields, *(StructField(f"{c}_text", StringType()) for c in texts)])
    df = read_back(spark, path, kept)
    return df.withColumns({c: F.coalesce(c, f"{c}_text") for c in texts}).select(*schema.names)


def write_compacted(df: DataFrame, path: str, max_files: int = 16, mode: str = "overwrite") -> str:
    """Write at most ``max_files`` files; partitions are merged, rows never reshuffled."""
    df.coalesce(max_files).write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def write_quarantine(
    rejects: DataFrame,
    path: str,
    run_ts: dt.datetime,
    files_per_run: int = 1,
) -> str:
    """Append rejects with ``quarantine_ts`` = ``run_ts``; write nothing when there are none.

    Returns the path written, or ``""`` when the reject set was empty. Each run appends
    its own files; earlier rows are never rewritten. Only the rejects are shuffled, so
    their filter runs in parallel.
    """
    if rejects.isEmpty():
        return ""
    out = rejects.withColumn("quarantine_ts", F.lit(run_ts).cast("timestamp"))
    out.repartition(files_per_run).write.mode("append").option("compression", "snappy").parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _path_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Total on-disk bytes of the given files or folders (via the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(conf)
        total += fs.getContentSummary(jp).getLength()
    return total


def compact_to_size(
    df: DataFrame,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    size_hint_bytes: int | None = None,
    mode: str = "overwrite",
) -> str:
    """Rewrite ``df`` into Snappy Parquet files of about ``target_bytes`` each.

    The number of files is the on-disk size of the input Parquet files (or
    ``size_hint_bytes``) divided by the target, rounded, at least one; rows are spread
    evenly over them, so every file lands near the target.
    """
    spark = df.sparkSession
    size = size_hint_bytes if size_hint_bytes is not None else _path_bytes(spark, df.inputFiles())
    n_files = max(1, round(size / target_bytes))
    out = df.coalesce(1) if n_files == 1 else df.repartition(n_files)
    out.write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def bronze_ingest(tables: Tables, table: str, df: DataFrame, batch_id: str, run_ts: dt.datetime) -> None:
    """Land raw rows unchanged with ``batch_id``, ``ingest_ts`` and ``ingestion_date``.

    Each batch is one part of the table, partitioned by ``ingestion_date``. Landing a batch again,
    on whatever day, replaces its rows and leaves other batches alone.
    """
    out = df.withColumns({
        "batch_id": F.lit(batch_id),
        "ingest_ts": F.lit(run_ts).cast("timestamp"),
        "ingestion_date": F.lit(run_ts.date()),
    })
    tables.commit({table: {batch_id: tables.write(table, out, ["ingestion_date"])}})
