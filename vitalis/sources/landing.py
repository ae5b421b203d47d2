"""File-arrival events: the landing check and the arrival time of each landed file.

The landing check judges every notification by rules applied in order, first match
wins. It runs as column expressions over the event table, so millions of events are
judged in one pass without touching the object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Extensions a landed file may carry, compared without case.
ALLOWED_EXTENSIONS = ("csv", "parquet", "json", "hl7")
MIN_FILE_BYTES = 32


def key_extension(key: Column) -> Column:
    """Extension of the final path segment, ignoring its leading dots; NULL when none."""
    segment = F.regexp_replace(F.regexp_extract(key, r"([^/]*)$", 1), r"^\.+", "")
    return F.when(segment.contains("."), F.lower(F.substring_index(segment, ".", -1)))


def landing_status(
    bucket: Column,
    key: Column,
    lookup_error: Column,
    size: Column,
    allowed: tuple[str, ...] = ALLOWED_EXTENSIONS,
    min_bytes: int = MIN_FILE_BYTES,
) -> Column:
    ext = key_extension(key)
    return (
        F.when(bucket.isNull() | (bucket == "") | key.isNull() | (key == ""), F.lit(400))
        .when(~F.coalesce(ext.isin(*allowed), F.lit(False)), F.lit(422))
        .when(lookup_error == "NoSuchKey", F.lit(404))
        .when(lookup_error.isNotNull(), F.lit(500))
        .when(F.coalesce(size, F.lit(0)) < min_bytes, F.lit(422))
        .otherwise(F.lit(200))
    )


def landing_verdicts(landing: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One verdict per notification: ``status_code`` and ``is_valid`` (exactly 200)."""
    status = landing_status(
        F.col("bucket"), F.col("object_key"), F.col("lookup_error"), F.col("file_size")
    ).cast("int")
    return landing.select(
        *keep, status.alias("status_code"), (status == 200).alias("is_valid")
    )


def drop_entity(key: Column) -> Column:
    """Entity named by a key ``bronze/<entity>/...``; NULL for keys outside bronze."""
    parts = F.split(key, "/")
    return F.when(F.get(parts, 0) == "bronze", F.get(parts, 1))


def file_arrivals(landing: DataFrame) -> DataFrame:
    """Arrival time of each landed object: its earliest clean notification.

    A notification is clean when the object was found (``lookup_error`` NULL).
    One row per ``object_key``; a partial aggregate runs before the shuffle.
    """
    return (
        landing.filter(F.col("lookup_error").isNull() & F.col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(F.min("event_time").alias("arrival"))
    )


def with_arrival(df: DataFrame, landing: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of ``df`` with the ``arrival`` time of the file they came in.

    Rows whose file never arrived cleanly are left out. The arrival table has one row
    per file, so the join never multiplies rows; adaptive execution broadcasts it when
    its measured size is small and splits a file that holds a large share of rows.
    """
    arr = file_arrivals(landing)
    return df.join(arr, df[file_col] == arr["object_key"], "inner").drop("object_key")
