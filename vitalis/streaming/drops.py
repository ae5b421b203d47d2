"""Structured Streaming over a landing folder of drop files.

Drops are Parquet files that land in a folder. A row arrives with its file, at the file's
modification time, unless the drop names its own ``arrival``. Each job reads the folder with the
file source, so every trigger takes only files not processed before, and progress lives in a
checkpoint folder; restarting resumes where the last committed batch ended.

Each trigger writes its output to new folders and names them in one commit, under its batch id. A
trigger that is replayed after a crash finds its commit, if it got that far, and does nothing.
What earlier triggers have seen is read from those tables, so it is durable and isn't held in memory.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vitalis.functions.text import norm_lower
from vitalis.operators.gates import TEMPORAL_VIOLATION, temporal_ok
from vitalis.sinks.commits import Tables, key_bucket
from vitalis.sources.landing import landing_verdicts

AS_OF = dt.date(2024, 12, 31)

#: A drop may arrive long after the newest one; by default files a week older are ignored.
ANY_AGE = "36500d"

Handler = Callable[[DataFrame, int], None]


def read_drops(spark: SparkSession, drops_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of drop rows with their ``arrival``: the column of ``schema``, else the file's time."""
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(drops_dir)
    if "arrival" in schema.names:
        return df
    return df.withColumn("arrival", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))


def run_stream(stream: DataFrame, handler: Handler, checkpoint: str, available_now: bool = True) -> None:
    """Run ``handler`` per micro-batch until all available input is processed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()


def once(tables: Tables, work: Callable[[DataFrame], dict[str, str]]) -> Handler:
    """A handler that writes each batch once: ``work`` returns the folder written for each table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in tables.parts("batches"):
            written = work(batch)
            tables.commit({"batches": {batch_id: tables.root}, **{t: {batch_id: path} for t, path in written.items()}})

    return handle


def _first(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# ---- incremental silver ingest -----------------------------------------------------------

def _bucketed(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("_bucket", IntegerType())])


def accept_new_keys(tables: Tables, schema: StructType, key: str, time_col: str, as_of: dt.date | str = AS_OF, buckets: int = 16) -> Handler:
    """Accept each key once, from its earliest-arriving valid row.

    Rows failing the date rule go to ``quarantine``. Valid rows keep one row per key (earliest
    arrival first), and those whose key an earlier trigger accepted are dropped; NULL keys form one
    key. ``silver`` is partitioned by a hash of the key, so a trigger looks for its keys in the
    key column of the buckets it touches and nowhere else.
    """
    columns = schema.names

    def work(batch: DataFrame) -> dict[str, str]:
        tagged = batch.withColumn("_ok", temporal_ok([time_col], as_of)).persist()
        rejects = tagged.filter(~F.col("_ok")).select(*columns, F.lit(TEMPORAL_VIOLATION).alias("quarantine_reason"))
        first = _first(tagged.filter("_ok"), key, [F.col("arrival").asc(), *[F.col(c).asc_nulls_last() for c in columns]])
        first = first.select(*columns, key_bucket(key, buckets).cast("int").alias("_bucket"))
        touched = [r[0] for r in first.select("_bucket").distinct().collect()]
        seen = tables.read("silver", _bucketed(schema)).filter(F.col("_bucket").isin(touched)).select(F.col(key).alias("_key"), F.col("_bucket").alias("_of"))
        fresh = first.join(seen, (first["_bucket"] == seen["_of"]) & first[key].eqNullSafe(seen["_key"]), "left_anti")
        written = {"quarantine": tables.write("quarantine", rejects), "silver": tables.write("silver", fresh, ["_bucket"])}
        tagged.unpersist()
        return written

    return once(tables, work)


def incremental_ingest(
    spark: SparkSession, drops_dir: str, schema: StructType, out_dir: str, key: str, time_col: str,
    as_of: dt.date | str = AS_OF, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process newly landed drops into silver and quarantine; return silver as it stands."""
    tables = Tables(spark, out_dir)
    own = StructType([f for f in schema.fields if f.name != "arrival"])
    run_stream(
        read_drops(spark, drops_dir, schema, max_files_per_trigger),
        accept_new_keys(tables, own, key, time_col, as_of),
        f"{out_dir}/_checkpoint",
    )
    return tables.read("silver", _bucketed(own)).select(*own.names)


# ---- first-alarm alerts ------------------------------------------------------------------

ALARMING_STATUSES = ("abnormal", "critical")
ALERTS = "result_id string, alert_time timestamp_ntz, emp_id string, test_id string, result_status string"


def first_alarms(tables: Tables) -> Handler:
    """One alert per result id, at its earliest alarming arrival."""

    def work(batch: DataFrame) -> dict[str, str]:
        alarming = batch.filter(F.col("result_id").isNotNull() & norm_lower("result_status").isin(*ALARMING_STATUSES))
        first = _first(alarming, "result_id", [F.col(c) for c in ("arrival", "emp_id", "test_id", "result_status")]).select(
            "result_id", F.col("arrival").alias("alert_time"), "emp_id", "test_id", "result_status"
        )
        seen = tables.read("alerts", ALERTS).select("result_id")
        return {"alerts": tables.write("alerts", first.join(seen, "result_id", "left_anti"))}

    return once(tables, work)


def abnormal_alerts(spark: SparkSession, drops_dir: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables = Tables(spark, out_dir)
    run_stream(read_drops(spark, drops_dir, schema, max_files_per_trigger), first_alarms(tables), f"{out_dir}/_checkpoint")
    return tables.read("alerts", ALERTS)


# ---- running volume per result day and status --------------------------------------------

DELTAS = "result_day date, status_norm string, n_rows bigint"
SEEN_IDS = "result_day date, status_norm string, result_id string"


def volume_deltas(tables: Tables) -> Handler:
    """Keep running counts per (result_day, status_norm).

    Each trigger writes by how much its rows raise the counts, and the (day, status, result id)
    triples it saw first. The counts are summed from those small tables, so no late row is lost.
    """

    def work(batch: DataFrame) -> dict[str, str]:
        rows = batch.filter(F.col("result_date").isNotNull()).select(
            F.to_date("result_date").alias("result_day"), norm_lower("result_status").alias("status_norm"), "result_id"
        ).persist()
        deltas = rows.groupBy("result_day", "status_norm").agg(F.count(F.lit(1)).alias("n_rows"))
        triples = rows.filter(F.col("result_id").isNotNull()).distinct()
        seen = tables.read("seen_ids", SEEN_IDS)
        same = (
            (triples["result_day"] == seen["result_day"])
            & triples["status_norm"].eqNullSafe(seen["status_norm"])
            & (triples["result_id"] == seen["result_id"])
        )
        fresh = triples.join(seen, same, "left_anti")
        written = {"row_deltas": tables.write("row_deltas", deltas), "seen_ids": tables.write("seen_ids", fresh)}
        rows.unpersist()
        return written

    return once(tables, work)


def running_volume(tables: Tables) -> DataFrame:
    rows = tables.read("row_deltas", DELTAS).withColumn("n_results", F.lit(0))
    ids = tables.read("seen_ids", SEEN_IDS).select("result_day", "status_norm", F.lit(0).alias("n_rows"), F.lit(1).alias("n_results"))
    return rows.unionByName(ids).groupBy("result_day", "status_norm").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_results").cast("long").alias("n_results")
    )


def result_volume(spark: SparkSession, drops_dir: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables = Tables(spark, out_dir)
    run_stream(read_drops(spark, drops_dir, schema, max_files_per_trigger), volume_deltas(tables), f"{out_dir}/_checkpoint")
    return running_volume(tables)


# ---- landing events judged continuously --------------------------------------------------

VERDICTS = "file_id bigint, event_time timestamp_ntz, status_code int, is_valid boolean"
ACCEPTED = "file_id bigint, object_key string, event_time timestamp_ntz"


def landing_gate_stream(spark: SparkSession, events_dir: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge landing events as they arrive and hand the valid files on.

    The keys of valid files go to ``accepted``, in the same commit as their verdicts: that table is
    the list of files for ingestion to read.
    """
    tables = Tables(spark, out_dir)

    def work(batch: DataFrame) -> dict[str, str]:
        judged = landing_verdicts(batch, keep=("file_id", "object_key", "event_time"))
        return {
            "verdicts": tables.write("verdicts", judged.drop("object_key")),
            "accepted": tables.write("accepted", judged.filter("is_valid").select("file_id", "object_key", "event_time")),
        }

    run_stream(read_drops(spark, events_dir, schema, max_files_per_trigger), once(tables, work), f"{out_dir}/_checkpoint")
    return tables.read("verdicts", VERDICTS)
