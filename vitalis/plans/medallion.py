"""Full refresh of the lake and the gold marts.

Silver for employees, test orders and lab results is written first; gold is then built
from the **written** silver tables, so the fact, the daily summary and the observations
agree with silver and the expensive dedup runs once. Each write is its own Spark job;
tables are replaced, quarantines appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitalis.config import load_catalog
from vitalis.operators.marts import daily_summary, fact_test_order, fhir_observation
from vitalis.plans.silver import AS_OF, SALT, read_silver, run_silver
from vitalis.session import fresh_path, lake_root
from vitalis.sinks.writers import read_back, write_partitioned
from vitalis.sources.landing import landing_verdicts
from vitalis.sources.tables import read_entity, read_table

SUMMARY_COLUMNS = [
    "report_date", "statecode", "total_tests", "completed_tests", "avg_tat_days",
    "abnormal_results", "completion_rate", "processed_date",
]


def summary_write_tasks(spark: SparkSession) -> int:
    """Write tasks for the daily summary.

    The summary holds one row per (date, state), so its size is bounded by the calendar
    and the state list, never by data volume, and a hash split on the date cannot skew.
    Spreading it over the shuffle partitions keeps its many small date files from being
    written one after another by a single coalesced task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_gold(spark: SparkSession, lake: str, as_of: dt.date | str = AS_OF) -> dict[str, DataFrame | str]:
    """Build and write the three gold marts from the written silver tables.

    The summary is taken from the written fact, so the fact's joins run once and nothing is
    held in executor memory; the summary is returned as written.
    """
    cat = load_catalog()
    marts = cat.marts
    tests = read_silver(spark, lake, cat["test_master"])
    labs = read_silver(spark, lake, cat["lab_results"])
    emps = read_silver(spark, lake, cat["employee_master"])

    fact_path = f"{lake}/{marts.fact_path}"
    fact = fact_test_order(tests, labs, emps, as_of, marts.overdue_days)
    write_partitioned(fact, fact_path, marts.fact_partition_by)

    summary_path = f"{lake}/{marts.summary_path}"
    summary = daily_summary(read_back(spark, fact_path, fact.schema), as_of).select(*SUMMARY_COLUMNS)
    write_partitioned(summary, summary_path, marts.summary_partition_by, target_partitions=summary_write_tasks(spark))
    summary = read_back(spark, summary_path, summary.schema).select(*SUMMARY_COLUMNS)

    fhir_path = f"{lake}/{marts.fhir_path}"
    write_partitioned(fhir_observation(labs), fhir_path)
    return {"fact": fact_path, "summary": summary_path, "fhir": fhir_path, "summary_df": summary}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    as_of: dt.date | str = AS_OF,
    salt: str = SALT,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run silver for the three core entities, then gold; return the published daily KPIs."""
    cat = load_catalog()
    lake = lake or lake_root(spark)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for name in ("employee_master", "test_master", "lab_results"):
        run_silver(read_entity(spark, data_dir, cat[name]), cat[name], lake, as_of, salt, run_ts)
    return build_gold(spark, lake, as_of)["summary_df"]


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of silver and gold from the landed tables; returns the daily KPIs."""
    return full_refresh(spark, data_dir)


def file_arrival_refresh(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Judge every arrival event; run one full refresh when any arriving file is valid.

    All verdicts are written first; the refresh then covers the whole entity tables.
    """
    path = fresh_path(spark, "arrival-verdicts")
    verdicts = landing_verdicts(read_table(spark, data_dir, "landing_files"))
    verdicts.write.parquet(path)
    verdicts = spark.read.schema(verdicts.schema).parquet(path)
    if not verdicts.filter("is_valid").isEmpty():
        full_refresh(spark, data_dir, lake)
    return verdicts
