"""Current-state tables built from drops in arrival order, and arrival-time reports.

A row *arrives* with its file: the earliest clean landing notification of its
``source_file``. Merging drops in arrival order so that a later message replaces the
earlier version of its key has a closed form: per key, the row from the latest-arriving
file (ties to the greatest row). The batch jobs compute that directly in one windowed
pass, which equals merging drop by drop however the drops are batched; the upsert jobs
merge drops into standing tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vitalis.config import load_catalog
from vitalis.functions.dates import as_date, on_or_before
from vitalis.functions.text import norm_lower
from vitalis.operators.dedup import greatest_row_order, latest_per_key
from vitalis.operators.marts import daily_summary, with_fact_flags
from vitalis.plans.silver import AS_OF
from vitalis.session import cut_lineage, fresh_path, lake_root
from vitalis.sinks.commits import Tables, merge_latest
from vitalis.sinks.writers import read_back
from vitalis.sources.landing import with_arrival
from vitalis.sources.tables import read_entity, read_table

RESTATEMENT_CUTOFF = dt.datetime(2024, 6, 30, 0, 0, 0)
FACT_CUTOFFS = (RESTATEMENT_CUTOFF, dt.datetime(2024, 10, 1))
FACT_SOURCES = ("test_master", "lab_results", "employee_master")


def arrived(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Entity rows with their ``arrival``; rows whose file never arrived are left out."""
    df = read_entity(spark, data_dir, entity)
    return with_arrival(df, read_table(spark, data_dir, "landing_files"))


def current_table(spark: SparkSession, data_dir: str, entity: str, keep_arrival: bool = False) -> DataFrame:
    """Current rows of an entity: per non-NULL key, its latest-arriving version."""
    c = load_catalog()[entity]
    cur = latest_per_key(arrived(spark, data_dir, entity), c.business_keys[0], c.table_columns())
    return cur if keep_arrival else cur.drop("arrival")


def upsert_drops(spark: SparkSession, data_dir: str, entity: str, cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """The standing current table of an entity: what arrived before ``cutoff``, then the later drops merged in."""
    c = load_catalog()[entity]
    tables = Tables(spark, f"{lake_root(spark)}/current")
    rows = arrived(spark, data_dir, entity).select(*c.table_columns(), "arrival")
    late = F.col("arrival") >= F.lit(str(cutoff)).cast("timestamp_ntz")
    merge_latest(tables, entity, rows.filter(~late), c.business_keys[0], replace=True)
    merge_latest(tables, entity, rows.filter(late), c.business_keys[0])
    return tables.read(entity, c.schema(lineage=True)).select(*c.table_columns())


def test_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current test orders: a later message replaces the earlier version of a test."""
    return upsert_drops(spark, data_dir, "test_master")


def lab_result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lab results: a corrected result sent later replaces the earlier one."""
    return upsert_drops(spark, data_dir, "lab_results")


def employee_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees: each newer extract row replaces the older version."""
    return upsert_drops(spark, data_dir, "employee_master")


TRACKED = ["active", "city", "statecode", "supervisor"]


def scd2_history(rows: DataFrame, key: str, ts: str, tracked: list[str]) -> DataFrame:
    """Type-2 history: one version per change of the tracked columns.

    Rows arriving together for one key are reduced to the greatest by the tracked
    columns; unchanged versions are absorbed (NULL equals NULL); ``valid_to`` is the next
    version's ``valid_from`` (exclusive); the last version is current.
    """
    same_time = Window.partitionBy(key, ts).orderBy(*greatest_row_order(tracked))
    one = rows.withColumn("_rn", F.row_number().over(same_time)).filter("_rn = 1").drop("_rn")
    w = Window.partitionBy(key).orderBy(ts)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(ts).over(w).isNull()
    versions = one.withColumn("_new", first | changed).filter("_new")
    nxt = F.lead(ts).over(Window.partitionBy(key).orderBy(ts))
    return versions.select(
        key, *tracked,
        F.col(ts).alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def scd2_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of employee status, location and supervisor by arrival."""
    rows = arrived(spark, data_dir, "employee_master").filter(F.col("emp_id").isNotNull())
    return scd2_history(rows, "emp_id", "arrival", TRACKED)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late test orders and lab results arrive after their own dates, per arrival month."""
    parts = []
    for entity, date_col in (("test_master", "order_date"), ("lab_results", "result_date")):
        rows = arrived(spark, data_dir, entity).filter(F.col(date_col).isNotNull())
        late = F.datediff(F.to_date("arrival"), as_date(F.col(date_col)))
        parts.append(rows.select(
            F.lit(entity).alias("entity"),
            F.trunc(F.to_date("arrival"), "month").alias("arrival_month"),
            late.alias("lateness"),
        ))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("entity", "arrival_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lateness") > 7).alias("n_late"),
        F.max("lateness").cast("int").alias("max_late_days"),
    )


# Lifecycle rank of a test status; other statuses are ignored by the audit.
STATUS_RANK = {"ordered": 0, "in progress": 1, "completed": 2, "cancelled": 2}


def status_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders whose later-arriving message moves the status backwards."""
    rank_map = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    rows = (
        arrived(spark, data_dir, "test_master")
        .filter(F.col("test_id").isNotNull())
        .withColumn("_rank", rank_map[norm_lower("status")])
        .filter(F.col("_rank").isNotNull())
    )
    w = Window.partitionBy("test_id").orderBy("arrival", "_rank")
    prev = rows.withColumn("_prev_rank", F.lag("_rank").over(w)).withColumn("_prev_status", F.lag("status").over(w))
    return prev.filter(F.col("_rank") < F.col("_prev_rank")).select(
        "test_id",
        F.col("arrival").alias("arrived_at"),
        F.col("_prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def retest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and analyte, each repeat result with the previous one and the days between."""
    cur = current_table(spark, data_dir, "lab_results").filter(
        F.col("emp_id").isNotNull() & F.col("loinc_code").isNotNull() & F.col("result_date").isNotNull()
    )
    return previous_results(cur).select(
        "result_id",
        F.col("_prev.result_id").alias("prev_result_id"),
        "emp_id",
        "loinc_code",
        F.datediff(as_date(F.col("result_date")), as_date(F.col("_prev.result_date"))).cast("int").alias("days_between"),
    )


def previous_results(results: DataFrame) -> DataFrame:
    """Results with the one before them (``_prev``) of the same employee and analyte; first ones are left out.

    Each month is ordered by itself and begins with the last result of the month before, so an
    account that many people share is ordered by many tasks.
    """
    series = ["emp_id", "loinc_code"]
    place = F.struct("result_date", "result_id")
    rows = results.withColumn("_month", F.trunc("result_date", "month"))
    last = rows.groupBy(*series, "_month").agg(F.max(place).alias("_last"))
    carried = last.select(*series, "_month", F.lag("_last").over(Window.partitionBy(*series).orderBy("_month")).alias("_carried"))
    within = F.lag(place).over(Window.partitionBy(*series, "_month").orderBy("result_date", "result_id"))
    linked = rows.withColumn("_within", within).join(carried, [*series, "_month"])
    return linked.withColumn("_prev", F.coalesce("_within", "_carried")).filter("_prev IS NOT NULL")


SUMMARY = "daily_summary"


def restate_summary(
    tables: Tables, tests: DataFrame, results: DataFrame, emps: DataFrame, dates: DataFrame, as_of: dt.date | str = AS_OF
) -> None:
    """Recompute the written daily summary for the order ``dates`` (``report_date``) and no others.

    A date that has no tests any more disappears.
    """
    due = tests.withColumn("_d", as_date(F.col("order_date"))).join(dates.select(F.col("report_date").alias("_d")), "_d", "left_semi")
    parts = tables.write_parts(SUMMARY, daily_summary(fact_over(due, results, emps, as_of), as_of), F.col("report_date"))
    # One row per calendar day at most.
    days = [day for (day,) in dates.select("report_date").distinct().collect()]
    tables.commit({SUMMARY: {day: parts.get(str(day)) for day in days}})


def late_result_restatement(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """Report dates whose daily summary was recomputed because results arrived late.

    The summary is first written from the results that arrived before ``cutoff``. A result sent again
    may have moved from one test to another; the earlier test's date is then recomputed as well.
    """
    tables = Tables(spark, f"{lake_root(spark)}/current")
    in_time = F.col("arrival") < F.lit(str(cutoff)).cast("timestamp_ntz")
    tests, emps = current_table(spark, data_dir, "test_master"), current_table(spark, data_dir, "employee_master")
    before = current_as_of(spark, data_dir, "lab_results", in_time)
    first = daily_summary(fact_over(tests, before, emps), AS_OF)
    tables.commit({SUMMARY: tables.write_parts(SUMMARY, first, F.col("report_date"))}, replace=[SUMMARY])

    late = arrived(spark, data_dir, "lab_results").filter(~in_time)
    dates = (
        read_entity(spark, data_dir, "test_master")
        .filter(F.col("test_id").isNotNull() & F.col("order_date").isNotNull())
        .select("test_id", as_date(F.col("order_date")).alias("report_date"))
        .distinct()
    )
    touched = cut_lineage(late.join(dates, "test_id").groupBy("report_date").agg(F.count(F.lit(1)).alias("late_results")))
    moved = before.join(late.select("result_id"), "result_id", "left_semi").join(dates, "test_id")
    restated = touched.select("report_date").unionByName(moved.select("report_date")).distinct()
    restate_summary(tables, tests, current_table(spark, data_dir, "lab_results"), emps, restated)
    return touched


def current_as_of(spark: SparkSession, data_dir: str, entity: str, arrived_by: F.Column | None = None) -> DataFrame:
    """Current rows of an entity counting only files that arrived by a point (all when None)."""
    c = load_catalog()[entity]
    rows = arrived(spark, data_dir, entity)
    if arrived_by is not None:
        rows = rows.filter(arrived_by)
    return latest_per_key(rows, c.business_keys[0], c.table_columns()).drop("arrival")


def fact_over(tests: DataFrame, labs: DataFrame, emps: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The test-order fact over current tests, results and employees (valid dates only)."""
    tests = tests.filter(on_or_before(F.col("order_date"), as_of))
    labs = labs.filter(on_or_before(F.col("result_date"), as_of))
    res = labs.select(F.col("test_id").alias("_r"), "result_id", "result_date", "result_status")
    emp = emps.select(F.col("emp_id").alias("_e"), "statecode")
    f = (
        tests.select("test_id", "emp_id", "status", "order_date")
        .join(res, F.col("test_id") == F.col("_r"), "left")
        .join(emp, F.col("emp_id") == F.col("_e"), "left")
        .drop("_r", "_e")
    )
    f = with_fact_flags(f, as_of)
    return f.select(*INCREMENTAL_FACT_COLUMNS)


INCREMENTAL_FACT_COLUMNS = [
    "test_id", "result_id", "emp_id", "status", "order_date", "result_date", "result_status",
    "statecode", "order_dt", "result_dt", "tat_days", "is_abnormal", "is_overdue", "followup_priority",
]


def fact_from_current(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The test-order fact over the current tables (valid tests and results, all employees)."""
    return fact_over(
        current_table(spark, data_dir, "test_master"),
        current_table(spark, data_dir, "lab_results"),
        current_table(spark, data_dir, "employee_master"),
        as_of,
    )


FACT = "fact_test_order"


def merge_fact_drops(
    tables: Tables,
    tests: DataFrame,
    labs: DataFrame,
    emps: DataFrame,
    changed_tests: DataFrame,
    changed_results: DataFrame,
    as_of: dt.date | str = AS_OF,
) -> None:
    """Merge a drop into the written fact, rewriting only the order dates it touches.

    ``changed_tests`` holds the test ids whose test, results or employee changed in the
    drop; ``changed_results`` the result ids re-sent in it, whose earlier test (which a
    correction may have moved them away from) is looked up in the written fact. Touched dates
    are their order dates before (in the written fact) and after (in the current tests). Those
    are rebuilt from the current tables, so a replaced test or result replaces its rows, a
    test's placeholder row disappears once a result exists, and a date that lost its last test
    disappears as a whole.
    """
    schema = fact_over(tests, labs, emps, as_of).schema
    written = tables.read(FACT, schema)
    resent = changed_results.select("result_id").filter("result_id IS NOT NULL")
    moved = written.join(resent, "result_id", "left_semi").select("test_id")
    ids = changed_tests.select("test_id").unionByName(moved).filter("test_id IS NOT NULL").distinct()
    old = written.join(ids, "test_id", "left_semi").select("order_dt")
    new = tests.join(ids, "test_id", "left_semi").select(as_date(F.col("order_date")).alias("order_dt"))
    touched = cut_lineage(old.unionByName(new).filter("order_dt IS NOT NULL").distinct())
    rebuilt = fact_over(tests.withColumn("_d", as_date(F.col("order_date"))).join(
        touched.withColumnRenamed("order_dt", "_d"), "_d", "left_semi"
    ), labs, emps, as_of)
    parts = tables.write_parts(FACT, rebuilt, F.col("order_dt"))
    # One row per calendar day at most.
    tables.commit({FACT: {day: parts.get(str(day)) for (day,) in touched.collect()}})


FACT_COLUMNS = {
    "test_master": ["test_id", "emp_id", "status", "order_date"],
    "lab_results": ["result_id", "test_id", "result_date", "result_status"],
    "employee_master": ["emp_id", "statecode"],
}


def written_versions(spark: SparkSession, data_dir: str, entity: str, columns: list[str]) -> DataFrame:
    """Every version of each non-NULL key, with ``arrival`` and the arrival of the next one (``replaced``).

    Whole rows are ordered once and only ``columns`` are written, so the current rows of any point
    in time can be read without another shuffle.
    """
    c = load_catalog()[entity]
    newest_first = Window.partitionBy(c.business_keys[0]).orderBy(F.col("arrival").desc(), *greatest_row_order(c.table_columns()))
    rows = arrived(spark, data_dir, entity).filter(F.col(c.business_keys[0]).isNotNull())
    versions = rows.withColumn("replaced", F.lag("arrival").over(newest_first)).select(*columns, "arrival", "replaced")
    path = fresh_path(spark, f"{entity}-versions")
    versions.write.parquet(path)
    return read_back(spark, path, versions.schema)


def current_before(versions: DataFrame, end: F.Column | None) -> DataFrame:
    """The rows of ``written_versions`` that were current just before ``end`` (at last when None)."""
    last = F.col("replaced").isNull()
    now = versions.filter(last if end is None else (F.col("arrival") < end) & (last | (F.col("replaced") >= end)))
    return now.drop("arrival", "replaced")


def fact_incremental_merge(spark: SparkSession, data_dir: str, cutoffs: tuple[dt.datetime, ...] = FACT_CUTOFFS) -> DataFrame:
    """The fact kept in step with the current tables as drops arrive.

    Drops arriving before the first of ``cutoffs`` build the fact; those up to each further one,
    and the rest, are merged in turn. The result equals a rebuild from the current tables.
    """
    tables = Tables(spark, f"{lake_root(spark)}/current")
    ends = [F.lit(str(c)).cast("timestamp_ntz") for c in cutoffs]
    arrival = F.col("arrival")
    versions = [written_versions(spark, data_dir, e, FACT_COLUMNS[e]) for e in FACT_SOURCES]
    first = fact_over(*[current_before(v, ends[0]) for v in versions])
    tables.commit({FACT: tables.write_parts(FACT, first, F.col("order_dt"))}, replace=[FACT])
    for begin, end in zip(ends, [*ends[1:], None]):
        by_then = F.lit(True) if end is None else arrival < end
        tests, labs, emps = (current_before(v, end) for v in versions)
        new_tests, new_labs, new_emps = (v.filter(by_then & (arrival >= begin)) for v in versions)
        changed = new_tests.select("test_id").unionByName(new_labs.select("test_id")).unionByName(
            tests.join(new_emps.select("emp_id"), "emp_id", "left_semi").select("test_id")
        )
        merge_fact_drops(tables, tests, labs, emps, changed, new_labs)
    return tables.read(FACT, first.schema)


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------

ARRIVALS_CTE = """arrivals AS (
  SELECT object_key, min(event_time) AS arrival FROM landing_files
  WHERE lookup_error IS NULL AND object_key IS NOT NULL GROUP BY object_key
)"""

CURRENT_TESTS_SQL = "WITH " + ARRIVALS_CTE + """,
r AS (SELECT t.*, a.arrival FROM test_master t JOIN arrivals a ON t.source_file = a.object_key WHERE t.test_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY arrival DESC,
        test_id DESC NULLS LAST, test_name DESC NULLS LAST, provider_name DESC NULLS LAST,
        provider_location DESC NULLS LAST, emp_id DESC NULLS LAST, order_date DESC NULLS LAST,
        status DESC NULLS LAST, amount DESC NULLS LAST, quantity DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM r)
SELECT test_id, test_name, provider_name, provider_location, emp_id, order_date, status, amount, quantity, source_file
FROM k WHERE rn = 1
"""

CURRENT_RESULTS_SQL = "WITH " + ARRIVALS_CTE + """,
r AS (SELECT t.*, a.arrival FROM lab_results t JOIN arrivals a ON t.source_file = a.object_key WHERE t.result_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY arrival DESC,
        result_id DESC NULLS LAST, test_id DESC NULLS LAST, emp_id DESC NULLS LAST, test_name DESC NULLS LAST,
        loinc_code DESC NULLS LAST, result_date DESC NULLS LAST, result_status DESC NULLS LAST,
        result_value DESC NULLS LAST, units DESC NULLS LAST, comments DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM r)
SELECT result_id, test_id, emp_id, test_name, loinc_code, result_date, result_status, result_value, units, comments, source_file
FROM k WHERE rn = 1
"""

CURRENT_EMPLOYEES_SQL = "WITH " + ARRIVALS_CTE + """,
r AS (SELECT t.*, a.arrival FROM employee_master t JOIN arrivals a ON t.source_file = a.object_key WHERE t.emp_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY arrival DESC,
        emp_id DESC NULLS LAST, emp_name DESC NULLS LAST, ssn DESC NULLS LAST, email DESC NULLS LAST,
        phone_number DESC NULLS LAST, supervisor DESC NULLS LAST, active DESC NULLS LAST, city DESC NULLS LAST,
        statecode DESC NULLS LAST, zipcode DESC NULLS LAST, primary_job DESC NULLS LAST,
        created_date DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM r)
SELECT emp_id, emp_name, ssn, email, phone_number, supervisor, active, city, statecode, zipcode, primary_job,
       created_date, source_file
FROM k WHERE rn = 1
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + ARRIVALS_CTE + """,
r AS (
  SELECT 'test_master' AS entity, a.arrival, CAST(t.order_date AS DATE) AS d
  FROM test_master t JOIN arrivals a ON t.source_file = a.object_key WHERE t.order_date IS NOT NULL
  UNION ALL
  SELECT 'lab_results', a.arrival, CAST(l.result_date AS DATE)
  FROM lab_results l JOIN arrivals a ON l.source_file = a.object_key WHERE l.result_date IS NOT NULL
), x AS (SELECT entity, date_trunc('month', arrival)::DATE AS arrival_month, CAST(arrival AS DATE) - d AS lateness FROM r)
SELECT entity, arrival_month, count(*) AS n_rows, count(*) FILTER (WHERE lateness > 7) AS n_late,
       CAST(max(lateness) AS INTEGER) AS max_late_days
FROM x GROUP BY entity, arrival_month
"""

STATUS_TRANSITION_AUDIT_SQL = "WITH " + ARRIVALS_CTE + """,
r AS (
  SELECT t.test_id, t.status, a.arrival,
    CASE lower(trim(t.status)) WHEN 'ordered' THEN 0 WHEN 'in progress' THEN 1
         WHEN 'completed' THEN 2 WHEN 'cancelled' THEN 2 END AS rnk
  FROM test_master t JOIN arrivals a ON t.source_file = a.object_key WHERE t.test_id IS NOT NULL
), s AS (
  SELECT *, lag(rnk) OVER w AS prev_rnk, lag(status) OVER w AS prev_status
  FROM r WHERE rnk IS NOT NULL WINDOW w AS (PARTITION BY test_id ORDER BY arrival, rnk)
)
SELECT test_id, arrival AS arrived_at, prev_status AS from_status, status AS to_status FROM s WHERE rnk < prev_rnk
"""

LATE_RESULT_RESTATEMENT_SQL = "WITH " + ARRIVALS_CTE + """,
late AS (SELECT l.test_id FROM lab_results l JOIN arrivals a ON l.source_file = a.object_key
         WHERE a.arrival >= TIMESTAMP '2024-06-30 00:00:00'),
dates AS (SELECT DISTINCT test_id, CAST(order_date AS DATE) AS report_date FROM test_master
          WHERE test_id IS NOT NULL AND order_date IS NOT NULL)
SELECT d.report_date, count(*) AS late_results FROM late l JOIN dates d ON l.test_id = d.test_id GROUP BY d.report_date
"""
