"""Quality-gate jobs over the landed tables, reject metrics and column profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from vitalis.config import CORRUPT_COLUMN, REASON_COLUMN, EntityContract, load_catalog
from vitalis.functions.dates import on_or_before
from vitalis.operators import gates
from vitalis.operators.dedup import dedup_business_key
from vitalis.plans.silver import AS_OF, SALT, read_silver, run_silver
from vitalis.session import lake_root
from vitalis.sinks.commits import Tables
from vitalis.sources.csv_drops import corrupt_split, scan_csv_drops
from vitalis.sources.landing import drop_entity, landing_verdicts
from vitalis.sources.tables import read_entity, read_table

REPLAY_CUTOFF = dt.date(2023, 6, 30)
ALERT_THRESHOLD = 0.01


def temporal_gate_job(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every lab result tagged valid (NULL) or TEMPORAL_VIOLATION; no row lost or doubled."""
    c = load_catalog()["lab_results"]
    return gates.temporal_gate(read_entity(spark, data_dir, c), c.temporal_checks, as_of)


def dedup_business_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lab-result row per result_id (NULL ids form one group)."""
    c = load_catalog()["lab_results"]
    return dedup_business_key(read_entity(spark, data_dir, c), c.business_keys, time_cols=c.temporal_checks)


def referential_valid_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders whose employee exists in the employee extract (semi join)."""
    tests = read_entity(spark, data_dir, "test_master")
    emps = read_entity(spark, data_dir, "employee_master")
    return gates.referential_valid(tests, emps, "emp_id", "emp_id")


def referential_orphan_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders whose employee is missing, tagged ORPHAN_KEY_emp_id (anti join)."""
    tests = read_entity(spark, data_dir, "test_master")
    emps = read_entity(spark, data_dir, "employee_master")
    return gates.referential_orphans(tests, emps, "emp_id", "emp_id")


def lifecycle_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed tests without a dated result and cancelled tests with one."""
    tests = read_entity(spark, data_dir, "test_master")
    labs = read_entity(spark, data_dir, "lab_results")
    return gates.lifecycle_gate(tests, labs)


def mandatory_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders tagged with the first missing mandatory column."""
    c = load_catalog()["test_master"]
    return gates.mandatory_gate(read_entity(spark, data_dir, c), c.mandatory_columns)


def domain_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders whose status lies outside the declared list."""
    c = load_catalog()["test_master"]
    return gates.domain_gate(read_entity(spark, data_dir, c), dict(c.valid_domains))


def contract_gates_tests(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every declared test-order rule at once: all failures per row, the first as reason."""
    cat = load_catalog()
    tests = read_entity(spark, data_dir, cat["test_master"])
    return gates.contract_gates(
        tests,
        cat["test_master"],
        as_of,
        parents={"employee_master": read_entity(spark, data_dir, cat["employee_master"])},
        results=read_entity(spark, data_dir, cat["lab_results"]),
    )


def dq_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | str = AS_OF,
    threshold: float = ALERT_THRESHOLD,
    entities: tuple[str, ...] = ("employee_master", "test_master", "lab_results"),
) -> DataFrame:
    """Reject counts and rates per entity and rule, with a threshold-breach flag.

    One aggregation pass per entity counts every rule at once; the per-rule counts are
    then unpivoted into rows.
    """
    cat = load_catalog()
    parts = []
    for name in entities:
        c = cat[name]
        df = read_entity(spark, data_dir, c)
        rules = [(gates.missing_reason(m), F.col(m).isNull()) for m in c.mandatory_columns]
        rules += [(gates.TEMPORAL_VIOLATION, ~on_or_before(F.col(t), as_of)) for t in c.temporal_checks]
        agg = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(failed).alias(f"r{i}") for i, (_, failed) in enumerate(rules)],
        )
        stack = ", ".join(f"'{r}', r{i}" for i, (r, _) in enumerate(rules))
        parts.append(
            agg.select(
                F.lit(name).alias("entity"),
                F.expr(f"stack({len(rules)}, {stack}) as (rule, rejected_rows)"),
                "total_rows",
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    rate = F.when(F.col("total_rows") > 0, F.col("rejected_rows") / F.col("total_rows"))
    return out.select(
        "entity",
        "rule",
        F.col("rejected_rows").cast("long").alias("rejected_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
        rate.alias("reject_rate"),
        F.coalesce(rate > threshold, F.lit(False)).alias("breached"),
    )


def reconcile(spark: SparkSession, raw: DataFrame, contract: EntityContract, lake: str, as_of: dt.date | str = AS_OF, salt: str = SALT) -> DataFrame:
    """Run the silver step on ``raw`` and account for every row: one row of counts.

    Silver and quarantined rows are counted in the written tables, the latter by the time of this
    run, and duplicates by the keys of ``raw``, so a row that the step lost shows as unaccounted.
    """
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    written = run_silver(raw, contract, lake, as_of, salt, run_ts)
    key = F.struct(*contract.business_keys)  # a struct of NULLs counts as one value
    counts = [
        raw.agg(F.count("*").alias("landed_rows"), (F.count("*") - F.count_distinct(key)).alias("duplicates_dropped")),
        read_silver(spark, lake, contract).agg(F.count("*").alias("silver_rows")),
    ]
    if written.quarantine_path:
        rows = spark.read.schema("quarantine_ts timestamp").parquet(written.quarantine_path)
        own = rows.filter(F.col("quarantine_ts") == F.lit(run_ts).cast("timestamp"))
        counts.append(own.agg(F.count("*").alias("quarantined_rows")))
    names = ["landed_rows", "silver_rows", "quarantined_rows", "duplicates_dropped"]
    together = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), counts)
    if "quarantined_rows" not in together.columns:
        together = together.withColumn("quarantined_rows", F.lit(0))
    left = F.expr("landed_rows - silver_rows - quarantined_rows - duplicates_dropped")
    return together.agg(*[F.sum(n).alias(n) for n in names]).select(
        F.lit(contract.name).alias("entity"), *names, left.alias("unaccounted_rows"), (left == 0).alias("balanced")
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: rows landed, in silver, quarantined, dropped as duplicates, and unaccounted for."""
    lake = f"{lake_root(spark)}/reconciled"
    entities = load_catalog().entities.values()
    return reduce(DataFrame.unionByName, [reconcile(spark, read_entity(spark, data_dir, c), c, lake) for c in entities])


def replay_quarantine(tables: Tables, schema: StructType | str, parents: DataFrame, fk: str, pk: str) -> str:
    """Check quarantined orphans against ``parents`` again and release those that now have one.

    They leave ``quarantine`` and enter ``valid`` in one commit, as the part whose name is returned.
    """
    checked = gates.key_presence(tables.read("quarantine", schema), parents, fk, pk, "_released")
    released = tables.write("valid", checked.filter("_released").drop("_released"))
    kept = tables.write("quarantine", checked.filter("NOT _released").drop("_released"))
    part = released.rpartition("/")[2]
    tables.commit({"valid": {part: released}, "quarantine": {"orphans": kept}}, replace=["quarantine"])
    return part


def quarantine_replay(spark: SparkSession, data_dir: str, cutoff: dt.date | str = REPLAY_CUTOFF) -> DataFrame:
    """Test orders without a known employee at the cutoff, checked again against all employees now.

    ``released`` marks those whose employee has arrived since; they have moved to the valid set.
    """
    c = load_catalog()["test_master"]
    schema = c.schema(lineage=True)
    tests, emps = read_entity(spark, data_dir, c), read_entity(spark, data_dir, "employee_master")
    known = emps.filter(on_or_before(F.col("created_date"), cutoff))
    tables = Tables(spark, f"{lake_root(spark)}/checked_tests")
    tables.commit(
        {
            "valid": {"first": tables.write("valid", gates.referential_valid(tests, known, "emp_id", "emp_id"))},
            "quarantine": {"orphans": tables.write("quarantine", gates.referential_orphans(tests, known, "emp_id", "emp_id").drop(REASON_COLUMN))},
        },
        replace=["valid", "quarantine"],
    )
    part = replay_quarantine(tables, schema, emps, "emp_id", "emp_id")
    released = tables.read("valid", schema, [part]).withColumn("released", F.lit(True))
    return released.unionByName(tables.read("quarantine", schema).withColumn("released", F.lit(False)))


def landing_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the landing check for every file-arrival event."""
    return landing_verdicts(read_table(spark, data_dir, "landing_files"))


def landing_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-day gaps between valid file arrivals per entity."""
    from pyspark.sql import Window

    landing = read_table(spark, data_dir, "landing_files")
    valid = landing_verdicts(landing, keep=("file_id", "object_key", "event_time")).filter("is_valid")
    days = (
        valid.select(drop_entity(F.col("object_key")).alias("entity"), F.to_date("event_time").alias("day"))
        .filter(F.col("entity").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("entity").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    gap = F.datediff(F.col("_next"), F.col("day")) - 1
    return nxt.filter(gap > 0).select(
        "entity",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )


def quarantine_union(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Corrupt raw test-order lines and temporally invalid test orders, aligned by name."""
    cat = load_catalog()
    c = cat["test_master"]
    scan = scan_csv_drops(read_table(spark, data_dir, "raw_lines"), read_table(spark, data_dir, "landing_files"), c)
    _, corrupt = corrupt_split(scan)
    corrupt = corrupt.drop("file_id", "line_no")
    temporal = gates.temporal_gate(read_entity(spark, data_dir, c), c.temporal_checks, as_of)
    temporal = temporal.filter(F.col(REASON_COLUMN).isNotNull()).withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    cols = c.table_columns() + [CORRUPT_COLUMN, REASON_COLUMN]
    return corrupt.unionByName(temporal, allowMissingColumns=True).select(*cols)


PROFILE_TABLES = ("employee_master", "test_master", "lab_results", "survey_master", "incident_master")


def _brief(text: F.Column) -> F.Column:
    return F.when(F.length(text) > 32, F.md5(text)).otherwise(text)


def column_profile(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = PROFILE_TABLES) -> DataFrame:
    """Rows, NULLs, exact distinct values and longest text for every column of each table.

    Each table is unpivoted to (column, value) pairs and counted per distinct pair first
    (partial aggregation before the shuffle), then rolled up per column; no per-column
    pass and no distinct set is held in one task. Long texts are told apart by their digests.
    """
    cat = load_catalog()
    parts = []
    for name in tables:
        c = cat[name]
        df = read_entity(spark, data_dir, c)
        cols = c.table_columns()
        text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        pairs = F.explode(F.array(*[
            F.struct(
                F.lit(col).alias("column_name"),
                _brief(F.col(col).cast("string")).alias("value"),
                (F.length(col) if col in text_cols else F.lit(None).cast("int")).alias("len"),
            )
            for col in cols
        ])).alias("p")
        per_value = (
            df.select(pairs)
            .select("p.*", F.lit(1).alias("one"))
            # Every column has a row, also when the table has none.
            .unionByName(spark.createDataFrame([(col, None, None, 0) for col in cols], "column_name string, value string, len int, one int"))
            .groupBy("column_name", "value")
            .agg(F.sum("one").alias("_n"), F.max("len").alias("_len"))
        )
        per_col = per_value.groupBy("column_name").agg(
            F.sum("_n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("n_nulls"),
            F.count("value").alias("n_distinct"),
            F.max("_len").alias("max_length"),
        )
        parts.append(per_col.withColumn("table_name", F.lit(name)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_nulls").cast("long"),
        F.col("n_distinct").cast("long"),
        F.col("max_length").cast("int"),
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------

LANDING_VERDICTS_SQL = r"""
WITH x AS (
  SELECT file_id, bucket, object_key, lookup_error, file_size,
         regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '^\.+', '') AS seg
  FROM landing_files
), y AS (
  SELECT *, CASE WHEN strpos(seg, '.') > 0 THEN lower(regexp_extract(seg, '\.([^.]*)$', 1)) END AS ext
  FROM x
), z AS (
  SELECT file_id,
    CAST(CASE
      WHEN bucket IS NULL OR bucket = '' OR object_key IS NULL OR object_key = '' THEN 400
      WHEN NOT coalesce(ext IN ('csv', 'parquet', 'json', 'hl7'), false) THEN 422
      WHEN lookup_error = 'NoSuchKey' THEN 404
      WHEN lookup_error IS NOT NULL THEN 500
      WHEN coalesce(file_size, 0) < 32 THEN 422
      ELSE 200 END AS INTEGER) AS status_code
  FROM y
)
SELECT file_id, status_code, status_code = 200 AS is_valid FROM z
"""

TEMPORAL_GATE_RESULTS_SQL = """
SELECT *, CASE WHEN coalesce(CAST(result_date AS DATE) <= DATE '2024-12-31', false) THEN NULL
               ELSE 'TEMPORAL_VIOLATION' END AS quarantine_reason
FROM lab_results
"""

REFERENTIAL_VALID_TESTS_SQL = """
SELECT t.* FROM test_master t
WHERE EXISTS (SELECT 1 FROM employee_master e WHERE e.emp_id = t.emp_id)
"""

REFERENTIAL_ORPHAN_TESTS_SQL = """
SELECT t.*, 'ORPHAN_KEY_emp_id' AS quarantine_reason FROM test_master t
WHERE NOT EXISTS (SELECT 1 FROM employee_master e WHERE e.emp_id = t.emp_id)
"""

LIFECYCLE_GATE_SQL = """
WITH dated AS (SELECT DISTINCT test_id FROM lab_results WHERE test_id IS NOT NULL AND result_date IS NOT NULL)
SELECT t.*,
  CASE WHEN (lower(t.status) = 'completed' AND d.test_id IS NULL)
         OR (lower(t.status) = 'cancelled' AND d.test_id IS NOT NULL) THEN 'LIFECYCLE_ERROR' END AS quarantine_reason
FROM test_master t LEFT JOIN dated d ON t.test_id = d.test_id
"""

MANDATORY_GATE_TESTS_SQL = """
SELECT *, CASE WHEN test_id IS NULL THEN 'MISSING_test_id'
               WHEN emp_id IS NULL THEN 'MISSING_emp_id'
               WHEN order_date IS NULL THEN 'MISSING_order_date'
               WHEN status IS NULL THEN 'MISSING_status' END AS quarantine_reason
FROM test_master
"""

DOMAIN_GATE_TESTS_SQL = """
SELECT *, CASE WHEN status IS NOT NULL AND status NOT IN ('Ordered', 'In Progress', 'Completed', 'Cancelled')
               THEN 'INVALID_DOMAIN_status' END AS quarantine_reason
FROM test_master
"""

CONTRACT_GATES_TESTS_SQL = """
WITH dated AS (SELECT DISTINCT test_id FROM lab_results WHERE test_id IS NOT NULL AND result_date IS NOT NULL),
emps AS (SELECT DISTINCT emp_id FROM employee_master WHERE emp_id IS NOT NULL),
r AS (
  SELECT t.*, list_filter([
    CASE WHEN t.test_id IS NULL THEN 'MISSING_test_id' END,
    CASE WHEN t.emp_id IS NULL THEN 'MISSING_emp_id' END,
    CASE WHEN t.order_date IS NULL THEN 'MISSING_order_date' END,
    CASE WHEN t.status IS NULL THEN 'MISSING_status' END,
    CASE WHEN t.status IS NOT NULL AND t.status NOT IN ('Ordered', 'In Progress', 'Completed', 'Cancelled') THEN 'INVALID_DOMAIN_status' END,
    CASE WHEN t.order_date IS NOT NULL AND CAST(t.order_date AS DATE) > DATE '2024-12-31' THEN 'TEMPORAL_VIOLATION' END,
    CASE WHEN t.emp_id IS NOT NULL AND e.emp_id IS NULL THEN 'ORPHAN_KEY_emp_id' END,
    CASE WHEN (lower(t.status) = 'completed' AND d.test_id IS NULL)
           OR (lower(t.status) = 'cancelled' AND d.test_id IS NOT NULL) THEN 'LIFECYCLE_ERROR' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM test_master t
  LEFT JOIN emps e ON t.emp_id = e.emp_id
  LEFT JOIN dated d ON t.test_id = d.test_id
)
SELECT *, reasons[1] AS quarantine_reason FROM r
"""

DQ_METRICS_SQL = """
WITH f AS (
  SELECT 'employee_master' AS entity, 'MISSING_emp_id' AS rule, count(*) FILTER (WHERE emp_id IS NULL) AS rejected_rows, count(*) AS total_rows FROM employee_master
  UNION ALL SELECT 'employee_master', 'MISSING_active', count(*) FILTER (WHERE active IS NULL), count(*) FROM employee_master
  UNION ALL SELECT 'employee_master', 'MISSING_created_date', count(*) FILTER (WHERE created_date IS NULL), count(*) FROM employee_master
  UNION ALL SELECT 'employee_master', 'TEMPORAL_VIOLATION', count(*) FILTER (WHERE NOT coalesce(CAST(created_date AS DATE) <= DATE '2024-12-31', false)), count(*) FROM employee_master
  UNION ALL SELECT 'test_master', 'MISSING_test_id', count(*) FILTER (WHERE test_id IS NULL), count(*) FROM test_master
  UNION ALL SELECT 'test_master', 'MISSING_emp_id', count(*) FILTER (WHERE emp_id IS NULL), count(*) FROM test_master
  UNION ALL SELECT 'test_master', 'MISSING_order_date', count(*) FILTER (WHERE order_date IS NULL), count(*) FROM test_master
  UNION ALL SELECT 'test_master', 'MISSING_status', count(*) FILTER (WHERE status IS NULL), count(*) FROM test_master
  UNION ALL SELECT 'test_master', 'TEMPORAL_VIOLATION', count(*) FILTER (WHERE NOT coalesce(CAST(order_date AS DATE) <= DATE '2024-12-31', false)), count(*) FROM test_master
  UNION ALL SELECT 'lab_results', 'MISSING_result_id', count(*) FILTER (WHERE result_id IS NULL), count(*) FROM lab_results
  UNION ALL SELECT 'lab_results', 'MISSING_test_id', count(*) FILTER (WHERE test_id IS NULL), count(*) FROM lab_results
  UNION ALL SELECT 'lab_results', 'MISSING_emp_id', count(*) FILTER (WHERE emp_id IS NULL), count(*) FROM lab_results
  UNION ALL SELECT 'lab_results', 'MISSING_result_date', count(*) FILTER (WHERE result_date IS NULL), count(*) FROM lab_results
  UNION ALL SELECT 'lab_results', 'MISSING_result_status', count(*) FILTER (WHERE result_status IS NULL), count(*) FROM lab_results
  UNION ALL SELECT 'lab_results', 'TEMPORAL_VIOLATION', count(*) FILTER (WHERE NOT coalesce(CAST(result_date AS DATE) <= DATE '2024-12-31', false)), count(*) FROM lab_results
)
SELECT entity, rule, CAST(rejected_rows AS BIGINT) AS rejected_rows, CAST(total_rows AS BIGINT) AS total_rows,
       rejected_rows / total_rows AS reject_rate, rejected_rows / total_rows > 0.01 AS breached
FROM f
"""

QUARANTINE_REPLAY_SQL = """
WITH known AS (SELECT DISTINCT emp_id FROM employee_master
               WHERE emp_id IS NOT NULL AND CAST(created_date AS DATE) <= DATE '2023-06-30'),
allemp AS (SELECT DISTINCT emp_id FROM employee_master WHERE emp_id IS NOT NULL)
SELECT t.*, (t.emp_id IN (SELECT emp_id FROM allemp)) IS TRUE AS released
FROM test_master t
WHERE t.emp_id IS NULL OR t.emp_id NOT IN (SELECT emp_id FROM known)
"""

LANDING_FRESHNESS_GAPS_SQL = r"""
WITH x AS (
  SELECT object_key, event_time, bucket, lookup_error, file_size,
         regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '^\.+', '') AS seg
  FROM landing_files
), v AS (
  SELECT object_key, event_time FROM x
  WHERE NOT (bucket IS NULL OR bucket = '' OR object_key IS NULL OR object_key = '')
    AND strpos(seg, '.') > 0 AND lower(regexp_extract(seg, '\.([^.]*)$', 1)) IN ('csv', 'parquet', 'json', 'hl7')
    AND lookup_error IS NULL AND coalesce(file_size, 0) >= 32
), d AS (
  SELECT DISTINCT split_part(object_key, '/', 2) AS entity, CAST(event_time AS DATE) AS day
  FROM v WHERE split_part(object_key, '/', 1) = 'bronze' AND len(string_split(object_key, '/')) >= 2
), n AS (
  SELECT entity, day, lead(day) OVER (PARTITION BY entity ORDER BY day) AS nxt FROM d
)
SELECT entity, day + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - day - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - day > 1
"""
