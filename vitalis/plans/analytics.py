"""Reports over the current tables: lab statistics, billing, surveys, incidents,
employee profiles, free-text PHI, sampling and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vitalis.config import load_catalog
from vitalis.functions.dates import as_date
from vitalis.functions.text import is_plain_decimal, norm_lower, plain_decimal
from vitalis.operators.graph import connected_components
from vitalis.operators.marts import ratio_half_away
from vitalis.operators.stats import median_of
from vitalis.plans.current import current_table
from vitalis.sources.tables import read_entity, read_table

ALARMING = ("abnormal", "critical")


def loinc_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per analyte code: current results, numeric ones, and their mean, spread and range."""
    cur = current_table(spark, data_dir, "lab_results").filter(F.col("loinc_code").isNotNull())
    v = plain_decimal(F.col("result_value"))
    return cur.withColumn("_v", v).groupBy("loinc_code").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count("_v").alias("n_numeric"),
        F.avg("_v").alias("mean_value"),
        F.stddev_samp("_v").alias("sd_value"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
    )


def reference_range_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current numeric results whose reported status contradicts the reference range."""
    cur = current_table(spark, data_dir, "lab_results")
    codes = read_table(spark, data_dir, "lab_codes").filter(F.col("result_kind") == "numeric").select(
        "loinc_code", "ref_low", "ref_high"
    )
    joined = cur.join(codes, "loinc_code", "inner")
    value = plain_decimal(F.col("result_value"))
    reported = norm_lower("result_status")
    reported = F.when(reported == "critical", "abnormal").otherwise(reported)
    out = joined.select(
        "result_id", "loinc_code", value.alias("value"), "ref_low", "ref_high", reported.alias("reported"),
    ).filter(F.col("value").isNotNull() & F.col("reported").isin("normal", "abnormal"))
    outside = (F.col("value") < F.col("ref_low")) | (F.col("value") > F.col("ref_high"))
    expected = F.when(F.coalesce(outside, F.lit(False)), "abnormal").otherwise("normal")
    return out.withColumn("expected", expected).filter(F.col("reported") != F.col("expected"))


def employee_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: current tests, completions, cancellations, abnormal results, order dates."""
    tests = current_table(spark, data_dir, "test_master").filter(F.col("emp_id").isNotNull())
    labs = current_table(spark, data_dir, "lab_results")
    abnormal = (
        labs.filter(norm_lower("result_status").isin(*ALARMING) & F.col("test_id").isNotNull())
        .groupBy(F.col("test_id").alias("_tid"))
        .agg(F.count(F.lit(1)).alias("_n_abn"))
    )
    t = tests.join(abnormal, tests["test_id"] == abnormal["_tid"], "left")
    s = norm_lower("status")
    return t.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(F.coalesce(s == "completed", F.lit(False))).alias("n_completed"),
        F.count_if(F.coalesce(s == "cancelled", F.lit(False))).alias("n_cancelled"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum("_n_abn"), F.lit(0)).cast("long").alias("n_abnormal_results"),
    )


def provider_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount per provider and order month from current non-cancelled orders."""
    tests = current_table(spark, data_dir, "test_master").filter(F.col("order_date").isNotNull())
    tests = tests.filter(F.coalesce(norm_lower("status") != "cancelled", F.lit(True)))
    billed = F.col("amount") * F.col("quantity")
    return tests.groupBy("provider_name", F.trunc(as_date(F.col("order_date")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.sum(billed).alias("billed"),
    )


def duplicate_result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result ids sent more than once with differing content."""
    labs = read_entity(spark, data_dir, "lab_results").filter(F.col("result_id").isNotNull())
    content = [c for c in labs.columns if c != "source_file"]
    versions = labs.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("result_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("result_value")).alias("result_values"),
        F.array_sort(F.collect_set("result_status")).alias("result_statuses"),
    )
    return per_id.filter(F.col("n_versions") >= 2)


def survey_completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate and average days to complete per questionnaire and order month."""
    s = current_table(spark, data_dir, "survey_master").filter(F.col("order_date").isNotNull())
    done = F.coalesce(norm_lower("status") == "completed", F.lit(False))
    days = F.when(done & F.col("completion_date").isNotNull(),
                  F.datediff(as_date(F.col("completion_date")), as_date(F.col("order_date"))))
    agg = s.groupBy("survey_name", F.trunc(as_date(F.col("order_date")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_surveys"),
        F.count_if(done).alias("n_completed"),
        F.sum(days).alias("_dsum"),
        F.count(days).alias("_dn"),
    )
    return agg.select(
        "survey_name", "month", "n_surveys", "n_completed",
        ratio_half_away(F.col("n_completed"), F.col("n_surveys"), 4).alias("completion_rate"),
        F.when(F.col("_dn") > 0, ratio_half_away(F.col("_dsum"), F.col("_dn"), 2)).alias("avg_days_to_complete"),
    )


# A number that is a member's value. What follows holds whole strings only, so it isn't inside one.
MEMBER_NUMBER = (
    r'(:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
    r'(?=\s*[,}](?:[^"]++|"(?:[^"\\]++|\\.)*+")*+$)'
)


def json_answers(raw: Column) -> Column:
    """Members of a JSON object as text, numbers as they are written; NULL when it isn't valid JSON."""
    return F.from_json(F.regexp_replace(raw, MEMBER_NUMBER, '$1"$2"'), "map<string,string>", {"allowSingleQuotes": "false"})


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question of each current survey's answers (JSON or legacy key=value).

    JSON objects are exploded member by member, repeated members included; the legacy
    form is split on ';' and '='. Anything else (such as truncated JSON) gives no rows.
    A question repeated within one survey keeps its last answer.
    """
    s = current_table(spark, data_dir, "survey_master").filter(F.col("answers_raw").isNotNull())
    raw = F.col("answers_raw")
    members = json_answers(raw)
    is_obj = members.isNotNull() & raw.rlike(r"\}\s*$")
    legacy = ~is_obj & ~raw.contains("{") & raw.contains("=")

    kv = s.filter(is_obj).select("survey_id", F.posexplode(F.map_entries(members)).alias("pos", "_m"))
    json_rows = kv.filter(F.col("_m.key") != "form").select(
        "survey_id", F.col("_m.key").alias("question"), F.col("_m.value").alias("answer"), F.lit("json").alias("fmt"), "pos"
    )
    pieces = s.filter(legacy).select("survey_id", F.posexplode(F.split(raw, ";")).alias("pos", "_p"))
    pieces = pieces.filter(F.col("_p").contains("="))
    q = F.trim(F.substring_index(F.col("_p"), "=", 1))
    a = F.trim(F.col("_p").substr(F.instr(F.col("_p"), "=") + 1, F.length(F.col("_p"))))
    legacy_rows = pieces.select(
        "survey_id", q.alias("question"), a.alias("answer"), F.lit("legacy").alias("fmt"), "pos"
    ).filter(F.col("question") != "form")
    rows = json_rows.unionByName(legacy_rows)
    w = Window.partitionBy("survey_id", "question").orderBy(F.col("pos").desc())
    last = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return last.select("survey_id", "question", "answer", "fmt")


SEVERITIES = ("low", "moderate", "high", "critical")


def severity_norm(c: Column) -> Column:
    """Trimmed, lower-cased severity; digits 1-4 map to low..critical; else 'unknown'."""
    t = norm_lower(c)
    digit_map = F.create_map(*[x for i, s in enumerate(SEVERITIES) for x in (F.lit(str(i + 1)), F.lit(s))])
    return F.when(t.isin(*SEVERITIES), t).otherwise(F.coalesce(digit_map[t], F.lit("unknown")))


def incident_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per month, normalised type and normalised severity."""
    inc = current_table(spark, data_dir, "incident_master").filter(F.col("incident_date").isNotNull())
    return inc.groupBy(
        F.trunc(as_date(F.col("incident_date")), "month").alias("month"),
        F.coalesce(norm_lower("incident_type"), F.lit("unknown")).alias("incident_type_norm"),
        severity_norm(F.col("severity_level")).alias("severity_norm"),
    ).agg(F.count(F.lit(1)).alias("n_incidents"))


def incident_witness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose witness is the injured employee or not a known employee."""
    inc = current_table(spark, data_dir, "incident_master").filter(F.col("witness_emp_id").isNotNull())
    known = read_entity(spark, data_dir, "employee_master").select(F.col("emp_id").alias("_k")).filter(
        F.col("_k").isNotNull()
    ).distinct()
    j = inc.join(known, inc["witness_emp_id"] == known["_k"], "left")
    problem = F.when(F.col("witness_emp_id") == F.col("emp_id"), "SELF_WITNESS").when(
        F.col("_k").isNull(), "UNKNOWN_WITNESS"
    )
    return j.select("incident_id", "emp_id", "witness_emp_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def employee_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per employee: tests, abnormal results, surveys, incidents, last activity.

    Each source is aggregated per employee before the joins, so every join is one row
    per key on both sides.
    """
    emps = read_entity(spark, data_dir, "employee_master").select("emp_id").filter(
        F.col("emp_id").isNotNull()
    ).distinct()
    tests = current_table(spark, data_dir, "test_master").filter(F.col("emp_id").isNotNull())
    labs = current_table(spark, data_dir, "lab_results")
    surveys = current_table(spark, data_dir, "survey_master").filter(F.col("emp_id").isNotNull())
    inc = current_table(spark, data_dir, "incident_master")

    abn = labs.filter(norm_lower("result_status").isin(*ALARMING) & F.col("test_id").isNotNull()).groupBy(
        F.col("test_id").alias("_tid")
    ).agg(F.count(F.lit(1)).alias("_abn"))
    t = tests.join(abn, tests["test_id"] == abn["_tid"], "left").groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.sum(F.coalesce("_abn", F.lit(0))).alias("n_abnormal_results"),
        F.max("order_date").alias("_t_last"),
    )
    done = F.coalesce(norm_lower("status") == "completed", F.lit(False))
    sv = surveys.groupBy("emp_id").agg(
        F.count_if(done).alias("n_surveys_completed"),
        F.max("completion_date").alias("_s_last"),
    )
    hurt = inc.filter(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.max("incident_date").alias("_i_last")
    )
    wit = inc.filter(
        F.col("witness_emp_id").isNotNull() & ~F.col("witness_emp_id").eqNullSafe(F.col("emp_id"))
    ).groupBy(F.col("witness_emp_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("n_witnessed"))
    out = emps.join(t, "emp_id", "left").join(sv, "emp_id", "left").join(hurt, "emp_id", "left").join(wit, "emp_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "emp_id",
        F.coalesce("n_tests", zero).cast("long").alias("n_tests"),
        F.coalesce("n_abnormal_results", zero).cast("long").alias("n_abnormal_results"),
        F.coalesce("n_surveys_completed", zero).cast("long").alias("n_surveys_completed"),
        F.coalesce("n_incidents", zero).cast("long").alias("n_incidents"),
        F.coalesce("n_witnessed", zero).cast("long").alias("n_witnessed"),
        F.greatest("_t_last", "_s_last", "_i_last").alias("last_activity"),
    )


def rolling_7day_test_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct test orders per provider with a trailing seven-day total."""
    tests = read_entity(spark, data_dir, "test_master").filter(
        F.col("test_id").isNotNull() & F.col("order_date").isNotNull()
    )
    daily = tests.groupBy("provider_name", as_date(F.col("order_date")).alias("day")).agg(
        F.count_distinct("test_id").alias("daily_tests")
    )
    w = Window.partitionBy("provider_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("daily_tests").over(w).cast("long")).select(
        "provider_name", "day", F.col("daily_tests").cast("long"), "rolling_7d"
    )


def heavy_hitter_loinc_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent analyte codes among all lab-result messages.

    Counts are exact: a grouped count with partial aggregation before the shuffle costs
    one row per code per task, which bounds memory better than a sketch would need to.
    """
    labs = read_entity(spark, data_dir, "lab_results").filter(F.col("loinc_code").isNotNull())
    counts = labs.groupBy("loinc_code").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("loinc_code")).limit(k)
    w = Window.orderBy(F.col("est_rows").desc(), F.col("loinc_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "loinc_code", "est_rows")


DRAW_RANGES = 4096


def stratified_audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of ceil(fraction * n) current tests from every provider.

    A seeded hash of the key orders the rows of a provider, and the first ones are drawn. Hashes
    are counted in ``DRAW_RANGES`` ranges, so that only the rows of the range in which the draw
    ends need sorting, however many orders one provider has.
    """
    draw = F.xxhash64(F.lit(seed), F.col("test_id"))
    tests = current_table(spark, data_dir, "test_master").withColumn("_draw", draw)
    tests = tests.withColumn("_range", F.floor(F.col("_draw") / F.lit(2.0**64 / DRAW_RANGES)))
    provider = Window.partitionBy("provider_name")
    before = F.sum("_n").over(provider.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    ranges = (
        tests.groupBy("provider_name", "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("provider_name", "_range", before.alias("_before"), F.sum("_n").over(provider).alias("n_in_stratum"))
        .withColumn("_left", F.ceil(F.col("n_in_stratum") * F.lit(fraction) - F.lit(1e-9)) - F.col("_before"))
        .filter("_left > 0")
        .select(F.col("provider_name").alias("_provider"), F.col("_range").alias("_drawn"), "_left", "n_in_stratum")
    )
    open_ = tests.join(ranges, F.col("provider_name").eqNullSafe(F.col("_provider")) & (F.col("_range") == F.col("_drawn")))
    place = F.row_number().over(Window.partitionBy("provider_name", "_range").orderBy("_draw", "test_id"))
    chosen = open_.withColumn("_place", place).filter("_place <= _left")
    return chosen.select(*load_catalog()["test_master"].table_columns(), "n_in_stratum")


ROBUST_Z_SCALE = 1.4826
ROBUST_Z_LIMIT = 3.5


def lab_value_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric results far from their analyte's median by robust z-score (median and MAD)."""
    cur = current_table(spark, data_dir, "lab_results").filter(
        F.col("loinc_code").isNotNull() & is_plain_decimal(F.col("result_value"))
    )
    vals = cur.select("result_id", "loinc_code", plain_decimal(F.col("result_value")).alias("value"))
    med = median_of(vals, "loinc_code", "value", "med")
    dev = vals.join(med, "loinc_code").withColumn("_dev", F.abs(F.col("value") - F.col("med")))
    mad = median_of(dev, "loinc_code", "_dev", "mad")
    scored = dev.join(mad, "loinc_code").withColumn(
        "robust_z",
        F.when(F.col("mad") != 0, (F.col("value") - F.col("med")) / (F.lit(ROBUST_Z_SCALE) * F.col("mad"))),
    )
    return scored.filter(F.abs("robust_z") > ROBUST_Z_LIMIT).select("result_id", "loinc_code", "value", "robust_z")


# Shapes of personal data left in free text; matches may not touch further digits.
PHONE_PATTERN = r"(?<![0-9])[0-9]{3}([-.])[0-9]{3}\1[0-9]{4}(?![0-9])"
SSN_TEXT_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
EMAIL_TEXT_PATTERN = r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"


def free_text_phi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers, SSN-shaped numbers and emails found in free-text fields."""
    sources = [
        ("lab_results", "result_id", "comments"),
        ("incident_master", "incident_id", "description"),
        ("survey_master", "survey_id", "answers_raw"),
    ]
    parts = []
    for table, id_col, text_col in sources:
        df = read_entity(spark, data_dir, table).filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        t = F.col(text_col)
        counts = df.select(
            F.col(id_col).alias("record_id"),
            F.size(F.regexp_extract_all(t, F.lit(PHONE_PATTERN), 0)).alias("phone"),
            F.size(F.regexp_extract_all(t, F.lit(SSN_TEXT_PATTERN), 0)).alias("ssn"),
            F.size(F.regexp_extract_all(t, F.lit(EMAIL_TEXT_PATTERN), 0)).alias("email"),
        )
        long = counts.select(
            F.lit(table).alias("source_table"),
            "record_id",
            F.expr("stack(3, 'phone', phone, 'ssn', ssn, 'email', email) as (kind, n)"),
        )
        parts.append(long)
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("source_table", "record_id", "kind").agg(F.sum("n").cast("long").alias("n_matches")).filter(
        F.col("n_matches") > 0
    )


def incident_witness_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees linked through incidents (injured and witness) grouped into clusters."""
    inc = current_table(spark, data_dir, "incident_master")
    edges = inc.select(F.col("emp_id").alias("src"), F.col("witness_emp_id").alias("dst"))
    cc = connected_components(edges)
    return cc.select(
        F.col("node").alias("emp_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------

DUPLICATE_RESULT_CONFLICTS_SQL = """
WITH v AS (
  SELECT result_id, test_id, emp_id, test_name, loinc_code, result_date, result_status, result_value, units, comments,
         count(*) AS n
  FROM lab_results WHERE result_id IS NOT NULL
  GROUP BY ALL
), g AS (
  SELECT result_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
         list_sort(list_distinct(list(result_value) FILTER (WHERE result_value IS NOT NULL))) AS result_values,
         list_sort(list_distinct(list(result_status) FILTER (WHERE result_status IS NOT NULL))) AS result_statuses
  FROM v GROUP BY result_id
)
SELECT result_id, n_rows, n_versions, coalesce(result_values, []) AS result_values,
       coalesce(result_statuses, []) AS result_statuses
FROM g WHERE n_versions >= 2
"""

ROLLING_7DAY_TEST_VOLUME_SQL = """
WITH d AS (
  SELECT provider_name, CAST(order_date AS DATE) AS day, count(DISTINCT test_id) AS daily_tests
  FROM test_master WHERE test_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT a.provider_name, a.day, a.daily_tests,
       (SELECT sum(b.daily_tests) FROM d b WHERE b.provider_name IS NOT DISTINCT FROM a.provider_name
          AND b.day BETWEEN a.day - 6 AND a.day) AS rolling_7d
FROM d a
"""
