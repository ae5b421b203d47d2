"""Jobs for hot keys, code lookups and person-level PHI handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitalis.functions.privacy import mask_email, mask_phone, mask_ssn, value_token
from vitalis.operators.graph import connected_components
from vitalis.operators.skew import broadcast_lookup, salted_aggregation, salted_join
from vitalis.plans.silver import SALT
from vitalis.sources.tables import read_entity, read_table

# Code tables broadcast only below this many rows (measured before the join).
CODE_TABLE_MAX_ROWS = 1_000_000


def salted_aggregation_job(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Order-amount count and sum per provider, salted so the dominant provider spreads."""
    tests = read_entity(spark, data_dir, "test_master").select("provider_name", "amount", "test_id", "source_file")
    return salted_aggregation(tests, "provider_name", "amount", buckets)


def salted_join_job(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Lab results left-joined to employees, salted for the hot walk-in employee."""
    labs = read_entity(spark, data_dir, "lab_results").select("result_id", "source_file", "emp_id")
    emps = read_entity(spark, data_dir, "employee_master").select("emp_id", "statecode", "city", "active")
    joined = salted_join(labs, emps, "emp_id", buckets, how="left")
    return joined.select("result_id", "source_file", "emp_id", "statecode", "city", "active")


def broadcast_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results enriched with analyte, reference range and kind from the code list."""
    labs = read_entity(spark, data_dir, "lab_results")
    codes = read_table(spark, data_dir, "lab_codes").select("loinc_code", "analyte", "ref_low", "ref_high", "result_kind")
    out = broadcast_lookup(labs, codes, "loinc_code", CODE_TABLE_MAX_ROWS)
    return out.select(*labs.columns, "analyte", "ref_low", "ref_high", "result_kind")


def format_mask_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format-aware masks of SSN, email and phone for every employee row."""
    emps = read_entity(spark, data_dir, "employee_master")
    return emps.select(
        "emp_id",
        mask_ssn(F.col("ssn")).alias("masked_ssn"),
        mask_email(F.col("email")).alias("masked_email"),
        mask_phone(F.col("phone_number")).alias("masked_phone_number"),
    )


def linkable_token(spark: SparkSession, data_dir: str, salt: str = SALT) -> DataFrame:
    """Value-only salted tokens of SSN and email that join one person across tables."""
    emps = read_entity(spark, data_dir, "employee_master")
    return emps.select(
        "emp_id",
        value_token(F.col("ssn"), salt).alias("ssn_token"),
        value_token(F.col("email"), salt).alias("email_token"),
    )


def normalized_ssn(c):
    """SSN digits without '-' and spaces when nine digits and not all zeros; else NULL."""
    n = F.regexp_replace(c, "[- ]", "")
    return F.when(n.rlike("^[0-9]{9}$") & (n != "000000000"), n)


def employee_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids that belong to one person through shared SSNs, directly or in a chain.

    Each SSN links its ids as a star around its smallest id (never all pairs), then
    connected components merge chains of shared SSNs.
    """
    emps = read_entity(spark, data_dir, "employee_master").filter(F.col("emp_id").isNotNull())
    ids = emps.select("emp_id", normalized_ssn(F.col("ssn")).alias("_ssn")).filter(F.col("_ssn").isNotNull()).distinct()
    hub = ids.groupBy("_ssn").agg(F.min("emp_id").alias("_hub"))
    edges = ids.join(hub, "_ssn").select(F.col("emp_id").alias("src"), F.col("_hub").alias("dst"))
    cc = connected_components(edges)
    return cc.select(F.col("node").alias("emp_id"), F.col("component").alias("person_key"), F.col("size").alias("n_ids"))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----------

LINKABLE_TOKEN_SQL = """
SELECT emp_id, sha256(ssn || '::EHS_2026') AS ssn_token, sha256(email || '::EHS_2026') AS email_token
FROM employee_master
"""

FORMAT_MASK_PHI_SQL = r"""
WITH t AS (
  SELECT emp_id, trim(ssn) AS s, trim(email) AS e, trim(phone_number) AS p,
         regexp_replace(trim(phone_number), '[^0-9]', '', 'g') AS d
  FROM employee_master
)
SELECT emp_id,
  CASE WHEN s IS NULL THEN NULL
       WHEN regexp_full_match(s, '[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}') THEN '***-**-' || right(s, 4)
       ELSE '***-**-****' END AS masked_ssn,
  CASE WHEN e IS NULL THEN NULL
       WHEN regexp_full_match(e, '[^@]+@[^@]+') THEN '***@' || lower(split_part(e, '@', 2))
       ELSE '***' END AS masked_email,
  CASE WHEN p IS NULL THEN NULL
       WHEN length(d) = 10 OR (length(d) = 11 AND d LIKE '1%') THEN '***-***-' || right(d, 4)
       ELSE '***' END AS masked_phone_number
FROM t
"""

PROVIDER_AMOUNTS_SQL = """
SELECT provider_name, count(amount) AS amount_count, sum(amount) AS amount_sum
FROM test_master GROUP BY provider_name
"""

RESULTS_WITH_EMPLOYEES_SQL = """
SELECT l.result_id, l.source_file, l.emp_id, e.statecode, e.city, e.active
FROM lab_results l LEFT JOIN employee_master e ON l.emp_id = e.emp_id
"""

RESULTS_WITH_CODES_SQL = """
SELECT l.*, c.analyte, c.ref_low, c.ref_high, c.result_kind
FROM lab_results l LEFT JOIN lab_codes c ON l.loinc_code = c.loinc_code
"""
