"""Occupational-health reports on employees: test coverage, exposure by job, and the place
and supervisor an employee had when a test was ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vitalis.functions.dates import as_date, on_or_before
from vitalis.functions.text import norm_lower
from vitalis.plans.current import TRACKED, current_table, scd2_employee_history
from vitalis.plans.silver import AS_OF
from vitalis.session import cut_lineage, lake_root
from vitalis.sinks.writers import write_partitioned


def with_coverage(employees: DataFrame, tests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Employees not marked inactive, ``covered`` by a completed test in the year up to ``as_of``."""
    year_before = as_of.replace(year=as_of.year - 1, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
    recent = on_or_before(F.col("order_date"), as_of) & (as_date(F.col("order_date")) > F.lit(year_before))
    tested = tests.filter((norm_lower("status") == "completed") & recent).select("emp_id").distinct()
    working = employees.filter(F.coalesce(norm_lower("active") != "inactive", F.lit(True)))
    return (
        working.select("emp_id", F.upper(F.trim("statecode")).alias("statecode"), "primary_job", "supervisor")
        .join(tested.withColumn("covered", F.lit(True)), "emp_id", "left")
        .withColumn("covered", F.coalesce("covered", F.lit(False)))
    )


def employee_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees without a completed test in the last year, counted per state and job.

    The employees to follow up are written to ``reports/untested_employees`` in the lake.
    """
    staff = cut_lineage(with_coverage(current_table(spark, data_dir, "employee_master"), current_table(spark, data_dir, "test_master")))
    write_partitioned(staff.filter(~F.col("covered")).drop("covered"), f"{lake_root(spark)}/reports/untested_employees")
    return staff.groupBy("statecode", "primary_job").agg(
        F.count("*").alias("n_employees"), F.count_if(~F.col("covered")).alias("n_uncovered")
    )


def exposure_by_job(results: DataFrame, employees: DataFrame) -> DataFrame:
    """Per job and analyte, how much likelier abnormal results are than in all other jobs.

    An employee counts once per analyte, so the walk-in account weighs no more than others.
    """
    status = norm_lower("result_status")
    judged = results.filter(F.col("loinc_code").isNotNull() & status.isin("normal", "abnormal", "critical"))
    person = judged.groupBy("emp_id", "loinc_code").agg(F.max(status != "normal").alias("abnormal"))
    jobs = employees.filter(F.col("primary_job").isNotNull()).select("emp_id", "primary_job")
    counts = person.join(jobs, "emp_id").groupBy("primary_job", "loinc_code").agg(
        F.count("*").alias("n_tested"), F.count_if("abnormal").alias("n_abnormal")
    )
    code = Window.partitionBy("loinc_code")
    both = counts.withColumns({
        "others_tested": F.sum("n_tested").over(code) - F.col("n_tested"),
        "others_abnormal": F.sum("n_abnormal").over(code) - F.col("n_abnormal"),
    })
    risk = (F.col("n_abnormal") / F.col("n_tested")) / (F.col("others_abnormal") / F.nullif("others_tested", F.lit(0)))
    return both.withColumn("relative_risk", F.when(F.col("others_abnormal") > 0, risk))


def job_exposure_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose holders have abnormal results more often, a sign of workplace exposure."""
    return exposure_by_job(current_table(spark, data_dir, "lab_results"), current_table(spark, data_dir, "employee_master"))


def orders_with_history(tests: DataFrame, history: DataFrame) -> DataFrame:
    """Every test order with the employee version in force at its ``order_date``, if any."""
    h = history.select(F.col("emp_id").alias("_emp"), *TRACKED, "valid_from", "valid_to")
    in_force = (
        (F.col("emp_id") == F.col("_emp"))
        & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date")))
    )
    orders = tests.select("test_id", "emp_id", "order_date")
    return orders.join(h, in_force, "left").select("test_id", "emp_id", "order_date", *TRACKED, "valid_from")


def test_orders_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current test orders with the location and supervisor their employee had at the time."""
    return orders_with_history(current_table(spark, data_dir, "test_master"), scd2_employee_history(spark, data_dir))
