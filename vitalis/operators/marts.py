"""Gold marts: the test-order fact, daily KPIs, FHIR-shaped observations, the employee
dimension and derived flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from vitalis.functions.dates import as_date, to_date_value
from vitalis.functions.privacy import email_domain, mask_email, mask_ssn, row_hash
from vitalis.functions.text import collapse_spaces, plain_decimal

FACT_TEST_COLUMNS = [
    "emp_id", "test_id", "test_name", "provider_name", "provider_location", "order_date",
    "status", "amount", "quantity", "source_file",
]
FACT_RESULT_COLUMNS = ["result_id", "result_date", "result_status", "result_value", "units"]
FACT_EMPLOYEE_COLUMNS = ["statecode", "city", "supervisor"]
FACT_DERIVED_COLUMNS = ["order_dt", "result_dt", "tat_days", "is_abnormal", "is_overdue", "followup_priority"]

OPEN_STATUSES = ("Ordered", "In Progress")


def turnaround_days(order_dt: Column, result_dt: Column) -> Column:
    """Calendar days from order to result as a double; NULL when either is NULL."""
    return F.datediff(result_dt, order_dt).cast("double")


def abnormal_flag(result_status: Column) -> Column:
    return F.when(F.lower(result_status) == "abnormal", 1).otherwise(0).cast("int")


def overdue_flag(status: Column, order_dt: Column, as_of: dt.date | str, days: int = 7) -> Column:
    """1 when the order is still open and ``as_of`` is strictly after ``order_dt + days``."""
    late = F.lit(to_date_value(as_of)) > F.date_add(order_dt, days)
    return F.when(status.isin(*OPEN_STATUSES) & F.coalesce(late, F.lit(False)), 1).otherwise(0).cast("int")


def followup_priority(is_abnormal: Column, is_overdue: Column) -> Column:
    return F.when(is_abnormal == 1, "High").when(is_overdue == 1, "Medium").otherwise("Low")


def with_fact_flags(df: DataFrame, as_of: dt.date | str, overdue_days: int = 7) -> DataFrame:
    """Add ``order_dt``, ``result_dt``, ``tat_days`` and the three flags."""
    df = df.withColumns({
        "order_dt": as_date(F.col("order_date")),
        "result_dt": as_date(F.col("result_date")),
    })
    df = df.withColumns({
        "tat_days": turnaround_days(F.col("order_dt"), F.col("result_dt")),
        "is_abnormal": abnormal_flag(F.col("result_status")),
        "is_overdue": overdue_flag(F.col("status"), F.col("order_dt"), as_of, overdue_days),
    })
    return df.withColumn("followup_priority", followup_priority(F.col("is_abnormal"), F.col("is_overdue")))


def fact_test_order(
    tests: DataFrame,
    results: DataFrame,
    employees: DataFrame,
    as_of: dt.date | str,
    overdue_days: int = 7,
) -> DataFrame:
    """Each test with each of its results (or one row without), plus employee location.

    Two left joins: results by ``test_id``, then employees by the test's ``emp_id``.
    Tests keep every column they carry (so callers may pass a subset); employee input
    must be unique per ``emp_id``.
    """
    res = results.select(
        F.col("test_id").alias("_r_test_id"),
        *[c for c in FACT_RESULT_COLUMNS if c in results.columns],
    )
    emp = employees.select(
        F.col("emp_id").alias("_e_emp_id"),
        *[c for c in FACT_EMPLOYEE_COLUMNS if c in employees.columns],
    )
    joined = (
        tests.join(res, tests["test_id"] == res["_r_test_id"], "left")
        .join(emp, tests["emp_id"] == emp["_e_emp_id"], "left")
        .drop("_r_test_id", "_e_emp_id")
    )
    joined = with_fact_flags(joined, as_of, overdue_days)
    ordered = [c for c in FACT_TEST_COLUMNS if c in tests.columns]
    ordered += [c for c in tests.columns if c not in ordered]
    ordered += [c for c in FACT_RESULT_COLUMNS + FACT_EMPLOYEE_COLUMNS if c in joined.columns]
    return joined.select(*ordered, *FACT_DERIVED_COLUMNS)


def ratio_half_away(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero, computed in decimals (18 fraction digits)."""
    q = num.cast("decimal(24,4)") / den.cast("decimal(20,0)")
    return F.round(q, places).cast("double")


def daily_summary(fact: DataFrame, as_of: dt.date | str, distinct_completed: bool = False) -> DataFrame:
    """KPIs per order date and state (NULL state is its own group).

    ``completed_tests`` counts fact **rows** with status exactly ``Completed``, so a
    completed test with several results counts several times and the completion rate may
    exceed 1; ``distinct_completed=True`` counts distinct completed tests instead.
    """
    completed = (
        F.count_distinct(F.when(F.col("status") == "Completed", F.col("test_id")))
        if distinct_completed
        else F.count_if(F.coalesce(F.col("status") == "Completed", F.lit(False)))
    )
    agg = fact.groupBy(F.col("order_dt").alias("report_date"), "statecode").agg(
        F.count_distinct("test_id").alias("total_tests"),
        completed.cast("long").alias("completed_tests"),
        F.sum("tat_days").alias("_tat_sum"),
        F.count("tat_days").alias("_tat_n"),
        F.sum("is_abnormal").cast("long").alias("abnormal_results"),
    )
    avg_tat = F.when(F.col("_tat_n") > 0, ratio_half_away(F.col("_tat_sum"), F.col("_tat_n"), 2))
    rate = F.when(
        F.col("total_tests") > 0,
        ratio_half_away(F.col("completed_tests"), F.col("total_tests"), 4),
    )
    return agg.select(
        "report_date",
        "statecode",
        "total_tests",
        "completed_tests",
        avg_tat.alias("avg_tat_days"),
        F.coalesce(F.col("abnormal_results"), F.lit(0)).cast("long").alias("abnormal_results"),
        rate.alias("completion_rate"),
        F.lit(to_date_value(as_of)).alias("processed_date"),
    )


LOINC_SYSTEM = "http://loinc.org"
UCUM_SYSTEM = "http://unitsofmeasure.org"


def fhir_observation(results: DataFrame) -> DataFrame:
    """One Observation-shaped nested row per lab result."""
    status = F.when(F.lower(F.col("result_status")).isin("normal", "abnormal"), "final").otherwise("preliminary")
    return results.select(
        F.lit("Observation").alias("resourceType"),
        F.col("result_id").alias("id"),
        status.alias("status"),
        F.struct(
            F.struct(
                F.lit(LOINC_SYSTEM).alias("system"),
                F.coalesce(F.col("loinc_code"), F.lit("UNK")).alias("code"),
                F.col("test_name").alias("display"),
            ).alias("coding"),
            F.col("test_name").alias("text"),
        ).alias("code"),
        F.struct(F.concat(F.lit("Patient/"), F.col("emp_id")).alias("reference")).alias("subject"),
        F.col("result_date").alias("effectiveDateTime"),
        F.struct(
            plain_decimal(F.col("result_value")).alias("value"),
            F.coalesce(F.col("units"), F.lit("unit")).alias("unit"),
            F.lit(UCUM_SYSTEM).alias("system"),
        ).alias("valueQuantity"),
        F.col("result_status").alias("interpretation"),
    )


def iso_datetime(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, with six fraction digits only when they are non-zero."""
    # The text form has no zone to convert to, and leaves out zeros at the end.
    text = ts.cast("string")
    base = F.translate(F.substring(text, 1, 19), " ", "T")
    return F.when(F.length(text) <= 19, base).otherwise(F.concat(base, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")))


def fhir_json(obs: DataFrame) -> DataFrame:
    """One JSON Observation document per row, coded values in arrays, NULL fields omitted."""
    code = F.struct(
        F.array(F.col("code.coding")).alias("coding"),
        F.col("code.text").alias("text"),
    )
    subject = F.when(F.col("subject.reference").isNotNull(), F.col("subject"))
    interp = F.when(
        F.col("interpretation").isNotNull(),
        F.array(F.struct(F.col("interpretation").alias("text"))),
    )
    doc = F.struct(
        F.col("resourceType"),
        F.col("id"),
        F.col("status"),
        code.alias("code"),
        subject.alias("subject"),
        iso_datetime(F.col("effectiveDateTime")).alias("effectiveDateTime"),
        F.col("valueQuantity"),
        interp.alias("interpretation"),
    )
    return obs.select(F.col("id"), F.to_json(doc).alias("json"))


def tat_bound_flag(fact: DataFrame, max_days: int = 30) -> DataFrame:
    """``tat_out_of_bounds`` = 1 when turnaround is known and outside 0..max_days."""
    t = F.col("tat_days")
    flag = F.when(t.isNotNull() & ((t < 0) | (t > max_days)), 1).otherwise(0).cast("int")
    return fact.select("test_id", "result_id", "tat_days", flag.alias("tat_out_of_bounds"))


# Email domains treated as personal webmail in the employee dimension.
WEBMAIL_DOMAINS = ("mailbox.example", "webpost.example", "inboxly.example")


def dim_employee(survivors: DataFrame, salt: str, webmail_domains: tuple[str, ...] = WEBMAIL_DOMAINS) -> DataFrame:
    """Cleaned, masked employee dimension built from raw survivor values.

    The email domain is derived before any masking drops the address.
    """
    status = F.lower(F.trim(F.col("active")))
    domain = email_domain(F.col("email"))
    return survivors.select(
        "emp_id",
        F.initcap(collapse_spaces(F.col("emp_name"))).alias("emp_name"),
        mask_ssn(F.col("ssn")).alias("masked_ssn"),
        row_hash(F.col("emp_id"), F.col("ssn"), salt).alias("ssn_hash"),
        "supervisor",
        F.when(status == "active", "Active").when(status == "inactive", "Inactive").alias("employment_status"),
        F.initcap(collapse_spaces(F.col("city"))).alias("city"),
        F.upper(F.trim(F.col("statecode"))).alias("statecode"),
        mask_email(F.col("email")).alias("masked_email"),
        F.when(domain.isNull(), F.lit(None))
        .when(domain.isin(*webmail_domains), "Webmail")
        .otherwise("Corporate")
        .alias("email_domain"),
    )
