"""Operators on small frames built here, including odd rows and boundaries."""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vitalis.config import contract, load_catalog
from vitalis.operators import gates
from vitalis.operators.dedup import dedup_business_key, latest_per_key
from vitalis.operators.marts import (
    daily_summary,
    fact_test_order,
    fhir_json,
    fhir_observation,
    iso_datetime,
    tat_bound_flag,
)
from vitalis.operators.privacy import mask_phi
from vitalis.operators.skew import salted_aggregation, salted_join
from vitalis.plans.current import FACT, fact_over, merge_fact_drops
from vitalis.plans.silver import read_silver, run_silver
from vitalis.sinks.commits import Tables
from vitalis.sources.landing import landing_verdicts

AS_OF = dt.date(2024, 12, 31)


def test_masks_show_four_characters_and_hashes_depend_on_the_key(spark):
    # Made-up identifiers for the test; two people share one number.
    people = [("K7", "900-11-2233"), ("K8", "900-11-2233"), ("K9", "")]
    df = spark.createDataFrame(people, "emp_id string, ssn string")
    out = {r.emp_id: r for r in mask_phi(df, ["ssn"], "emp_id", "pepper").collect()}
    assert {r.masked_ssn for r in out.values() if r.emp_id != "K9"} == {"***-2233"}
    assert len({r.ssn_hash for r in out.values()}) == 3
    for key, number in people[:2]:
        assert out[key].ssn_hash == sha256(f"{key}::{number}::pepper".encode()).hexdigest()


def test_mask_requires_salt(spark):
    df = spark.createDataFrame([("E1", "x")], "emp_id string, ssn string")
    with pytest.raises(ValueError):
        mask_phi(df, ["ssn"], "emp_id", "")


def test_referential_gates_split_rows_without_losing_or_repeating_any(spark):
    known = spark.range(0, 40, 2).selectExpr("concat('P', id) AS code").unionByName(spark.sql("SELECT 'P0' AS code"))
    rows = spark.range(60).selectExpr("id", "CASE WHEN id % 10 = 9 THEN NULL ELSE concat('P', id % 50) END AS ref")
    valid = {r.id for r in gates.referential_valid(rows, known, "ref", "code").collect()}
    orphans = [r.id for r in gates.referential_orphans(rows, known, "ref", "code").collect()]
    assert valid == {i for i in range(60) if i % 2 == 0 and i % 50 < 40}
    assert sorted([*valid, *orphans]) == list(range(60))


def test_fact_edges(spark):
    tests = spark.createDataFrame(
        [
            ("T1", "E1", dt.datetime(2024, 1, 1, 23, 59), "Ordered"),
            ("T2", "E9", dt.datetime(2024, 12, 23, 10, 0), "Ordered"),
            ("T3", "E1", dt.datetime(2024, 12, 24, 10, 0), "In Progress"),
            ("T4", "E1", dt.datetime(2024, 12, 1, 10, 0), "Ordered"),
        ],
        "test_id string, emp_id string, order_date timestamp_ntz, status string",
    )
    results = spark.createDataFrame(
        [
            ("T1", "R1", dt.datetime(2024, 1, 2, 0, 1), "Pending", None, None),
            ("T4", "R4", dt.datetime(2024, 11, 30, 0, 0), "ABNORMAL", None, None),
        ],
        "test_id string, result_id string, result_date timestamp_ntz, result_status string, result_value string, units string",
    )
    emps = spark.createDataFrame([("E1", "TX", "x", "S1")], "emp_id string, statecode string, city string, supervisor string")
    rows = {r["test_id"]: r for r in fact_test_order(tests, results, emps, AS_OF).collect()}
    assert rows["T1"]["tat_days"] == 1.0
    assert rows["T2"]["statecode"] is None and rows["T2"]["result_id"] is None
    assert rows["T2"]["is_overdue"] == 1 and rows["T2"]["followup_priority"] == "Medium"  # open 8 days
    assert rows["T3"]["is_overdue"] == 0  # open 7 days
    assert rows["T4"]["tat_days"] == -1.0 and rows["T4"]["followup_priority"] == "High"


def test_daily_summary_rate_may_exceed_one(spark):
    fact = spark.createDataFrame(
        [("T1", "Completed", dt.date(2024, 1, 1), "TX", 1.0, 0), ("T1", "Completed", dt.date(2024, 1, 1), "TX", 2.0, 1)],
        "test_id string, status string, order_dt date, statecode string, tat_days double, is_abnormal int",
    )
    row = daily_summary(fact, AS_OF).collect()[0]
    assert row["total_tests"] == 1 and row["completed_tests"] == 2 and row["completion_rate"] == 2.0
    assert row["avg_tat_days"] == 1.5 and row["abnormal_results"] == 1
    assert daily_summary(fact, AS_OF, distinct_completed=True).collect()[0]["completion_rate"] == 1.0


def test_daily_summary_rounds_half_away_from_zero(spark):
    # 200 rows whose turnaround sums to 201: the mean 1.005 rounds up to 1.01.
    rows = [(f"T{i}", "Completed", dt.date(2024, 1, 1), None, 2.0 if i == 0 else 1.0, 0) for i in range(200)]
    fact = spark.createDataFrame(rows, "test_id string, status string, order_dt date, statecode string, tat_days double, is_abnormal int")
    r = daily_summary(fact, AS_OF).collect()[0]
    assert r["avg_tat_days"] == 1.01
    assert r["statecode"] is None and r["completion_rate"] == 1.0


def test_temporal_gate_boundaries(spark):
    df = spark.createDataFrame(
        [("a", "2024-12-31 23:59:59"), ("b", "2025-01-01 00:00:00"), ("c", None), ("d", "not a date")],
        "id string, d string",
    )
    tagged = {r["id"]: r["quarantine_reason"] for r in gates.temporal_gate(df, ["d"], AS_OF).collect()}
    assert tagged == {"a": None, "b": "TEMPORAL_VIOLATION", "c": "TEMPORAL_VIOLATION", "d": "TEMPORAL_VIOLATION"}


def test_lifecycle_gate_one_verdict_per_test(spark):
    tests = spark.createDataFrame(
        [("T1", "Completed"), ("T2", None), ("T3", "CANCELLED"), ("T4", "completed"), ("T5", " Completed")],
        "test_id string, status string",
    )
    results = spark.createDataFrame(
        [("T1", dt.datetime(2024, 1, 1)), ("T1", None), ("T3", dt.datetime(2024, 1, 1)), ("T4", None)],
        "test_id string, result_date timestamp_ntz",
    )
    out = gates.lifecycle_gate(tests, results).collect()
    assert len(out) == 5
    got = {r["test_id"]: r["quarantine_reason"] for r in out}
    assert got == {"T1": None, "T2": None, "T3": "LIFECYCLE_ERROR", "T4": "LIFECYCLE_ERROR", "T5": None}


def test_mandatory_and_domain_gates(spark):
    c = load_catalog()["test_master"]
    df = spark.createDataFrame(
        [(None, None, None, None), ("T1", "E1", dt.datetime(2024, 1, 1), " Completed"), ("T2", "E1", dt.datetime(2024, 1, 1), "")],
        "test_id string, emp_id string, order_date timestamp_ntz, status string",
    )
    m = [r["quarantine_reason"] for r in gates.mandatory_gate(df, c.mandatory_columns).orderBy(F.col("test_id").asc_nulls_first()).collect()]
    assert m == ["MISSING_test_id", None, None]
    d = [r["quarantine_reason"] for r in gates.domain_gate(df, dict(c.valid_domains)).orderBy(F.col("test_id").asc_nulls_first()).collect()]
    assert d == [None, "INVALID_DOMAIN_status", "INVALID_DOMAIN_status"]


def test_dedup_prefers_good_copy_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [
            ("R1", dt.datetime(2030, 1, 1), "f2"),
            ("R1", dt.datetime(2024, 1, 1), "f1"),
            (None, dt.datetime(2024, 1, 1), "f1"),
            (None, dt.datetime(2024, 1, 2), "f1"),
        ],
        "result_id string, result_date timestamp_ntz, source_file string",
    )
    out = dedup_business_key(df, ["result_id"], time_cols=["result_date"]).collect()
    assert len(out) == 2
    r1 = [r for r in out if r["result_id"] == "R1"][0]
    assert r1["result_date"] == dt.datetime(2024, 1, 1)


def test_latest_per_key_tie_breaks_to_greatest_row(spark):
    df = spark.createDataFrame(
        [("K", "a", 1), ("K", "b", 1), ("K", None, 1), ("K", "z", 0), (None, "q", 5)],
        "k string, v string, arrival int",
    )
    out = latest_per_key(df, "k", ["k", "v"]).collect()
    assert [(r["k"], r["v"]) for r in out] == [("K", "b")]


def test_salted_aggregation_equals_plain_grouping(spark):
    rows = [("P0", float(i)) for i in range(100)] + [("P1", None), ("P1", None), (None, 2.5)]
    df = spark.createDataFrame(rows, "provider_name string, amount double")
    got = {r["provider_name"]: (r["amount_count"], r["amount_sum"]) for r in salted_aggregation(df, "provider_name", "amount", 7).collect()}
    assert got == {"P0": (100, 4950.0), "P1": (0, None), None: (1, 2.5)}


def test_salted_join_equals_plain_left_join(spark):
    big = spark.createDataFrame([(f"R{i}", "HOT" if i % 3 else f"E{i}") for i in range(60)] + [("RX", None)], "result_id string, emp_id string")
    small = spark.createDataFrame([("HOT", "TX"), ("HOT", "CA"), ("E3", "WA")], "emp_id string, statecode string")
    salted = salted_join(big, small, "emp_id", 5, how="left").select("result_id", "emp_id", "statecode")
    plain = big.join(small, "emp_id", "left").select("result_id", "emp_id", "statecode")
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_fhir_observation_and_json(spark):
    labs = spark.createDataFrame(
        [
            ("R1", "E1", "Panel", None, dt.datetime(2024, 1, 1, 8, 0, 0), "Pending", "positive", None),
            ("R2", None, "Panel", "123-4", dt.datetime(2024, 1, 1, 8, 0, 0, 500000), "Normal", " 4.5 ", "mg"),
        ],
        "result_id string, emp_id string, test_name string, loinc_code string, result_date timestamp_ntz, "
        "result_status string, result_value string, units string",
    )
    obs = {r["id"]: r for r in fhir_observation(labs).collect()}
    assert obs["R1"]["status"] == "preliminary" and obs["R1"]["code"]["coding"]["code"] == "UNK"
    assert obs["R1"]["valueQuantity"]["value"] is None and obs["R1"]["valueQuantity"]["unit"] == "unit"
    assert obs["R2"]["status"] == "final" and obs["R2"]["valueQuantity"]["value"] == 4.5
    assert obs["R2"]["subject"]["reference"] is None and obs["R1"]["subject"]["reference"] == "Patient/E1"
    import json
    docs = {r["id"]: json.loads(r["json"]) for r in fhir_json(fhir_observation(labs)).collect()}
    assert "subject" not in docs["R2"] and docs["R1"]["subject"] == {"reference": "Patient/E1"}
    assert docs["R1"]["interpretation"] == [{"text": "Pending"}]
    assert docs["R1"]["code"]["coding"][0]["system"] == "http://loinc.org"
    assert docs["R1"]["effectiveDateTime"] == "2024-01-01T08:00:00"
    assert docs["R2"]["effectiveDateTime"] == "2024-01-01T08:00:00.500000"


def test_tat_bound_flag(spark):
    fact = spark.createDataFrame(
        [("T", "R1", -1.0), ("T", "R2", 0.0), ("T", "R3", 30.0), ("T", "R4", 31.0), ("T", "R5", None)],
        "test_id string, result_id string, tat_days double",
    )
    got = {r["result_id"]: r["tat_out_of_bounds"] for r in tat_bound_flag(fact, 30).collect()}
    assert got == {"R1": 1, "R2": 0, "R3": 0, "R4": 1, "R5": 0}


def test_landing_gate_rules(spark):
    rows = [
        (1, "b", "x/a.csv", 0, None), (2, "b", "x/a.csv", 31, None), (3, "b", "x/a.csv", 32, None),
        (4, "b", "x/A.CSV", 100, None), (5, "b", "x/a.txt", 100, None), (6, "b", "x/a.csv", None, "NoSuchKey"),
        (7, "b", None, 100, None), (8, None, "a.csv", 100, None), (9, "b", "x/a.csv.gz", 100, None),
        (10, "b", "x/.hidden", 100, None), (11, "b", "x/..a.json", 100, None), (12, "b", "x/a.csv", 100, "AccessDenied"),
        (13, "", "a.csv", 100, None), (14, "b", "x/a.csv", None, None), (15, "b", "a.d/file", 100, None),
    ]
    df = spark.createDataFrame(rows, "file_id long, bucket string, object_key string, file_size long, lookup_error string")
    got = {r["file_id"]: r["status_code"] for r in landing_verdicts(df).collect()}
    assert got == {1: 422, 2: 422, 3: 200, 4: 200, 5: 422, 6: 404, 7: 400, 8: 400, 9: 422, 10: 422, 11: 200,
                   12: 500, 13: 400, 14: 422, 15: 422}


def test_observation_time_is_the_stored_time_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist in New York on the day the clocks change.
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 02:30:00.120')) AS t")
        assert [r[0] for r in times.select(iso_datetime(F.col("t"))).collect()] == ["2024-03-10T02:30:00", "2024-03-10T02:30:00.120000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_silver_is_readable_when_every_order_is_rejected(spark, tmp_path):
    c = contract("test_master")
    df = spark.createDataFrame([("T1", "007")], "test_id string, status string")
    names = {f.name for f in c.schema(lineage=True)} - set(df.columns)
    row = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in c.schema(lineage=True) if f.name in names])
    run_silver(row, c, str(tmp_path / "undated"), AS_OF)
    assert read_silver(spark, str(tmp_path / "undated"), c).count() == 0
    dated = row.withColumn("order_date", F.lit("2024-05-01 00:00:00").cast(row.schema["order_date"].dataType))
    run_silver(dated, c, str(tmp_path / "dated"), AS_OF)
    assert [r.status for r in read_silver(spark, str(tmp_path / "dated"), c).collect()] == ["007"]


def test_fact_merge_moves_a_test_off_a_date_that_it_leaves_empty(spark, tmp_path):
    def tests_on(day):
        return spark.sql(f"SELECT 'T1' AS test_id, 'E1' AS emp_id, 'Ordered' AS status, timestamp_ntz'{day} 08:00:00' AS order_date")

    no_results = spark.createDataFrame([], contract("lab_results").schema(lineage=True))
    no_people = spark.createDataFrame([], contract("employee_master").schema(lineage=True))
    tables = Tables(spark, str(tmp_path))
    fact = fact_over(tests_on("2024-03-01"), no_results, no_people)
    tables.commit({FACT: tables.write_parts(FACT, fact, F.col("order_dt"))})
    moved = tests_on("2024-04-02")
    merge_fact_drops(tables, moved, no_results, no_people, moved.select("test_id"), no_results)
    rows = tables.read(FACT, fact.schema).collect()
    assert [(r.test_id, str(r.order_dt)) for r in rows] == [("T1", "2024-04-02")]
