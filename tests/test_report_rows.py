"""Every report's rows over one small set of tables made up here.

People, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import land_tables, spark_rows
from vitalis.plans import analytics, current, medallion, quality
from vitalis.sinks.commits import Tables


def on(month: int, day: int, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, 9)


MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
EARLY, LATE = "bronze/test_master/early.csv", "bronze/test_master/late.csv"
TESTS = [
    dict(test_id="t1", emp_id="e1", provider_name="P", order_date=on(5, 1), status="Completed", amount=10.0, quantity=2),
    dict(test_id="t2", emp_id="e1", provider_name="P", order_date=on(5, 20), status="Ordered", amount=5.0),
    dict(test_id="t3", emp_id="e2", order_date=on(6, 2), status=" cancelled", amount=1.0, quantity=1),
    dict(test_id="t4", emp_id="e9", provider_name="P", order_date=on(6, 3), status="In Progress", amount=1.5, quantity=4),
    dict(test_id="t5", emp_id="e1", status="Ordered"),
]
RESULTS = [
    dict(result_id="r1", test_id="t1", emp_id="e1", loinc_code="c1", result_date=on(5, 3), result_status="Abnormal", result_value="9"),
    dict(result_id="r2", test_id="t1", emp_id="e1", loinc_code="c1", result_date=on(6, 4), result_status="normal", result_value=" 9.5"),
    dict(result_id="r3", test_id="t2", emp_id="e1", loinc_code="c1", result_date=on(6, 4), result_status=" Critical", result_value="N/A", source_file=LATE),
    dict(result_id="r4", test_id="t3", emp_id="e2", loinc_code="c1", result_date=on(6, 5), result_status="Normal", result_value="2",
         comments="call 555-010-7788 or 555.010.7788, a@b.example; 900-11-2222, not 1555-010-7788"),
]
SURVEYS = [
    dict(survey_id="s1", survey_name="Sleep", emp_id="e1", order_date=on(5, 2), completion_date=on(5, 5), status=" COMPLETED"),
    dict(survey_id="s2", survey_name="Sleep", emp_id="e1", order_date=on(5, 9), completion_date=on(5, 10), status="Sent"),
    dict(survey_id="s3", survey_name="Sleep", emp_id="e2", order_date=on(5, 9), status="completed"),
]
INCIDENTS = [
    dict(incident_id="i1", incident_date=on(6, 9), incident_type=" Fall", emp_id="e1", witness_emp_id="e1", severity_level="2"),
    dict(incident_id="i2", incident_date=on(6, 10), incident_type="fall ", emp_id="e1", witness_emp_id="e2", severity_level="MODERATE"),
    dict(incident_id="i3", emp_id="e2", witness_emp_id="e7", severity_level="9"),
]
LINES = ["﻿test_id,status,amount", 't1,"a, b",1.5', "", "t2,x", "t3,x,dear", 't4,"open,1']


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.conf.set("vitalis.lake.root", str(folder / "lake"))

    def early(rows):
        return [{"source_file": EARLY, **r} for r in rows]

    landed = dict(bucket="b", file_size=500)
    return land_tables(
        spark, folder,
        employee_master=early([dict(emp_id="e1", supervisor="S", statecode="OH", created_date=on(1, 1)), dict(emp_id="e2", created_date=on(1, 1))]),
        test_master=early(TESTS), lab_results=early(RESULTS), survey_master=early(SURVEYS), incident_master=early(INCIDENTS),
        lab_codes=[dict(loinc_code="c1", ref_low=1.0, ref_high=5.0, result_kind="numeric")],
        landing_files=[dict(file_id=1, object_key=EARLY, event_time=on(6, 1), **landed), dict(file_id=2, object_key=LATE, event_time=on(8, 1), **landed),
                       dict(file_id=3, object_key="notes.txt", event_time=on(8, 1), **landed)],
        raw_lines=[dict(file_id=1, line_no=i, line=x) for i, x in enumerate(LINES, 1)],
    )


def test_refused_rows_of_both_kinds(spark, tables):
    got = quality.quarantine_union(spark, tables).select("quarantine_reason", "_corrupt_record", "source_file").collect()
    assert sorted(r[0] for r in got) == ["CORRUPT_RECORD"] * 3 + ["TEMPORAL_VIOLATION"]
    assert all((r[1] is None) == (r[0] == "TEMPORAL_VIOLATION") for r in got)


def test_refresh_starts_only_for_valid_files(spark, tables, tmp_path):
    lake = tmp_path / "lake"
    got = medallion.file_arrival_refresh(spark, tables, str(lake))
    assert {(r.file_id, r.status_code, r.is_valid) for r in got.collect()} == {(1, 200, True), (2, 200, True), (3, 422, False)}
    assert spark.read.parquet(str(lake / "silver/lab_results")).count() == 4
    folder = tmp_path / "refused"
    refused = land_tables(spark, folder, landing_files=[dict(file_id=3, bucket="b", object_key="notes.txt", file_size=500)])
    assert medallion.file_arrival_refresh(spark, refused, str(folder / "lake")).count() == 1
    assert not (folder / "lake").exists()


def test_restated_summary_equals_a_rebuild(spark, odd, tmp_path):
    spark.conf.set("vitalis.lake.root", str(tmp_path))
    current.late_result_restatement(spark, odd)
    rebuilt = current.daily_summary(current.fact_from_current(spark, odd), current.AS_OF)
    written = Tables(spark, f"{tmp_path}/current").read(current.SUMMARY, rebuilt.schema)
    assert spark_rows(written) == spark_rows(rebuilt)


def test_previous_results_across_months(spark):
    rows = [(e, "c", on(1 + i % 12, 1 + i % 27), f"r{i:03}") for i in range(200) for e in ("shared", f"e{i % 50}")]
    results = spark.createDataFrame(rows, "emp_id string, loinc_code string, result_date timestamp_ntz, result_id string")
    expected = set()
    for emp in {r[0] for r in rows}:
        series = sorted(r[2:] for r in rows if r[0] == emp)
        expected |= {(emp, now[1], before[1]) for before, now in zip(series, series[1:])}
    got = current.previous_results(results).select("emp_id", "result_id", "_prev.result_id")
    assert {tuple(r) for r in got.collect()} == expected


def test_audit_sample_draws_the_first_of_each_provider(spark, tmp_path):
    sizes = {"big": 5000, "small": 7, None: 250}
    tests = [dict(test_id=f"{p}{i}", provider_name=p, source_file=EARLY) for p, n in sizes.items() for i in range(n)]
    path = land_tables(spark, tmp_path, test_master=tests, landing_files=[dict(object_key=EARLY, event_time=on(1, 1))])
    got = analytics.stratified_audit_sample(spark, path).collect()
    drawn = {p: {r.test_id for r in got if r.provider_name == p} for p in sizes}
    assert {p: len(ids) for p, ids in drawn.items()} == {"big": 50, "small": 1, None: 3}
    assert all(r.n_in_stratum == sizes[r.provider_name] for r in got)
    keys = spark.createDataFrame([(t["provider_name"], t["test_id"]) for t in tests], "p string, t string")
    order = keys.select("p", "t", F.xxhash64(F.lit(42), "t").alias("h")).orderBy("h").collect()
    assert drawn == {p: {r.t for r in [r for r in order if r.p == p][: len(drawn[p])]} for p in sizes}


def test_values_far_from_the_median(spark, tmp_path):
    values = ["1", "2", "3", "4", "100", "high"]
    results = [dict(result_id=v, loinc_code="c", result_value=v, source_file=EARLY) for v in values]
    path = land_tables(spark, tmp_path, lab_results=results, landing_files=[dict(object_key=EARLY, event_time=on(1, 1))])
    assert spark_rows(analytics.lab_value_anomaly_scores(spark, path)) == {("100", "c", 100.0, round(97 / 1.4826, 6)): 1}


def test_written_versions_give_the_current_rows_of_any_time(spark, tmp_path):
    files = {f"f{m}": on(m, 1) for m in (1, 3, 5)}
    sent = [("r1", "a", "f1"), ("r1", "b", "f3"), ("r1", "c", "f3"), ("r1", "c", "f3"), ("r2", "a", "f5"), ("r3", "a", "f1"), ("r3", None, "f5"), (None, "a", "f1")]
    path = land_tables(
        spark, tmp_path, lab_results=[dict(result_id=r, test_id=t, source_file=f) for r, t, f in sent],
        landing_files=[dict(object_key=k, event_time=at) for k, at in files.items()],
    )
    versions = current.written_versions(spark, path, "lab_results", ["result_id", "test_id"])
    for end, want in {
        on(1, 1): {},
        on(2, 1): {("r1", "a"): 1, ("r3", "a"): 1},
        on(3, 1): {("r1", "a"): 1, ("r3", "a"): 1},
        on(4, 1): {("r1", "c"): 1, ("r3", "a"): 1},
        None: {("r1", "c"): 1, ("r2", "a"): 1, ("r3", None): 1},
    }.items():
        point = None if end is None else F.lit(str(end)).cast("timestamp_ntz")
        assert spark_rows(current.current_before(versions, point)) == want, end
