"""Laws of whole jobs on the odd tables (NULL keys, repeated rows and keys)."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from vitalis.config import load_catalog
from vitalis.plans import analytics, current, medallion, quality, silver
from vitalis.sources.tables import read_entity


def _lake(spark):
    path = tempfile.mkdtemp(prefix="lake-")
    spark.conf.set("vitalis.lake.root", path)
    return path


def test_silver_laws(spark, odd):
    _lake(spark)
    for entity, job in (("test_master", silver.silver_test_master), ("lab_results", silver.silver_lab_results)):
        c = load_catalog()[entity]
        key, tcol = c.business_keys[0], c.time_column
        out = job(spark, odd).select(*c.table_columns())
        raw = read_entity(spark, odd, c)
        assert out.count() == out.select(key).distinct().count()
        assert out.exceptAll(raw).count() == 0
        ok = F.coalesce(F.to_date(tcol) <= F.lit("2024-12-31").cast("date"), F.lit(False))
        per_key = raw.groupBy(key).agg(F.min(ok.cast("int")).alias("all_ok"), F.max(ok.cast("int")).alias("any_ok"))
        keys = {r[key] for r in out.select(key).collect()}
        all_ok = {r[key] for r in per_key.filter("all_ok = 1").collect()}
        none_ok = {r[key] for r in per_key.filter("any_ok = 0").collect()}
        assert all_ok <= keys and not (none_ok & keys)


def test_full_refresh_publishes_consistent_marts_without_raw_phi(spark, odd):
    lake = _lake(spark)
    summary = medallion.medallion_full_refresh(spark, odd)
    fact = spark.read.parquet(f"{lake}/gold/fact_test_order")
    tests = spark.read.parquet(f"{lake}/silver/test_master")
    assert fact.select("test_id").distinct().count() == tests.select("test_id").distinct().count()
    from vitalis.operators.marts import daily_summary
    again = daily_summary(fact, "2024-12-31").select(*summary.columns)
    assert summary.exceptAll(again).count() == 0 and again.exceptAll(summary).count() == 0
    raw = read_entity(spark, odd, "employee_master")
    secrets = set()
    for c in ("ssn", "email", "phone_number"):
        secrets |= {r[0] for r in raw.select(c).filter(F.length(c) > 4).distinct().collect()}
    for table in glob.glob(f"{lake}/silver/*") + glob.glob(f"{lake}/gold/*") + glob.glob(f"{lake}/quarantine/*"):
        df = spark.read.parquet(table)
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        values = df.select(F.explode(F.array(*[F.col(c) for c in text_cols])).alias("v")).distinct()
        leaked = {r[0] for r in values.collect()} & secrets
        assert not leaked, (table, list(leaked)[:3])
    for path in (f"{lake}/silver/test_master", f"{lake}/gold/fact_test_order", f"{lake}/gold/health_summary_output"):
        assert any(os.path.isdir(os.path.join(path, d)) and "=" in d for d in os.listdir(path))


def test_rerun_replaces_silver_and_appends_quarantine(spark, sf01):
    lake = _lake(spark)
    first = silver.silver_test_master(spark, sf01).count()
    q1 = spark.read.parquet(f"{lake}/quarantine/quarantine_tests").count()
    second = silver.silver_test_master(spark, sf01).count()
    q2 = spark.read.parquet(f"{lake}/quarantine/quarantine_tests").count()
    assert first == second and q2 == 2 * q1


def test_gates_conserve_rows(spark, odd):
    n = read_entity(spark, odd, "test_master").count()
    for job in (quality.mandatory_gate_job, quality.domain_gate_job, quality.lifecycle_gate_job, quality.contract_gates_tests):
        assert job(spark, odd).count() == n
    valid = quality.referential_valid_tests(spark, odd).count()
    orphans = quality.referential_orphan_tests(spark, odd).count()
    assert valid + orphans == n


def test_current_tables_are_unique_per_key(spark, odd):
    for entity, key in (("test_master", "test_id"), ("lab_results", "result_id"), ("employee_master", "emp_id")):
        cur = current.current_table(spark, odd, entity)
        assert cur.filter(F.col(key).isNull()).count() == 0
        assert cur.count() == cur.select(key).distinct().count()


def test_scd2_versions_chain(spark, odd):
    h = current.scd2_employee_history(spark, odd)
    assert h.groupBy("emp_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).filter("c != 1").count() == 0
    assert h.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_incremental_fact_merge_equals_rebuild(spark, odd):
    _lake(spark)
    merged = current.fact_incremental_merge(spark, odd)
    rebuilt = current.fact_from_current(spark, odd)
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_repeated_survey_question_keeps_its_last_answer(spark, monkeypatch):
    """Survey answers made up for the test."""
    raw = ['{"form":"a","q1":"no","q2":3,"q1":"yes"}', "form=a;q1=no;q1=yes", '{"q1":"no",', '{"q1":null}', None]
    surveys = spark.createDataFrame([(str(i), r) for i, r in enumerate(raw)], "survey_id string, answers_raw string")
    monkeypatch.setattr(analytics, "current_table", lambda *_: surveys)
    got = {(r.survey_id, r.question, r.answer) for r in analytics.survey_answers_long(spark, "").collect()}
    assert got == {("0", "q1", "yes"), ("0", "q2", "3"), ("1", "q1", "yes"), ("3", "q1", None)}
