"""Reconciliation, research extracts, hot keys and the merged fact. All people are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitalis.config import load_catalog
from vitalis.operators.skew import hot_keys, salted_join
from vitalis.plans import current, quality
from vitalis.sinks.commits import Tables

DAY = dt.datetime(2024, 5, 1)


def test_every_landed_row_is_accounted_for(spark, tmp_path):
    contract = load_catalog()["test_master"]
    schema = contract.schema(lineage=True)
    row = lambda key, date: (key, None, None, None, "e", date, "", 1.0, 1, "f")
    landed = [row("a", DAY), row("a", DAY), row("b", None), row(None, DAY), row(None, None), row("c", dt.datetime(2030, 1, 1))]
    raw = spark.createDataFrame(landed, schema)
    for _ in range(2):  # what an earlier run quarantined doesn't count
        counts = quality.reconcile(spark, raw, contract, str(tmp_path))
        assert [tuple(r) for r in counts.collect()] == [("test_master", 6, 2, 2, 2, 0, True)]
    none = quality.reconcile(spark, raw.limit(0), contract, str(tmp_path))
    assert [tuple(r) for r in none.collect()] == [("test_master", 0, 0, 0, 0, 0, True)]


def test_all_entities_balance(spark, odd):
    counts = quality.silver_reconciliation(spark, odd).collect()
    assert {r.entity for r in counts} == set(load_catalog().entities) and all(r.balanced for r in counts)


def test_only_hot_keys_are_repeated(spark):
    big = spark.range(3000).select(F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('k', id) END AS k"), "id")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k9999", 4), (None, 5)], "k string, v int")
    hot = hot_keys(big, "k")
    assert "hot" in hot and len(hot) <= 100
    for how in ("inner", "left"):
        got = salted_join(big, small, "k", how=how)
        want = big.join(small.withColumnRenamed("k", "s"), F.col("k") == F.col("s"), how).drop("s")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_date_that_loses_its_last_test_disappears(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    orders = lambda *rows: spark.createDataFrame(rows, "test_id string, emp_id string, status string, order_date timestamp_ntz")
    labs = spark.createDataFrame([], "result_id string, test_id string, result_date timestamp_ntz, result_status string")
    emps = spark.createDataFrame([("e", "OH")], "emp_id string, statecode string")
    before = orders(("t1", "e", "Ordered", DAY), ("t2", "e", "Ordered", DAY + dt.timedelta(days=1)))
    fact = current.fact_over(before, labs, emps)
    tables.commit({current.FACT: tables.write_parts(current.FACT, fact, F.col("order_dt"))})
    after = orders(("t1", "e", "Ordered", DAY + dt.timedelta(days=2)), ("t2", "e", "Ordered", DAY + dt.timedelta(days=1)))
    current.merge_fact_drops(tables, after, labs, emps, after.filter("test_id = 't1'"), labs)
    assert sorted(tables.parts(current.FACT)) == ["2024-05-02", "2024-05-03"]
    assert sorted(r.test_id for r in tables.read(current.FACT, fact.schema).collect()) == ["t1", "t2"]
