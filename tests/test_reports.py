"""Reports and marts over small tables made up here, landed as the jobs expect them."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import land_tables
from vitalis.config import load_catalog
from vitalis.plans import analytics, quality

DAY = dt.datetime(2024, 5, 1, 8)


@pytest.fixture
def land(spark, tmp_path):
    spark.conf.set("vitalis.lake.root", str(tmp_path / "lake"))
    return lambda **tables: land_tables(spark, tmp_path, **tables)


def test_profile_has_every_column(spark, land):
    long = "x" * 40
    path = land(incident_master=[dict(incident_id="i", description=long), dict(incident_id="i", description=long + "y"), dict(description="")])
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.column_profile(spark, path).collect()}
    assert len(got) == sum(len(c.table_columns()) for c in load_catalog().entities.values())
    assert got["incident_master", "incident_id"] == (3, 1, 1, 1)
    assert got["incident_master", "description"] == (3, 0, 3, 41)
    assert got["incident_master", "incident_date"] == (3, 3, 0, None)
    assert got["lab_results", "result_id"] == (0, 0, 0, None)


def test_numbers_in_answers_stay_as_written(spark):
    cases = {
        '{"a":1.10,"b": 1e5 ,"c":true,"d":"x:5,","e":-0}': {"a": "1.10", "b": "1e5", "c": "true", "d": "x:5,", "e": "-0"},
        "{'a':1}": None,
        '{"a":007}': None,
        '{"a":1': None,
        '{"q\\"":"say \\"1\\":2}","n":3}': {'q"': 'say "1":2}', "n": "3"},
    }
    df = spark.createDataFrame([(x,) for x in cases], "raw string")
    assert {r.raw: r.m for r in df.select("raw", analytics.json_answers(df.raw).alias("m")).collect()} == cases

