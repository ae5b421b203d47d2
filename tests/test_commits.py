"""Tables changed by commits: bronze reruns, merges, releases from quarantine, and streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalis.plans.quality import replay_quarantine
from vitalis.sinks.commits import Tables, merge_latest
from vitalis.sinks.writers import bronze_ingest, read_partitioned, write_partitioned
from vitalis.streaming.drops import abnormal_alerts, incremental_ingest, landing_gate_stream, result_volume

ROWS = "k string, v int"


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path / "tables"))


def pairs(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_unnamed_folders_are_invisible_and_tables_change_together(spark, tables):
    df = spark.createDataFrame([("a", 1)], ROWS)
    written = tables.write("x", df)
    assert tables.read("x", ROWS).isEmpty() and tables.parts("x") == {}
    tables.commit({"x": {"p": written}, "y": {"p": tables.write("y", df), 7: tables.write("y", df)}})
    assert (tables.read("x", ROWS).count(), tables.read("y", ROWS).count(), tables.read("y", ROWS, [7, 8]).count()) == (1, 2, 1)
    tables.commit({"x": {"p": None}, "y": {"q": tables.write("y", df)}}, replace=["y"])
    assert (tables.read("x", ROWS).count(), list(tables.parts("y"))) == (0, ["q"])


def test_a_batch_landed_again_on_another_day_leaves_one_copy(spark, tables):
    schema = "k string, v int, batch_id string, ingest_ts timestamp, ingestion_date date"
    monday, tuesday = dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)
    bronze_ingest(tables, "raw", spark.createDataFrame([("a", 1), ("a", 1)], ROWS), "b1", monday)
    bronze_ingest(tables, "raw", spark.createDataFrame([("b", 2)], ROWS), "b2", monday)
    bronze_ingest(tables, "raw", spark.createDataFrame([("a", 1), ("a", 3)], ROWS), "b1", tuesday)
    got = {(r.k, r.v, r.batch_id, str(r.ingestion_date)) for r in tables.read("raw", schema).collect()}
    assert got == {("a", 1, "b1", "2024-01-02"), ("a", 3, "b1", "2024-01-02"), ("b", 2, "b2", "2024-01-01")}


def test_drops_merged_in_turn_equal_one_merge(spark, tables):
    schema = "k string, v int, arrival int"
    first = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 9, 5), (None, 0, 1)], schema)
    second = spark.createDataFrame([("a", 2, 2), ("c", 1, 3), ("d", 4, 2), ("d", 5, 2)], schema)
    merge_latest(tables, "steps", first, "k", replace=True)
    before = tables.parts("steps")
    merge_latest(tables, "steps", second, "k")
    merge_latest(tables, "steps", second, "k")  # merging a drop again changes nothing
    merge_latest(tables, "once", first.unionByName(second), "k")
    want = [("a", 2), ("b", 1), ("c", 9), ("d", 5)]
    assert pairs(tables.read("steps", ROWS)) == pairs(tables.read("once", ROWS)) == want
    untouched = [p for p, path in before.items() if tables.parts("steps")[p] == path]
    assert len(untouched) == 1  # the bucket of b, which no later drop touches
    merge_latest(tables, "steps", first.filter("k = 'b'"), "k", replace=True)
    assert pairs(tables.read("steps", ROWS)) == [("b", 1)]


def test_released_rows_move_once(spark, tables):
    tests = spark.createDataFrame([("e1", 1), ("e2", 2), ("e2", 2), (None, 3)], ROWS)
    tables.commit({"quarantine": {"orphans": tables.write("quarantine", tests)}})
    arrive = lambda *keys: spark.createDataFrame([(k,) for k in keys], "id string")
    replay_quarantine(tables, ROWS, arrive("e2", "e2"), "k", "id")
    replay_quarantine(tables, ROWS, arrive("e2", "e9"), "k", "id")
    assert pairs(tables.read("valid", ROWS)) == [("e2", 2), ("e2", 2)]
    assert pairs(tables.read("quarantine", ROWS)) == [("e1", 1), (None, 3)]


def test_empty_texts_survive_partitioning(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), (" x/=", 3)], ROWS)
    path = write_partitioned(df, str(tmp_path / "p"), ["k"])
    assert pairs(read_partitioned(spark, path, df.schema, ["k"])) == pairs(df)


RESULTS = "result_id string, test_id string, emp_id string, result_date timestamp_ntz, result_status string, arrival timestamp_ntz"
DAY = dt.datetime(2024, 5, 1)


def result(key: str | None, hour: int, status: str = "Normal", date: dt.datetime | None = DAY) -> tuple:
    return (key, f"t{hour}", "e", date, status, DAY + dt.timedelta(hours=hour))


LANDED = [
    result("a", 1), result("b", 2, "ABNORMAL "), result("a", 3, "Critical"), result(None, 3), result("c", 4, date=None),
    result("c", 5), result(None, 6), result("b", 7, "abnormal"), result("d", 8, date=dt.datetime(2031, 1, 1)), result("b", 9),
]


@pytest.mark.parametrize("cuts", [[10], [3, 6, 10], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]])
def test_streams_do_not_depend_on_how_drops_are_grouped(spark, tmp_path, cuts):
    schema = StructType.fromDDL(RESULTS)
    landing = str(tmp_path / "landing")
    if cuts == [10]:  # nothing has landed yet
        spark.createDataFrame([], schema).write.parquet(landing)
        assert incremental_ingest(spark, landing, schema, str(tmp_path / "i"), "result_id", "result_date").isEmpty()
        assert abnormal_alerts(spark, landing, schema, str(tmp_path / "a")).isEmpty()
    done = 0
    for cut in cuts:
        spark.createDataFrame(LANDED[done:cut], schema).coalesce(1).write.mode("append").parquet(landing)
        silver = incremental_ingest(spark, landing, schema, str(tmp_path / "i"), "result_id", "result_date")
        done = cut
    assert sorted((r.result_id or "", r.test_id) for r in silver.collect()) == [("", "t3"), ("a", "t1"), ("b", "t2"), ("c", "t5")]
    refused = Tables(spark, str(tmp_path / "i")).read("quarantine", schema)
    assert sorted(r.test_id for r in refused.collect()) == ["t4", "t8"]
    alerts = abnormal_alerts(spark, landing, schema, str(tmp_path / "a"))
    assert sorted((r.result_id, r.alert_time.hour) for r in alerts.collect()) == [("a", 3), ("b", 2)]
    volume = result_volume(spark, landing, schema, str(tmp_path / "v")).filter("result_day = '2024-05-01'")
    assert pairs(volume.drop("result_day")) == [("abnormal", 2, 1), ("critical", 1, 1), ("normal", 5, 3)]


def test_valid_files_are_handed_on(spark, tmp_path):
    schema = "file_id bigint, bucket string, object_key string, event_time timestamp_ntz, file_size bigint, lookup_error string"
    events = [(1, "b", "in/x.csv", DAY, 100, None), (2, "b", "in/x.exe", DAY, 100, None), (3, "b", "in/y.hl7", DAY, 5, None)]
    df = spark.createDataFrame(events, schema)
    df.write.parquet(str(tmp_path / "events"))
    for _ in range(2):
        verdicts = landing_gate_stream(spark, str(tmp_path / "events"), df.schema, str(tmp_path / "out"))
    assert sorted((r.file_id, r.status_code) for r in verdicts.collect()) == [(1, 200), (2, 422), (3, 422)]
    accepted = Tables(spark, str(tmp_path / "out")).read("accepted", "file_id bigint, object_key string")
    assert pairs(accepted) == [(1, "in/x.csv")]
