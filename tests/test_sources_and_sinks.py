"""Raw CSV drops, writers and graph/percentile operators checked against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from vitalis.operators.graph import connected_components
from vitalis.operators.stats import median_of, nearest_rank_percentiles
from vitalis.sinks.writers import write_compacted, write_partitioned, write_quarantine


def _drops(spark, files):
    lines, landing = [], []
    for fid, (key, content) in enumerate(files.items(), start=1):
        landing.append((fid, "bucket", key))
        for no, line in enumerate(content, start=1):
            lines.append((fid, no, line))
    return (
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
        spark.createDataFrame(landing, "file_id long, bucket string, object_key string"),
    )


def test_partitioned_write_round_trip_keeps_null_and_spaces(spark):
    path = tempfile.mkdtemp(prefix="part-") + "/t"
    df = spark.createDataFrame(
        [("T1", " Completed"), ("T2", None), ("T3", "completed"), ("T3", "completed")], "test_id string, status string"
    )
    write_partitioned(df, path, ["status"])
    write_partitioned(df, path, ["status"])
    back = spark.read.schema("test_id string, status string").parquet(path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert any(d.startswith("status=__HIVE_DEFAULT_PARTITION__") for d in os.listdir(path))
    empty = tempfile.mkdtemp(prefix="part-") + "/e"
    write_partitioned(df.limit(0), empty, ["status"])
    assert spark.read.schema("test_id string, status string").parquet(empty).count() == 0


def test_compacted_write_file_count(spark):
    path = tempfile.mkdtemp(prefix="comp-") + "/t"
    df = spark.range(1000).repartition(40)
    write_compacted(df, path, max_files=4)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 4
    assert spark.read.parquet(path).count() == 1000


def test_quarantine_appends_and_skips_empty(spark):
    path = tempfile.mkdtemp(prefix="q-") + "/q"
    rej = spark.createDataFrame([("T1", "TEMPORAL_VIOLATION")], "test_id string, quarantine_reason string")
    assert write_quarantine(rej.limit(0), path, dt.datetime(2025, 1, 1)) == ""
    assert not os.path.exists(path)
    write_quarantine(rej, path, dt.datetime(2025, 1, 1))
    write_quarantine(rej, path, dt.datetime(2025, 1, 2))
    back = spark.read.parquet(path)
    assert back.count() == 2 and back.select("quarantine_ts").distinct().count() == 2


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"E{i:03d}" for i in range(80)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    edges += [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(30)]  # a long chain
    edges += [("E001", None), ("Z", "Z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_percentiles_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [("P0", float(rnd.randint(0, 20))) for _ in range(301)] + [("P1", 5.0), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, "g", "v", {"p50": (1, 2), "p90": (9, 10)}).collect()}
    med = {r["g"]: r["m"] for r in median_of(df, "g", "v", "m").collect()}
    import math
    for g in ("P0", "P1", None):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(9 * n / 10) - 1])
        mid = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert med[g] == mid
