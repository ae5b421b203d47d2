"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from vitalis.config import load_catalog

TABLES = (
    "employee_master", "test_master", "lab_results", "survey_master", "incident_master",
    "lab_codes", "landing_files", "raw_lines",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitalis-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("vitalis-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    s.conf.set("vitalis.lake.root", f"{scratch}/lake")
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


LANDING = "file_id long, bucket string, object_key string, event_time timestamp_ntz, file_size long, lookup_error string"
CODES = "loinc_code string, analyte string, test_name string, units string, ref_low double, ref_high double, result_kind string"
RAW_LINES = "file_id long, line_no int, line string"


def land_tables(spark: SparkSession, folder: Path, **tables: list[dict]) -> str:
    """Write tables as jobs expect them; columns that a row doesn't name are NULL, tables not named are empty."""
    schemas = {name: contract.schema(lineage=True) for name, contract in load_catalog().entities.items()}
    for name, schema in {**schemas, "landing_files": LANDING, "lab_codes": CODES, "raw_lines": RAW_LINES}.items():
        names = spark.createDataFrame([], schema).columns
        rows = [tuple(r.get(c) for c in names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(data_dir: str, sql: str, columns):
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, data_dir: str, sql: str, columns=None):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(data_dir, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
