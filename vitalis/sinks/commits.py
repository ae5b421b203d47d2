"""Tables that change together and never half.

Spark replaces a folder's files one by one, so a reader or a crash can meet a table between two
states. Here every write goes to a folder of its own, and a commit, one small file, names the
folders that count from then on. One commit can change several tables: rows leave one and enter
another in a single step. A table consists of *parts*, such as batches or key buckets, and a
commit replaces only the parts it names.

Replaced folders stay until the storage's own rules remove them, so readers that started before a
commit finish undisturbed. One writer at a time may commit under a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalis.operators.dedup import latest_per_key

LOG_SCHEMA = "version bigint, table string, part string, path string"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class Tables:
    """The tables under ``root``, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log = spark, root, f"{root}/_commits"

    def _changes(self) -> DataFrame:
        files, place = _file_system(self.spark, self.log)
        if not files.exists(place):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(self.log)

    def parts(self, table: str) -> dict[str, str]:
        """Folder of each live part of ``table``."""
        last = self._changes().filter(F.col("table") == table).groupBy("part").agg(F.max_by("path", "version").alias("path"))
        return {r.part: r.path for r in last.filter("path <> ''").collect()}

    def read(self, table: str, schema: StructType | str, parts: Iterable[object] | None = None) -> DataFrame:
        """Rows of the live parts, or of those named; no rows when there are none."""
        live = self.parts(table)
        chosen = live.values() if parts is None else [live[str(p)] for p in parts if str(p) in live]
        paths = sorted(set(chosen))
        nothing = self.spark.createDataFrame([], schema)
        if not paths:
            return nothing
        # Under the table's own folder, names like written=... are partition values.
        found = self.spark.read.schema(nothing.schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return found.select(*nothing.columns)

    def write(self, table: str, rows: DataFrame, partition_by: Iterable[str] = ()) -> str:
        """Write ``rows`` to a new folder, which no reader sees before a commit names it.

        All folders of a table have the same ``partition_by``.
        """
        path = f"{self.root}/{table}/written={uuid.uuid4().hex}"
        columns = list(partition_by)
        out = rows.hint("rebalance", *columns) if columns else rows
        writer = out.write.option("compression", "snappy")
        (writer.partitionBy(*columns) if columns else writer).parquet(path)
        return path

    def write_parts(self, table: str, rows: DataFrame, part: Column) -> dict[str, str]:
        """Write ``rows`` split by ``part``; returns the folder of each part that has rows."""
        path = self.write(table, rows.withColumn("_part", part.cast("string")), ["_part"])
        files, place = _file_system(self.spark, path)
        folders = [s.getPath().getName() for s in files.listStatus(place) if s.isDirectory()]
        return {f.partition("=")[2]: f"{path}/{f}" for f in folders if f.startswith("_part=")}

    def commit(self, changes: Mapping[str, Mapping[object, str | None]], replace: Iterable[str] = ()) -> None:
        """Make folders the live ones of their parts, in all tables at once; None removes a part.

        Tables in ``replace`` lose all parts that ``changes`` doesn't name.
        """
        gone = {t: dict.fromkeys(self.parts(t), None) for t in replace}
        version = (self._changes().agg(F.max("version")).first()[0] or 0) + 1
        rows = [
            (version, table, str(part), path or "")
            for table in {**gone, **changes}
            for part, path in {**gone.get(table, {}), **{str(p): x for p, x in changes.get(table, {}).items()}}.items()
        ]
        if rows:  # a single file, which appears as a whole
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log)


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def merge_latest(tables: Tables, table: str, drop: DataFrame, key: str, buckets: int = 16, replace: bool = False) -> None:
    """Merge ``drop`` into a standing table: later arrivals replace earlier ones, new keys are added.

    Both carry ``arrival``; ties go to the greatest row, rows without a key are left out, and no
    key is ever deleted. The table is kept in ``buckets`` parts by a hash of the key, and only those
    that the drop touches are read and rewritten, so drops should be merged in good-sized batches
    and ``buckets`` grow with the table; it must stay the same for the table's life. With
    ``replace`` the table starts anew.
    """
    keyed = drop.filter(F.col(key).isNotNull())
    columns = [c for c in drop.columns if c != "arrival"]
    rows = keyed
    if not replace:
        touched = [r[0] for r in keyed.select(key_bucket(key, buckets)).distinct().collect()]
        rows = tables.read(table, drop.schema, touched).unionByName(keyed)
    merged = latest_per_key(rows, key, columns)
    tables.commit({table: tables.write_parts(table, merged, key_bucket(key, buckets))}, [table] if replace else [])
