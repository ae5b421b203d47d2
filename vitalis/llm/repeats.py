"""Find texts that may share a long passage, without comparing texts.

A passage of a fixed length that occurs twice has the same *anchor* (see
``hashing.window_anchors``) at both places. Texts are sampled into anchors, anchors are
counted over the whole corpus, and only windows under a repeated anchor go on. Nothing is
lost by this: a window whose anchor occurs once cannot occur twice.

Texts are known by a 128-bit digest, so copies of one text are handled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalis.session import fresh_path


def text_key(text: Column) -> Column:
    """A 128-bit digest of a text; a null text counts as an empty one."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256), 1, 32))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, text_key`` of every row; a null text counts as an empty one."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("text_key", text_key(F.col("text")))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield raw[a:b]


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def repeated_anchors(keyed: DataFrame, anchors: Callable[[np.ndarray], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Which texts occur once or more often, and which anchors of each text occur again.

    ``anchors`` maps a text's bytes to its anchors. Returns ``text_key, text_no, first_id,
    copies`` (``first_id`` being the smallest id of the rows with that text) and ``text_no,
    anchors``. A copied text
    counts once here; its caller knows from ``copies`` that all of it is repeated.
    ``text_no`` numbers the texts; it is written out once, so it stays the same on retries.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [anchors(x).view(np.int64) for x in text_bytes(b["text"])]
            yield pa.RecordBatch.from_arrays([b["id"], b["text_key"], lists(found, pa.int64())], ["id", "text_key", "anchors"])

    id_type = keyed.schema["id"].dataType.simpleString()
    path = fresh_path(keyed.sparkSession, "anchors")
    keyed.mapInArrow(sample, f"id {id_type}, text_key binary, anchors array<bigint>").groupBy("text_key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("anchors").alias("anchors")
    ).withColumn("text_no", F.monotonically_increasing_id()).write.parquet(path)
    texts = keyed.sparkSession.read.parquet(path)
    single = texts.select("text_no", F.explode("anchors").alias("anchor"))
    # Read from a table, both sides of the join are plain shuffles, which adaptive execution
    # can split where one anchor is in a large share of all texts.
    again = fresh_path(keyed.sparkSession, "repeated-anchors")
    single.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(again)
    again = keyed.sparkSession.read.parquet(again)
    shared = single.join(again, "anchor", "left_semi").groupBy("text_no").agg(F.collect_set("anchor").alias("anchors"))
    return texts.drop("anchors"), shared
