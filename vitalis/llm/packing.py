"""Pack tokenised texts into fixed-length training sequences, best fit first.

The plan is made from the histogram of piece lengths, not from the pieces: best-fit
decreasing handles all pieces of one length, and all sequences with equal room, at once.
Its size depends on the sequence length only. Pieces then take the planned slots by joining
on their rank within their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalis.llm.tokens import byte_tokenizer
from vitalis.session import fresh_path


def token_pieces(
    docs: DataFrame, tokenizer_dir: str, end_id: int, sequence_length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise each text, add ``end_id``, and cut it into pieces that fit a sequence.

    Only texts longer than ``sequence_length`` are cut, into pieces of that length; the first
    piece takes the rest and may be shorter. Returns ``id_col``, ``piece``, ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit). A null text counts as empty and
    gives one piece that holds ``end_id`` alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_dir)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                all_ids = np.concatenate([np.array(tokenizer.encode(text.as_py()), "<u4"), end])
                first = len(all_ids) % sequence_length or sequence_length
                cuts = [0, *range(first, len(all_ids) + 1, sequence_length)]
                for piece, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(z - a)
                    ids.append(all_ids[a:z].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                [id_col, "piece", "start", "length", "ids"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).mapInArrow(
        encode, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary"
    )


def plan_slots(counts: Mapping[int, int], sequence_length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs of slots ``(length, first_rank, count, first_sequence, offset)``: the pieces
    of that length with ranks from ``first_rank`` on go to consecutive sequences, at
    ``offset``. Longest pieces are placed first, each into the fullest sequence with room.
    """
    slots = []
    open_: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, count)
    rooms: list[int] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, size = open_[room].pop()
                taken = min(size, left)
                if taken < size:
                    open_[room].append((first + taken, size - taken))
                if not open_[room]:
                    del open_[room], rooms[at]
            else:  # new sequences, filled with as many pieces of this length as they hold
                room, first = sequence_length, sequences
                taken = max(1, left // (sequence_length // length))
                sequences += taken
            slots.append((length, rank, taken, first, sequence_length - room))
            rank, left, room = rank + taken, left - taken, room - length
            if room:
                if room not in open_:
                    open_[room] = []
                    insort(rooms, room)
                open_[room].append((first, taken))
    return slots


def pack(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that each sequence is gapless from 0.

    ``pieces`` needs ``length``, from 1 to ``sequence_length``; it is written out once, so
    that ranks stay the same on retries. Rows are ranked within a length and one of many
    buckets, and buckets are lined up by their counts, so no task holds all pieces of a
    common length. Columns of ``pieces`` that have the two names are replaced; others may have any name.
    """
    spark = pieces.sparkSession
    others = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    bucket = F.spark_partition_id()
    numbered = pieces.select(others.alias("piece"), "length", bucket.alias("bucket"), F.monotonically_increasing_id().alias("row_no"))
    path = fresh_path(spark, "numbered-pieces")
    numbered.write.parquet(path)
    numbered = spark.read.parquet(path)

    per_bucket = numbered.groupBy("length", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select("length", "bucket", F.coalesce(before, F.lit(0)).alias("ranked_before"))
    in_bucket = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row_no")) - 1
    ranked = (
        numbered.withColumn("in_bucket", in_bucket)
        .join(offsets, ["length", "bucket"])
        .withColumn("rank", F.col("in_bucket") + F.col("ranked_before"))
    )

    # At most one row per possible length, whatever the number of pieces.
    counts = {r["length"]: r["count"] for r in per_bucket.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    slots = spark.createDataFrame(
        plan_slots(counts, sequence_length),
        "length bigint, first_rank bigint, slots bigint, first_sequence bigint, offset bigint",
    )
    place = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("slots"))
    s = F.broadcast(slots.withColumnRenamed("length", "slot_length"))
    return ranked.join(s, (F.col("length") == F.col("slot_length")) & place).select(
        "piece.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_length: int = 1024) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of each piece.

    ``tokenizer_dir`` holds the files of ``ByteTokenizer``; it defaults to ``TOKENIZER_DIR``. Texts end
    with token 2. The checksum identifies a piece's ids without storing them again.
    """
    pieces = token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], 2, sequence_length)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, sequence_length)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, sequence_length: int = 1024
) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_dir, sequence_length)
