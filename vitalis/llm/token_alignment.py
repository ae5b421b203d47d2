"""Align the tokens that two tokenizers give the same text.

Both tokenizations cut a text's bytes. Two tokens are linked when their bytes overlap, and both
streams are merged like sorted lists to find the links: the pointer to the token that ends first
moves on, or both pointers do where both tokens end. One numpy vector holds the pointers of all
texts of a batch, so a step moves every text at once; texts that are done leave the vector. Long
texts are merged from several places at a time, as any token of one side tells where the other
side has to start.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.tokens import byte_tokenizer
from vitalis.session import fresh_path

#: Tokens of the first tokenizer after which a text is also merged from another place.
STRIDE = 512
#: Characters merged at a time; a longer text is merged alone.
BATCH_CHARACTERS = 1_000_000
#: Texts whose links are looked up at a time.
BATCH_TEXTS = 500
#: Linked pairs counted in memory before they go to the shuffle.
COUNTED_PAIRS = 1 << 22
#: Pairs whose counts each task holds: those with at least this share of all links.
COMMON_PAIRS = 1_000_000


class Links(NamedTuple):
    """Places of linked tokens on both sides, in order; ``cut`` where both tokens end."""

    a: np.ndarray
    b: np.ndarray
    cut: np.ndarray


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_firsts: np.ndarray, stride: int = STRIDE) -> Links:
    """Links between tokens that end at ``a_ends`` and ``b_ends``, the ends of texts laid side by side.

    ``a_firsts`` holds the place of each text's first token in ``a_ends``; no text is empty.
    """
    sizes = np.diff(a_firsts, append=len(a_ends))
    parts = -(-sizes // stride)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    i = np.repeat(a_firsts, parts) + part * stride
    stop = np.append(i[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.append(0, a_ends)[i], side="right")
    # Each step moves at least one pointer, which bounds the links of a part.
    room = stop - i + np.append(j[1:], len(b_ends)) - j + 1
    slot = np.cumsum(room) - room
    linked_a = np.full(room.sum(), -1)
    linked_b, cut = np.zeros(len(linked_a), np.int64), np.zeros(len(linked_a), bool)
    while len(i):
        a_end, b_end = a_ends[i], b_ends[j]
        linked_a[slot], linked_b[slot], cut[slot] = i, j, a_end == b_end
        i, j, slot = i + (a_end <= b_end), j + (b_end <= a_end), slot + 1
        going = i < stop
        if not going.all():
            i, j, slot, stop = i[going], j[going], slot[going], stop[going]
    used = linked_a >= 0
    return Links(linked_a[used], linked_b[used], cut[used])


class Vocabularies(NamedTuple):
    encode_a: object
    encode_b: object
    a_lengths: np.ndarray
    b_bytes: list[bytes]
    b_lengths: np.ndarray


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> Vocabularies:
    """Both tokenizers of ``folder`` with the bytes that their tokens stand for."""
    import sentencepiece

    a = byte_tokenizer(folder, markers=False)
    a_lengths = np.zeros(max(a.ranks.values()) + 1, np.int64)
    for token, rank in a.ranks.items():
        a_lengths[rank] = len(token)
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Vocabularies(a.encode, b.encode, a_lengths, b_bytes, np.array([len(x) for x in b_bytes]))


def _digits(ids: int) -> np.ndarray:
    """Decimal digits of the numbers below ``ids``, with zero bytes in front."""
    width = len(str(ids - 1))
    return np.array([str(i).rjust(width, "\0") for i in range(ids)], f"S{width}").view(np.uint8).reshape(ids, width)


@lru_cache(maxsize=4)
def _id_texts(ids: int) -> tuple[np.ndarray, np.ndarray]:
    digits = _digits(ids)
    return digits, (digits > 0).sum(axis=1)


def group_texts(a: np.ndarray, b: np.ndarray, links: Links, a_firsts: np.ndarray, b_firsts: np.ndarray) -> list[bytes]:
    """For each text its groups, as ``a1,a2|b1;a3|b2,b3``: a group ends where tokens of both sides do."""
    size = max(int(a.max()), int(b.max())) + 1
    digits, widths = _id_texts(1 << (size - 1).bit_length())
    a_lasts, b_lasts = links.a[links.cut], links.b[links.cut]
    a_group = np.searchsorted(a_lasts, np.arange(len(a)))
    b_group = np.searchsorted(b_lasts, np.arange(len(b)))
    out = np.empty((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    # The tokens of the other side that stand before: all of earlier groups, and for b also of its own.
    a_slot = np.arange(len(a)) + np.append(0, b_lasts + 1)[a_group]
    b_slot = np.arange(len(b)) + (a_lasts + 1)[b_group]
    out[a_slot, :-1], out[b_slot, :-1] = digits[a], digits[b]
    out[:, -1] = ord(",")
    out[a_slot[a_lasts], -1], out[b_slot[b_lasts], -1] = ord("|"), ord(";")
    flat = out.ravel()
    text = flat[flat > 0].tobytes()
    before = np.append(0, np.cumsum(widths[a] + 1))[np.append(a_firsts, len(a))] + np.append(0, np.cumsum(widths[b] + 1))[np.append(b_firsts, len(b))]
    return [text[x : y - 1] for x, y in zip(before, before[1:])]


def _aligned(rows: list, texts: list[str | None], folder: str, stride: int) -> pa.RecordBatch:
    """Alignment of some texts; the columns are those of ``align_tokens``."""
    v = vocabularies(folder)
    places, a_ids, b_ids = [], [], []
    for place, text in enumerate(texts):
        if text:
            a, b = v.encode_a(" " + text), v.encode_b(text)
            if b"".join(map(v.b_bytes.__getitem__, b)) == (" " + text).encode():
                places.append(place)
                a_ids.append(np.array(a, np.int64))
                b_ids.append(np.array(b, np.int64))
    n = len(texts)
    counts = {c: np.zeros(n, np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
    digests, links_of = [""] * n, [b""] * n
    if places:
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_sizes, b_sizes = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
        a_firsts, b_firsts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
        links = merge_ends(np.cumsum(v.a_lengths[a]), np.cumsum(v.b_lengths[b]), a_firsts, stride)
        bounds = np.searchsorted(links.a, np.append(a_firsts, len(a)))
        counts["n_a"][places], counts["n_b"][places], counts["n_links"][places] = a_sizes, b_sizes, np.diff(bounds)
        counts["n_groups"][places] = np.diff(np.append(0, np.cumsum(links.cut))[bounds])
        pairs = (a[links.a] * len(v.b_bytes) + b[links.b]).astype("<u4")
        for place, text, x, y in zip(places, group_texts(a, b, links, a_firsts, b_firsts), bounds, bounds[1:]):
            digests[place], links_of[place] = hashlib.sha256(text).hexdigest(), pairs[x:y].tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(rows), *map(pa.array, counts.values()), pa.array(digests, pa.string()), pa.array(links_of, pa.binary())],
        ["row", *counts, "groups_sha256", "links"],
    )


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", stride: int = STRIDE) -> DataFrame:
    """Links between the byte-level and the word-piece tokens of each text.

    Returns ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (runs of bytes that both sides
    cut alike), ``n_links``, ``groups_sha256`` over the token ids of all groups, and ``links``: for
    each linked pair, in order, the little-endian unsigned 32-bit number ``a * size + b`` where
    ``size`` counts the second vocabulary. Texts are encoded with a space in front. Null and empty
    texts, and those whose tokens don't spell them, have no tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, size = [], [], 0
            for row, text in zip(batch[0].to_pylist(), batch[1]):
                text = text.as_py()
                if texts and size + len(text or "") > BATCH_CHARACTERS:
                    yield renamed(rows, texts, batch)
                    rows, texts, size = [], [], 0
                rows.append(row)
                texts.append(text)
                size += len(text or "")
            if texts:
                yield renamed(rows, texts, batch)

    def renamed(rows: list, texts: list[str | None], batch: pa.RecordBatch) -> pa.RecordBatch:
        done = _aligned(rows, texts, folder, stride)
        columns = [pa.array(rows, batch.schema.field(0).type), *done.columns[1:]]
        return pa.RecordBatch.from_arrays(columns, [id_col, *done.schema.names[1:]])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        work,
        f"`{id_col}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary",
    )


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(first, BATCH_TEXTS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair: ``pair``, ``n``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, "<u4"), np.zeros(0, np.int64)
        for batch in _small(batches):
            new, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4"), return_counts=True)
            pairs, where = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return aligned.select("links").mapInArrow(work, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, b_size: int, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without ``links``, but with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over a text's links, how many links of all texts hold the same pair;
    ``n_best`` counts the links whose pair is the most frequent of its second token. ``aligned`` is
    read several times, so it should be a written table. Tasks look up pairs that hold at least one
    in ``common_pairs`` of all links, of which there can't be more than that; links of rarer pairs
    are joined with their counts.
    """
    spark = aligned.sparkSession
    others = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    path = fresh_path(spark, "token-pair-counts")
    pair_counts(aligned).write.parquet(path)
    counts = spark.read.parquet(path)
    # One row per token of the second vocabulary at most.
    highest = F.broadcast(counts.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("n").alias("most")))
    scored = counts.join(highest, F.col("pair") % b_size == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) / common_pairs
    common = scored.filter(F.col("n") >= least).orderBy("pair").toArrow()
    pairs, n, best = (common[c].to_numpy() for c in ("pair", "n", "best"))
    n, best = np.append(n, 0), np.append(best, False)  # the last place stands for rarer pairs

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            links = [np.frombuffer(x, "<u4") for x in batch["links"].to_pylist()]
            sizes = np.array([len(x) for x in links], np.int64)
            all_links = np.concatenate([np.zeros(0, "<u4"), *links]).astype(np.int64)
            at = np.searchsorted(pairs, all_links)
            at[np.append(pairs, -1)[at] != all_links] = len(pairs)
            bounds = np.append(0, np.cumsum(sizes))
            sums, bests, rare = (np.append(0, np.cumsum(x))[bounds] for x in (n[at], best[at], at == len(pairs)))
            rare_links = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(all_links[at == len(pairs)]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), batch["row"], pa.array(np.diff(bests)), pa.array(np.diff(sums)), rare_links],
                [*others, "row", "n_best", "count_sum", "rare"],
            )

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others)
    path = fresh_path(spark, "scored-texts")
    numbered = aligned.select(*others, "links", F.monotonically_increasing_id().alias("row"))
    numbered.mapInArrow(work, f"{fields}, row bigint, n_best bigint, count_sum bigint, rare array<bigint>").write.parquet(path)
    texts = spark.read.parquet(path)
    rare = (
        texts.select(F.col("row").alias("of"), F.explode("rare").alias("pair"))
        .join(scored, "pair")
        .groupBy("of")
        .agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    )
    return texts.join(rare, F.col("row") == F.col("of"), "left").select(
        *others,
        *[(F.col(c) + F.coalesce(r, F.lit(0))).alias(c) for c, r in (("n_best", "rare_best"), ("count_sum", "rare_sum"))],
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document match, and how usual the matches are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_path(spark, "aligned-tokens")
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    aligned.write.option("compression", "zstd").parquet(path)
    return score_links(spark.read.parquet(path), len(vocabularies(folder).b_bytes)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
