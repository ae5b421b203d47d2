"""Join texts whose sets of word n-grams overlap, pruning candidates by probability.

Texts are reduced to MinHash values: the share of equal values estimates the Jaccard
similarity. Texts that agree on all values of a band become candidates. For each pair the
values are then compared a few at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold, given the matches so far, falls
below a tolerance. What remains is verified on the n-grams themselves.

Copies of a text are handled once. The texts of a band that many share are all compared too,
but block by block, and each block yields one row per text: how many others it is linked to.
So every link counts, and the rows do not grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.hashing import U, mixed, span_hashes, window_hashes, word_spans
from vitalis.llm.repeats import keyed_texts, lists, text_bytes, text_key
from vitalis.operators.graph import connected_components
from vitalis.session import fresh_path

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS

#: How often the posterior is looked at, and when a pair is given up.
LOOKS, TOLERANCE = 12, 1e-5

#: The texts of larger bands are compared in blocks of about ``BLOCK_BYTES``, in which each
#: text counts as its n-grams and ``TEXT_BYTES`` more. That bounds a block's texts as well.
SMALL_BAND, BLOCK_BYTES, TEXT_BYTES = 16, 1 << 20, 1 << 10

#: How many different n-grams are compared at once in a block.
GRAMS_AT_ONCE = 4096


def shingles(raw: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` consecutive words; of all words in a shorter text."""
    words = span_hashes(raw, *word_spans(raw))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """The similarity of two sets of distinct hashes, not both empty."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def all_similarities(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each set in ``x`` with each in ``y``; sets hold distinct hashes, none is empty."""
    flat_x, flat_y = np.concatenate(x), np.concatenate(y)
    # An n-gram that only one text of the block has is in no intersection.
    seen, counts = np.unique(flat_x if x is y else np.concatenate([np.unique(flat_x), np.unique(flat_y)]), return_counts=True)
    common = seen[counts > 1]
    both = np.zeros((len(x), len(y)))

    def placed(sets: list[np.ndarray], flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), [len(v) for v in sets])
        at = np.searchsorted(common, flat)
        real = np.flatnonzero(common[np.minimum(at, len(common) - 1)] == flat)
        real = real[np.argsort(at[real], kind="stable")]
        return rows[real], at[real]

    def table(size: int, rows: np.ndarray, at: np.ndarray, start: int) -> np.ndarray:
        a, z = np.searchsorted(at, [start, start + GRAMS_AT_ONCE])
        held = np.zeros((size, min(GRAMS_AT_ONCE, len(common) - start)), np.float32)
        held[rows[a:z], at[a:z] - start] = 1
        return held

    if len(common):
        in_x = placed(x, flat_x)
        in_y = in_x if x is y else placed(y, flat_y)
        for start in range(0, len(common), GRAMS_AT_ONCE):
            left = table(len(x), *in_x, start)
            both += left @ (left if x is y else table(len(y), *in_y, start)).T
    sizes_x, sizes_y = (np.array([len(v) for v in sets]) for sets in (x, y))
    return both / (sizes_x[:, None] + sizes_y[None, :] - both)


def joined(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, one row that links lead to; -1 without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for root in np.flatnonzero(links.any(axis=1)).tolist():
        reached = np.array([root] if rows[root] < 0 else [], np.int64)
        while len(reached):
            rows[reached] = root
            further = np.flatnonzero(links[reached].any(axis=0) & (columns < 0))
            columns[further] = root
            reached = np.flatnonzero(links[:, further].any(axis=1) & (rows < 0))
    return rows, columns


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions, in 32 bits."""
    seeds = mixed(np.arange(1, HASHES + 1, dtype=U)) | U(1)
    low = np.full(HASHES, np.iinfo(U).max, U)
    for at in range(0, len(grams), 2048):  # keeps the table of products in the cache
        x = grams[at : at + 2048, None] * seeds
        np.minimum(low, (x ^ (x >> U(29))).min(axis=0), out=low)
    return (mixed(low) >> U(32)).astype(np.uint32)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key per band for each row of MinHash values."""
    keys = np.tile(mixed(np.arange(BANDS, dtype=U)), (len(low), 1))
    for k in range(ROWS):
        keys = mixed(keys + low[:, k::ROWS])
    return keys.view(np.int64)


@lru_cache(maxsize=8)
def least_matches(threshold: float) -> np.ndarray:
    """By values compared, up to ``HASHES``: the fewest matches that keep a pair.

    With all similarities equally likely at first, the posterior after ``m`` matches in
    ``n`` values is a Beta(m + 1, n - m + 1) distribution, integrated here on a grid.
    """
    s = (np.arange(5_000) + 0.5) / 5_000
    least = np.zeros(HASHES + 1, np.int64)
    for n in range(HASHES // LOOKS, HASHES + 1, HASHES // LOOKS):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        reaches = density[:, s >= threshold].sum(axis=1) / density.sum(axis=1)
        least[n] = int(np.argmax(reaches >= TOLERANCE))
    return least


def likely(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of MinHash values ``x`` and ``y`` may still reach the threshold as pairs."""
    step, least = HASHES // LOOKS, least_matches(threshold)
    open_, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
    for n in range(step, HASHES + 1, step):
        matches = matches + (x[open_, n - step : n] == y[open_, n - step : n]).sum(axis=1)
        keep = matches >= least[n]
        open_, matches = open_[keep], matches[keep]
    return open_


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sketches(keyed: DataFrame, size: int) -> DataFrame:
    """One row per distinct text with words: its MinHash values and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values, bands = [], []
            for raw in text_bytes(b["text"]):
                grams = shingles(raw, size)
                low = min_hashes(grams)
                values.append(low.astype("<u4").tobytes() if len(grams) else None)
                bands.append(band_keys(low[None])[0])
            yield pa.RecordBatch.from_arrays(
                [b["id"], b["text_key"], pa.array(values, pa.binary()), lists(bands, pa.int64())], ["id", "text_key", "hashes", "bands"]
            )

    id_type = keyed.schema["id"].dataType.simpleString()
    found = keyed.mapInArrow(sketch, f"id {id_type}, text_key binary, hashes binary, bands array<bigint>").where("hashes IS NOT NULL")
    one = found.groupBy("text_key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("hashes").alias("hashes"), F.first("bands").alias("bands")
    )
    return _written(one.withColumn("text_no", F.monotonically_increasing_id()), "sketches")


def _values(column: pa.Array) -> np.ndarray:
    """MinHash values, one row per entry of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, HASHES)


def _in_bands(numbers: np.ndarray) -> np.ndarray:
    """Which bands the bits of each number name."""
    return (numbers[:, None] >> np.arange(BANDS)) & 1 == 1


def _whole(keyed: DataFrame, texts: DataFrame, numbers: DataFrame) -> DataFrame:
    """``text_no, text`` of the numbered texts, each once or, for repeated rows, as often."""
    whole = keyed.join(texts.join(numbers, "text_no", "left_semi").select("text_no", "text_key", "first_id"), "text_key")
    return whole.where(F.coalesce(F.col("id").eqNullSafe(F.col("first_id")), F.lit(False))).select("text_no", "text")


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of text numbers that share a small band, and the members of large bands."""
    entries = texts.select("text_no", F.posexplode("bands").alias("band_no", "band"))
    shared = _written(entries.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-bands")
    members = entries.join(shared, "band")
    small = members.where(F.col("texts") <= SMALL_BAND).groupBy("band").agg(F.collect_list("text_no").alias("all"))
    pairs = small.select(F.explode("all").alias("a"), "all").select("a", F.explode(F.filter("all", lambda x: x > F.col("a"))).alias("b"))
    return pairs.distinct(), _written(members.where(F.col("texts") > SMALL_BAND).select("text_no", "band_no", "band"), "large-bands")


def _links_in_blocks(keyed: DataFrame, texts: DataFrame, large: DataFrame, in_large: DataFrame, size: int, threshold: float) -> DataFrame:
    """All links of texts that share a large band, as ``text_no, other, n`` (see ``similar_texts``).

    Every two texts of a band meet in one pair of blocks, which hold their n-grams. They
    count in the first large band that they share.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grams = pa.array([shingles(raw, size).tobytes() for raw in text_bytes(b["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([b["text_no"], grams], ["text_no", "grams"])

    grams = _whole(keyed, texts, in_large).mapInArrow(cut, "text_no bigint, grams binary").dropDuplicates(["text_no"])
    held = _written(grams.join(in_large, "text_no").join(texts.select("text_no", "bands"), "text_no"), "texts-of-large-bands")
    weights = large.join(held.select("text_no", (F.length("grams") + TEXT_BYTES).alias("bytes")), "text_no")
    blocks = weights.groupBy("band").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    block = F.pmod(F.xxhash64("text_no"), F.col("blocks")).alias("block")
    blocks = large.join(blocks, "band").join(held, "text_no").groupBy("band", "band_no", block)
    blocks = _written(blocks.agg(F.collect_list(F.struct("text_no", "large", "bands", "grams")).alias("held")), "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band_no, same, left, right in zip(*(batch[c].to_pylist() for c in ("band_no", "same")), batch["x"], batch["y"]):
                x, y = left.values, right.values
                a, b = (side.field("text_no").to_numpy() for side in (x, y))
                p, q = (side.field("bands").flatten().to_numpy().reshape(-1, BANDS) for side in (x, y))
                large = _in_bands(x.field("large").to_numpy())
                fresh = np.ones((len(a), len(b)), bool)
                for k in range(band_no):
                    fresh &= (p[:, k, None] != q[None, :, k]) | ~large[:, k, None]
                g = [np.frombuffer(v, U) for v in x.field("grams").to_pylist()]
                h = g if same else [np.frombuffer(v, U) for v in y.field("grams").to_pylist()]
                links = fresh & (all_similarities(g, h) >= threshold)
                if same:
                    np.fill_diagonal(links, True)  # as rows and columns are the same texts
                rows, columns = joined(links)
                ends = [(a, rows, links.sum(axis=1) - same)] + [(b, columns, links.sum(axis=0))] * (not same)
                text_no, other, n = (np.concatenate(v) for v in zip(*ends))
                some = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (text_no, a[other], n)], ["text_no", "other", "n"])

    x = blocks.select("band", F.col("block").alias("at"), F.col("held").alias("x"))
    y = blocks.select("band", "band_no", "block", F.col("held").alias("y"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("at"))
    met = x.join(y, ["band", "at"]).select("band_no", (F.col("at") == F.col("block")).alias("same"), "x", "y")
    return met.mapInArrow(compare, "text_no bigint, other bigint, n bigint")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Distinct texts of ``docs`` and the verified links between them.

    Returns ``text_no, text_key, first_id, copies`` and ``text_no, other, n``. Over all rows
    of a text, ``n`` adds up to the number of texts that it is linked to. ``other`` is a text
    that links lead to, so these rows join all texts of a class, but do not list every pair.
    Texts without words are in neither.
    """
    keyed = keyed_texts(docs, id_col, text_col)
    texts = _sketches(keyed, size)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                x, y = _values(b["x"]), _values(b["y"])
                elsewhere = ((band_keys(x) == band_keys(y)) & _in_bands(b["large"].to_numpy())).any(axis=1)
                kept = likely(x, y, threshold)
                yield b.select(["a", "b"]).take(pa.array(kept[~elsewhere[kept]]))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.zeros(0, U)
        for b in batches:
            found = []
            for a, x, y in zip(b["a"].to_pylist(), text_bytes(b["x"]), text_bytes(b["y"])):
                if a != last:
                    last, left = a, shingles(x, size)
                found.append(jaccard(left, shingles(y, size)))
            yield b.select(["a", "b"]).take(pa.array(np.flatnonzero(np.array(found) >= threshold)))

    values = texts.select("text_no", "hashes")
    pairs, large = _candidates(texts)
    # By text, a bit for each of its bands that is large: pairs that share one are compared there.
    in_large = large.groupBy("text_no").agg(F.expr("sum(shiftleft(1L, band_no))").alias("large"))
    lefts = values.join(in_large, "text_no", "left").select("text_no", "hashes", F.coalesce("large", F.lit(0)).alias("large"))
    pairs = pairs.join(lefts.toDF("a", "x", "large"), "a").join(values.toDF("b", "y"), "b").select("a", "b", "x", "y", "large")
    pairs = _written(pairs.mapInArrow(prune, "a bigint, b bigint"), "likely-pairs")
    whole = _whole(keyed, texts, pairs.select(F.explode(F.array("a", "b")).alias("text_no")).distinct())
    both = pairs.join(whole.toDF("b", "y"), "b").join(whole.toDF("a", "x"), "a").select("a", "b", "x", "y")
    links = both.mapInArrow(verify, "a bigint, b bigint").distinct()
    links = links.select("a", "b", F.explode(F.array("a", "b")).alias("text_no"))
    links = links.select("text_no", (F.col("a") + F.col("b") - F.col("text_no")).alias("other"), F.lit(1).cast("long").alias("n"))
    if not large.isEmpty():
        links = links.union(_links_in_blocks(keyed, texts, large, in_large, size, threshold))
    links = _written(links, "similar-texts")
    return texts.select("text_no", "text_key", "first_id", "copies"), links


def _classes(docs: DataFrame, id_col: str, text_col: str, size: int, threshold: float) -> DataFrame:
    """Per distinct text with words: its class, links and copies, and whether it heads its class."""
    texts, links = similar_texts(docs, id_col, text_col, size, threshold)
    ends = links.groupBy("text_no").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("text_no").alias("src"), F.col("other").alias("dst")))
    heads = texts.select(F.col("text_no").alias("component"), F.col("first_id").alias("class_id"))
    groups = groups.join(heads, "component").select(F.col("node").alias("text_no"), "component", "class_id")
    known = texts.join(groups, "text_no", "left").join(ends, "text_no", "left")
    return _written(
        known.select(
            "text_key",
            "first_id",
            F.coalesce("class_id", "first_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "copies",
            F.coalesce(F.col("component") == F.col("text_no"), F.lit(True)).alias("head"),
        ),
        "text-classes",
    )


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of each row of ``docs``.

    Returns ``id_col``, ``class_id`` (an id from the class), ``n_links`` (other texts that
    are at least ``threshold`` alike) and ``copies`` (rows with the same text).

    Words are runs other than white space. Null and empty texts are like nothing: each row
    is its own class without links. Repeated rows are copies. Other columns are ignored.
    """
    known = _classes(docs, id_col, text_col, size, threshold)
    return keyed_texts(docs, id_col, text_col).select("id", "text_key").join(known, "text_key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class; rows without words all stay."""
    known = _classes(docs, id_col, text_col, size, threshold)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = rows.select("row", "id", text_key(F.col("text")).alias("text_key"))
    alone = F.col("head").isNull()
    chosen = keyed.join(known, "text_key", "left").where(alone | (F.col("head") & F.col("id").eqNullSafe(F.col("first_id"))))
    # Repeated rows share their id and text, so one of them is left to choose.
    apart = F.when(alone, F.monotonically_increasing_id())
    return chosen.select("row", "text_key", apart.alias("apart")).dropDuplicates(["text_key", "apart"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its links to other texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs)
