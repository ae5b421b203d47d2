"""Identify languages with hyperdimensional letter profiles.

Every letter has a random vector of signs. A run of three letters is the product of their
vectors, each rotated by its place; a text is the sum over its runs. Vectors of unrelated
runs are nearly orthogonal, so the cosine of two such sums tells how alike the letter runs
of two texts are. A language's prototype is the sum of its texts' unit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.hashing import U, mixed

#: Length of all vectors.
DIMENSIONS = 1024

#: Labelled texts per language that a prototype is made of, at most.
TEXTS_PER_LANGUAGE = 5_000

#: Texts whose letter runs are looked up together.
GROUP = 256

#: Different letter runs whose vectors are held at a time.
SLICE = 8192


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the letter it counts as: its lower case, or 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x323B0):  # no letters beyond
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A vector of signs for each letter, derived from its code point alone."""
    words = np.arange(DIMENSIONS // 64, dtype=U)
    bits = mixed(mixed(letters.astype(U) + U(1))[:, None] + words[None, :] * U(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters, packed into integers, and their counts.

    Anything between letters counts as one gap, which is a letter of its own.
    """
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    gap = letters == 0
    x = letters[~(gap & np.concatenate([[False], gap[:-1]]))].astype(U)
    packed = (x[:-2] << U(42)) | (x[1:-1] << U(21)) | x[2:]
    return np.unique(packed, return_counts=True)


def text_vectors(texts: list[str]) -> np.ndarray:
    """A unit vector per text; zeros for a text without letters."""
    found = [_runs(t) for t in texts]
    runs, place = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(r) for r, _ in found])
    count = np.concatenate([c for _, c in found])
    order = np.argsort(place, kind="stable")
    owner, place, count = owner[order], place[order], count[order]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(runs), SLICE):  # a long text can hold millions of different runs
        part = runs[first : first + SLICE]
        own = slice(*np.searchsorted(place, (first, first + SLICE)))
        counts = np.zeros((len(texts), len(part)), np.float32)
        counts[owner[own], place[own] - first] = count[own]
        out += counts @ _run_vectors(part)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    parts = [(runs >> U(s)) & U(0x1FFFFF) for s in (42, 21, 0)]
    letters = np.unique(np.concatenate(parts))
    vectors = letter_vectors(letters)
    bound = np.ones((len(runs), DIMENSIONS), np.float32)
    for turn, part in zip((2, 1, 0), parts):
        bound *= np.roll(vectors, turn, axis=1)[np.searchsorted(letters, part)]
    return bound


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """A unit vector per language, from at most ``TEXTS_PER_LANGUAGE`` texts of each.

    The texts are chosen by a hash of their content, so repeated runs learn the same. Rows
    without a language or text are skipped. Tasks send one sum per language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), TEXTS_PER_LANGUAGE / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # One row per language, like the prototypes that every task gets; texts stay in place.
    chosen = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                part = batch.slice(at, GROUP)
                vectors = text_vectors(part["text"].to_pylist())
                langs = np.array(part["lang"].to_pylist())
                for lang in set(langs.tolist()):
                    totals[lang] = totals.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["lang", "axis", "value"]
            )

    total = chosen.mapInArrow(sums, "lang string, axis int, value double").groupBy("lang", "axis").agg(F.sum("value").alias("value"))
    vectors = total.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias("vector"))
    found = {r["lang"]: np.array(r["vector"]) for r in vectors.collect()}
    return {k: (v / n).tolist() for k, v in sorted(found.items()) if (n := np.linalg.norm(v)) > 0}


def identify(docs: DataFrame, prototypes: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score`` for each row.

    The language is that of the prototype with the largest cosine; ties go to the first in
    alphabetical order. ``score`` is that cosine, from 0 to 1. Texts that are null or have no
    letters are ``und`` with score 0, as are all texts when there are no prototypes.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                row = batch["row"].slice(at, GROUP)
                vectors = text_vectors([t or "" for t in row.field(text_col).to_pylist()])
                cosines = vectors @ matrix.T if names else np.zeros((len(row), 1), np.float32)
                known = vectors.any(axis=1) & bool(names)
                best = cosines.argmax(axis=1)
                score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                langs = [names[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())]
                yield pa.RecordBatch.from_arrays([row, pa.array(langs, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    return rows.mapInArrow(compare, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    prototypes = learn_prototypes(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
