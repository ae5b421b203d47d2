"""Nearest vectors against comparing all of them."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalis.llm.nearest_vectors import embedding_neighbours, hilbert_keys, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows: list[tuple[int, list[float]]], query_ids: set[int], k: int) -> dict[int, list[tuple[int, float]]]:
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for q in query_ids:
        scores = (vectors[ids == q][0] * vectors).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def found(df) -> dict[int, list[tuple[int, float]]]:
    rows = sorted(df.collect())
    assert all(r.rank == 1 + sum(x.query_id == r.query_id and x.rank < r.rank for x in rows) for r in rows[:200])
    return {q: [(r.vec_id, r.score) for r in rows if r.query_id == q] for q in {r.query_id for r in rows}}


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_vectors_without_structure(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    want = brute_force(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    got = found(embedding_neighbours(spark, sf01))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_ties_copies_lengths_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(100)]  # one vector a hundred times
    bad = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [1.0, None] * 4), (2004, [float("nan")] * 8), (2005, [float("inf")] * 8), (2006, [1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + bad], SCHEMA).repartition(3)
    # Sections that all neighbour each other leave nothing out.
    queries = {0, 7, 20, 1020}
    for section_vectors in (1 << 17, 60):
        got = found(search(df, F.col("vec_id").isin(*queries, 2000, 2002), 20, curves=1, sections=3, section_vectors=section_vectors))
        assert got == brute_force(rows, queries, 20)
    few = df.filter("vec_id < 3")
    assert {q: len(x) for q, x in found(search(few, F.lit(True))).items()} == {0: 2, 1: 2, 2: 2}
    assert search(df.filter("vec_id < 0"), F.lit(True)).count() == 0
