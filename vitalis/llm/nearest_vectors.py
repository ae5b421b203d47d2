"""Nearest neighbours by inner product, through shifted space-filling curves.

Vectors are projected to a few dimensions and put in order along a Hilbert curve, so that vectors
which are close tend to be close in the order. Several curves over different projections, each
with a grid shifted by another amount, make up for the neighbours that a single one separates.
Spark deals each order out in sections; a query meets the vectors of its own and the neighbouring
sections of every curve, and the best of all curves are merged.

The largest inner product isn't the smallest distance when lengths differ. One more dimension
mends that: it fills every vector up to the greatest length, and queries have a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors from which projections, grids and sections are fitted.
FITTED_VECTORS = 20_000
#: Vectors that a task compares with queries at a time; larger sections are split at random.
SECTION_VECTORS = 1 << 17
PROJECTED, GRID_BITS = 4, 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells, given as rows of coordinates below ``2**bits``.

    The curve's quadrants are entered and left at neighbouring corners: going down from the
    coarsest bit, a coordinate whose bit is set flips the finer bits of the first one, and any
    other swaps them with it. The Gray code of the bits left over gives the order.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            is_set = (axis >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(is_set, low, swapped)
            axis ^= swapped
    gray = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            gray = gray << 1 | (axis >> bit & 1)
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


class Curve(NamedTuple):
    """One order of the vectors: a projection, a grid over it, and where sections begin."""

    projection: np.ndarray
    edges: list[np.ndarray]
    begins: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        cells = [np.searchsorted(e, p) for e, p in zip(self.edges, (points @ self.projection).T)]
        return hilbert_keys(np.stack(cells, axis=1), GRID_BITS)

    def sections(self, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, self.keys(points), side="right")


def filled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the dimension that brings all of them to the greatest length."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def fit_curves(vectors: np.ndarray, longest: float, curves: int, sections: int) -> list[Curve]:
    points = filled(vectors, longest)
    rng = np.random.default_rng(0)
    found = []
    for number in range(curves):
        projection = np.linalg.qr(rng.normal(size=(points.shape[1], PROJECTED)))[0]
        shares = (np.arange(1, 1 << GRID_BITS) + number / curves - 0.5) / (1 << GRID_BITS)
        edges = [np.quantile(p, shares) for p in (points @ projection).T]
        curve = Curve(projection, edges, np.zeros(0))
        found.append(curve._replace(begins=np.quantile(curve.keys(points), np.arange(1, sections) / sections)))
    return found


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best vectors: places of queries, ids and inner products.

    Ties go to the smaller id. A matrix product finds the candidates; since its rounding depends
    on where a vector stands in the matrix, their scores are then summed anew, one like the other.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    slack = 1e-9 * float(np.abs(vectors).max(initial=0)) * np.abs(queries).sum(axis=1)
    out = []
    step = max(1, (1 << 22) // max(1, len(ids)))
    for a in range(0, len(queries), step):
        part = queries[a : a + step]
        scores = part @ vectors.T
        own = query_ids[a : a + step]
        first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        for row in np.flatnonzero(last > first):
            scores[row, first[row] : last[row]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.finfo(float).max)
        least = np.maximum(least - slack[a : a + step], -np.finfo(float).max)
        q, v = np.nonzero(scores >= least[:, None])
        exact = np.empty(len(q))
        for x in range(0, len(q), 1 << 16):
            exact[x : x + (1 << 16)] = (part[q[x : x + (1 << 16)]] * vectors[v[x : x + (1 << 16)]]).sum(axis=1)
        ranked = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[ranked], v[ranked], exact[ranked]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((q[place < k] + a, ids[v[place < k]], exact[place < k]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), ids[:0], np.zeros(0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def search(
    vectors: DataFrame, is_query: F.Column, k: int = 20, curves: int = 3, sections: int = 5,
    id_col: str = "vec_id", vector_col: str = "embedding", section_vectors: int = SECTION_VECTORS,
) -> DataFrame:
    """The ``k`` vectors found for each query with the largest inner products, best first.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. ``is_query`` picks the rows
    that are queries; each is compared with all rows but those of its own id. Null and zero
    vectors, those with null or infinite components or NaN, and those with fewer dimensions than
    the longest row take no part.

    More ``curves`` and fewer ``sections`` find more true neighbours and compare more vectors: a
    query meets at most ``3 / sections`` of all vectors on each curve. Where vectors have no
    structure, a true neighbour can be almost anywhere in any order, so the default compares most
    of them; clustered vectors need far less.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).filter(sound)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, longest, n = rows.agg(F.max(F.size("vector")), F.max(F.sqrt(squares)), F.count("*")).first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not n:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == width)
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(FITTED_VECTORS).toArrow()["vector"].combine_chunks()
    fitted = fit_curves(_matrix(sample), longest, curves, sections)
    splits = -(-n // section_vectors)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its section on each curve; each query to that and its neighbours."""
        for batch in batches:
            points = _matrix(batch["vector"])
            ids = batch["id"].to_numpy()
            asked = np.flatnonzero(batch["query"].to_numpy(zero_copy_only=False))
            lengths = np.sqrt((points[asked] ** 2).sum(axis=1, keepdims=True))
            directed = np.column_stack([points[asked] * (longest / lengths), np.zeros(len(asked))])
            everywhere = filled(points, longest)
            for number, curve in enumerate(fitted):
                # The curve ends next to where it begins, so the last section neighbours the first.
                part = (number * sections + curve.sections(everywhere)) * splits + ids % splits
                yield dealt(batch, part, np.arange(len(ids)), False)
                own = curve.sections(directed)
                near = sorted({step % sections for step in (-1, 0, 1)})
                for step in near:
                    for split in range(splits):
                        yield dealt(batch, (number * sections + (own + step) % sections) * splits + split, asked, True)

    def dealt(batch: pa.RecordBatch, part: np.ndarray, places: np.ndarray, asks: bool) -> pa.RecordBatch:
        own = batch.take(pa.array(places))
        return pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(np.full(len(places), asks)), own["id"], own["vector"]],
            ["part", "asks", "id", "vector"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sections come one after the other, each with its vectors before its queries."""
        part, held, ids = None, [], []
        for batch in batches:
            parts, asks = batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, z in zip([0, *bounds], [*bounds, len(parts)]):
                if a == z:
                    continue
                if parts[a] != part:
                    part, held, ids = parts[a], [], []
                run = batch.slice(a, z - a)
                if not asks[a]:
                    held.append(_matrix(run["vector"]))
                    ids.append(run["id"].to_numpy())
                elif held:
                    held, ids = [np.concatenate(held)], [np.concatenate(ids)]
                    own = run["id"].to_numpy()
                    q, found, scores = best_matches(_matrix(run["vector"]), own, held[0], ids[0], k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    element = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(deal, f"part int, asks boolean, id bigint, vector {element}")
    found = (
        placed.repartition(curves * sections * splits, "part")
        .sortWithinPartitions("part", "asks")
        .mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
    )
    # Each query has k rows from every section it met; the same vector scores the same everywhere.
    merged = found.groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("all"))
    return merged.select("query_id", F.posexplode(F.slice("all", 1, k))).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.less")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(embeddings, F.col("vec_id") % 20 == 0)
