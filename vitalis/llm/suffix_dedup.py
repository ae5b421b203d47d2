"""Remove byte strings that occur elsewhere in the corpus, by sorting suffixes.

Suffixes that start alike end up next to each other in sorted order, so a string of
``length`` bytes is repeated exactly when its suffix shares ``length`` bytes with a
neighbour. Spark deals the suffixes out by anchor (see ``repeats``), which puts all that
could match into one group; each group is sorted by a mergesort that compares two suffixes
in logarithmic time: prefix hashes and a binary search find how far they agree, and the
next bytes decide. Agreement is confirmed on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.hashing import U, powers, prefix_hashes, window_anchors
from vitalis.llm.repeats import keyed_texts, repeated_anchors, text_bytes

#: A group is sorted once this many bytes of it and its neighbours are gathered.
GATHER_BYTES = 1 << 20


class Suffixes:
    """Suffixes of one byte array, compared over at most ``depth`` bytes."""

    def __init__(self, raw: np.ndarray, depth: int) -> None:
        self.raw, self.depth = raw, depth
        self.prefix = prefix_hashes(raw.astype(U) + U(1))
        self.down = powers(len(raw) + 1)[1]

    def _alike(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        p, d = self.prefix, self.down
        return (p[a + size] - p[a]) * d[a] == (p[b + size] - p[b]) * d[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many leading bytes each pair of suffixes shares, by binary search."""
        low = np.zeros(len(a), np.int64)
        whole = self._alike(a, b, low + self.depth)
        low[whole] = self.depth
        rest = np.flatnonzero(~whole)
        a, b, lo, hi = a[rest], b[rest], low[rest], np.full(len(rest), self.depth - 1)
        while (lo < hi).any():
            mid = (lo + hi + 1) // 2
            same = self._alike(a, b, mid)
            lo, hi = np.where(same, mid, lo), np.where(same, hi, mid - 1)
        low[rest] = lo
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones do not."""
        n = self.common(a, b)
        at = np.minimum(n, self.depth - 1)
        return (n < self.depth) & (self.raw[a + at] < self.raw[b + at])

    def sorted(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in the order of their suffixes.

        One pass orders them by their first eight bytes. What is tied after that is merged
        bottom-up: every element of a run finds its rank in the sibling run by binary
        search, all runs of a level at once.
        """
        lead = np.zeros(len(starts), U)
        for k in range(8):
            lead = (lead << U(8)) | self.raw[starts + k].astype(U)
        order = np.argsort(lead, kind="stable")
        starts, lead = starts[order], lead[order]
        first = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1]]))
        sizes = np.diff(np.append(first, len(starts)))
        tied = np.repeat(sizes > 1, sizes)
        place = np.flatnonzero(tied)
        if not len(place):
            return starts
        begin = np.repeat(first, sizes)[place]
        end = begin + np.repeat(sizes, sizes)[place]
        width, largest = 1, int(sizes.max())
        while width < largest:
            offset = place - begin
            own = begin + offset // width * width
            left = offset // width % 2 == 0
            other = np.where(left, own + width, own - width)
            lo = np.minimum(other, end)
            hi = np.minimum(other + width, end)
            base = lo.copy()
            me = starts[place]
            open_ = np.flatnonzero(lo < hi)
            while len(open_):
                mid = (lo[open_] + hi[open_]) // 2
                mine, theirs = me[open_], starts[mid]
                on_left = left[open_]
                # Equal elements of the left run come first, so the order is stable.
                x, y = np.where(on_left, theirs, mine), np.where(on_left, mine, theirs)
                less = self.before(x, y)
                right = np.where(on_left, less, ~less)
                lo[open_] = np.where(right, mid + 1, lo[open_])
                hi[open_] = np.where(right, hi[open_], mid)
                open_ = open_[lo[open_] < hi[open_]]
            target = np.minimum(own, np.where(left, own, other)) + (place - own) + (lo - base)
            starts[target] = me
            width *= 2
        return starts

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """The starts whose next ``depth`` bytes also follow another start."""
        order = self.sorted(starts)
        a, b = order[:-1], order[1:]
        pairs = np.flatnonzero(self._alike(a, b, np.full(len(a), self.depth)))
        offsets = np.arange(self.depth)
        real = np.zeros(len(pairs), bool)
        for i in range(0, len(pairs), 4096):
            k = pairs[i : i + 4096, None]
            real[i : i + 4096] = (self.raw[a[k] + offsets] == self.raw[b[k] + offsets]).all(axis=1)
        pairs = pairs[real]
        return np.union1d(a[pairs], b[pairs])


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[0::2], edges[1::2]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Each row's text without any byte of a ``length``-byte string that starts elsewhere too.

    Texts are taken as UTF-8; matches never cross rows; overlapping places count, and
    strings are judged on the input. Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (binary: a cut may split a character).

    A null text counts as empty. Texts shorter than ``length`` are kept whole. Repeated rows
    are copies, so all their bytes go when they are long enough. Other columns are ignored.
    """
    gram = max(8, length * 3 // 8)
    keyed = keyed_texts(docs, id_col, text_col)
    texts, shared = repeated_anchors(keyed, lambda raw: window_anchors(raw.astype(U) + U(1), length, gram)[1])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of text whose windows all have one repeated anchor."""
        for b in batches:
            for raw, key, anchors, first in zip(text_bytes(b["text"]), b["text_no"], b["anchors"], b["first"].to_pylist()):
                if not first:
                    continue
                lowest = window_anchors(raw.astype(U) + U(1), length, gram)[0].view(np.int64)
                edges = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
                ends = np.append(edges[1:], len(lowest))
                keep = np.isin(lowest[edges], anchors.values.to_numpy())
                edges, ends, data = edges[keep], ends[keep], raw.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lowest[edges]),
                        pa.array([data[i : j + length - 1] for i, j in zip(edges.tolist(), ends.tolist())], pa.binary()),
                        pa.repeat(key, len(edges)),
                        pa.array(edges.astype(np.int32)),
                    ],
                    ["anchor", "segment", "text_no", "start"],
                )

    def judged(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
        """The repeated stretches of whole anchor groups.

        All of a segment that is there more than once is repeated. Segments that are there
        once take part in the sort, with one copy of each other segment of their group.
        """
        t = pa.Table.from_batches(pieces).combine_chunks()
        anchors, keys, starts = t["anchor"].to_numpy(), t["text_no"].to_numpy(), t["start"].to_numpy()
        coded = t["segment"].chunk(0).dictionary_encode()
        code, views = coded.indices.to_numpy(), list(text_bytes(coded.dictionary))
        row = np.zeros(len(views), np.int64)
        row[code] = np.arange(len(code))
        sizes = np.array([len(v) for v in views])
        single = np.bincount(code) == 1
        copied = ~single[code]
        out = [(keys[copied], starts[copied], starts[copied] + sizes[code[copied]])]

        sorted_ = np.flatnonzero(np.isin(anchors[row], anchors[row[single]]))
        if len(sorted_):
            row, single, sizes = row[sorted_], single[sorted_], sizes[sorted_]
            begins = np.cumsum(sizes) - sizes
            suffixes = Suffixes(np.concatenate([views[i] for i in sorted_]), length)
            steps = np.zeros(len(suffixes.raw) + 1, np.int8)
            steps[begins] += 1
            steps[begins + sizes - length + 1] -= 1
            marks = np.zeros(len(suffixes.raw), bool)
            marks[suffixes.repeated(np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8)))] = True
            a, z = _runs(marks)  # a segment's last bytes start no window, so runs stay within
            of = np.searchsorted(begins, a, side="right") - 1
            a, z, of = a[single[of]], z[single[of]], of[single[of]]
            at = starts[row[of]] + a - begins[of]
            out.append((keys[row[of]], at, at + z - a + length - 1))
        text_no, from_, to = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays(
            [pa.array(text_no), pa.array(from_.astype(np.int32)), pa.array(to.astype(np.int32))], ["text_no", "from", "to"]
        )

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; groups are gathered up to a size, never split."""
        held: list[pa.RecordBatch] = []
        size = 0
        for b in batches:
            anchors = b["anchor"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[not held or held[-1]["anchor"][-1].as_py() != anchors[0]], anchors[1:] != anchors[:-1]]))
            lengths = np.diff(np.frombuffer(b["segment"].buffers()[1], np.int32)[b["segment"].offset :][: len(b) + 1])
            total = np.concatenate([[0], np.cumsum(lengths)])
            done = 0
            for cut in cuts.tolist():
                if size + total[cut] - total[done] >= GATHER_BYTES:
                    yield judged([*held, b.slice(done, cut - done)])
                    held, size, done = [], 0, cut
            held.append(b.slice(done))
            size += int(total[-1] - total[done])
        if held:
            yield judged(held)

    chosen = shared.join(texts, "text_no")
    spans = (
        keyed.join(chosen, "text_key")
        .select("text", "text_no", "anchors", F.col("id").eqNullSafe(F.col("first_id")).alias("first"))
        .mapInArrow(segments, "anchor bigint, segment binary, text_no bigint, start int")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_groups, "text_no bigint, `from` int, `to` int")
        .groupBy("text_no")
        .agg(F.collect_list("from").alias("froms"), F.collect_list("to").alias("tos"))
    )
    verdicts = texts.select("text_key", "text_no", (F.col("copies") > 1).alias("copied")).join(spans, "text_no", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, kept = [], []
            for raw, copied, froms, tos in zip(text_bytes(b["text"]), b["copied"].to_pylist(), b["froms"], b["tos"]):
                gone = np.full(len(raw), bool(copied) and len(raw) >= length)
                if froms.is_valid and not gone.all():
                    steps = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(steps, froms.values.to_numpy(), 1)
                    np.add.at(steps, tos.values.to_numpy(), -1)
                    gone = np.cumsum(steps[:-1]) > 0
                counts.append((len(raw), int(gone.sum()), len(_runs(gone)[0])))
                kept.append(raw[~gone].tobytes())
            n = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [b["id"], *(pa.array(n[:, k]) for k in range(3)), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = keyed.schema["id"].dataType.simpleString()
    return keyed.join(verdicts, "text_key").select("id", "text", "copied", "froms", "tos").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes kept and removed in every document, with a digest of the bytes that are left."""
    out = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
