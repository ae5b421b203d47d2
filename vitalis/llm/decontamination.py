"""Find benchmark texts inside training texts through suffix arrays of the training texts.

Every task sorts the word suffixes of its share of the corpus, one shard at a time, and
looks up each suffix of the benchmark by binary search. The neighbours of the place where
it would stand share the longest verbatim match, and the range of suffixes that begin with
its first words gives every place where they occur. Words are compared by 64-bit hashes.

The benchmark is sent out in blocks of bounded size, whatever its own size. Suffixes whose
opening words occur nowhere in the block are left out of the sort, as they match nothing, and
so are benchmark suffixes whose opening words a shard lacks: a larger benchmark hardly slows
the search of a text that it shares nothing with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.hashing import U, mixed, span_hashes, word_spans
from vitalis.llm.repeats import text_bytes

#: Lower-case ASCII letters, digits and everything beyond ASCII make words.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Characters of benchmark text broadcast at a time, and bytes of training text in a shard.
BLOCK_CHARS, SHARD_BYTES = 16_000_000, 8_000_000


def words_of(raw: np.ndarray) -> np.ndarray:
    """One hash per word of a text, A-Z taken as a-z."""
    low = LOWER[raw]
    return span_hashes(low, *word_spans(low, SEPARATORS))


class SuffixArray:
    """Word suffixes in the order of their word hashes, compared over ``depth`` words."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, depth: int) -> None:
        # Beyond the end comes a value that no word has, so no match runs past it.
        self.words = np.concatenate([words, np.zeros(depth, U)])
        self.depth = depth
        keys = [self.words[starts + k] for k in range(2)]
        order = np.lexsort(keys[::-1])
        self.starts = self._settle(starts[order], 2)

    def _settle(self, starts: np.ndarray, known: int) -> np.ndarray:
        """Sort suffixes that agree on ``known`` words by the next ones, and so on."""
        open_ = np.arange(len(starts))
        group = np.zeros(len(starts), np.int64)
        for k in range(known):
            w = self.words[starts + k]
            group[1:] |= w[1:] != w[:-1]
        group = np.cumsum(group)
        while known < self.depth and len(open_):
            sizes = np.bincount(group)
            tied = sizes[group] > 1
            open_, group = open_[tied], group[tied]
            if not len(open_):
                break
            own = starts[open_]
            next_ = self.words[own + known]
            order = np.lexsort((next_, group))
            starts[open_] = own[order]
            next_, group = next_[order], group[order]
            new = np.concatenate([[0], (group[1:] != group[:-1]) | (next_[1:] != next_[:-1])])
            group = np.cumsum(new)
            known += 1
        return starts

    def _below(self, at: np.ndarray, query: np.ndarray, sizes: np.ndarray, or_equal: bool) -> np.ndarray:
        """Whether the suffix at ``at`` sorts before the first ``sizes`` words of each query."""
        less = np.zeros(len(at), bool)
        open_ = np.ones(len(at), bool)
        for k in range(query.shape[1]):
            mine = self.words[self.starts[at] + k]
            live = open_ & (k < sizes)
            less |= live & (mine < query[:, k])
            open_ &= ~live | (mine == query[:, k])
        return less | open_ if or_equal else less

    def bound(self, query: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
        """Binary search: the first place at or, if ``after``, behind all matches."""
        lo, hi = np.zeros(len(query), np.int64), np.full(len(query), len(self.starts))
        while (open_ := np.flatnonzero(lo < hi)).size:
            mid = (lo[open_] + hi[open_]) // 2
            right = self._below(mid, query[open_], sizes[open_], after)
            lo[open_] = np.where(right, mid + 1, lo[open_])
            hi[open_] = np.where(right, hi[open_], mid)
        return lo


class Benchmark:
    """The suffixes of a block of test items, as rows of their leading words."""

    def __init__(self, item_ids: list, texts: list[str], window: int) -> None:
        self.item_ids = item_ids
        rows, sizes, places = [np.zeros((0, window), U)], [], []
        for text in texts:
            words = words_of(np.frombuffer(text.encode(), np.uint8))
            size = min(window, len(words))
            padded = np.concatenate([words, np.zeros(window - size, U)])
            count = len(words) - size + 1 if size else 0
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, window)[:count])
            sizes.append(size)
            places.append(np.arange(count))
        counts = [len(p) for p in places]
        self.rows = np.concatenate(rows)
        self.sizes, self.owners = (np.repeat(np.array(x, np.int64), counts) for x in (sizes, np.arange(len(texts))))
        self.places = np.concatenate([np.zeros(0, np.int64), *places])
        #: By number of opening words: their values in order, and the row behind each.
        self.openings = []
        for n in range(1, min(4, window) + 1):
            rows_ = np.flatnonzero(self.sizes >= n if n == 4 else self.sizes == n)
            values = self.opening(self.rows[rows_].T, n)
            order = np.argsort(values, kind="stable")
            self.openings.append((values[order], rows_[order]))

    @staticmethod
    def opening(words: np.ndarray, n: int) -> np.ndarray:
        """One value for the first ``n`` words; ``words`` has a row for each place."""
        total = np.zeros(words.shape[1], U)
        for k in range(n):
            total = mixed(total + words[k])
        return total

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` whose opening words also open a test suffix, and the rows of those suffixes."""
        found = np.zeros(len(words), bool)
        opened = np.zeros(len(self.rows), bool)
        for n, (known, rows) in enumerate(self.openings, 1):
            if len(known) and len(words) >= n:
                size = len(words) - n + 1
                value = self.opening(np.array([words[k : k + size] for k in range(n)]), n)
                at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                same = known[at] == value
                found[:size] |= same
                opened[rows[np.isin(known, value[same])]] = True
        return np.flatnonzero(found), np.flatnonzero(opened)


def _blocks(benchmark: DataFrame) -> list:
    """The items as broadcast variables, each of about ``BLOCK_CHARS`` characters."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    out = []
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        out.append(context.broadcast(([r[0] for r in rows], [r[1] for r in rows])))
    return out


def find_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13) -> DataFrame:
    """Verbatim matches of ``benchmark`` (``item_id``, ``text``) in the rows of ``docs``.

    A match is a run of ``window`` words of an item, or all words of a shorter one, that
    occurs in a text. Returns, for each row of ``docs``: ``row`` (all its columns),
    ``n_words``, ``n_hit`` (words inside any match) and ``matches``, one per item: its
    ``item_id``, the words of its ``longest`` verbatim match, and where that starts in the
    text and in the item (``doc_word``, ``item_word``, from 0).

    Null and empty texts or items have no words and match nothing. Items that share an id are
    reported each. Nothing is shuffled.
    """
    blocks = _blocks(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = [Benchmark(*blocks[0].value, window)] if len(blocks) == 1 else None
        for batch in batches:
            texts = list(text_bytes(batch["row"].field(text_col).fill_null("")))
            ends = np.cumsum([len(x) for x in texts])
            begin = 0
            while begin < len(texts):
                reach = (ends[begin - 1] if begin else 0) + SHARD_BYTES
                end = max(begin + 1, int(np.searchsorted(ends, reach, side="right")))
                words = [words_of(x) for x in texts[begin:end]]
                hit = np.zeros(sum(map(len, words)) + len(words), bool)
                matches: list[list[dict]] = [[] for _ in words]
                for test in tests or (Benchmark(*b.value, window) for b in blocks):
                    _search_shard(test, words, hit, matches)
                bounds = np.cumsum([0, *(len(w) + 1 for w in words)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(begin, end - begin),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([int(hit[a:z].sum()) for a, z in zip(bounds, bounds[1:])], pa.int64()),
                        pa.array(matches, pa.list_(MATCH)),
                    ],
                    ["row", "n_words", "n_hit", "matches"],
                )
                begin = end

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    match = "struct<item_id: string, longest: int, doc_word: int, item_word: int>"
    return rows.mapInArrow(
        search, f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, n_hit bigint, matches array<{match}>"
    )


MATCH = pa.struct({"item_id": pa.string(), "longest": pa.int32(), "doc_word": pa.int32(), "item_word": pa.int32()})


def _search_shard(test: Benchmark, texts: list[np.ndarray], hit: np.ndarray, matches: list[list[dict]]) -> None:
    """Look up every test suffix in the suffix array of ``texts``; marks ``hit`` words."""
    # A value between texts that no word has keeps matches inside one text.
    words = np.concatenate([x for t in texts for x in (t, np.zeros(1, U))])
    starts, opened = test.candidates(words)
    if not len(starts):
        return
    array = SuffixArray(words, starts, test.rows.shape[1])
    low, high = (array.bound(test.rows[opened], test.sizes[opened], after) for after in (False, True))
    count = high - low
    query = np.repeat(opened, count)
    if not len(query):
        return
    at = array.starts[np.arange(len(query)) - np.repeat(np.cumsum(count) - count - low, count)]
    size, owner = test.sizes[query], test.owners[query]
    steps = np.zeros(len(hit) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    hit |= np.cumsum(steps[:-1]) > 0

    # Matches that advance together in text and item are parts of one longer match.
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text, shift = np.searchsorted(begins, at, side="right") - 1, at - test.places[query]
    order = np.lexsort((at, shift, owner, text))
    at, size, owner, text, shift = (x[order] for x in (at, size, owner, text, shift))
    same = (text[1:] == text[:-1]) & (owner[1:] == owner[:-1])
    run = np.flatnonzero(np.concatenate([[True], ~(same & (shift[1:] == shift[:-1]) & (at[1:] == at[:-1] + 1))]))
    longest = np.diff(np.append(run, len(at))) + size[run] - 1
    best = np.lexsort((-longest, owner[run], text[run]))
    t, o = text[run][best], owner[run][best]
    best = best[np.concatenate([[True], (t[1:] != t[:-1]) | (o[1:] != o[:-1])])]
    for i, words_ in zip(run[best].tolist(), longest[best].tolist()):
        matches[text[i]].append(
            {
                "item_id": test.item_ids[owner[i]],
                "longest": words_,
                "doc_word": int(at[i] - begins[text[i]]),
                "item_word": int(at[i] - shift[i]),
            }
        )


def is_contaminated() -> Column:
    """Whether matches make up at least a twentieth of a text's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``, unchanged."""
    return find_matches(docs, benchmark, text_col, window).where(~is_contaminated()).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "matches",
    )
