"""Remove word passages that occur elsewhere in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, Spark counts the
hashes, and overlapping repeated windows merge into maximal removed intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.hashing import OTHER_BASE, span_hashes, window_anchors, window_hashes, word_spans
from vitalis.llm.repeats import keyed_texts, repeated_anchors, text_bytes


def _words(raw: np.ndarray) -> np.ndarray:
    return span_hashes(raw, *word_spans(raw))


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks the places that lie in ``width`` places from any of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Each row's text without the words of any window that starts anywhere else too.

    Words are maximal runs other than space, tab, line feed, vertical tab, form feed and
    carriage return. Windows are judged on the input, never across texts; all places of a
    repeated window go, the first included. Returns ``id_col``, ``n_words``, ``n_removed``
    and ``kept_text`` (kept words joined by one space), one row per input row.

    A null or empty text has no words and keeps ''. Texts shorter than a window are kept
    whole, repeated or not. Repeated rows are copies of each other: their windows repeat.
    Other columns are ignored. Windows are told apart by 96 bits of hash.
    """
    gram = max(1, width // 4)
    keyed = keyed_texts(docs, id_col, text_col)
    texts, shared = repeated_anchors(keyed, lambda raw: window_anchors(_words(raw), width, gram)[1])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for raw, key, anchors, first in zip(text_bytes(b["text"]), b["text_no"], b["anchors"], b["first"].to_pylist()):
                if not first:
                    continue
                words = _words(raw)
                lowest, _ = window_anchors(words, width, gram)
                at = np.flatnonzero(np.isin(lowest.view(np.int64), anchors.values.to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window_hashes(words, width)[at].view(np.int64)),
                        pa.array(window_hashes(words, width, OTHER_BASE)[at].astype(np.uint32).view(np.int32)),
                        pa.repeat(key, len(at)),
                        pa.array(at.astype(np.int32)),
                    ],
                    ["hash", "check", "text_no", "start"],
                )

    chosen = shared.join(texts, "text_no")
    windows = (
        keyed.join(chosen, "text_key")
        .select("text", "text_no", "anchors", F.col("id").eqNullSafe(F.col("first_id")).alias("first"))
        .mapInArrow(hashed, "hash bigint, check int, text_no bigint, start int")
    )
    again = windows.groupBy("hash", "check").count().where("count > 1").select("hash", "check")
    starts = windows.join(again, ["hash", "check"], "left_semi").groupBy("text_no").agg(F.collect_list("start").alias("starts"))
    verdicts = texts.select("text_key", "text_no", (F.col("copies") > 1).alias("copied")).join(starts, "text_no", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, n_removed, kept = [], [], []
            for raw, copied, found in zip(text_bytes(b["text"]), b["copied"].to_pylist(), b["starts"]):
                a, z = word_spans(raw)
                gone = np.full(len(a), bool(copied) and len(a) >= width)
                if found.is_valid and not gone.all():
                    gone = covered(found.values.to_numpy(), width, len(a))
                text = raw.tobytes()
                n_words.append(len(a))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([text[i:j] for i, j in zip(a[~gone].tolist(), z[~gone].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept_text"],
            )

    id_type = keyed.schema["id"].dataType.simpleString()
    return keyed.join(verdicts, "text_key").select("id", "text", "copied", "starts").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_words bigint, n_removed bigint, kept_text string"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed in every document, with a digest of the text that is left."""
    out = remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
