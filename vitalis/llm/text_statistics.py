"""Counts that describe a text's form, as Spark expressions.

Words are maximal runs other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more among ``hashes``.

    Windows are sorted by hash, so equal ones are neighbours; their places, sorted again,
    give the words they cover.
    """
    window = F.transform(
        F.sequence(F.lit(2), F.size(hashes) - 1),
        lambda i: F.struct(F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1), F.get(hashes, i)).alias("h"), i.alias("at")),
    )

    def places(w: Column) -> Column:
        again = F.filter(w, lambda x, j: F.get(w, j - 1)["h"].eqNullSafe(x["h"]) | F.get(w, j + 1)["h"].eqNullSafe(x["h"]))
        return F.array_sort(F.transform(again, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(hashes) < 3, 0).otherwise(let(F.sort_array(window), lambda w: let(places(w), covered)))


def text_statistics(text: Column) -> Column:
    """A struct of counts; all are zero for a null text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    line; ``n_repeat_words``, words in three-word windows found twice or more.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    of_words = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.struct(F.size(h).alias("n"), _repeated_words(h).alias("repeated")),
    )
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return let(
        F.struct(of_words.alias("words"), of_lines.alias("lines")),
        lambda s: F.struct(
            s["words"]["n"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            s["lines"]["n"].cast("long").alias("n_lines"),
            (s["lines"]["n"] - s["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            s["words"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )
