"""Reject texts whose form is far from what is usual for their language and source.

Word length and the shares of symbols, repeated lines and repeated words are transformed to
even spreads. For each language and source, the minimum covariance determinant describes the
bulk of the texts: starting from medians, the mean and covariance of the closest three
quarters are taken again and again, which never enlarges the determinant. Texts beyond a
Mahalanobis distance from that bulk are rejected; the outliers themselves cannot widen it.
A source with few texts has a poor estimate, so the distance from the bulk of the whole language
counts as well, and the less the more texts the source has.

Everything is an expression or an aggregate. Only sums and quantiles per group are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.text_statistics import text_statistics
from vitalis.session import fresh_path

AXES = ("word_length", "symbols", "repeated_lines", "repeated_words")

#: The least standard deviation of each axis. In clean text most shares are zero throughout,
#: and without a floor a single symbol would be infinitely far from the bulk.
FLOORS = {"word_length": 0.06, "symbols": 0.03, "repeated_lines": 0.2, "repeated_words": 0.15}

#: Chi-squared with four degrees of freedom: its median, and what one in a million exceeds.
MEDIAN_SQUARE, CUTOFF = 3.357, 33.38

#: Share of a group that counts as its bulk, and how often the bulk is chosen anew.
BULK, STEPS = 0.75, 4

#: Weight of a language's estimate beside those of its sources, in texts: a source of as many texts
#: is judged half by its own estimate.
LANGUAGE_WEIGHT = 200


def describe(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``form``: counts, ``base_failed`` and the axes.

    ``base_failed`` marks texts of fewer than 50 words and those with over half of their
    words in repeated three-word windows; null and empty texts are among them.
    """
    s = F.col("form")

    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(s[part] / F.greatest(s[whole], F.lit(1))))

    counted = docs.withColumn("form", text_statistics(F.col(text_col)))
    return counted.withColumn(
        "form",
        s.withField("base_failed", (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"]))
        .withField("word_length", F.log(F.greatest(s["word_chars"], F.lit(1)) / F.greatest(s["n_words"], F.lit(1))))
        .withField("symbols", share("n_symbols", "word_chars"))
        .withField("repeated_lines", share("n_dup_lines", "n_lines"))
        .withField("repeated_words", share("n_repeat_words", "n_words")),
    )


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _factored(moments: DataFrame) -> DataFrame:
    """Mean and Cholesky factor per group, from means ``m_i`` and covariances ``c_i_j``."""
    for i, axis in enumerate(AXES):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + F.lit(FLOORS[axis] ** 2))
            else:
                value = rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    kept = [c for c in moments.columns if c[:2] in ("m_", "l_")]
    return moments.select("group", *kept)


def _with_distance(points: DataFrame, bulk: DataFrame) -> DataFrame:
    """Adds ``square``, the squared Mahalanobis distance, by forward substitution."""
    joined = points.join(bulk, "group")
    for i, axis in enumerate(AXES):
        rest = F.col(axis) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    square = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(AXES))), F.col("z_0") * F.col("z_0"))
    return joined.withColumn("square", square).select(*points.columns, "square")


def fit_bulk(points: DataFrame) -> DataFrame:
    """Mean ``m_i``, factor ``l_i_j`` and ``scale`` of the bulk of each ``group``.

    ``points`` has ``group`` and the axes. Covariances start as squared median deviations
    around the medians. ``scale`` makes the median distance what it is for normal data, as
    the covariance of a chosen bulk is too small.
    """
    n = range(len(AXES))
    medians = points.groupBy("group").agg(*[F.percentile_approx(a, 0.5).cast("double").alias(f"m_{i}") for i, a in enumerate(AXES)])
    around = points.join(medians, "group")
    spread = [F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{i}")), 0.5).alias(f"d_{i}") for i, a in enumerate(AXES)]
    start = around.groupBy("group").agg(*[F.first(f"m_{i}").alias(f"m_{i}") for i in n], *spread)
    for i in n:
        for j in range(i + 1):
            start = start.withColumn(f"c_{j}_{i}", F.pow(1.4826 * F.col(f"d_{i}"), 2) if i == j else F.lit(0.0))
    bulk = _written(_factored(start), "bulk-start")
    for step in range(STEPS):
        measured = _with_distance(points, bulk)
        nearest = measured.groupBy("group").agg(F.percentile_approx("square", BULK).alias("limit"))
        chosen = measured.join(nearest, "group").where("square <= limit")
        moments = [F.avg(a).alias(f"m_{i}") for i, a in enumerate(AXES)]
        moments += [F.covar_pop(AXES[j], AXES[i]).alias(f"c_{j}_{i}") for i in n for j in range(i + 1)]
        bulk = _written(_factored(chosen.groupBy("group").agg(*moments)), f"bulk-{step}")
    middle = _with_distance(points, bulk).groupBy("group").agg(F.percentile_approx("square", 0.5).alias("middle"))
    return bulk.join(middle.select("group", F.greatest(F.lit(1.0), F.col("middle") / MEDIAN_SQUARE).alias("scale")), "group")


def judge(described: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``described`` (see ``describe``) with ``distance`` and ``kept``; pass a written table.

    Texts that fail the base rules are not kept, have no distance and take no part in the
    estimates. The rest are kept up to a squared distance of ``CUTOFF``. Null languages and sources
    form groups of their own. Columns named ``distance`` or ``kept`` are replaced.
    """
    others = [c for c in described.columns if c not in ("distance", "kept")]
    row = described.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.concat(F.lit("source "), F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))).alias("own"),
        F.concat(F.lit("language "), F.to_json(F.struct(F.col(lang_col).alias("lang")))).alias("shared"),
    )
    sound = row.where(~F.col("row.form.base_failed")).select("row", "own", "shared", *[F.col(f"row.form.{a}").alias(a) for a in AXES])
    points = _written(sound.select(F.explode(F.array("own", "shared")).alias("group"), *AXES), "form-points")
    bulk = fit_bulk(points)
    sizes = points.groupBy("group").count().withColumn("weight", F.col("count") / (F.col("count") + LANGUAGE_WEIGHT))
    bulk = _written(bulk.join(sizes.select("group", "weight"), "group"), "weighted-bulk")

    def squares(texts: DataFrame, group: str, name: str) -> DataFrame:
        """Adds the squared distance from the bulk of a text's ``group``, and the group's weight."""
        measured = _with_distance(texts.withColumnRenamed(group, "group"), bulk.drop("scale", "weight"))
        scales = bulk.select("group", F.col("scale").alias("by"), F.col("weight").alias(f"{name}_weight"))
        return measured.join(scales, "group").withColumn(name, F.col("square") / F.col("by")).drop("group", "square", "by")

    both = squares(squares(sound, "own", "from_source"), "shared", "from_language")
    weight = F.col("from_source_weight")
    square = weight * F.col("from_source") + (1 - weight) * F.col("from_language")
    failed = row.where("row.form.base_failed").select("row.*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return both.select("row.*", F.sqrt(square).alias("distance"), (square <= CUTOFF).alias("kept")).unionByName(failed)


def keep_usual_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are no outliers, unchanged."""
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
    )
    return judge(_written(describe(packed).drop("text"), "described-texts")).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distance from the usual form, and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    judged = judge(_written(describe(docs).drop("text"), "described-documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"form.{c}" for c in counts], "kept", "distance")
