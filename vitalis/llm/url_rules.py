"""Filter URLs by stated rules and by rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that come with blocked URLs, and hardly ever with
others. Combinations with
enough support and confidence become rules, less those that a shorter one already covers.
An inverted index leads from a rule's rarest token to the rule, so a URL meets only the
rules that it may fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.session import fresh_path

#: Host, start of the path, verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: A mined rule's share of all URLs, and how many of the URLs it fits must be blocked already.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.95

BLOCKED = "label=block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the query; both are empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, pattern, 2)


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's. Of equally
    long rules the last in alphabetical order counts.
    """
    if not rules:
        return F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in rules
    ]
    return F.array_max(F.array(*fits))


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Host labels, path parts with numbers made alike, and names of query parameters."""

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind}="), x))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    return F.array_sort(
        F.array_distinct(
            F.concat(
                named("host", F.split(host, r"\.")),
                named("path", F.split(F.regexp_replace(path, r"[0-9]+", "0"), r"[/.]")),
                named("query", F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))),
            )
        )
    )


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``tokens``, ``confidence``, ``support`` and rarest token (``entry``) of blocking rules.

    ``labelled`` has ``tokens`` and a boolean ``blocked``. Without blocked URLs there are no
    rules.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(labelled.select(items.alias("items")))
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = _written(found.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    # A rule is covered if leaving out one token gives a rule; its own cover leads to the shortest.
    shorter = F.transform("tokens", lambda x: F.array_remove("tokens", x))
    covered = rules.select("tokens", F.explode(shorter).alias("part")).join(rules.select(F.col("tokens").alias("part")), "part", "left_semi")
    rules = rules.join(covered.select("tokens"), "tokens", "left_anti")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
    entry = rarest.groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("entry"))
    return rules.join(entry, "tokens")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined``.

    Stated ``rules`` decide where one fits. Further rules are mined from the URLs that these
    block; a URL that none of them blocks counts against a mined rule, and URLs of one host with
    the same tokens count once. ``mined`` holds the tokens of the most confident rule that blocks
    a URL. All else is allowed, null and malformed URLs too. Columns of ``pages`` with these
    names are replaced; every row stays.
    """
    names = ("host", "path", "rule", "verdict", "mined")
    others = [c for c in pages.columns if c not in names]
    url = F.col("url")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(url_col).cast("string").alias("url"))
    host, path = host_and_path(url)
    rows = rows.select("row", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumns(
        {"stated": stated_rule(F.col("host"), F.col("path"), rules), "tokens": url_tokens(F.col("host"), F.col("path"), url)}
    )
    blocked = F.coalesce(F.col("stated.verdict") == "block", F.lit(False)).alias("blocked")
    labelled = rows.select("host", "tokens", blocked).distinct()
    mined = _written(mine_rules(labelled), "url-rules")

    # URLs with the same tokens are judged once; only tokens that rules use tell them apart.
    # Each is in MIN_SUPPORT of the URLs, so there are few, whatever the input.
    used = sorted(r[0] for r in mined.select(F.explode("tokens")).distinct().collect())
    reduced = rows.withColumn("tokens", F.array_intersect("tokens", F.lit(used) if used else F.array().cast("array<string>")))
    kinds = reduced.where("stated IS NULL").select("tokens").distinct()
    meets = kinds.select("tokens", F.explode("tokens").alias("entry")).join(mined.withColumnRenamed("tokens", "needs"), "entry")
    fits = meets.where(F.size(F.array_except("needs", "tokens")) == 0)
    best = _written(fits.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "needs"))["needs"].alias("mined")), "url-verdicts")
    judged = reduced.join(best, "tokens", "left")
    by_rule = F.when(F.col("stated").isNull(), F.col("mined"))
    return judged.select(
        "row.*",
        "host",
        "path",
        F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", F.when(by_rule.isNotNull(), "block").otherwise("allow")).alias("verdict"),
        by_rule.alias("mined"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    judged = judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined")
