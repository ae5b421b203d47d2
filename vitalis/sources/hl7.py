"""Lab results out of HL7 v2 messages, one message per row.

A message is split into segments, fields and components with array functions. Each result (OBX)
belongs to the nearest order (OBR) above it, and the notes (NTE) right below it are its comments:
both follow from the places of the segments, so no state is carried from segment to segment and
Spark parses every message by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Escape sequences and the signs they stand for.
ESCAPES = [("\\" + letter + "\\", sign) for letter, sign in zip("FSTRE", "|^&~\\")]
TIME_TEXT = r"^[0-9]{12}([0-9]{2})?([+-][0-9]{4})?$"


def plain(text: Column) -> Column:
    """``text`` without escape sequences, read once from left to right; NULL when empty."""
    parts = F.regexp_extract_all(text, F.lit(r"(\\[FSTRE]\\|[\s\S])"), 1)
    signs = F.create_map(*[F.lit(x) for pair in ESCAPES for x in pair])
    unescaped = F.array_join(F.transform(parts, lambda p: F.coalesce(signs[p], p)), "")
    return F.nullif(F.when(text.contains("\\"), unescaped).otherwise(text), F.lit(""))


def field(segment: Column, number: int) -> Column:
    """A field of a segment, counted from 1 after the segment's name; NULL when absent."""
    return F.get(F.split(segment, r"\|"), number)


def component(value: Column, number: int = 1) -> Column:
    """A component of a field, in plain text; NULL when empty."""
    return plain(F.get(F.split(value, r"\^"), number - 1))


def _time(text: Column) -> Column:
    """``yyyyMMddHHmm`` with or without seconds; a zone is left out."""
    digits = F.rpad(F.regexp_extract(text, "^[0-9]*", 0), 14, "0")
    parts = F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(TIME_TEXT), parts.try_cast("timestamp_ntz"))


def message_faults(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """``messages`` with ``segments`` and ``verdict``: ``result``, ``corrupt``, or ``other`` kinds.

    A message is corrupt that doesn't begin with a header, or that is a result message without a
    patient or with a result above any order.
    """
    segments = F.filter(F.split(payload_col, "\r\n|\r|\n"), lambda s: s != "")
    numbered = messages.withColumn("segments", segments)
    first = lambda name: F.array_position(F.transform("segments", lambda s: F.substring(s, 1, 4)), name)
    begins = F.coalesce(F.col(payload_col).startswith("MSH|"), F.lit(False))
    # The header's first field is the separator itself, so its fields are one place further left.
    kind = F.coalesce(field(F.get("segments", 0), 8), F.lit(""))
    headless = (first("OBX|") > 0) & ((first("OBR|") == 0) | (first("OBX|") < first("OBR|")))
    return numbered.withColumn(
        "verdict",
        F.when(~begins, "corrupt")
        .when(~kind.startswith("ORU^R01"), "other")
        .when((first("PID|") == 0) | headless, "corrupt")
        .otherwise("result"),
    )


def lab_results(judged: DataFrame, key_col: str = "message_key") -> DataFrame:
    """One row per result of the good result messages of ``message_faults``."""
    s = F.col("segments")
    starts = lambda segment, name: segment.startswith(name + "|")
    messages = judged.filter("verdict = 'result'").select(
        key_col,
        "segments",
        F.get(F.filter(s, lambda x: starts(x, "PID")), 0).alias("patient"),
        # Places, from 0, of every result and of every order.
        F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: starts(F.get(s, i), "OBX")).alias("results"),
        F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: starts(F.get(s, i), "OBR")).alias("orders"),
    )
    i = F.col("place")
    rows = messages.select("*", F.posexplode("results").alias("number", "place")).select(
        key_col,
        (F.col("number") + 1).cast("int").alias("obx_no"),
        "patient",
        F.get(s, i).alias("obx"),
        F.get(s, F.array_max(F.filter("orders", lambda o: o < i))).alias("obr"),
        F.slice(s, i + 2, F.size(s)).alias("below"),
    )
    # Notes end at the first segment of another kind.
    others = F.array_position(F.transform("below", lambda x: starts(x, "NTE")), False)
    notes = F.when(others > 0, F.slice("below", 1, (others - 1).cast("int"))).otherwise(F.col("below"))
    obx, obr = F.col("obx"), F.col("obr")
    comments = F.array_compact(F.transform(notes, lambda x: plain(field(x, 3))))
    flag = F.coalesce(plain(field(obx, 8)), F.lit("N"))
    status = F.when(plain(field(obx, 11)) == "P", "Pending").when(flag == "N", "Normal").otherwise("Abnormal")
    return rows.select(
        key_col,
        "obx_no",
        component(field(obx, 21)).alias("result_id"),
        component(field(obr, 2)).alias("test_id"),
        # A patient may be known by several ids; the first is the employee's.
        component(F.get(F.split(field(F.col("patient"), 3), "~"), 0)).alias("emp_id"),
        component(field(obr, 4), 2).alias("test_name"),
        component(field(obx, 3)).alias("loinc_code"),
        _time(plain(field(obx, 14))).alias("result_date"),
        status.alias("result_status"),
        plain(field(obx, 5)).alias("result_value"),
        component(field(obx, 6)).alias("units"),
        F.nullif(F.array_join(comments, " "), F.lit("")).alias("comments"),
    )
