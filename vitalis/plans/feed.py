"""Full refresh from CSV drops as received: parse, clean, quarantine, publish.

Everything starts from the lines of the drops. Lines that don't parse are quarantined without
giving personal identifiers away: for an entity that has any, the quarantine holds where the line
was and a salted digest of it, by which a repaired drop can be compared, but never its text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.config import CORRUPT_COLUMN, REASON_COLUMN, EntityContract, load_catalog
from vitalis.operators.gates import CORRUPT_RECORD
from vitalis.plans.medallion import build_gold
from vitalis.plans.silver import AS_OF, SALT, run_silver
from vitalis.session import lake_root
from vitalis.sources.csv_drops import parse_drops
from vitalis.sources.tables import read_table

ENTITIES = ("employee_master", "test_master", "lab_results")


def corrupt_lines(scan: DataFrame, contract: EntityContract, salt: str) -> DataFrame:
    """Quarantine records of the lines that did not parse: reason, drop, line number and digest.

    The text itself is added only for entities without personal identifiers.
    """
    text = F.col(CORRUPT_COLUMN)
    digest = F.sha2(F.concat(text, F.lit("::" + salt)), 256)
    return scan.filter(text.isNotNull()).select(
        F.lit(CORRUPT_RECORD).alias(REASON_COLUMN),
        "source_file",
        "line_no",
        digest.alias("line_digest"),
        (F.lit(None).cast("string") if contract.phi_columns else text).alias(CORRUPT_COLUMN),
    )


def refresh_from_lines(
    lines: DataFrame, lake: str, as_of: dt.date | str = AS_OF, salt: str = SALT, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Replace silver and gold under ``lake`` by what the drops hold; returns the daily KPIs.

    ``lines`` has ``object_key`` (``<zone>/<entity>/...``), ``line_no`` from 1 and ``line``. Of
    the good rows of one business key, the last line of the newest drop stays, by object key.
    Silver and quarantine each parse the lines, so no copy of the raw rows is written anywhere.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    catalog = load_catalog()
    newest = [F.col("source_file").desc(), F.col("line_no").desc()]
    for name in ENTITIES:
        contract = catalog[name]
        own = lines.filter(F.get(F.split("object_key", "/"), 1) == name).withColumnRenamed("object_key", "source_file")
        scan = parse_drops(own, contract, "source_file")
        good = scan.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
        run_silver(good, contract, lake, as_of, salt, run_ts, newest, corrupt_lines(scan, contract, salt))
    return build_gold(lines.sparkSession, lake, as_of)["summary_df"]


def raw_drop_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, quarantine and gold from the employee, test-order and lab-result drops as received."""
    return refresh_from_lines(read_table(spark, data_dir, "feed_lines"), f"{lake_root(spark)}/from_feed")
