"""Where jobs put their output and intermediate tables.

Output goes under a *lake root*. It is read from the session setting
``vitalis.lake.root``; when that is unset, the lake lives under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when neither is set (a local session,
as in tests) is a private folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_KEY = "vitalis.lake.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one only when unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="vitalis-checkpoints-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/vitalis-lake"


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages read it back.

    Used where a result feeds several writes or an iterative loop; a reliable checkpoint
    survives the loss of executors, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
