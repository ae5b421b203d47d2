"""Place rows on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own: a start and a
step derived from its name, which visit each slot once because the size is prime. Shards
take turns claiming their best free slot until the table is full. Shares then differ by
one slot at most per unit of weight, and when a shard leaves, few slots of the others move.
The table's size is fixed, so it is broadcast and a row is placed by one lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str] | Mapping[str, int], size: int = 65_537) -> list[str]:
    """The shard of each slot. A mapping gives weights: claims a shard makes in each turn.

    Raises ``ValueError`` without shards, for repeated names, weights below one, a size that
    is not prime, or more claims in a turn than slots.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or len(weights) != len(shards) or min(weights.values()) < 1:
        raise ValueError("shards need distinct names and weights of one or more")
    if not _is_prime(size) or sum(weights.values()) > size:
        raise ValueError(f"the table needs a prime size of at least {sum(weights.values())} slots")
    order = {}
    for name in sorted(weights):
        digest = sha256(name.encode()).digest()
        order[name] = (int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1)
    table: list[str | None] = [None] * size
    tried = dict.fromkeys(order, 0)
    free = size
    while free:
        for name, (start, step) in order.items():
            for _ in range(min(weights[name], free)):
                slot = (start + tried[name] * step) % size
                while table[slot] is not None:
                    tried[name] += 1
                    slot = (start + tried[name] * step) % size
                table[slot] = name
                free -= 1
    return table


def assign_shards(
    rows: DataFrame,
    keys: Sequence[str],
    shards: Sequence[str] | Mapping[str, int],
    size: int = 65_537,
) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``; all rows with equal keys share them.

    Nulls are keys like any other. Columns of ``rows`` that have the two names, in any case, are replaced.
    The table has ``size`` rows whatever the input, so broadcasting it is safe; nothing is
    shuffled.
    """
    spark = rows.sparkSession
    table = lookup_table(shards, size)
    slots = spark.createDataFrame(list(enumerate(table)), "slot int, shard string")
    # Nulls are skipped by the hash function, so their places are hashed as well.
    parts = [x for k in keys for x in (F.col(k).isNull(), F.col(k))]
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(*parts), F.lit(size)).cast("int")).drop("shard")
    return placed.join(F.broadcast(slots), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard, one of 256, of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id")
    return assign_shards(docs, ["doc_id"], [f"shard-{i:05d}" for i in range(256)])
