"""Places rows on shards through a lookup table that shards fill in turns.

Every shard has its own permutation of the slots of a prime-sized table.  The shards take
turns, each claiming the next free slot of its permutation, until the table is full.  Slots
are then shared out evenly, and adding or removing a shard moves few rows beyond its own.
The table's size is fixed by a parameter, so it is always small enough to send out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must have distinct names and be no more than the slots")
    draws = [int.from_bytes(hashlib.sha256(s.encode()).digest()[:16], "big") for s in shards]
    place = [d % slots for d in draws]
    step = [(d >> 64) % (slots - 1) + 1 for d in draws]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(owner)


def place_on_shards(df: DataFrame, key: str | Column, shards: Sequence[str] = SHARDS,
                    slots: int = SLOTS, shard_col: str = "shard") -> DataFrame:
    """All rows and columns with the shard of each row in ``shard_col``.

    Rows with equal keys share a shard; null keys count as equal.  An existing column of
    that name is replaced.  The result depends on the key and the shards' names only.
    """
    spark = df.sparkSession
    owners = slot_owners(shards, slots)
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)],
                                  "_slot long, _shard string")
    key = F.col(key) if isinstance(key, str) else key
    kept = [c for c in df.columns if c != shard_col]
    return (df.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(slots)))
            .join(F.broadcast(table), "_slot").select(*kept, F.col("_shard").alias(shard_col)))


def write_shards(df: DataFrame, path: str, key: str, shards: Sequence[str] = SHARDS,
                 files_per_shard: int = 1) -> None:
    """Write one Parquet folder per shard, each in ``files_per_shard`` files at most."""
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key)), F.lit(files_per_shard))
    (place_on_shards(df, key, shards).repartition(len(shards) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return place_on_shards(docs.select("doc_id", "source", "n_chars"), "doc_id")
