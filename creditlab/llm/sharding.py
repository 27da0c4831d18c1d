"""Placing rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. Shards take
turns claiming their next free slot until none is left, so each holds an equal share, and
adding or removing a shard moves few slots besides its own. A row's key hashes to a slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index into `shards` that owns each slot. `slots` must be prime, so that every
    stride visits all of them, and should be some hundred times the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct and at least one")
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime no smaller than the number of shards")
    digests = [hashlib.md5(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    stride = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for claim in range(slots):
        shard = claim % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + stride[shard]) % slots
        owner[position[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(slot, shard): one row per slot. The owners travel in the plan as one literal, which
    Spark splits into rows."""
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select(F.col("slot").cast("long").alias("slot"), F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """One row per row of `df`: `key`, its slot and its shard.

    The table has `slots` rows whatever the size of `df`, so it is broadcast and each row is
    placed by one hash lookup, without a shuffle. Null keys share one slot, as do equal keys;
    other columns are ignored.
    """
    keyed = df.select(key, F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot"))
    table = lookup_table(df.sparkSession, shards, slots)
    return (keyed.join(F.broadcast(table), F.col("_slot") == F.col("slot"))
            .select(keyed[key], "slot", "shard"))
