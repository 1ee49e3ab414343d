"""Constant-time placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table with a prime number of slots.
Shards take turns, each claiming the first slot of its order that is still free, until the table is
full. Each shard so holds the same number of slots, give or take one, and when a shard joins or leaves,
few slots change hands beyond those it must take or give up. A document's shard is that of the slot
its id hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
"""A prime, well over 100 times the number of shards, so that shares are even."""


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index in `shards` of each slot's owner. The order of `shards` doesn't change who owns a slot
    unless two of them want it in the same turn."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and there must be one at least")
    if slots < len(shards) or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime no smaller than the number of shards is needed")
    first = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    # As the number of slots is prime, each order first, first + step, ... visits every slot once.
    owner, free = np.full(slots, -1, np.int32), slots
    wanted = list(first)
    while free:
        for shard in range(min(len(shards), free)):
            slot = wanted[shard]
            while owner[slot] >= 0:
                slot = (slot + step[shard]) % slots
            owner[slot], wanted[shard] = shard, (slot + step[shard]) % slots
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """The shard of every row of `docs`: its key, `slot` and `shard`.

    The table that is broadcast has `slots` small rows, whatever the number of documents. Rows with equal
    keys share a shard, and null keys share slot 0. Other columns are ignored; an empty table gives no rows.
    """
    owners = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots).tolist())], "slot int, shard string"
    )
    slot = F.when(F.col(key).isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.lit(slots))).cast("int")
    return docs.select(F.col(key), slot.alias("slot")).join(F.broadcast(owners), "slot").select(key, "slot", "shard")
