"""Stable assignment of rows to shards by jump consistent hashing.

Only the key and the number of shards decide a row's shard, so no ring table is
kept, and a shard appended later takes its fair share of rows and moves no other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups within a shard that are numbered side by side; fixed, so slots never depend on the cluster.
SLOT_GROUPS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every unsigned 64-bit key: the last jump that lands below ``shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target[moving] = ((shard[moving] + 1) * (2.0**31 / share)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size, text checksum, shard, slot and the shard after one more is appended.

    ``size`` is the UTF-8 length of the text plus eight bytes for the key (a null
    text counts as empty, its checksum is that of the empty string). ``slot`` numbers each shard's rows from 0
    without gaps: rows are counted by shard and key group first, so no task ever
    sorts a whole shard. Repeated keys share a shard and take different slots.
    Other columns are left out, and an empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int")
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (docs.select(shard_of(F.col(key), shards).alias("shard"), group.alias("slot_group"))
             .groupBy("shard", "slot_group").count()
             .select("shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), group.alias("slot_group"),
        shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"))
    place = Window.partitionBy("shard", "slot_group").orderBy(key, "text_crc32", "size")
    return (rows.join(first, ["shard", "slot_group"])
            .select(key, "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.row_number().over(place) - 1).alias("slot"), "grown_shard"))
