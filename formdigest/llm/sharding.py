"""Sharding by jump consistent hashing.

A stable key and the shard count alone decide a row's shard, so no ring or
table of shards is kept, and appending a shard moves only the rows that the
new shard takes. Within its shard every row gets a gapless slot.

Defined results: rows with equal keys, NULL keys included, share a shard and
take different slots; a NULL text has no bytes; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formdigest.llm.words import packed
from formdigest.session import work_dir

SLICE_ROWS = 50_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every 64-bit key, by Lamping and Veach's jump hash.

    Each key follows its own pseudo-random jumps; only keys whose last jump
    stayed below the shard count go on.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    going = np.arange(len(keys))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        landed = ((shard[going] + 1) * (2.0**31 / chance)).astype(np.int64)
        going, landed = going[landed < shards], landed[landed < shards]
        shard[going] = landed
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a stable key."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign(documents: DataFrame, key: Column, shards: int) -> DataFrame:
    """Each row as ``doc`` with ``shard``, its ``slot`` there, and ``grown_shard`` with one shard more.

    A shard is counted in slices by key hash, so slots come from slice offsets
    plus a position within the slice and no task orders a whole shard.
    """
    work_dir(documents.sparkSession)
    slices = max(1, documents.count() // (shards * SLICE_ROWS) + 1)
    placed = packed(
        documents,
        shard=shard_of(key, shards),
        grown_shard=shard_of(key, shards + 1),
        draw=F.xxhash64(F.lit(1), key),
        row=F.xxhash64(*documents.columns),
    ).withColumn("slice", F.pmod("draw", F.lit(slices))).checkpoint()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("draw", "row"))
    numbered = placed.withColumn("place", within).join(offsets, ["shard", "slice"])
    return numbered.select("doc", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(documents: DataFrame, key: Column, shards: int, path: str) -> None:
    """Stores the documents in one folder per shard, each file in slot order."""
    placed = assign(documents, key, shards).select("shard", "slot", "doc.*")
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
