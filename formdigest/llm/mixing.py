"""Mixing sources to target weights, with a cap on how often a source repeats.

Water-filling sets the targets: every source gets the total by weight, a
source above its cap is clamped there, and the excess is shared by weight
among the rest until none is above. Each document is then taken a whole number
of times plus, for the fractional part, once more or not at all.

The fractional part is decided in small seeded buckets of one source. A bucket
goes from long to short documents and takes the next one whenever its words
lag half that document behind the target, so the errors stay within a short
document per bucket and a source of any size is split over many tasks.

Defined results: a NULL source is a source of its own, ordered last. Documents
without words have nothing to take and keep their whole repetitions. A source
without words has target 0. Repeated rows are taken independently. An empty
table gives an empty mix. The same seed gives the same mix on every run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.llm.words import packed
from formdigest.session import work_dir

BUCKET_ROWS = 1000
BROADCAST_SOURCES = 10_000


def water_fill(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources are ordered by the level at which they reach their cap. With the
    caps before a source spent, the level left for it is what remains by
    weight; the greatest such level is the one at which no source is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("rank", F.row_number().over(by_name) - 1)
    cycle = F.element_at(F.lit([float(w) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", cycle).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    spent, gone = F.coalesce(F.sum("cap").over(filling), F.lit(0.0)), F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    left = F.sum("source_size").over(everyone) * F.lit(float(share)) - spent
    levels = capped.withColumn("level", left / (F.sum("weight").over(everyone) - gone))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everyone))
    return levels.withColumn("target", target).select("source", "source_size", "source_rows", "target")


def _take(bucket: pa.Table) -> pa.Table:
    """Copies of each document of one bucket, longest first, carrying the words still owed."""
    sizes, epochs = bucket["size"].to_pylist(), bucket["epochs"][0].as_py()
    order = sorted(zip([-s.bit_length() for s in sizes], bucket["draw"].to_pylist(), range(len(sizes)), strict=True))
    whole = math.floor(epochs)
    copies, owed = [whole] * len(sizes), 0.0
    for _, _, i in order:
        owed += (epochs - whole) * sizes[i]
        if sizes[i] and owed >= sizes[i] / 2:
            copies[i] += 1
            owed -= sizes[i]
    return bucket.drop_columns(["epochs", "draw", "bucket"]).append_column("copies", pa.array(copies, pa.int32()))


def mix(
    documents: DataFrame,
    size: Column,
    key: Column,
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Each document as ``doc`` with its size, its source's size and target, and ``copies`` to take.

    ``weights`` go to the sources in name order, repeating. ``share`` is the
    size of the mix relative to all documents.
    """
    spark = documents.sparkSession
    rows = packed(documents, source=F.col(source), size=F.coalesce(size, F.lit(0)).cast("long"), draw=F.xxhash64(F.lit(seed), key))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    work_dir(spark)
    targets = water_fill(sizes, weights, share, max_epochs).withColumnRenamed("source", "name").checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS)
    dealt = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc", "source", "size", "source_size", "target", epochs.alias("epochs"), "draw",
        F.pmod(F.xxhash64("draw"), buckets).alias("bucket"),
    )
    kept = [f for f in dealt.schema.fields if f.name not in ("epochs", "draw", "bucket")]
    schema = T.StructType([*kept, T.StructField("copies", T.IntegerType())])
    return dealt.groupBy("source", "bucket").applyInArrow(_take, schema)


def mixed_documents(documents: DataFrame, size: Column, key: Column, **options) -> DataFrame:
    """The mix itself: every document as many times as it is taken, own columns only."""
    taken = mix(documents, size, key, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
