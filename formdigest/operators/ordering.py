"""Positions of rows in newest-first order, computed without a global sort task.

A position is 1 plus the number of rows (of the same group) that sort strictly
before a row, so rows equal on every sort key share a position. A plain
``rank()`` window would send a whole group (or, with no group, the whole
table) to one task. Instead rows are bucketed by the minute of their leading
timestamp: the rank inside (group, minute) is a small window, and the rows of
later minutes are added from a per-(group, minute) count table, whose size is
bounded by the number of distinct minutes, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_index(ts: Column, bucket_minutes: int = 1) -> Column:
    """Zone-free, order-preserving minute number of a timestamp_ntz."""
    minutes = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + (
        F.hour(ts) * 60 + F.minute(ts)
    )
    return F.floor(minutes / F.lit(bucket_minutes)).cast("long") if bucket_minutes > 1 else minutes


def newest_first_position(
    df: DataFrame,
    time_col: str,
    ties: list[Column],
    group: list[str] | None = None,
    out: str = "position",
    bucket_minutes: int = 1,
) -> DataFrame:
    """Add ``out``: the 1-based position by ``time_col`` descending, then ``ties``.

    ``ties`` are sort expressions (``F.col(x).desc()`` or ``.asc()``) that break
    equal times; ``group`` restarts the numbering per group.
    """
    group = list(group or [])
    bucket = "_bucket"
    keyed = df.withColumn(bucket, minute_index(F.col(time_col), bucket_minutes))
    part = group + [bucket]

    local = keyed.withColumn(
        "_local", F.rank().over(Window.partitionBy(*part).orderBy(F.col(time_col).desc(), *ties))
    )
    counts = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*group).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))

    joined = local.join(offsets, on=part, how="inner")
    return joined.withColumn(out, (F.col("_before") + F.col("_local")).cast("long")).drop(bucket, "_local", "_before")
