"""Which words set low-rated comments apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formdigest.functions.consent import consent_flag
from formdigest.functions.labels import rating_band
from formdigest.session import work_dir

BANDS = ("negative", "positive")


def low_rating_words(responses: DataFrame) -> DataFrame:
    """Every word of consented, rated comments, with its responses per band and the log odds of a low rating.

    A response counts once per word. The responses' words are stored once,
    because both the totals and the counts need them.
    """
    work_dir(responses.sparkSession)
    words = F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    rated = responses.where(consent_flag(F.col("consent_raw"))).select(rating_band(F.col("rating")).alias("band"), words.alias("words"))
    used = rated.where(F.col("band").isin(*BANDS) & (F.size("words") > 0)).checkpoint()
    in_band = [F.count_if(F.col("band") == band).alias(band) for band in BANDS]
    totals = used.agg(*in_band).first()
    counts = used.select("band", F.explode("words").alias("word")).groupBy("word").agg(*in_band)
    low, high = (F.log((F.col(band) + 0.5) / (F.lit(totals[band]) - F.col(band) + 0.5)) for band in BANDS)
    return counts.withColumn("log_odds", low - high)
