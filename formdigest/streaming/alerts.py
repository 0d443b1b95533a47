"""Alerts about low-rated feedback, written as soon as a submission arrives.

Each row is judged by its own document. The first row of a response that calls
for an alert gives it; the stream's state remembers the response, so that
reloads and edits never alert again, however late they come. Alerts are
committed per batch, and a batch replayed after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.functions.consent import consent_flag
from formdigest.functions.labels import rating_band
from formdigest.functions.periods import week_start
from formdigest.operators.pivot import KEYS, reduce_documents, rules_for
from formdigest.sources import store
from formdigest.streaming.feedback_stream import keep_state_on_disk, read_submission_stream

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("form_id", T.StringType()),
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("coach_name", T.StringType()),
        T.StructField("rating", T.LongType()),
    ]
)


def low_rating_alerts(submissions: DataFrame) -> DataFrame:
    """One alert per response with a consenting row whose rating is negative; works on streams and tables.

    Each row gives a list of one alert or none. Spark would move a filter on
    the merged values down to the scan, where every value that it names parses
    the document again.
    """
    rows = reduce_documents(submissions, rules_for("coach_name", "consent_raw", "rating"))
    alerting = F.col("_readable") & consent_flag(F.col("consent_raw")) & (rating_band(F.col("rating")) == "negative")
    alert = F.struct(week_start(F.col("created_at")).alias("week_start"), "coach_name", "rating")
    return rows.select(*KEYS, F.inline(F.when(alerting, F.array(alert)))).dropDuplicates(KEYS)


def start_alert_stream(spark: SparkSession, submissions: DataFrame, state_path: str, available_now: bool = True):
    """Start the stream that writes alerts under ``state_path``."""
    keep_state_on_disk(spark)
    root = state_path.rstrip("/")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        run_id = store.write_run(batch.withColumn("batch", F.lit(key)), f"{root}/alerts", "batch")
        store.commit(batch.sparkSession, f"{root}/alerts", key, run_id)

    writer = low_rating_alerts(submissions).writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(store_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    return store.read_committed(spark, f"{state_path.rstrip('/')}/alerts", "batch", ALERTS_SCHEMA)


def stream_low_rating_alerts(spark: SparkSession, submissions_path: str, state_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over what has arrived and return all alerts so far."""
    start_alert_stream(spark, read_submission_stream(spark, submissions_path, files_per_trigger), state_path).awaitTermination()
    return read_alerts(spark, state_path)
