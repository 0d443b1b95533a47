"""Ready-to-send message rows, their validation and the outbox table sink.

Mail delivery is not done here: the outbox is a stored table with one
committed set of rows per report week (see :mod:`formdigest.sources.store`),
which a sender service can drain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.functions import labels as L
from formdigest.sources import store
from formdigest.operators.render import rendered_context, report_html

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("coach_name", T.StringType()),
        T.StructField("to_email", T.StringType()),
        T.StructField("to_header", T.StringType()),
        T.StructField("from_header", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("text_body", T.StringType()),
        T.StructField("html_body", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
OUTBOX_COLUMNS = [f.name for f in OUTBOX_SCHEMA.fields]


def failure_reason(to_email: Column, to_header: Column, from_header: Column) -> Column:
    """Why a message cannot be sent, or NULL when it can."""
    line_break = r"[\r\n]"
    return (
        F.when(to_email.isNull(), F.lit("recipient address is missing"))
        .when(F.trim(to_email) == "", F.lit("recipient address is blank"))
        .when(to_email.rlike(r"^\s*$"), F.lit("recipient address is blank"))
        .when(~to_email.contains("@"), F.lit("recipient address has no @"))
        .when(to_header.rlike(line_break), F.lit("recipient header contains a line break"))
        .when(from_header.rlike(line_break), F.lit("sender header contains a line break"))
    )


def isolate_failures(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ready' or 'error') and ``error``; no row is dropped."""
    reason = failure_reason(F.col("to_email"), F.col("to_header"), F.col("from_header"))
    return messages.withColumn("error", reason).withColumn(
        "status", F.when(F.col("error").isNull(), F.lit("ready")).otherwise(F.lit("error"))
    )


def build_outbox(
    feedback: DataFrame,
    generated_at: dt.datetime,
    sender_address: str | None,
    account_address: str | None = None,
    sender_name: str | None = None,
    override_to: str | None = None,
    subject_prefix: str = "",
) -> DataFrame:
    """One message per (coach spelling, week) of ``feedback``.

    ``override_to`` sends every message to one address (previews) while the
    display name stays the coach's; ``subject_prefix`` marks test messages.
    """
    ctx = rendered_context(feedback, generated_at)
    to_email = F.lit(override_to) if override_to is not None else F.col("coach_email")
    messages = ctx.select(
        "week_start",
        "coach_name",
        to_email.alias("to_email"),
        L.to_header(F.col("coach_name"), to_email).alias("to_header"),
        F.lit(L.sender_header(sender_address, account_address, sender_name)).alias("from_header"),
        F.concat(F.lit(subject_prefix), L.subject_line(F.col("week_start"))).alias("subject"),
        F.lit(L.TEXT_BODY).alias("text_body"),
        report_html(ctx).alias("html_body"),
    )
    return isolate_failures(messages).select(*OUTBOX_COLUMNS)


def run_totals(feedback: DataFrame) -> DataFrame:
    """Exactly one row: feedback rows and reports of a run (0 and 0 for an empty week).

    Counted over the per-report totals, so each report is one partial count.
    """
    per_report = feedback.groupBy("coach_name", "week_start").agg(F.count(F.lit(1)).alias("n"))
    return per_report.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("feedback_rows"),
        F.count(F.lit(1)).alias("reports"),
    )


def failed_coaches(outbox: DataFrame) -> DataFrame:
    """Coach spellings whose message failed validation; any row fails the run."""
    return outbox.where(F.col("status") == "error").select("coach_name", "week_start", "error")


def store_outbox(spark: SparkSession, outbox: DataFrame, outbox_path: str, weeks: list[dt.date]) -> None:
    """Replace the stored messages of each week in ``weeks`` by ``outbox``'s rows of that week.

    All weeks are written by one Spark job into a new run folder, then each
    week is committed. A week without rows is committed empty, which clears
    it (for example after consent is withdrawn). Weeks not listed keep their
    stored rows. A run that stops before its commits leaves nothing visible,
    so restarting simply runs again.
    """
    rows = outbox.select(*OUTBOX_COLUMNS).withColumn("week", F.date_format("week_start", "yyyy-MM-dd"))
    wanted = [w.isoformat() for w in weeks]
    run_id = store.write_run(rows.where(F.col("week").isin(*wanted)), outbox_path, "week")
    for week in wanted:
        store.commit(spark, outbox_path, week, run_id)


def read_outbox(spark: SparkSession, outbox_path: str, weeks: list[dt.date] | None = None) -> DataFrame:
    """The stored messages of all weeks, or of ``weeks`` only; other weeks' files are not opened."""
    keys = None if weeks is None else {w.isoformat() for w in weeks}
    return store.read_committed(spark, outbox_path, "week", OUTBOX_SCHEMA, keys).select(*OUTBOX_COLUMNS)
