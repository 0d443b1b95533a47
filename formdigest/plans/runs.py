"""The weekly production run, the single-coach preview, backfills and restarts.

Each run builds its messages as one lazy plan, checkpoints the week's
feedback (so the totals and the messages share one computation and a lost
executor does not replay the scan), stores the messages and reads them back.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.functions.periods import monday_of
from formdigest.operators.feedback import feedback_for_weeks, weekly_feedback
from formdigest.operators.outbox import build_outbox, failed_coaches, read_outbox, run_totals, store_outbox
from formdigest.session import work_dir

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    outbox: DataFrame
    totals: DataFrame
    failures: DataFrame


@dataclass(frozen=True)
class Sender:
    address: str | None
    account_address: str | None = None
    name: str | None = None


def stable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared work folder."""
    work_dir(spark)
    return df.checkpoint(eager=True)


def _report(result: RunResult) -> RunResult:
    totals = result.totals.first()
    failed = result.failures.count()
    log.info("run finished: %s feedback rows, %s reports, %s failed", totals["feedback_rows"], totals["reports"], failed)
    return result


def weekly_report_run(
    spark: SparkSession,
    submissions: DataFrame,
    coaches: DataFrame,
    outbox_path: str,
    as_of: dt.date,
    generated_at: dt.datetime,
    sender: Sender,
) -> RunResult:
    """Build and store last week's report messages, one per submitted coach spelling."""
    week = monday_of(as_of, -1)
    feedback = stable(spark, weekly_feedback(submissions, coaches, as_of=as_of, week_offset=-1))
    outbox = build_outbox(feedback, generated_at, sender.address, sender.account_address, sender.name)
    store_outbox(spark, outbox, outbox_path, [week])
    stored = read_outbox(spark, outbox_path, [week])
    return _report(RunResult(stored, run_totals(feedback), failed_coaches(stored)))


def preview_report_run(
    spark: SparkSession,
    submissions: DataFrame,
    coaches: DataFrame,
    preview_path: str,
    outbox_path: str,
    as_of: dt.date,
    coach: str | None,
    to: str | None,
    generated_at: dt.datetime,
    sender: Sender,
    weeks_back: int = 0,
) -> RunResult:
    """One coach's report for this week (or ``weeks_back`` weeks earlier), sent to ``to``.

    Both ``coach`` and ``to`` are required; the messages are stored under
    ``preview_path``, never in the production outbox at ``outbox_path``.
    """
    if not coach or not to:
        raise ValueError("a preview needs both a coach name and an override address")
    if preview_path.rstrip("/") == outbox_path.rstrip("/"):
        raise ValueError("previews must not be written to the production outbox")
    week = monday_of(as_of, -weeks_back)
    feedback = stable(spark, weekly_feedback(submissions, coaches, as_of=as_of, week_offset=-weeks_back, coach_filter=coach))
    outbox = build_outbox(
        feedback, generated_at, sender.address, sender.account_address, sender.name, override_to=to, subject_prefix="[TEST] "
    )
    store_outbox(spark, outbox, preview_path, [week])
    stored = read_outbox(spark, preview_path, [week])
    return _report(RunResult(stored, run_totals(feedback), failed_coaches(stored)))


def backfill_report_weeks(
    spark: SparkSession,
    submissions: DataFrame,
    coaches: DataFrame,
    outbox_path: str,
    first_week: dt.date,
    last_week: dt.date,
    generated_at: dt.datetime,
    sender: Sender,
) -> RunResult:
    """Rebuild every week from ``first_week`` to ``last_week`` in one job.

    Rows count in the week of their ``created_at`` however late they arrived.
    Each week is replaced (an empty week is cleared); other weeks stay.
    """
    first_week, last_week = monday_of(first_week), monday_of(last_week)
    weeks = []
    w = first_week
    while w <= last_week:
        weeks.append(w)
        w += dt.timedelta(days=7)
    feedback = stable(spark, feedback_for_weeks(submissions, coaches, first_week, last_week))
    outbox = build_outbox(feedback, generated_at, sender.address, sender.account_address, sender.name)
    store_outbox(spark, outbox, outbox_path, weeks)
    stored = read_outbox(spark, outbox_path, weeks)
    return _report(RunResult(stored, run_totals(feedback), failed_coaches(stored)))


def restart_report_run(
    spark: SparkSession,
    submissions: DataFrame,
    coaches: DataFrame,
    outbox_path: str,
    as_of: dt.date,
    generated_at: dt.datetime,
    sender: Sender,
) -> RunResult:
    """Finish a weekly run that stopped part-way.

    A stopped attempt never committed its week, so its files are invisible;
    running the week again commits a complete set of rows. Running the
    restart twice leaves the same rows.
    """
    return weekly_report_run(spark, submissions, coaches, outbox_path, as_of, generated_at, sender)
