"""Removal of deleted submissions from every stored table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.functions.periods import week_range
from formdigest.operators.feedback import filter_consented, filter_has_coach, project_feedback, weekly_feedback
from formdigest.operators.outbox import build_outbox, read_outbox, store_outbox
from formdigest.operators.pivot import pivot_answers
from formdigest.plans.runs import Sender, stable
from formdigest.sources import loading, store


def deleted_ids(submissions: DataFrame) -> DataFrame:
    """Ids of which any row says that the submission was deleted."""
    return submissions.where(F.col("status") == "DELETED").select("id").distinct()


def weeks_showing(spark: SparkSession, rows: DataFrame, outbox_path: str) -> list[dt.date]:
    """The stored report weeks with feedback of ``rows``: a report of that coach spelling and week holds all of it."""
    shown = filter_has_coach(filter_consented(project_feedback(pivot_answers(rows))))
    reports = read_outbox(spark, outbox_path).select("coach_name", "week_start")
    weeks = shown.select("coach_name", "week_start").join(reports, ["coach_name", "week_start"], "left_semi").select("week_start").distinct()
    return sorted(row[0].date() for row in weeks.collect())


def _remove(spark: SparkSession, path: str, read, gone: DataFrame) -> None:
    """Rewrites the loads that hold any of the ids without them, and commits them one by one."""
    rows = read(spark, path, with_mark=True)
    marks = [row[0] for row in rows.join(gone, "id", "left_semi").select("mark").distinct().collect()]
    if not marks:
        return
    kept = rows.where(F.col("mark").isin(marks)).join(gone, "id", "left_anti")
    run_id = store.write_run(kept.sortWithinPartitions("mark", "created_at"), path, "mark")
    for mark in sorted(marks):
        store.commit(spark, path, mark, run_id)


def purge_deleted_submissions(
    spark: SparkSession,
    submissions: DataFrame,
    coaches: DataFrame,
    table_path: str,
    quarantine_path: str,
    outbox_path: str,
    generated_at: dt.datetime,
    sender: Sender,
) -> None:
    """Removes deleted submissions from the reports, the quarantine and the clean table, in this order.

    The clean table tells which reports show a deleted submission, so it comes
    last: a run that stops anywhere finds the same work again, and a run after a
    complete one finds none. Reports of other weeks and loads without deleted
    ids keep their files. Replaced files are no longer read; the storage's own
    retention removes them.
    """
    gone = stable(spark, deleted_ids(submissions))
    stored = loading.read_clean(spark, table_path).join(gone, "id", "left_semi")
    weeks = weeks_showing(spark, stored, outbox_path)
    if weeks:
        in_weeks = reduce(lambda a, b: a | b, [week_range(F.col("created_at"), week, 0) for week in weeks])
        remaining = submissions.where(in_weeks).join(gone, "id", "left_anti")
        feedback = weekly_feedback(remaining, coaches, week_offset=None)
        store_outbox(spark, build_outbox(feedback, generated_at, sender.address, sender.account_address, sender.name), outbox_path, weeks)
    _remove(spark, quarantine_path, loading.read_quarantine, gone)
    _remove(spark, table_path, loading.read_clean, gone)
