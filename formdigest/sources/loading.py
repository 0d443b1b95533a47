"""Ingestion of raw submission files into a clean submissions table.

The clean table keeps one row per distinct (id, form_id, created_at, answers)
with a readable answer document: exact reloads collapse, edited versions stay
(the pivot merges them later). Unreadable documents go to a quarantine with
the reason. Incremental loads take rows by ``loaded_at`` high-water marks and
commit each load under its mark, so a rerun or a restart after a stop gives
the same table (see :mod:`formdigest.sources.store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.functions.periods import ntz_literal
from formdigest.sources import documents as D
from formdigest.sources import store

CLEAN_COLUMNS = ["id", "form_id", "created_at", "answers"]
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("form_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("answers", T.StringType()),
    ]
)
# What tells stored rows apart: the document stands there as its SHA-256.
STORED_KEYS_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields[:-1], T.StructField("answers_digest", T.BinaryType())])
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, STORED_KEYS_SCHEMA.fields[-1]])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("form_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


def with_reason(submissions: DataFrame) -> DataFrame:
    """Add ``_reason``: NULL for a readable document, else a Spark-decided reason or 'unparsed'."""
    return submissions.withColumn("_reason", D.unreadable_reason(F.col("answers")))


def unreadable_answer_documents(submissions: DataFrame) -> DataFrame:
    """Rows whose answer document cannot be read, with the first reason that applies.

    Reasons: 'null', 'invalid_json', 'duplicate_key', 'not_container', 'empty'.
    Only these rows reach the Python helper that tells bad text from repeated keys.
    """
    bad = with_reason(submissions).where(F.col("_reason").isNotNull())
    reason = F.when(F.col("_reason") == "unparsed", D.classify_unparsed(F.col("answers"))).otherwise(F.col("_reason"))
    return bad.select("id", "form_id", "created_at", "loaded_at", reason.alias("reason"))


def clean_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct readable submissions: exact reloads collapse, edits stay.

    Rows are shuffled first and sorted once, by time as the table is stored, which
    puts copies next to each other. Grouping by the documents instead would hold,
    and spill, all of them once before the shuffle and twice after it.
    """
    by_time = ["created_at", "id", "form_id", "answers"]
    readable = submissions.where(D.readable_document(F.col("answers"))).select(*CLEAN_COLUMNS)
    place = F.row_number().over(Window.partitionBy(*by_time).orderBy("created_at"))
    return readable.repartition(*by_time).withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def _time_ordered(rows: DataFrame, key: str) -> DataFrame:
    """Rows to store under ``key``, sorted by ``created_at`` inside each task.

    The sort needs no extra shuffle; it makes every stored file's row groups
    cover short time spans, so a week filter on the clean table skips the rest
    through Parquet statistics. Leading with the partition column satisfies
    the writer's own ordering, so it does not sort again and lose this one.
    """
    return rows.withColumn("mark", F.lit(key)).sortWithinPartitions("mark", "created_at")


def _mark_key(mark: dt.datetime) -> str:
    return mark.strftime("%Y%m%dT%H%M%S%f")


def _committed_marks(spark: SparkSession, table_path: str) -> list[str]:
    return sorted(store.latest_commits(spark, table_path))


def load_increment(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    quarantine_path: str,
    h0: dt.datetime | None,
    h1: dt.datetime,
) -> None:
    """Merge the raw rows with ``h0 < loaded_at <= h1`` into the clean table.

    Without ``h0``, rows that have no ``loaded_at`` are merged too.
    Rows already stored under any other mark are not added again; the load is committed under ``h1`` in both the table and the
    quarantine, and committing records the new high-water mark. Rerunning the
    same marks replaces that load with identical rows.
    """
    if h0 is not None and h1 <= h0:
        raise ValueError("the new mark must be after the previous one")
    window = F.col("loaded_at") <= ntz_literal(h1)
    if h0 is None:
        window = window | F.col("loaded_at").isNull()
    else:
        window = window & (F.col("loaded_at") > ntz_literal(h0))
    batch = raw.where(window)
    key = _mark_key(h1)

    others = [m for m in _committed_marks(spark, table_path) if m != key]
    fresh = clean_submissions(batch).withColumn("answers_digest", F.unhex(F.sha2("answers", 256)))
    if others:
        # A reload repeats created_at, so only stored rows from the batch's
        # earliest creation time onward can match; Parquet statistics skip
        # the older row groups. Documents are compared by digest, so no stored
        # answer text is read.
        oldest = batch.agg(F.min("created_at")).first()[0]
        stored = store.read_committed(spark, table_path, "mark", STORED_KEYS_SCHEMA, keys=set(others))
        if oldest is not None:
            stored = stored.where(F.col("created_at") >= ntz_literal(oldest))
        fresh = fresh.join(stored, on=[fresh[c].eqNullSafe(stored[c]) for c in stored.columns], how="left_anti")
    run_id = store.write_run(_time_ordered(fresh, key), table_path, "mark")
    q_run = store.write_run(unreadable_answer_documents(batch).withColumn("mark", F.lit(key)), quarantine_path, "mark")
    store.commit(spark, quarantine_path, key, q_run)
    store.commit(spark, table_path, key, run_id)


def high_water_mark(spark: SparkSession, table_path: str) -> str | None:
    """The newest committed load mark of a clean table, if any."""
    marks = _committed_marks(spark, table_path)
    return marks[-1] if marks else None


def read_clean(spark: SparkSession, table_path: str, with_mark: bool = False) -> DataFrame:
    """The clean rows; ``with_mark`` adds the load that brought each row and its stored digest, as a rewrite needs them."""
    if with_mark:
        return store.read_committed(spark, table_path, "mark", STORED_SCHEMA, with_key=True)
    return store.read_committed(spark, table_path, "mark", CLEAN_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str, with_mark: bool = False) -> DataFrame:
    return store.read_committed(spark, quarantine_path, "mark", QUARANTINE_SCHEMA, with_key=with_mark)


def load_submissions(
    spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str, mark: dt.datetime | None = None
) -> None:
    """Load every raw row up to ``mark``: clean rows to the table, unreadable ones to the quarantine.

    The load is committed under its mark like any increment, by default the
    newest ``loaded_at``, so increments can follow it.
    """
    mark = mark or raw.agg(F.max("loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
    load_increment(spark, raw, table_path, quarantine_path, None, mark)
