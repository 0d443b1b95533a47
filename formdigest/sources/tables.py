"""Raw table readers with declared schemas.

Tables are addressed by a directory holding ``<name>.parquet`` (a file or a
directory of part files), so the same code reads a local copy or a shared
file system. Declaring the schema avoids a footer-scan for inference and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBMISSIONS = "form_submissions"
COACHES = "coach_directory"
QUESTIONS = "form_questions"
SESSIONS = "sessions"

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("form_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("answers", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

COACHES_SCHEMA = T.StructType(
    [
        T.StructField("coach_id", T.LongType()),
        T.StructField("coach_name", T.StringType()),
        T.StructField("coach_email", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("form_id", T.LongType()),
        T.StructField("qid", T.StringType()),
        T.StructField("question_name", T.StringType()),
        T.StructField("question_text", T.StringType()),
        T.StructField("question_type", T.StringType()),
        T.StructField("form_title", T.StringType()),
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("coach_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("member_email", T.StringType()),
        T.StructField("session_at", T.TimestampNTZType()),
        T.StructField("feedback_id", T.StringType()),
    ]
)

_SCHEMAS = {SUBMISSIONS: SUBMISSIONS_SCHEMA, COACHES: COACHES_SCHEMA, QUESTIONS: QUESTIONS_SCHEMA, SESSIONS: SESSIONS_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUBMISSIONS)


def read_coaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COACHES)


def read_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUESTIONS)


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SESSIONS)


def scan_submissions(submissions: DataFrame) -> DataFrame:
    """The four columns the reports use, every row kept (no status filter)."""
    return submissions.select("id", "form_id", "created_at", "answers")


def scan_coaches(coaches: DataFrame) -> DataFrame:
    """The coach dimension as (name, address) pairs, inactive records kept."""
    return coaches.select("coach_name", "coach_email")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order, values and types.

    A SQL source may report column names in upper case; downstream code always
    addresses ``coach_name``/``coach_email``.
    """
    return df.toDF(*[c.lower() for c in df.columns])


def typed_submissions(submissions: DataFrame) -> DataFrame:
    """Submission keys with their report types: id, zone-less time, form id as text."""
    return submissions.select(
        F.col("id").alias("submission_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("form_id").cast("string").alias("form_id"),
    )


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a SQL database table in ``num_partitions`` parallel ranges, names lower-cased.

    Each task reads one stride of ``partition_column`` (a numeric, date or
    timestamp column) between the bounds; rows outside them land in the first
    or last range, so none are lost. Filters and column choices applied
    afterwards are sent to the database where the driver supports it. Size the
    partition count so that each range fits one task, and keep it below what
    the database accepts as concurrent sessions.
    """
    options = dict(properties or {})
    options["fetchsize"] = str(fetch_size)
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=options,
    )
    return lowercase_columns(df)
