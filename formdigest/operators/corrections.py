"""Reports whose content has changed since their scheduled run.

Every document is parsed once. A response then has two versions: its values
over the rows that had arrived when its week's report was built, and over all
rows. Only versions that differ carry their texts on; all others are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.functions.numbers import round_one_decimal
from formdigest.functions.periods import week_start
from formdigest.functions.text import normalize_key
from formdigest.operators.feedback import coach_keys, filter_consented, filter_has_coach, project_feedback
from formdigest.operators.pivot import DEFAULT_RULES, KEYS, reduce_documents

# What a report shows of a response.
SHOWN = ["member_name", "share_anonymized", "customer_name", "rating", "comments", "created_at"]
FIELDS = [rule.field for rule in DEFAULT_RULES]


def response_versions(submissions: DataFrame, run_hour: int = 7) -> DataFrame:
    """Responses with their merged fields, once per version.

    ``seen_then`` and ``seen_now`` tell to which version a row belongs: a
    response that has not changed since the run is one row of both. The run for
    the week starting W starts at W + 7 days, ``run_hour``:00.
    """
    run_start = F.timestamp_add("HOUR", F.lit(7 * 24 + run_hour), week_start(F.col("created_at")))
    reduced = reduce_documents(submissions, keep=("loaded_at",)).withColumn("in_time", F.coalesce(F.col("loaded_at") < run_start, F.lit(False)))

    def merged(rows: Column) -> Column:
        return F.struct(
            F.coalesce(F.max(F.col("_readable") & rows), F.lit(False)).alias("exists"),
            *[F.max(F.when(rows, F.col(field))).alias(field) for field in FIELDS],
        )

    both = reduced.groupBy(*KEYS).agg(merged(F.col("in_time")).alias("then"), merged(F.lit(True)).alias("now"))
    versions = F.when(
        F.col("then") == F.col("now"), F.array(F.struct(F.lit(True).alias("seen_then"), F.lit(True).alias("seen_now"), F.col("now").alias("fields")))
    ).otherwise(
        F.array(
            F.struct(F.lit(True).alias("seen_then"), F.lit(False).alias("seen_now"), F.col("then").alias("fields")),
            F.struct(F.lit(False).alias("seen_then"), F.lit(True).alias("seen_now"), F.col("now").alias("fields")),
        )
    )
    return both.select(*KEYS, F.inline(versions)).where("fields.exists").select(*KEYS, "seen_then", "seen_now", *[f"fields.{f}" for f in FIELDS])


def report_corrections(submissions: DataFrame, coaches: DataFrame, run_hour: int = 7) -> DataFrame:
    """Every report that is new, gone or changed since its scheduled run, with its counts and means then and now.

    Reports are compared as multisets of their rows. Unchanged rows fall into
    one partial group per report, so only changed rows are compared as texts.
    """
    seen = ("seen_then", "seen_now")
    reported = filter_has_coach(filter_consented(project_feedback(response_versions(submissions, run_hour), keep=seen)))
    keyed = reported.withColumn("_coach_key", normalize_key(F.col("coach_name"))).join(coach_keys(coaches).select("_coach_key"), "_coach_key")
    changed = F.when(~(F.col("seen_then") & F.col("seen_now")), F.struct(*SHOWN)).alias("row")
    sums = []
    for version in ("then", "now"):
        part = F.col(f"seen_{version}")
        sums += [
            F.count_if(part).alias(version),
            F.count(F.when(part, F.col("rating"))).alias(f"rated_{version}"),
            F.sum(F.when(part, F.col("rating").cast("double"))).alias(f"points_{version}"),
        ]
    by_row = keyed.groupBy("coach_name", "week_start", changed).agg(*sums)
    totals = [F.sum(f"{kind}{version}").alias(f"{kind}{version}") for version in ("then", "now") for kind in ("", "rated_", "points_")]
    differs = F.max(F.col("row").isNotNull() & (F.col("then") != F.col("now"))).alias("differs")
    reports = by_row.groupBy("coach_name", "week_start").agg(differs, *totals).where("differs")
    return reports.select(
        "coach_name",
        "week_start",
        F.when(F.col("then") == 0, "new").when(F.col("now") == 0, "gone").otherwise("changed").alias("change"),
        F.col("then").alias("responses_then"),
        F.col("now").alias("responses_now"),
        *[round_one_decimal(F.try_divide(f"points_{v}", f"rated_{v}")).alias(f"avg_{v}") for v in ("then", "now")],
    )
