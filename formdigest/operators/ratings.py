"""Coach ratings without the leniency of the agencies that rate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formdigest.functions.consent import consent_flag
from formdigest.functions.text import normalize_key
from formdigest.operators.feedback import coach_keys
from formdigest.session import work_dir

# The fit ends when the remaining error, measured against the first one, is this small.
TOLERANCE = 1e-12


def rating_cells(responses: DataFrame, coaches: DataFrame) -> DataFrame:
    """(coach_key, agency, ratings, points): consented ratings from 1 to 5 of the coaches in the directory."""
    known = coach_keys(coaches).select(F.col("_coach_key").alias("coach_key")).distinct()
    rated = responses.where(consent_flag(F.col("consent_raw")) & F.col("rating").between(1, 5))
    agency = F.coalesce(normalize_key(F.col("customer_name")), F.lit(""))
    cells = rated.groupBy(normalize_key(F.col("coach_name")).alias("coach_key"), agency.alias("agency")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("double").alias("points")
    )
    return cells.join(known, "coach_key", "left_semi")


def _agency_levels(cells: DataFrame, penalty: float) -> DataFrame:
    """(agency, level): what an average coach is rated by each agency.

    With the coaches' effects eliminated, the levels solve one linear equation
    per agency. Conjugate gradients find them in few steps, because agencies
    share most of their coaches. A step is two joins of the cells, which are
    as many as there are pairs of coach and agency, however many ratings they have.
    """

    def shared(values: DataFrame) -> DataFrame:
        """What the coaches' effects take up of ``step``, by agency."""
        pulls = cells.join(values, "agency").groupBy("coach_key").agg(F.sum(F.col("share") * F.col("step")).alias("pull"))
        return cells.join(pulls, "coach_key").groupBy("agency").agg(F.sum(F.col("ratings") * F.col("pull")).alias("taken"))

    taken = F.sum(F.col("share") * F.col("coach_points"))
    own = F.sum(F.col("ratings") * (1 - F.col("share"))) + penalty
    state = cells.groupBy("agency").agg(
        F.sum("ratings").alias("total"), own.alias("scale"), F.lit(0.0).alias("level"), (F.sum("points") - taken).alias("error")
    )
    state = state.withColumn("step", F.col("error") / F.col("scale")).checkpoint()
    size = F.sum(F.col("error") * F.col("error") / F.col("scale"))
    left, middle = state.agg(size, F.avg("step")).first()
    enough = (left or 0.0) * TOLERANCE**2
    while left and left > enough:
        change = F.col("total") * F.col("step") - F.col("taken") + penalty * (F.col("step") - middle)
        state = state.join(shared(state.select("agency", "step")), "agency").withColumn("change", change).drop("taken").checkpoint()
        length = left / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumn("level", F.col("level") + length * F.col("step")).withColumn("error", F.col("error") - length * F.col("change"))
        before, (left, turn) = left, state.agg(size, F.avg(F.col("error") / F.col("scale"))).first()
        middle = turn + left / before * middle
        state = state.withColumn("step", F.col("error") / F.col("scale") + left / before * F.col("step")).drop("change")
    return state.select("agency", "level").checkpoint()


def adjusted_coach_ratings(responses: DataFrame, coaches: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per coach: number and mean of the ratings, and the rating that agencies of average leniency would give.

    A rating is taken as a general level plus one effect of the coach and one of
    the agency, fitted by least squares. ``penalty`` times the squared effects is
    added, so a coach with few ratings stays close to the general level.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    work_dir(responses.sparkSession)
    cells = rating_cells(responses, coaches).checkpoint()
    totals = cells.groupBy("coach_key").agg(F.sum("ratings").alias("coach_ratings"), F.sum("points").alias("coach_points"))
    share = F.col("ratings") / (F.col("coach_ratings") + penalty)
    cells = cells.join(totals, "coach_key").withColumn("share", share).checkpoint()
    levels = _agency_levels(cells, penalty)
    general = levels.agg(F.avg("level")).first()[0]
    fitted = cells.join(levels, "agency").groupBy("coach_key").agg(
        F.sum("ratings").alias("ratings"), F.sum("points").alias("points"), F.sum(F.col("ratings") * F.col("level")).alias("expected")
    )
    effect = (F.col("points") - F.col("expected")) / (F.col("ratings") + penalty)
    return fitted.select("coach_key", "ratings", (F.col("points") / F.col("ratings")).alias("mean_rating"), (F.lit(general) + effect).alias("adjusted_rating"))
