"""A trained quality score for documents, from statistics of their text.

Each text is reduced to a few figures: its length, the shares of capitals,
digits and symbols, how often words, lines and characters repeat. A Gaussian
kernel compares such figures well but needs every pair of texts, so random
cosines stand for it: the product of two texts' cosines is close to their
kernel value. On these a ridge regression is linear. Its normal equations are
sums over rows, which every partition adds up for itself and Spark then adds
together, so any number of labels can be used and the driver solves a system
of fixed size.

Labels are fitted in two halves. Each half is scored by the other half's
weights, and an isotonic regression on these scores turns the final ones into
probabilities.

Defined results: NULL and blank texts have all figures zero and are scored
like any other. Repeated documents score alike. Without labels of both kinds
every score is 0.5. Ids that are missing from the documents, and labels other
than 0 and 1, are passed over. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formdigest.session import fresh_location

COSINES = 256
SEED = 13
RIDGE = 1e-3  # per labelled row
BINS = 1000  # calibration sees scores rounded to 1 / BINS
TIE_SHARE = 1e-3  # how much of the uncalibrated score orders texts within a calibration step
LETTER, CAPITAL, DIGIT, STOP, BLANK, BREAK, SYMBOL, FOREIGN = range(8)


def _ascii_kinds() -> np.ndarray:
    """The kind of each ASCII character; all characters beyond are FOREIGN."""
    kinds = np.full(129, SYMBOL)
    for kind, letters in {BLANK: " \t\r\x0b\x0c", BREAK: "\n", STOP: ".,;:!?'\"-()"}.items():
        kinds[[ord(c) for c in letters]] = kind
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[ord("A") : ord("Z") + 1], kinds[ord("a") : ord("z") + 1] = CAPITAL, LETTER
    kinds[128] = FOREIGN
    return kinds


KINDS = _ascii_kinds()


def statistics(text: str | None) -> list[float]:
    """The figures of one whole text, each between about 0 and 1 for ordinary ones."""
    words = (text or "").split()
    if not words:
        return [0.0] * N_STATISTICS
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    share = np.bincount(KINDS[np.minimum(codes, 128)], minlength=8) / len(codes)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = sum(not word[-1].isalnum() and word[-1] not in ".,;:!?" for word in counts) / len(counts)
    return [
        np.log10(len(words)) / 4, np.log10(sizes.mean()), sizes.std() / (sizes.mean() + 1), (sizes == 1).mean(),
        *share.tolist(), ends, sum(word.isupper() for word in counts) / len(counts),
        np.log(len(counts)) / np.log(len(words) + 1), counts.most_common(1)[0][1] / len(words),
        len(set(lines)) / len(lines), len(lines) / len(words),
    ]


N_STATISTICS = 18


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


class _Cosines:
    """Random features whose products approximate a Gaussian kernel on standardised statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        pick = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = pick.normal(0, 1 / np.sqrt(2 * N_STATISTICS), (N_STATISTICS, COSINES))
        self.shifts = pick.uniform(0, 2 * np.pi, COSINES)

    def of(self, rows: pa.Array) -> np.ndarray:
        """One row per text: a constant, then its cosines."""
        given = (rows.flatten().to_numpy().reshape(-1, N_STATISTICS) - self.mean) / self.deviation
        waves = np.cos(np.clip(given, -8, 8) @ self.directions + self.shifts) * np.sqrt(2 / COSINES)
        return np.column_stack([np.ones(len(waves)), waves])


def _equations(labelled: DataFrame, cosines: _Cosines) -> np.ndarray:
    """The normal equations of both halves, summed first in every partition and then over all."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, COSINES + 1, COSINES + 2))
        for batch in batches:
            features, label = cosines.of(batch["statistics"]), batch["label"].to_numpy().astype(float)
            for half in (0, 1):
                chosen = features[batch["half"].to_numpy() == half]
                total[half] += chosen.T @ np.column_stack([chosen, label[batch["half"].to_numpy() == half]])
        lines = total.reshape(-1, COSINES + 2)
        yield pa.record_batch([pa.array(np.arange(len(lines), dtype=np.int32)), pa.array(list(lines))], ["line", "sums"])

    partial = labelled.mapInArrow(sums, "line int, sums array<double>")
    summed = partial.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    whole = np.zeros((2 * (COSINES + 1), COSINES + 2))
    for row in summed.collect():
        whole[row["line"]] = row["sums"]
    return whole.reshape(2, COSINES + 1, COSINES + 2)


def _solve(equations: np.ndarray) -> np.ndarray:
    left, right = equations[:, :-1].copy(), equations[:, -1]
    penalty = np.full(len(left), RIDGE * max(left[0, 0], 1.0))
    penalty[0] = 1e-9  # the constant is free
    return np.linalg.solve(left + np.diag(penalty), right)


def _calibration(labelled: DataFrame, cosines: _Cosines, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the probabilities they stand for, by isotonic regression on the other half's scores."""

    @F.pandas_udf("double")
    def crossed(statistics: pd.Series, half: pd.Series) -> pd.Series:
        features = cosines.of(pa.array(statistics))
        return pd.Series(np.einsum("ij,ij->i", features, weights[1 - half.to_numpy()]))

    scored = labelled.select("label", F.round(crossed("statistics", "half") * BINS).alias("bin"))
    binned = scored.groupBy("bin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    fitted = IsotonicRegression(weightCol="weight").fit(binned.select("label", "weight", (F.col("bin") / BINS).alias("features")))
    return np.array(fitted.boundaries), np.array(fitted.predictions)


def score(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label") -> DataFrame:
    """(id, score, predicted) per document: the chance that it would be labelled 1, and 1 where that is at least 0.5.

    ``labels`` holds document ids with ``label`` 0 or 1. Every text is read
    once: its statistics are stored, and fitting and scoring use only those.
    """
    spark = documents.sparkSession
    place = fresh_location(spark, "text-statistics")
    documents.select(F.col(doc_id).alias("id"), text_statistics(F.col(text)).alias("statistics")).write.parquet(place)
    stored = spark.read.parquet(place)
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    labelled = stored.join(known, "id").select("statistics", "label", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("half")).checkpoint()
    if labelled.select("label").distinct().count() < 2:
        return stored.select(F.col("id").alias(doc_id), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    vector = array_to_vector("statistics")
    spread = labelled.agg(Summarizer.mean(vector).alias("mean"), Summarizer.std(vector).alias("deviation")).first()
    cosines = _Cosines(spread["mean"].toArray(), spread["deviation"].toArray())
    halves = _equations(labelled, cosines)
    bounds, chances = _calibration(labelled, cosines, np.array([_solve(half) for half in halves]))
    weights = _solve(halves.sum(axis=0))

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        raw = cosines.of(rows) @ weights
        return pa.array((1 - TIE_SHARE) * np.interp(raw, bounds, chances) + TIE_SHARE * np.clip(raw, 0, 1))

    rated = stored.select(F.col("id").alias(doc_id), scored.asNondeterministic()("statistics").alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
