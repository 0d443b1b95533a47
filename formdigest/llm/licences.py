"""Licence statements in documents, found by trained classifiers.

Each short line, and each sentence of a long one, becomes hashed word n-grams. A first logistic regression
on single words tells licence language from everything else; a second one, on
words and word pairs, names the licence family of what is left, with "unknown"
as one of its classes. Both are sparse and trained on the published notices,
parts of them, other prose and a bounded sample of the corpus. The least
probability that counts as known is calibrated on sample paragraphs that were
held out. A prediction is confirmed when enough of the statement's word pairs
occur in its family's templates, or enough of one template occurs in it.

Scoring is made of built-in expressions on the scan's own stage, without a
shuffle. Defined results: NULL, empty and blank texts state no licence; a
statement that occurs twice is reported twice, by line number from 0; an empty
table gives no rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.llm.licence_templates import OTHER_PROSE, TEMPLATES
from formdigest.llm.words import settled
from formdigest.session import work_dir

SLOTS = 4096
SAMPLE_DOCUMENTS = 200
HELD_OUT = 5
SCREEN_FROM = 0.1
CONFIRMED_FROM = 0.5
# Longer lines are paragraphs, in which a licence may take up one sentence.
LINE_CHARS = 120
SENTENCE_END = r"(?<=[.!?])\s+(?=[\p{Lu}\"'(])"
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *TEMPLATES]


def _terms(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def _pairs(terms: Column) -> Column:
    """Each word with the next one; the last word has none."""
    rest = F.slice(terms, 2, F.greatest(F.size(terms) - 1, F.lit(0)))
    return F.slice(F.zip_with(terms, rest, lambda a, b: F.concat_ws(" ", a, b)), 1, F.greatest(F.size(terms) - 1, F.lit(0)))


def _slots(terms: Column) -> Column:
    """The slots of the different terms; repeating a term adds no evidence."""
    return F.transform(F.array_distinct(terms), lambda t: F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int"))


def _numbers(values) -> Column:
    """A constant array that the optimizer folds into one literal."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def _margin(slots: Column, weights: Column, bias: float) -> Column:
    return F.aggregate(slots, F.lit(float(bias)), lambda total, s: total + F.get(weights, s))


@dataclass
class Model:
    screen: LogisticRegressionModel
    families: LogisticRegressionModel
    known_from: float


def _examples(spark: SparkSession, documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(family, terms, pairs, held): whole notices, parts of at least four words, and paragraphs without licence."""
    stated = [(family, sentence) for family, sentences in TEMPLATES.items() for sentence in sentences]
    stated += [(UNKNOWN, sentence) for sentence in OTHER_PROSE]
    known = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps([{"f": f, "s": s} for f, s in stated])), "array<struct<f:string,s:string>>")).alias("x"))
    known = known.select(F.col("x.f").alias("family"), _terms(F.col("x.s")).alias("terms"))
    cut = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2), F.lit(3)))
    known = known.select("family", "terms", cut.alias("cut")).select(
        "family",
        F.when(F.size("terms") < 8, F.col("terms")).otherwise(
            F.slice("terms", F.when(F.col("cut") == 2, F.floor(F.size("terms") / 3).cast("int") + 1).otherwise(1),
                    F.when(F.col("cut") == 1, F.ceil(F.size("terms") * 0.7).cast("int")).otherwise(F.size("terms")))
        ).alias("terms"),
        F.lit(False).alias("held"),
    )
    # Drawn by a hash of the id, so that every run takes the same documents.
    sample = documents.where(F.col(text).isNotNull()).orderBy(F.xxhash64(doc_id), F.xxhash64(text)).limit(SAMPLE_DOCUMENTS)
    lines = sample.select(F.col(text).alias("body"))
    lines = lines.select(F.explode(F.split("body", "\n")).alias("line")).select(_terms(F.col("line")).alias("terms")).where("size(terms) > 0")
    # Sample paragraphs that repeat template wording may state a licence, so they are no examples of "unknown".
    wording = _constant_pairs([s for sentences in TEMPLATES.values() for s in sentences])
    overlap = F.size(F.array_intersect(_pairs(F.col("terms")), wording))
    lines = lines.where(overlap < 3).select(F.lit(UNKNOWN).alias("family"), "terms", (F.pmod(F.xxhash64("terms"), F.lit(HELD_OUT)) == 0).alias("held"))
    return known.unionByName(lines)


def _constant_pairs(sentences: list[str]) -> Column:
    """The word pairs of the sentences, as one constant."""
    joined = F.from_json(F.lit(json.dumps(sentences)), "array<string>")
    return F.array_distinct(F.flatten(F.transform(joined, lambda s: _pairs(_terms(s)))))


def train(spark: SparkSession, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fits both classifiers; the corpus sample has at most ``SAMPLE_DOCUMENTS`` documents."""
    work_dir(spark)
    rows = _examples(spark, documents, doc_id, text)
    family = F.array_position(F.lit(FAMILIES), F.col("family")) - 1
    rows = rows.select(
        family.cast("double").alias("family"), (family > 0).cast("double").alias("stated"), "held",
        _slots(F.col("terms")).cast("array<string>").alias("words"),
        _slots(F.concat("terms", _pairs(F.col("terms")))).cast("array<string>").alias("ngrams"),
    ).repartition(2).checkpoint()
    vocabulary = [str(i) for i in range(SLOTS)]
    for column in ("words", "ngrams"):
        rows = CountVectorizerModel.from_vocabulary(vocabulary, column, f"{column}_counts").transform(rows)
    fitted = rows.where("NOT held")
    options = {"maxIter": 40, "elasticNetParam": 0.5, "standardization": False}
    screen = LogisticRegression(featuresCol="words_counts", labelCol="stated", regParam=0.0005, **options).fit(fitted)
    families = LogisticRegression(featuresCol="ngrams_counts", labelCol="family", family="multinomial", regParam=0.0002, **options).fit(fitted)
    named = _probabilities(rows.where("held").select(F.col("ngrams").cast("array<int>").alias("ngrams")), families)
    highest = named.agg(F.max(F.when(F.col("family") != UNKNOWN, F.col("probability")))).first()[0]
    return Model(screen, families, max(0.5, min(highest or 0.0, 0.9)))


def _probabilities(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Adds the likeliest family of ``ngrams`` and its probability."""
    weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    scored = [
        F.struct(_margin(F.col("ngrams"), _numbers(w), b).alias("margin"), F.lit(name).alias("family"))
        for name, w, b in zip(FAMILIES, weights, bias)
    ]
    rows = rows.withColumn("margins", F.array(*scored)).withColumn("best", F.array_max("margins"))
    total = F.aggregate("margins", F.lit(0.0), lambda t, m: t + F.exp(m["margin"] - F.col("best.margin")))
    return rows.select("*", F.col("best.family").alias("family"), (1 / total).alias("probability")).drop("margins", "best")


def scan(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence statement: id, ``line``, ``family``, ``probability``, ``similarity`` and ``statement``.

    ``family`` is "unknown" where a line shares wording with a licence but no
    family is both probable enough and confirmed by its templates.
    """
    lines = documents.select(F.col(doc_id).alias("id"), F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line", "statement"))
    sentences = F.when(F.length("statement") > LINE_CHARS, F.split("statement", SENTENCE_END)).otherwise(F.array("statement"))
    lines = lines.select("id", "line", F.explode(sentences).alias("statement")).withColumn("terms", _terms(F.col("statement")))
    weights, bias = model.screen.coefficients.toArray(), model.screen.intercept
    margin = F.aggregate(
        F.array_distinct("terms"), F.lit(float(bias)), lambda total, t: total + F.get(_numbers(weights), F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int"))
    )
    lines = lines.withColumn("speaks", settled(1 / (1 + F.exp(-margin)) >= SCREEN_FROM)).where("speaks")
    lines = lines.withColumn("pairs", _pairs(F.col("terms")))
    named = _probabilities(lines.withColumn("ngrams", _slots(F.concat("terms", "pairs"))), model.families)
    alike = F.lit(0.0)
    for family, sentences in TEMPLATES.items():
        shared = F.size(F.array_intersect("pairs", _constant_pairs(list(sentences)))) / F.greatest(F.size(F.array_distinct("pairs")), F.lit(1))
        wordings = [_constant_pairs([sentence]) for sentence in sentences]
        covered = [F.size(F.array_intersect("pairs", wording)) / F.size(wording) for wording in wordings]
        alike = F.when(F.col("family") == family, F.greatest(shared, *covered)).otherwise(alike)
    named = named.withColumn("similarity", alike)
    named = named.withColumn("stated", settled((F.col("family") != UNKNOWN) & (F.col("similarity") > 0))).where("stated")
    sure = (F.col("probability") >= model.known_from) & (F.col("similarity") >= CONFIRMED_FROM)
    return named.select(
        F.col("id").alias(doc_id), "line", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability", "similarity", "statement",
    )
