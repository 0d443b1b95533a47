"""Trained quality scores on documents whose labels were not used."""

import random

from pyspark.sql import functions as F

from formdigest.llm import quality_scores, queries

from .helpers import TEXTS, documents


def _area_under_curve(good, bad):
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    rows = queries.quality_predictions(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 100 and _area_under_curve(good, bad) > 0.97
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.96
    assert abs(sum(r.score for r in rows) / len(rows) - len(good) / len(rows)) < 0.03


def test_odd_texts_and_labels(spark):
    pick = random.Random(1)
    texts = [*TEXTS, *[" ".join(pick.choices(["tree", "river"] if i % 2 else ["$$$", "###"], k=30)) for i in range(80)]]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 60)] + [(11, None), (12, 7), (9999, 1)], "doc_id long, label int")
    got = {r.doc_id: r for r in quality_scores.score(docs, labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(got[i].predicted == i % 2 for i in range(60, 90))
    assert got[2].score == got[3].score == got[4].score
    one_kind = quality_scores.score(docs, labels.where(F.col("label") == 1))
    assert {r.score for r in one_kind.collect()} == {0.5}
    assert quality_scores.score(docs.limit(0), labels).count() == 0
