"""Quality scores tell labelled documents apart that they were not trained on."""

import os

import numpy as np

from hemaflow.llm.quality import MEASURES, THRESHOLD, fit_pairs, score_quality, train_quality
from hemaflow.llm.queries import document_quality


def test_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    worse = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.99 and np.mean(worse) < 0.03
    assert all((r.score >= THRESHOLD) == r.predicted for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (3, "a b"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    model = train_quality(docs, labels)  # one kind of label only: nothing to learn
    assert all(r.quality_score > THRESHOLD for r in score_quality(docs, model).collect())
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).collect() == []


def test_worths_follow_the_preferred_measure():
    rows = np.random.default_rng(1).normal(size=(400, MEASURES))
    good = rows[:, 3] > -0.5
    scores = fit_pairs(rows, good).score(rows)
    assert np.mean((scores >= THRESHOLD) == good) > 0.95
