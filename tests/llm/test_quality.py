"""Quality scores: held-out accuracy, and odd texts."""

import os

import numpy as np

from ledgerlens.llm import jobs, quality


def auc(scores, labels):
    rank = np.argsort(np.argsort(scores))
    good = labels == 1
    return (rank[good].sum() - good.sum() * (good.sum() - 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect()}
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    truth = np.array([labels[r.doc_id] for r in rows])
    right = np.array([r.predicted for r in rows]) == truth
    assert auc(np.array([r.score for r in rows]), truth) > 0.97
    assert right[truth == 1].mean() > 0.97 and right[truth == 0].mean() > 0.8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a " * 300000, 5), (None, "b", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (9, 0), (None, 1)], "doc_id long, quality int")
    weights = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, weights).collect()}
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores.values())
    assert quality.score(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0
