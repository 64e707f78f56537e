"""Evaluation metrics on hand-worked scores, plus ROC laws on the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridiron.operators import metrics as me
from gridiron.plans import score_log

SCORES = [  # score_id, label, proba_a_wins
    (1, 1, 0.9), (2, 1, 0.7), (3, 0, 0.7), (4, 1, 0.48), (5, 0, 0.47), (6, 0, 0.1),
]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(sid, 7, label, p, 1 if p > 0.5 else 0) for sid, label, p in SCORES]
    return spark.createDataFrame(rows, "score_id long, model_id long, label int, proba_a_wins double, "
                                       "prediction int")


def test_own_decision_metrics(scores):
    acc = me.model_accuracy(scores).first()
    assert acc["n_rows"] == 6 and acc["accuracy"] == pytest.approx(2 / 3)
    assert me.recall(scores).first()["recall"] == pytest.approx(2 / 3)
    assert me.predicted_win_share(scores).first()["share_a"] == pytest.approx(0.5)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in me.confusion_matrix(scores).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}


def test_live_threshold_is_inclusive(scores):
    picks = {r["score_id"]: r["winner"] for r in me.pick_winner(scores).collect()}
    assert [picks[i] for i in range(1, 7)] == ["A", "A", "A", "A", "B", "B"]
    cells = {(r["actual"], r["predicted"]): r["n"] for r in me.threshold_confusion(scores).collect()}
    assert cells == {(1, 1): 3, (0, 1): 1, (1, 0): 0, (0, 0): 2}


def test_roc_points_and_area(scores):
    pts = [(r["fpr"], r["tpr"]) for r in me.roc_curve(scores).orderBy("point").collect()]
    want = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)]
    assert [x for p in pts for x in p] == pytest.approx([x for p in want for x in p])
    assert me.roc_auc(scores).first()["auc"] == pytest.approx(5 / 6)
    assert me.approx_roc_auc(scores).first()["auc"] == pytest.approx(5 / 6)


def test_one_class_model_has_null_rates(spark):
    df = spark.createDataFrame([(1, 9, 1, 0.4, 0), (2, 9, 1, 0.6, 1)],
                               "score_id long, model_id long, label int, proba_a_wins double, prediction int")
    assert all(r["tpr"] is None for r in me.roc_curve(df).collect())
    assert me.roc_auc(df).first()["auc"] is None
    assert me.recall(df).first()["recall"] == pytest.approx(0.5)


def test_roc_is_monotone_and_ends_at_one(spark, sf001):
    curve = score_log.roc_curve(spark, sf001).orderBy("model_id", "point").collect()
    by_model = {}
    for r in curve:
        by_model.setdefault(r["model_id"], []).append(r)
    for rows in by_model.values():
        assert [r["point"] for r in rows] == list(range(len(rows)))
        fpr = [r["fpr"] for r in rows]
        tpr = [r["tpr"] for r in rows]
        assert fpr == sorted(fpr) and tpr == sorted(tpr)
        assert fpr[-1] == pytest.approx(1.0) and tpr[-1] == pytest.approx(1.0)


def test_roc_buckets_do_not_change_the_curve(spark, sf001):
    from gridiron.sources.tables import distinct_scores, read_model_scores
    s = distinct_scores(read_model_scores(spark, sf001))
    a = me.roc_curve(s, buckets=1).orderBy("model_id", "point").collect()
    b = me.roc_curve(s, buckets=4096).orderBy("model_id", "point").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert me.roc_curve(s).filter(F.col("tpr") > 1).count() == 0
