"""Fitted models checked by behaviour: the logistic fit is the penalised
optimum, tree importances and node counts are consistent, and the kernel
and network models learn a boundary a linear model cannot."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.operators import explain as ex
from gridiron.operators import models as mo
from gridiron.plans import training


@pytest.fixture(scope="module")
def live(spark, sf001):
    return training.live_training_set(spark, sf001)


def _arrays(df):
    rows = df.collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.array([r["weight"] for r in rows])
    return x, y, w


def test_logistic_is_the_penalised_optimum(live):
    model = mo.fit_logistic(live)
    x, y, w = _arrays(live.train)
    assert w.sum() == pytest.approx(live.total_weight)
    assert w.sum() == pytest.approx(len(y))  # balanced weights sum to the row count
    p = 1.0 / (1.0 + np.exp(-(x @ model.coefficients.toArray() + model.intercept)))
    grad_w = x.T @ (w * (p - y)) + model.coefficients.toArray()
    grad_b = np.sum(w * (p - y))
    assert np.abs(grad_w).max() < 1e-3
    assert abs(grad_b) < 1e-3


def test_odds_ratio_law(spark, live):
    coefs = mo.coefficient_table(spark, mo.fit_logistic(live), live.names)
    rows = mo.odds_ratios(coefs).collect()
    assert len(rows) == 24
    for r in rows:
        assert r["odds_ratio"] == pytest.approx(math.exp(r["coefficient"]))
        assert (r["odds_ratio"] > 1) == (r["coefficient"] > 0)
    assert [r["rank"] for r in sorted(rows, key=lambda r: -r["coefficient"])] == list(range(1, 25))


def test_tree_importances_and_node_counts(spark, live):
    tree = mo.fit_tree(live)
    imp = ex.feature_importance(spark, tree, live.names).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    nodes = ex.tree_rules(spark, tree, live.train, live.names).collect()
    n_train = live.train.count()
    assert nodes[0]["n_rows"] == n_train
    assert sum(r["n_rows"] for r in nodes if r["is_leaf"]) == n_train
    assert max(r["depth"] for r in nodes) <= 4


def test_null_feature_counts_as_the_training_mean(spark):
    frame = spark.createDataFrame(
        [(1, 1.0, [1.0, None], "train"), (2, 0.0, [0.0, 1.0], "train"), (3, 1.0, [4.0, 3.0], "train"),
         (4, 0.0, [None, None], "test")],
        "game_id long, label double, features array<double>, part string")
    ts = mo.training_set(frame, names=["a", "b"])
    rows = {r["game_id"]: r for r in ts.train.union(ts.test).collect()}
    assert len(rows) == 4
    assert rows[1]["features"][1] == 0 and list(rows[4]["features"]) == [0, 0]
    assert rows[1]["weight"] == 3 / (2 * 2)


def _rings(spark, n=400, seed=3):
    # Made-up points: class 1 inside a circle, class 0 outside it.
    rng = np.random.default_rng(seed)
    pts = rng.uniform(-2, 2, size=(n, 2))
    label = (np.hypot(pts[:, 0], pts[:, 1]) < 1.2).astype(float)
    part = np.where(np.arange(n) % 5 == 0, "test", "train")
    rows = [(i, float(label[i]), [float(pts[i, 0]), float(pts[i, 1])], str(part[i])) for i in range(n)]
    frame = spark.createDataFrame(rows, "game_id long, label double, features array<double>, part string")
    return mo.training_set(frame, names=["x", "y"])


def _test_accuracy(model, ts):
    return mo.accuracy_of(mo.scored(model, ts.test, "m")).first()["accuracy"]


def test_kernel_and_network_learn_a_circle(spark):
    ts = _rings(spark)
    linear = _test_accuracy(mo.fit_logistic(ts), ts)
    svm = _test_accuracy(mo.fit_kernel_svm(ts, n_components=300, gamma=1.0), ts)
    mlp = _test_accuracy(mo.fit_mlp(ts, hidden=(16, 8), max_iter=300), ts)
    assert svm > linear + 0.1
    assert mlp > linear + 0.1
    assert svm > 0.8 and mlp > 0.8


def test_kernel_svm_probabilities_are_calibrated_to_the_margin(spark):
    ts = _rings(spark, n=200)
    scored = mo.scored(mo.fit_kernel_svm(ts, n_components=200, gamma=1.0), ts.test, "svm")
    rows = scored.collect()
    assert all(0.0 <= r["proba_a_wins"] <= 1.0 for r in rows)
    agree = sum(1 for r in rows if (r["proba_a_wins"] >= 0.5) == (r["prediction"] == 1))
    assert agree / len(rows) > 0.9
    assert scored.filter(F.col("prediction").isNull()).count() == 0
