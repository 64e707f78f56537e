"""The fitting jobs on a made-up league whose results are known."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.operators import models
from gridiron.operators import scoring as sc
from gridiron.plans import features, jobs, retraining, training
from gridiron.sources import schemas
from gridiron.sources.tables import table_path

TEAMS = ["ABC", "DEF", "GHI", "JKL", "MNO", "PQR", "STU", "VWX"]
STRENGTH = [3, 6, 0, 5, 1, 7, 2, 4]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Plays of 224 games in four seasons. The stronger team always gains more
    yards, scores a touchdown and wins."""
    rows, seq = [], 0
    for season in (2009, 2010, 2011, 2012):
        for i in range(len(TEAMS)):
            for j in range(len(TEAMS)):
                if i == j:
                    continue
                seq += 1
                game = int(f"{season}{10 + seq % 3:02d}{1 + seq % 28:02d}{seq:07d}")
                for k, (team, rival) in enumerate(((i, j), (j, i))):
                    own, won = STRENGTH[team], STRENGTH[team] > STRENGTH[rival]
                    for play in range(3):
                        rows.append({
                            "play_id": game * 1000 + 3 * k + play, "game_id": game, "season": season, "quarter": 1 + play,
                            "time_secs": 3000 - 900 * play, "drive": k + 1, "team": TEAMS[team], "def_team": TEAMS[rival],
                            "play_type": "Pass", "yards_gained": 4 * own + play, "pass_attempt": 1, "rush_attempt": 0,
                            "pass_outcome": "Complete" if play < 1 + own % 3 else "Incomplete Pass", "first_down": play % 2,
                            "touchdown": int(won and play == 2), "interception": int(own < 3 and play == 1), "sack": 0,
                            "fumble": (own + play) % 2, "penalty_yards": 5 * (play == 0), "penalized_team": TEAMS[team],
                            "team_score": 7 if won else 0, "opp_score": 0 if won else 7})
    folder = str(tmp_path_factory.mktemp("league"))
    plays = spark.createDataFrame([tuple(r.get(c) for c in schemas.PLAYS.names) for r in rows], schemas.PLAYS)
    plays.withColumn("ingested_at", F.timestamp_seconds(F.lit(1_400_000_000))).write.parquet(table_path(folder, "plays"))
    asked = [(1, "def", 2009, "STU ", 2010), (2, "GHI", 2012, "PQR", 2012), (3, "PQR", 2012, "???", 2012)]
    spark.createDataFrame([(*r, "app", None) for r in asked], schemas.MATCHUP_REQUESTS).write.parquet(
        table_path(folder, "matchup_requests"))
    for name, schema in (("model_versions", schemas.MODEL_VERSIONS), ("model_weights", schemas.MODEL_WEIGHTS)):
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def parts(spark, league):
    return {r["part"]: r["count"] for r in features.feature_frame(spark, league).groupBy("part").count().collect()}


def test_requests_scored_by_the_fitted_model(spark, league):
    """Probabilities follow from the published coefficients, the scaling and the
    season profiles."""
    terms = {r.feature: r.coefficient for r in training.fit_logistic(spark, league).collect()}
    scaling = {r.feature: (r.center, r.scale) for r in features.standardize(spark, league).collect()}
    profiles = {(r.team, r.season): r for r in features.live_tables(spark, league)[1].collect()}
    intercept = terms.pop("intercept")
    found = {r.request_id: r for r in training.predict_matchups(spark, league).collect()}
    assert set(found) == {1, 2}
    for r in found.values():
        sides = {"a": profiles[r.team_a, r.season_a], "b": profiles[r.team_b, r.season_b]}
        logit = intercept
        for name, weight in terms.items():
            center, scale = scaling[name]
            logit += weight * (sides[name[-1]][name[:-2]] - center) / scale
        assert r.proba_a_wins == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
        assert (r.winner == "A") == (r.proba_a_wins >= 0.48)
    assert found[1].predicted_winner_team == "DEF" and found[2].predicted_winner_team == "PQR"


def test_four_fits_side_by_side(spark, league, parts):
    suite = {r.model: r for r in training.model_suite(spark, league).collect()}
    assert set(suite) == {"tree", "logistic", "kernel_svm", "mlp"}
    assert [name for name, r in suite.items() if r.is_default] == ["logistic"]
    summary = {r.model: r for r in training.fit_summary(spark, league).collect()}
    for name, r in summary.items():
        assert (r.n_train, r.n_test) == (parts["train"], parts["test"])
        assert r.test_accuracy == suite[name].test_accuracy
        for share, n in ((r.train_accuracy, r.n_train), (r.test_accuracy, r.n_test)):
            assert share * n == pytest.approx(round(share * n)) and share > 0.9
    best = training.best_of_runs(spark, league).first()
    assert (best.model, best.runs, best.fits) == ("mlp", 10, 1)
    assert best.best_accuracy == best.mean_accuracy == summary["mlp"].test_accuracy


def test_games_without_a_test_part_count_as_none(spark, league):
    from gridiron.operators import models as mo
    frame = features.feature_frame(spark, league).filter("part = 'train'")
    ts = mo.training_set(frame)
    row = mo.fit_summary("tree", mo.fit_tree(ts), ts).first()
    assert (row.n_test, row.test_accuracy) == (0, None)


def test_trees_of_every_depth(spark, league, parts):
    rows = {r.depth: r for r in training.tree_depth_sweep(spark, league).collect()}
    assert sorted(rows) == list(range(2, 20))
    assert {(r.n_train, r.n_test) for r in rows.values()} == {(parts["train"], parts["test"])}
    assert all(a.train_accuracy <= b.train_accuracy for a, b in zip(rows.values(), list(rows.values())[1:]))
    assert rows[19].train_accuracy == 1


def test_touchdowns_decide_made_up_games(spark, league, parts):
    rows = training.box_score_classifier(spark, league).orderBy("depth").collect()
    assert [(r.model, r.depth) for r in rows] == [("box_score_tree_3", 3), ("box_score_tree_5", 5)]
    for r in rows:
        # Both teams of a game, in the same part.
        assert (r.n_train, r.n_test) == (2 * parts["train"], 2 * parts["test"])
        assert r.train_accuracy == r.test_accuracy == 1


def test_roc_points_of_held_out_games(spark, league, parts):
    rows = training.live_model_roc(spark, league).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, parts["test"] + 1))
    p, y = np.array([r.proba_a_wins for r in rows]), np.array([r.label for r in rows])
    assert (np.diff(p) <= 0).all()
    for r in rows:
        assert r.tpr == pytest.approx((p[y == 1] >= r.proba_a_wins).mean())
        assert r.fpr == pytest.approx((p[y == 0] >= r.proba_a_wins).mean())


def test_prediction_run_forecasts_the_best_teams(spark, league, tmp_path):
    rows = jobs.prediction_run(spark, league, str(tmp_path / "run")).collect()
    assert len(rows) == 10
    for r in rows:
        assert r.predicted_winner_team == (r.team_a if r.winner == "A" else r.team_b)
    stored = spark.read.parquet(str(tmp_path / "run" / "accuracy"))
    assert {r.model_id for r in stored.collect()} == {"tree", "logistic", "kernel_svm", "mlp"}


def test_retraining_stores_a_better_model_once(spark, league, parts, tmp_path):
    store = str(tmp_path / "models")
    first = retraining.retrain_model(spark, league, store_dir=store).collect()
    assert [(r.candidate, r.version, r.n_test, r.chosen) for r in first] == [("new", 1, parts["test"], 1)]
    versions, weights = (spark.read.parquet(table_path(store, n)).collect() for n in ("model_versions", "model_weights"))
    assert [(v.name, v.version, v.threshold, v.n_features) for v in versions] == [("logistic", 1, 0.48, 24)]
    assert sorted(w.position for w in weights) == list(range(1, 25))
    again = {r.candidate: r for r in retraining.retrain_model(spark, league, models_dir=store, store_dir=store).collect()}
    assert (again["new"].version, again["new"].chosen, again["stored"].version, again["stored"].chosen) == (2, 0, 1, 1)
    assert again["stored"].log_loss == pytest.approx(first[0].log_loss)
    assert len(spark.read.parquet(table_path(store, "model_versions")).collect()) == 1

    # A stored model that is always wrong gives way; earlier versions stay.
    spark.createDataFrame([(9, "logistic", 4, 0.5, 50.0, 1, None)], schemas.MODEL_VERSIONS).write.mode("append").parquet(
        table_path(store, "model_versions"))
    spark.createDataFrame([(9, 1, "total_yards_a", 0.0, 1.0, 0.0)], schemas.MODEL_WEIGHTS).write.mode("append").parquet(
        table_path(store, "model_weights"))
    third = {r.candidate: r for r in retraining.retrain_model(spark, league, models_dir=store, store_dir=store).collect()}
    assert (third["new"].version, third["new"].chosen, third["stored"].version) == (5, 1, 4)
    assert math.isfinite(third["stored"].log_loss)
    ids = {r.version: r.model_id for r in spark.read.parquet(table_path(store, "model_versions")).collect()}
    assert sorted(ids) == [1, 4, 5]
    model = sc.load_stored_model(spark.read.parquet(table_path(store, "model_versions")),
                                 spark.read.parquet(table_path(store, "model_weights")), ids[5])
    assert len(model.features) == 24


def test_large_training_parts_are_spread_over_tasks(spark):
    rows = models.sized(spark.range(100_000), 100_000)
    assert rows.rdd.getNumPartitions() >= 5
    assert models.sized(spark.range(2_000), 2_000).rdd.getNumPartitions() == 1
