"""Drives, ratings, win chances and forecast checks against simple versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridiron.operators import boxscore as box
from gridiron.operators import matchups as mu
from gridiron.operators import metrics as me
from gridiron.operators import monitoring as mon
from gridiron.operators import ratings as ra
from gridiron.operators import win_chance as wc
from gridiron.sources.feed import clean_plays
from gridiron.sources.tables import distinct_scores, read_model_scores, read_plays

MATCHUPS = "game_id bigint, team_a string, won_a int, season_a int, team_b string, won_b int, season_b int"


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return clean_plays(read_plays(spark, odd_dir)).persist()


@pytest.fixture(scope="module")
def games(clean):
    return mu.matchups(box.team_games(clean)).persist()


def _result(r):
    return 0.5 if r.won_a == r.won_b else float(r.won_a > r.won_b)


def test_ratings_balance_results_and_chances(games):
    rows = [r for r in games.collect() if r.season_a is not None]
    found = {(r.season, r.team): r for r in ra.team_ratings(games).collect()}
    excess, played, opponents = {}, {}, {}
    for r in rows:
        for own, other, result in ((r.team_a, r.team_b, _result(r)), (r.team_b, r.team_a, 1 - _result(r))):
            key = (r.season_a, own)
            rival = found[r.season_a, other].rating
            excess[key] = excess.get(key, 0) + result - 1 / (1 + math.exp(rival - found[key].rating))
            played[key] = played.get(key, 0) + 1
            opponents.setdefault(key, []).append(rival)
    assert set(found) == set(played)
    for key, r in found.items():
        assert (r.rating, r.games) == (pytest.approx(excess[key], abs=1e-7), played[key])
        assert r.opponent_rating == pytest.approx(np.mean(opponents[key]))
    for season in {s for s, _ in found}:
        own = sorted((r for r in found.values() if r.season == season), key=lambda r: r.position)
        assert sum(r.rating for r in own) == pytest.approx(0, abs=1e-7)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert all(a.rating >= b.rating for a, b in zip(own, own[1:]))


def test_ratings_of_very_uneven_pairs(spark):
    rows = [(i, "A", int(i % 1000 > 0), 2010, "B", int(i % 1000 == 0), 2010) for i in range(3000)]  # made-up results
    found = {r.team: r.rating for r in ra.team_ratings(spark.createDataFrame(rows, MATCHUPS)).collect()}
    assert found["A"] == pytest.approx(2997 - 3000 / (1 + math.exp(-2 * found["A"])), abs=1e-5)
    assert found["A"] == pytest.approx(-found["B"])


def test_forecasts_follow_the_weeks(games):
    rows = sorted(games.collect(), key=lambda r: r.game_id)
    found = {r.game_id: r for r in ra.rating_forecasts(games).collect()}
    assert len(found) == len(rows)
    ratings = {}

    def week(r):
        day = dt.datetime.strptime(str(r.game_id)[:8], "%Y%m%d").date()
        return day - dt.timedelta((day.weekday() - 1) % 7)
    for start, played in itertools.groupby(sorted(rows, key=week), week):
        change = {}
        for r in played:
            a, b = ratings.get(r.team_a, 1500), ratings.get(r.team_b, 1500)
            chance = 1 / (1 + 10 ** ((b - a) / 400))
            f = found[r.game_id]
            assert (f.week_start, f.rating_a, f.rating_b, f.proba_a_wins, f.result_a) == (
                start, pytest.approx(a), pytest.approx(b), pytest.approx(chance), _result(r))
            change.setdefault(r.team_a, []).append(_result(r) - chance)
            change.setdefault(r.team_b, []).append(chance - _result(r))
        for team, more in change.items():
            ratings[team] = ratings.get(team, 1500) + 20 * np.mean(more)


def test_win_chances_are_optimal_and_add_up(clean, games):
    rows = wc.win_chance_by_play(clean, games).join(clean.select("play_id", "time_secs"), "play_id").toPandas()
    assert rows["play_id"].is_unique
    x = np.c_[rows["lead"], rows["lead"] / np.sqrt(1 + rows["time_secs"] / 60)]
    train = (rows["part"] == "train").to_numpy()
    x, y = np.c_[np.ones(len(x)), (x - x[train].mean(axis=0)) / x[train].std(axis=0)], rows["label"].to_numpy(float)
    beta = np.zeros(3)
    for _ in range(50):  # Newton's steps on the log loss and half the squared norm
        p = 1 / (1 + np.exp(-x[train] @ beta))
        slope = x[train].T @ (p - y[train]) + [0, *beta[1:]]
        beta -= np.linalg.solve((x[train] * (p * (1 - p))[:, None]).T @ x[train] + np.diag([0, 1, 1]), slope)
    assert np.abs(1 / (1 + np.exp(-x @ beta)) - rows["proba_a_wins"]).max() < 1e-4
    for _, game in rows.sort_values("play_id").groupby("game_id"):
        assert game["proba_a_wins"].iloc[0] + game["swing"].sum() == pytest.approx(game["label"].iloc[0])


def test_settled_forecasts_stood_when_the_game_began(spark, odd_dir, games):
    scores = distinct_scores(read_model_scores(spark, odd_dir)).persist()
    begun = {}
    for r in read_plays(spark, odd_dir).select("play_id", "ingested_at").collect():
        begun[r.play_id // 1000] = min(r.ingested_at, begun.get(r.play_id // 1000, r.ingested_at))
    won, expected, count = {r.game_id: r.won_a for r in games.collect()}, {}, {}
    for r in scores.collect():
        if r.game_id in won and r.proba_a_wins is not None and r.scored_at < begun[r.game_id]:
            key = r.model_id, r.game_id
            count[key] = count.get(key, 0) + 1
            expected[key] = max(expected.get(key, r), r, key=lambda x: (x.scored_at, x.score_id))
    found = {(r.model_id, r.game_id): r for r in mon.settled_forecasts(scores, read_plays(spark, odd_dir), games).collect()}
    assert found and set(found) == set(expected)
    for key, r in found.items():
        last = expected[key]
        right = None if last.prediction is None else int(last.prediction == won[key[1]])
        assert (r.n_scores, r.score_id, r.proba_a_wins, r.won_a, r.correct) == (
            count[key], last.score_id, last.proba_a_wins, won[key[1]], right)


def test_drift_is_the_greatest_gap_between_weeks(spark):
    draw = np.random.default_rng(5)
    weeks = [draw.beta(2, 2, 9000), draw.beta(2, 2, 40), 0.5 + draw.beta(2, 2, 9000) / 1e4, np.full(30, 0.5)]
    rows = [(1, dt.datetime(2015, 9, 8 + 7 * w, 12), float(p)) for w, values in enumerate(weeks) for p in values]
    frame = spark.createDataFrame(rows, "model_id long, scored_at timestamp, proba_a_wins double")
    found = mon.score_drift(frame.repartition(7)).orderBy("week_start").collect()
    assert [r.week_start for r in found] == [dt.date(2015, 9, 8 + 7 * w) for w in range(4)]
    assert found[0].drift is None
    for w, r in enumerate(found):
        assert (r.n_rows, r.mean_proba) == (len(weeks[w]), pytest.approx(weeks[w].mean()))
        assert r.median_proba in weeks[w]
        assert max((weeks[w] < r.median_proba).mean(), (weeks[w] > r.median_proba).mean()) <= 0.51
        if w:
            at, before = np.sort(np.concatenate(weeks[:w + 1])), np.sort(np.concatenate(weeks[:w]))
            gap = np.abs(np.searchsorted(np.sort(weeks[w]), at, "right") / len(weeks[w])
                         - np.searchsorted(before, at, "right") / len(before)).max()
            assert r.drift == pytest.approx(gap, abs=0.008)


def test_ranges_agree_with_redrawn_games(spark):
    draw = np.random.default_rng(6)
    game = np.repeat(np.arange(150), 2)  # two scores of each made-up game
    label = np.repeat(draw.integers(0, 2, 150), 2)
    p = np.round(np.clip(0.35 + 0.3 * label + draw.normal(0, 0.25, 300), 0, 1), 2)
    rows = [(7, int(g), int(y), int(q > 0.5), float(q)) for g, y, q in zip(game, label, p)]
    rows += [(8, g, 1, 1, 0.9) for g in range(40)] + [(9, g, g % 2, 1, g / 30) for g in range(29)]
    frame = spark.createDataFrame(rows, "model_id long, game_id long, label int, prediction int, proba_a_wins double")
    found = {(r.model_id, r.metric): r for r in me.metric_confidence(frame).collect()}
    again = {(r.model_id, r.metric): r for r in me.metric_confidence(frame.repartition(9)).collect()}
    assert found == again

    def auc(y, q):
        gap = q[y == 1][:, None] - q[y == 0][None, :]
        return ((gap > 0) + (gap == 0) / 2).mean()
    redrawn = []
    for _ in range(2000):
        at = (2 * draw.integers(0, 150, 150)[:, None] + [0, 1]).ravel()
        redrawn.append((((p > 0.5) == label)[at].mean(), auc(label[at], p[at])))
    for k, (metric, value) in enumerate((("accuracy", ((p > 0.5) == label).mean()), ("auc", auc(label, p)))):
        r = found[7, metric]
        low, high = np.percentile([x[k] for x in redrawn], [2.5, 97.5])
        assert r.value == pytest.approx(value) and r.n_games == 150
        assert abs(r.low - low) < 0.2 * (high - low) and abs(r.high - high) < 0.2 * (high - low)
    assert found[8, "accuracy"][3:] == (1, 1, 1) and found[8, "auc"][3:] == (None, None, None)
    assert found[9, "accuracy"].value is not None and found[9, "accuracy"][4:] == (None, None)
