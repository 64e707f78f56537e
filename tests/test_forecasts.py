"""The season backtest and the weekly standings against direct versions."""

import datetime as dt

import numpy as np

from gridiron.operators.models import season_backtest


def _probabilities(train, label, test):
    """Newton steps on the weighted log loss with half the squared norm."""
    mean, scale = train.mean(axis=0), train.std(axis=0)
    x, new = (np.c_[np.ones(len(part)), (part - mean) / scale] for part in (train, test))
    weight = np.where(label == 1, len(label) / (2 * label.sum()), len(label) / (2 * (1 - label).sum()))
    penalty, beta = np.diag([0.0] + [1.0] * train.shape[1]), np.zeros(train.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (p - label)) + penalty @ beta
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return 1 / (1 + np.exp(-new @ beta))


def test_backtest_learns_from_earlier_seasons_only(spark):
    draw = np.random.default_rng(4)
    season = np.repeat([2009, 2010, 2011], 40)
    x = draw.normal(size=(120, 24))
    label = (x[:, 0] + draw.normal(size=120) > 0.3).astype(float)
    rows = [(i, int(s), float(y), f.tolist()) for i, (s, y, f) in enumerate(zip(season, label, x))]
    games = spark.createDataFrame(rows, "game_id long, season int, label double, features array<double>")
    found = {r.season: r for r in season_backtest(games).collect()}
    assert set(found) == {2010, 2011}
    for year, row in found.items():
        old, now = season < year, season == year
        p, y = _probabilities(x[old], label[old], x[now]), label[now]
        assert (row.n_train, row.n_test, row.share_a) == (old.sum(), 40, y.mean())
        assert row.accuracy == ((p > 0.5) == y).mean()
        assert abs(row.log_loss + np.log(np.where(y == 1, p, 1 - p)).mean()) < 1e-4
