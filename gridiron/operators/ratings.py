"""Team ratings from who beat whom.

Games are added up per pair of teams first. Teams, seasons and weeks don't grow
with the number of plays or games, so neither do these tables, and the
iterative parts run on them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.columns import week_start
from gridiron.functions.ranking import bounded_broadcast
from gridiron.operators.insights import game_day


def result_a() -> Column:
    """Side A's result: 1 if only it has won, 0 if only side B has, else a half."""
    return F.when(F.col("won_a") > F.col("won_b"), 1.0).when(F.col("won_a") < F.col("won_b"), 0.0).otherwise(0.5)


def _balanced(games: np.ndarray, results: np.ndarray, tolerance: float) -> np.ndarray:
    """Ratings that equal each team's results beyond its chances. ``games`` and
    ``results`` are matrices of team against opponent. The ratings minimize a
    convex function, which Newton's steps do, halved where they overshoot."""
    def loss(r: np.ndarray) -> float:
        gap = r[:, None] - r[None, :]
        return (games * np.logaddexp(0, gap)).sum() / 2 - (results * gap).sum() / 2 + (r @ r) / 2

    ratings = np.zeros(len(games))
    while True:
        chance = 1 / (1 + np.exp(ratings[None, :] - ratings[:, None]))
        slope = ratings - (results - games * chance).sum(axis=1)
        bend = -games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(1 - bend.sum(axis=1)) + bend, slope)
        before, size = loss(ratings), 1.0
        while size > 1e-9 and loss(ratings - size * step) > before:
            size /= 2
        ratings = ratings - size * step
        if np.abs(step).max(initial=0.0) <= tolerance or size <= 1e-9:
            return ratings


def team_ratings(matchups: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per season and team. A rating is the sum, over the team's games,
    of its result minus the chance that both ratings gave it, so wins against
    strong teams count for more. ``position`` ranks the teams of a season."""
    sides = F.explode(F.array(
        F.struct(F.col("team_a").alias("team"), F.col("team_b").alias("opponent"), result_a().alias("result")),
        F.struct(F.col("team_b").alias("team"), F.col("team_a").alias("opponent"), (1 - result_a()).alias("result"))))
    pairs = matchups.filter("season_a is not null").select(F.col("season_a").alias("season"), sides.alias("side")).groupBy(
        "season", "side.team", "side.opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("side.result").alias("results"))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(season["team"].unique())
        games, results = (season.pivot(index="team", columns="opponent", values=v).reindex(
            index=teams, columns=teams).fillna(0).to_numpy(float) for v in ("games", "results"))
        ratings, played = _balanced(games, results, tolerance), games.sum(axis=1)
        return pd.DataFrame({
            "season": season["season"].iloc[0], "team": teams, "games": played.astype(int),
            "win_share": results.sum(axis=1) / played, "rating": ratings, "opponent_rating": games @ ratings / played})

    rated = pairs.groupBy("season").applyInPandas(
        rate, "season int, team string, games bigint, win_share double, rating double, opponent_rating double")
    place = Window.partitionBy("season").orderBy(F.desc("rating"), F.asc("team"))
    return rated.withColumn("position", F.row_number().over(place).cast("int"))


def rating_forecasts(matchups: DataFrame, start: float = 1500.0, gain: float = 20.0) -> DataFrame:
    """Side A's chance in each game by the ratings that both teams had before
    the game's week, which starts on a Tuesday. After each week, the rating of
    each team that played changes by ``gain`` times the mean of result minus
    chance over its games of that week."""
    games = matchups.select("game_id", week_start(game_day()).alias("week_start"), "team_a", "team_b",
                            result_a().alias("result_a"))
    pairs = games.filter("week_start is not null").groupBy("week_start", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result_a").alias("results"))

    def follow(weeks: pd.DataFrame) -> pd.DataFrame:
        ratings: dict[str, float] = {}
        before = []
        for week, played in weeks.sort_values(["week_start", "team_a", "team_b"]).groupby("week_start"):
            change: dict[str, list[float]] = {}
            for a, b, n, results in played[["team_a", "team_b", "games", "results"]].itertuples(index=False):
                chance = 1 / (1 + 10 ** ((ratings.get(b, start) - ratings.get(a, start)) / 400))
                for team, more in ((a, results - n * chance), (b, n * chance - results)):
                    sums = change.setdefault(team, [0.0, 0])
                    sums[0], sums[1] = sums[0] + more, sums[1] + n
            before += [(week, team, ratings.get(team, start)) for team in change]
            for team, (more, n) in change.items():
                ratings[team] = ratings.get(team, start) + gain * more / n
        return pd.DataFrame(before, columns=["week_start", "team", "rating"])

    # One row per week and pair of teams, followed in order of time.
    rated = bounded_broadcast(pairs.groupBy().applyInPandas(
        follow, "week_start date, team string, rating double"))
    for side in "ab":
        games = games.join(rated.select("week_start", F.col("team").alias(f"team_{side}"),
                                        F.col("rating").alias(f"rating_{side}")), ["week_start", f"team_{side}"], "left")
    chance = 1 / (1 + F.pow(F.lit(10.0), (F.col("rating_b") - F.col("rating_a")) / 400))
    return games.select("game_id", "week_start", "team_a", "rating_a", "team_b", "rating_b",
                        chance.alias("proba_a_wins"), "result_a")
