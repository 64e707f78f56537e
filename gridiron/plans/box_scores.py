"""Jobs over box scores and season profiles, each a function of
``(spark, data_dir)`` that reads the stored tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import boxscore as box
from gridiron.operators import seasons as sea
from gridiron.functions import columns as C
from gridiron.sources.feed import latest_per_play
from gridiron.sources.tables import read_plays


def _team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return box.team_games(read_plays(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sea.team_seasons(_team_games(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box score per game and team in possession."""
    return _team_games(spark, data_dir)


def play_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play's yards attributed to rushing or passing."""
    return box.play_yards(read_plays(spark, data_dir))


def return_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yards each kick play counts as returned."""
    return box.return_yards(read_plays(spark, data_dir))


def completion_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions over attempts per game and team."""
    return box.completion_pct(read_plays(spark, data_dir))


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win flag per game and team from its own score maxima."""
    return box.win_flag(read_plays(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Made field goals, blocked punts and completions per game and team."""
    return box.outcome_counts(read_plays(spark, data_dir))


def own_penalty_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty yards charged to the team in possession."""
    return box.own_penalty_yards(read_plays(spark, data_dir))


def team_games_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older box score."""
    return box.team_games_basic(read_plays(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game, team, win flag and season."""
    return box.game_results(_team_games(spark, data_dir))


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric play column summed per game, team, date and season."""
    return box.game_totals(read_plays(spark, data_dir))


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season profile per team."""
    return _profiles(spark, data_dir)


def win_rate_by_touchdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the win rate changes with touchdowns scored in a game."""
    return sea.win_rate_by(_team_games(spark, data_dir), "touchdowns")


def win_rate_by_stat(spark: SparkSession, data_dir: str,
                     stats: tuple[str, ...] = ("touchdowns", "sacks_allowed", "safeties")) -> DataFrame:
    """Win rate per value of touchdowns, sacks allowed and safeties."""
    measures = box.live_measures()
    measures["safeties"] = C.sum0("safety")
    games = box.box_score(read_plays(spark, data_dir), measures)
    return sea.win_rate_by_stats(games, list(stats))


def season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games played and won per team and season."""
    return sea.season_record(_team_games(spark, data_dir))


def season_wins_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-game with its team's season win total."""
    return sea.season_wins_per_game(_team_games(spark, data_dir))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons ranked by win rate."""
    return sea.standings(_profiles(spark, data_dir))


def best_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best team-seasons."""
    return sea.best_teams(_profiles(spark, data_dir))


def worst_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst team-seasons."""
    return sea.worst_teams(_profiles(spark, data_dir))


def distinct_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team-seasons among the best and the worst."""
    profiles = _profiles(spark, data_dir).cache()
    return sea.distinct_team_seasons(sea.best_teams(profiles), sea.worst_teams(profiles))


def most_blocked_punts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the first 10,000 team-games, most blocked punts first."""
    return sea.most_blocked_punts(_team_games(spark, data_dir))


def team_games_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores over each play's latest delivery: identical repeats count
    once and a correction replaces the version it corrects (the batch
    counterpart of the live box scores)."""
    return box.team_games(latest_per_play(read_plays(spark, data_dir)))


def team_seasons_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season profiles over each play's latest delivery."""
    return sea.team_seasons(team_games_current(spark, data_dir))
