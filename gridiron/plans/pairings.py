"""Jobs that pair teams: real games, sampled opponents, hypothetical and
round-robin matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from gridiron.operators import boxscore as box
from gridiron.operators import insights
from gridiron.operators import matchups as mu
from gridiron.operators import seasons as sea
from gridiron.sources import feed
from gridiron.sources.tables import read_plays, read_requests


def _games_and_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Box scores (persisted: both the profiles and the matchups read them,
    and a second scan of the plays would cost far more than keeping one row
    per team-game) and the season profiles built from them."""
    games = box.team_games(read_plays(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return games, sea.team_seasons(games)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season profiles alone (the box scores are read once)."""
    return sea.team_seasons(box.team_games(read_plays(spark, data_dir)))


def game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of each game numbered alphabetically (side 1 is A)."""
    return mu.game_sides(box.team_games(read_plays(spark, data_dir)))


def matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real game: side A and side B with win flags and seasons."""
    return mu.matchups(box.team_games(read_plays(spark, data_dir)))


def season_slice(spark: SparkSession, data_dir: str, cutoff: int = 2011) -> DataFrame:
    """Real matchups of seasons up to the cut-off."""
    return mu.season_slice(matchups(spark, data_dir), cutoff)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real games with both sides' season profiles."""
    games, profiles = _games_and_profiles(spark, data_dir)
    return mu.matchup_features(mu.matchups(games), profiles)


def matchup_features_any_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real games with every season profile of each team."""
    games, profiles = _games_and_profiles(spark, data_dir)
    return mu.matchup_features_any_season(mu.matchups(games), profiles)


def random_opponents(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every team-season against one randomly drawn team-season of another team."""
    profiles = _profiles(spark, data_dir)
    return mu.random_opponents(profiles, seed=seed)


def best_team_candidates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The ten best team-seasons, each against a random other one of the ten."""
    profiles = _profiles(spark, data_dir)
    best = sea.best_teams(profiles)
    return mu.random_opponents(best, seed=seed, columns=("win_rate",))


def hypothetical_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested team pairs with both teams' profiles side by side by rank."""
    profiles = _profiles(spark, data_dir)
    return mu.hypothetical_matchup(read_requests(spark, data_dir), profiles)


def round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of different teams within each season."""
    profiles = _profiles(spark, data_dir)
    return mu.round_robin(profiles)


def stat_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side A minus side B of season measures over same-season pairs."""
    profiles = _profiles(spark, data_dir)
    return mu.stat_differentials(profiles)


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's features from what both teams had played before it in the
    season, over the repaired feed."""
    games = box.team_games(feed.clean_plays(read_plays(spark, data_dir))).persist()
    return insights.pregame_features(games, mu.matchups(games))


def deciding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which box-score measures go with winning, strongest first."""
    return insights.deciding_stats(box.team_games(read_plays(spark, data_dir)))
