"""Jobs that prepare model features of real games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridiron.operators import boxscore as box
from gridiron.operators import features as fe
from gridiron.operators import matchups as mu
from gridiron.operators import seasons as sea
from gridiron.sources.tables import read_plays


def live_tables(spark: SparkSession, data_dir: str,
                seed: int = fe.SPLIT_SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Box scores (persisted, as both the profiles and the matchups read
    them), season profiles, and the feature frame of every real game
    (game_id, label, features, part)."""
    games = box.team_games(read_plays(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    profiles = sea.team_seasons(games)
    mf = mu.matchup_features(mu.matchups(games), profiles)
    return games, profiles, fe.with_part(fe.feature_matrix(mf), seed)


def feature_frame(spark: SparkSession, data_dir: str, seed: int = fe.SPLIT_SEED) -> DataFrame:
    """game_id, label, features and part of every real game."""
    return live_tables(spark, data_dir, seed)[2]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 24 ordered features of each real game."""
    return feature_frame(spark, data_dir).drop("part")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of real games by game."""
    return feature_frame(spark, data_dir).select("game_id", "part")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-part centre and scale of each feature."""
    frame = feature_frame(spark, data_dir)
    return fe.standardize_stats(frame.filter(F.col("part") == "train"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized features of every real game, both parts."""
    frame = feature_frame(spark, data_dir).cache()
    stats = fe.collect_stats(fe.standardize_stats(frame.filter(F.col("part") == "train")))
    return fe.scaled_features(frame, stats)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training part."""
    frame = feature_frame(spark, data_dir)
    return fe.class_weights(frame.filter(F.col("part") == "train"))


def one_hot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator encoding of the team of each team-game."""
    games = box.team_games(read_plays(spark, data_dir)).cache()
    return fe.one_hot_teams(games)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often side A wins, overall and in the training part."""
    return fe.class_balance(feature_frame(spark, data_dir))


def side_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature for side A and side B."""
    return fe.side_feature_means(feature_frame(spark, data_dir))
