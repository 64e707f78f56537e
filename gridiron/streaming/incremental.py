"""Incremental refresh of the stored season profiles.

Each run reads the plays ingested after the stored high-water mark, finds
the games they touch and recomputes those games' box scores from every
play of those games seen so far (a semi-join, no list of keys on the
driver). The stored box-score table is partitioned by season, so only the
seasons of touched games are rewritten; the season profiles of those
seasons are then recomputed from it. The high-water mark is written last:
a run that fails part-way is simply run again, and since every step
replaces rather than adds, nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from gridiron.operators import boxscore as box
from gridiron.operators import seasons as sea
from gridiron.session import checkpoint_root
from gridiron.sources import schemas
from gridiron.sources.feed import finish_write, write_partitions

TEAM_SEASON_COLUMNS = ["team", "season", *sea.PROFILE_COLUMNS]


def _paths(state_dir: str) -> dict[str, str]:
    return {"games": f"{state_dir}/team_games", "seasons": f"{state_dir}/team_seasons",
            "mark": f"{state_dir}/high_water_mark"}


def _read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def high_water_mark(spark: SparkSession, state_dir: str) -> dt.datetime | None:
    mark = _read(spark, _paths(state_dir)["mark"])
    if mark is None:
        return None
    return mark.first()["ingested_at"]


def refresh(spark: SparkSession, plays: DataFrame, state_dir: str,
            until: dt.datetime | None = None) -> bool:
    """Apply the plays ingested after the stored mark (and at or before
    ``until`` when given). Returns False when there was nothing new."""
    checkpoint_root(spark)
    paths = _paths(state_dir)
    mark = high_water_mark(spark, state_dir)
    window = F.lit(True)
    if mark is not None:
        window = window & (F.col("ingested_at") > F.lit(mark))
    seen = plays
    if until is not None:
        window = window & (F.col("ingested_at") <= F.lit(until))
        seen = plays.filter(F.col("ingested_at") <= F.lit(until))
    fresh = plays.filter(window)
    new_mark = fresh.agg(F.max("ingested_at").alias("m")).first()["m"]
    if new_mark is None:
        return False
    seen = seen.filter(F.col("ingested_at") <= F.lit(new_mark))

    touched = (fresh.filter(F.col("game_id").isNotNull()).select("game_id").distinct()
               .persist(StorageLevel.MEMORY_AND_DISK))
    bounds = touched.agg(F.min("game_id").alias("lo"), F.max("game_id").alias("hi")).first()
    if bounds["lo"] is not None:
        # A superset filter on the key range reaches the Parquet scan, where
        # min/max statistics skip row groups of other periods (the feed
        # arrives roughly in time order and game keys start with the date).
        seen = seen.filter(F.col("game_id").between(bounds["lo"], bounds["hi"]))
    recomputed = box.team_games(seen.join(touched, "game_id", "left_semi"))

    finish_write(spark, paths["games"], ["season"])
    stored = _read(spark, paths["games"], schemas.TEAM_GAMES)
    if stored is not None:
        stored = stored.filter(F.col("game_id").isNotNull())
    if stored is None:
        games = recomputed
        touched_seasons = None
    else:
        old = stored.join(touched, "game_id", "left_semi")
        seasons_df = recomputed.select("season").union(old.select("season")).distinct()
        touched_seasons = [r["season"] for r in seasons_df.collect()]  # bounded by seasons
        in_touched = F.col("season").isin([s for s in touched_seasons if s is not None])
        if None in touched_seasons:
            in_touched = in_touched | F.col("season").isNull()
        keep = stored.filter(in_touched).join(touched, "game_id", "left_anti")
        games = keep.unionByName(recomputed)
    games = games.select(*[f.name for f in schemas.TEAM_GAMES.fields])
    if touched_seasons is not None:
        # A key-less row per touched season makes dynamic overwrite replace a
        # season even when its last game moved away; readers skip it.
        marks = spark.createDataFrame([(x,) for x in touched_seasons], "season int")
        games = games.unionByName(marks.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TEAM_GAMES.fields
              if f.name != "season"], "season"))
    games = games.checkpoint(eager=True)
    write_partitions(games, paths["games"], ["season"])

    all_games = (spark.read.schema(schemas.TEAM_GAMES).parquet(paths["games"])
                 .filter(F.col("game_id").isNotNull()))
    # Without stored profiles, as after a run that stopped while it replaced
    # them, those of all seasons are made anew.
    old_profiles = _read(spark, paths["seasons"])
    partly = old_profiles is not None and touched_seasons is not None
    if partly:
        all_games = all_games.filter(F.col("season").isin(
            [s for s in touched_seasons if s is not None]))
    profiles = sea.team_seasons(all_games)
    if partly:
        untouched = old_profiles.filter(~F.col("season").isin(
            [s for s in touched_seasons if s is not None]))
        profiles = untouched.select(*TEAM_SEASON_COLUMNS).unionByName(profiles.select(*TEAM_SEASON_COLUMNS))
    profiles = profiles.select(*TEAM_SEASON_COLUMNS).checkpoint(eager=True)
    profiles.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        paths["seasons"])

    spark.createDataFrame([(new_mark,)], "ingested_at timestamp").write.mode("overwrite").parquet(
        paths["mark"])
    touched.unpersist()
    return True


def read_team_seasons(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(_paths(state_dir)["seasons"]).select(*TEAM_SEASON_COLUMNS)
