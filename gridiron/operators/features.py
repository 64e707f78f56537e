"""Model features of real games: the ordered feature array, the
reproducible split, standardisation, class weights and encodings.

Fitting a standardiser or an encoding is a distributed aggregation whose
result is bounded by the number of features or levels; only that small
result (24 centres and scales, or the team codes) reaches the driver, and it
is applied back as literal expressions inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import columns as C
from gridiron.operators.boxscore import TEAM_GAMES_SQL
from gridiron.operators.matchups import MATCHUP_FEATURES_SQL

# The twelve season measures a side contributes, in feature order.
FEATURE_MEASURES = [
    "interceptions", "fumbles", "fg_made", "penalty_yards", "punts_blocked",
    "sacks_allowed", "first_downs", "completion_pct", "total_yards",
    "rushing_yards", "passing_yards", "return_yards_allowed",
]
# The 24 model features: side A's twelve, then side B's.
FEATURE_NAMES = [f"{m}_a" for m in FEATURE_MEASURES] + [f"{m}_b" for m in FEATURE_MEASURES]
N_FEATURES = len(FEATURE_NAMES)

SPLIT_SEED = 42
TEST_PERCENT = 20


def feature_array(names: list[str] = FEATURE_NAMES) -> Column:
    return F.array(*[F.col(n).cast("double") for n in names])


def feature_matrix(matchup_features: DataFrame) -> DataFrame:
    """Label (side A won) and the 24 ordered features of each real game."""
    return matchup_features.select("game_id", F.col("won_a").cast("double").alias("label"),
                                   feature_array().alias("features"))


def split_part(key: str | Column = "game_id", seed: int = SPLIT_SEED,
               test_percent: int = TEST_PERCENT) -> Column:
    """'test' or 'train' from a seeded hash of the game key: the same game
    always lands in the same part, whatever the partitioning."""
    h = C.seeded_hash("split", seed, key)
    return F.when(F.pmod(h, F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train"))


CALIBRATION_FOLDS = 3


def calibration_fold() -> Column:
    """A seeded fold per game; each fold's margins come from a classifier
    fitted on the others."""
    return F.pmod(C.seeded_hash("calibration", SPLIT_SEED, "game_id"), F.lit(CALIBRATION_FOLDS)).cast("int")


def holdout_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return features.select("game_id", split_part("game_id", seed).alias("part"))


def with_part(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return features.withColumn("part", split_part("game_id", seed))


def standardize_stats(train: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """Centre (mean) and scale (population deviation; 1 where it is 0) of
    each feature slot over the training rows, nulls skipped. One global
    aggregation with map-side partial results, then one row per slot."""
    aggs = []
    for k in range(len(names)):
        x = F.col("features")[k]
        aggs += [F.avg(x).alias(f"c{k}"), F.stddev_pop(x).alias(f"s{k}")]
    one = train.agg(*aggs)
    slots = F.explode(F.array(*[
        F.struct(F.lit(k + 1).alias("position"), F.lit(names[k]).alias("feature"),
                 F.col(f"c{k}").alias("center"),
                 F.when(F.col(f"s{k}") == 0, F.lit(1.0)).otherwise(F.col(f"s{k}")).alias("scale"))
        for k in range(len(names))]))
    return one.select(slots.alias("s")).select("s.*")


def collect_stats(stats: DataFrame) -> list[tuple[float | None, float | None]]:
    """The fitted (centre, scale) pairs in slot order; bounded by the
    feature count."""
    rows = stats.orderBy("position").collect()
    return [(r["center"], r["scale"]) for r in rows]


def scaled_array(stats: list[tuple[float | None, float | None]], source: str = "features") -> Column:
    """(x - centre) / scale per slot, with the fitted values as literals."""
    out = []
    for k, (center, scale) in enumerate(stats):
        x = F.col(source)[k]
        out.append((x - F.lit(center).cast("double")) / F.lit(scale).cast("double"))
    return F.array(*out)


def scaled_features(features_with_part: DataFrame,
                    stats: list[tuple[float | None, float | None]]) -> DataFrame:
    """Every game's standardized features with the training part's centre
    and scale (never refitted on test rows)."""
    return features_with_part.select("game_id", "part", "label",
                                     scaled_array(stats).alias("scaled"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: all training rows over twice the class's rows.
    The grouped table has one row per label, so the total is a window over
    at most a handful of rows."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("label", "n_rows",
                         (total.cast("double") / (F.lit(2.0) * F.col("n_rows"))).alias("weight"))


def team_levels(team_games: DataFrame) -> list[str]:
    """Distinct team codes in ascending binary order; bounded by the code
    cardinality."""
    return [r["team"] for r in team_games.select("team").distinct().orderBy("team").collect()]


def one_hot_teams(team_games: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Indicator per team code except the alphabetically first."""
    levels = levels if levels is not None else team_levels(team_games)
    ind = F.array(*[F.when(F.col("team") == F.lit(lv), F.lit(1)).otherwise(F.lit(0))
                    for lv in levels[1:]])
    return team_games.select("game_id", "team", ind.cast("array<int>").alias("indicators"))


def class_balance(features_with_part: DataFrame) -> DataFrame:
    """Label shares overall and in the training part."""
    scoped = features_with_part.select(
        "label", F.explode(F.when(F.col("part") == "train", F.array(F.lit("all"), F.lit("train")))
                           .otherwise(F.array(F.lit("all")))).alias("scope"))
    counts = scoped.groupBy("scope", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("scope"))
    return counts.select("scope", "label", "n_rows",
                         (F.col("n_rows") / total.cast("double")).alias("share"))


def side_feature_means(features: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """Mean of each feature slot over all rows, labelled with its side."""
    one = features.agg(*[F.avg(F.col("features")[k]).alias(f"m{k}") for k in range(len(names))])
    half = len(names) // 2
    rows = F.explode(F.array(*[
        F.struct(F.lit(names[k]).alias("feature"), F.lit("A" if k < half else "B").alias("side"),
                 F.col(f"m{k}").alias("mean"))
        for k in range(len(names))]))
    return one.select(rows.alias("r")).select("r.*")


# ---------------------------------------------------------------- oracles
# DuckDB statements over a ``plays`` view, used by the tests.

FEATURE_MATRIX_SQL = f"""
SELECT game_id, won_a::DOUBLE AS label,
       [{", ".join(f"{n}::DOUBLE" for n in FEATURE_NAMES)}] AS features
FROM ({MATCHUP_FEATURES_SQL}) mf
"""

_PART_SQL = (f"CASE WHEN ('0x' || substr(md5('split:{SPLIT_SEED}:' || CAST(game_id AS VARCHAR)), 1, 8))::BIGINT"
             f" % 100 < {TEST_PERCENT} THEN 'test' ELSE 'train' END")

HOLDOUT_SPLIT_SQL = f"SELECT game_id, {_PART_SQL} AS part FROM ({FEATURE_MATRIX_SQL}) f"

_PARTED_SQL = f"SELECT *, {_PART_SQL} AS part FROM ({FEATURE_MATRIX_SQL}) f"

_TRAIN_SQL = f"SELECT * FROM ({_PARTED_SQL}) p WHERE part = 'train'"

STANDARDIZE_SQL = f"WITH t AS ({_TRAIN_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST({k + 1} AS INTEGER) AS position, '{FEATURE_NAMES[k]}' AS feature, "
    f"avg(features[{k + 1}]) AS center, "
    f"CASE WHEN stddev_pop(features[{k + 1}]) = 0 THEN 1.0 ELSE stddev_pop(features[{k + 1}]) END AS scale "
    f"FROM t"
    for k in range(N_FEATURES))

SCALED_FEATURES_SQL = f"""
WITH st AS ({STANDARDIZE_SQL}), p AS ({_PARTED_SQL}),
u AS (SELECT p.game_id, p.part, p.label, r.k, p.features[r.k] AS x
      FROM p, range(1, {N_FEATURES + 1}) r(k))
SELECT u.game_id, u.part, u.label, list((u.x - st.center) / st.scale ORDER BY u.k) AS scaled
FROM u JOIN st ON st.position = u.k
GROUP BY u.game_id, u.part, u.label
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS ({_TRAIN_SQL}), c AS (SELECT label, count(*) AS n_rows FROM t GROUP BY label)
SELECT label, n_rows, (SELECT count(*) FROM t)::DOUBLE / (2.0 * n_rows) AS weight FROM c
"""

ONE_HOT_TEAMS_SQL = f"""
WITH tg AS ({TEAM_GAMES_SQL}),
lv AS (SELECT list(team ORDER BY team) AS levels FROM (SELECT DISTINCT team FROM tg) d)
SELECT game_id, team,
       CAST(list_transform(list_slice(levels, 2, len(levels)), lambda l: CASE WHEN team = l THEN 1 ELSE 0 END)
            AS INTEGER[]) AS indicators
FROM tg, lv
"""

CLASS_BALANCE_SQL = f"""
WITH p AS ({_PARTED_SQL}),
s AS (SELECT 'all' AS scope, label FROM p UNION ALL SELECT 'train', label FROM p WHERE part = 'train'),
c AS (SELECT scope, label, count(*) AS n_rows FROM s GROUP BY scope, label)
SELECT scope, label, n_rows, n_rows::DOUBLE / sum(n_rows) OVER (PARTITION BY scope) AS share FROM c
"""

SIDE_FEATURE_MEANS_SQL = f"WITH f AS ({FEATURE_MATRIX_SQL}) " + " UNION ALL ".join(
    f"SELECT '{FEATURE_NAMES[k]}' AS feature, '{'A' if k < N_FEATURES // 2 else 'B'}' AS side, "
    f"avg(features[{k + 1}]) AS mean FROM f"
    for k in range(N_FEATURES))
