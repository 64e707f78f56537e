"""Watching stored models: which forecast stood when a game began, and whether
a model's probabilities drift."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.functions.columns import week_start

_SKETCH_SIZE = 4000  # keeps shares within about 0.002
_POINTS = 1000       # values that stand for a distribution when two are compared


def settled_forecasts(scores: DataFrame, plays: DataFrame, matchups: DataFrame) -> DataFrame:
    """Per model and game, the last score made before the first play of the
    game arrived, whether it was right by the feed's own result, and how many
    scores the model had made by then. ``plays`` is the feed as delivered;
    ``scores`` has each score once."""
    begun = plays.groupBy(F.expr("play_id div 1000").alias("game_id")).agg(F.min("ingested_at").alias("begun"))
    games = matchups.select("game_id", "won_a").join(begun, "game_id")
    made = scores.filter("proba_a_wins is not null").join(games, "game_id").filter("scored_at < begun")
    last = made.groupBy("model_id", "game_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.max(F.struct("scored_at", "score_id", "proba_a_wins", "prediction")).alias("last"),
        F.first("won_a").alias("won_a"))
    return last.select("model_id", "game_id", "n_scores", "last.score_id", "last.scored_at", "last.proba_a_wins",
                       "last.prediction", "won_a", (F.col("last.prediction") == F.col("won_a")).cast("int").alias("correct"))


@F.pandas_udf(T.DoubleType())
def _greatest_gap(own: pd.Series, earlier: pd.Series) -> pd.Series:
    """The greatest difference between the shares of two distributions at or
    below the same value. Each is given by values that part it evenly."""
    def gap(one: np.ndarray | None, other: np.ndarray | None) -> float | None:
        if one is None or other is None:
            return None
        at = np.concatenate([one, other])
        return float(np.abs(np.searchsorted(one, at, "right") / len(one)
                            - np.searchsorted(other, at, "right") / len(other)).max())
    return pd.Series([gap(*pair) for pair in zip(own, earlier)], dtype="float64")


def score_drift(scores: DataFrame) -> DataFrame:
    """Each model's probabilities by week, from Tuesday to Monday, against those
    of all its earlier weeks. ``drift`` is the greatest difference between the
    shares of scores up to the same probability, null in the first week.

    A week is kept as a quantile sketch. Sketches of earlier weeks merge, so no
    score is read twice and later weeks change nothing.
    """
    weeks = scores.filter("proba_a_wins is not null").groupBy(
        "model_id", week_start(F.col("scored_at").cast("date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("proba_a_wins").alias("mean_proba"),
        F.percentile_approx("proba_a_wins", 0.5, 10_000).alias("median_proba"),
        F.kll_sketch_agg_double("proba_a_wins", F.lit(_SKETCH_SIZE)).alias("own"))
    order = Window.partitionBy("model_id").orderBy("week_start")
    weeks = weeks.withColumn("earlier", F.when(F.row_number().over(order) > 1, F.kll_merge_agg_double("own").over(
        order.rowsBetween(Window.unboundedPreceding, -1))))
    shares = F.array(*[F.lit((i + 0.5) / _POINTS) for i in range(_POINTS)])
    own, earlier = (F.kll_sketch_get_quantile_double(sketch, shares) for sketch in ("own", "earlier"))
    return weeks.select("model_id", "week_start", "n_rows", "mean_proba", "median_proba",
                        _greatest_gap(own, earlier).alias("drift"))
