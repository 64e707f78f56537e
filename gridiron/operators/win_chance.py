"""Side A's chance to win at every play of a game."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridiron.operators import features as fe
from gridiron.operators import models as mo


def win_chance_by_play(plays: DataFrame, matchups: DataFrame) -> DataFrame:
    """The chance after each play of the repaired feed, and ``swing``, how much
    the play changed it.

    A logistic model of the lead, alone and by the time that is left, is fitted
    on the plays of training games. Plays without a score or a time are left
    out. The last play's swing leads to the result, so a game's first chance
    and its swings add up to it. Chances are null if one side has won all
    training games.
    """
    own = F.when(F.col("team") == F.col("team_a"), 1).when(F.col("team") == F.col("team_b"), -1)
    joined = plays.join(matchups.select("game_id", "team_a", "team_b", "won_a"), "game_id").withColumn("own", own)
    lead = F.col("own") * (F.col("team_score") - F.col("opp_score"))
    rows = joined.filter("own is not null and time_secs >= 0").select(
        "play_id", "game_id", fe.split_part("game_id").alias("part"), F.col("won_a").cast("int").alias("label"),
        lead.cast("int").alias("lead"),
        F.array(lead.cast("double"), lead / F.sqrt(1 + F.col("time_secs") / 60)).alias("features"))
    rows = rows.filter("lead is not null").persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter("part = 'train'")
    n, labels = train.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    chance = F.lit(None).cast("double")
    if labels == 2:
        stats = fe.collect_stats(fe.standardize_stats(train, ["lead", "lead_by_time"]))
        scaled = fe.scaled_array(stats)
        fitted = mo.logistic_estimator(n, weighted=False).fit(mo.sized(
            train.select(F.col("label").cast("double").alias("label"), array_to_vector(scaled).alias("features")), n))
        logit = fitted.intercept + sum(F.lit(float(w)) * scaled[k] for k, w in enumerate(fitted.coefficients))
        chance = 1 / (1 + F.exp(-logit))
    after = F.lead("proba_a_wins").over(Window.partitionBy("game_id").orderBy("play_id"))
    return rows.withColumn("proba_a_wins", chance).select(
        "play_id", "game_id", "part", "label", "lead", "proba_a_wins",
        (F.coalesce(after, F.col("label").cast("double")) - F.col("proba_a_wins")).alias("swing"))
