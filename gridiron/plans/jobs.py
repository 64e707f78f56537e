"""End-to-end jobs: the live prediction run, its report, and the
exploration run over early seasons.

The reports are long tables of (section, item, value, detail) so that
results of different shapes (rates by value, accuracies, confusion cells,
importances, odds ratios, labelled predictions) travel in one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridiron.functions.ranking import bounded_broadcast
from gridiron.operators import boxscore as box
from gridiron.operators import explain as ex
from gridiron.operators import features as fe
from gridiron.operators import matchups as mu
from gridiron.operators import metrics as me
from gridiron.operators import models as mo
from gridiron.operators import profile as pr
from gridiron.operators import scoring as sc
from gridiron.operators import seasons as sea
from gridiron.operators import variants as va
from gridiron.plans import training as tr
from gridiron.session import data_tag, work_path
from gridiron.sources.tables import read_plays

PREDICTION_COLUMNS = ["team_a", "season_a", "team_b", "season_b", "proba_a_wins", "winner",
                      "predicted_winner_team"]


def _report(section: str, item: Column, value: Column, detail: Column | None = None) -> list[Column]:
    return [F.lit(section).alias("section"), item.cast("string").alias("item"),
            value.cast("double").alias("value"),
            (detail if detail is not None else F.lit(None)).cast("string").alias("detail")]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def candidate_rows(profiles: DataFrame, picked: DataFrame) -> DataFrame:
    """Full season profiles of the picked (team, season) rows."""
    keys = bounded_broadcast(picked.select("team", "season"), 10_000)
    return profiles.join(keys, ["team", "season"])


def score_candidates(candidates: DataFrame, model: sc.LinearModel) -> DataFrame:
    return sc.score(candidates, model).select(*PREDICTION_COLUMNS)


class LiveRun:
    """The live job's intermediate results, built once and reused."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 42):
        plays = read_plays(spark, data_dir)
        self.spark = spark
        self.games = box.team_games(plays).persist(StorageLevel.MEMORY_AND_DISK)
        self.profiles = sea.team_seasons(self.games).persist(StorageLevel.MEMORY_AND_DISK)
        matchups = mu.matchups(self.games)
        frame = fe.with_part(fe.feature_matrix(mu.matchup_features(matchups, self.profiles)), seed)
        self.ts = mo.training_set(frame)
        self.models = {
            "tree": mo.fit_tree(self.ts),
            "logistic": mo.fit_logistic(self.ts),
            "kernel_svm": mo.fit_kernel_svm(self.ts),
            "mlp": mo.fit_mlp(self.ts),
        }
        self.live = mo.as_linear_model(self.models["logistic"], self.ts)
        best = sea.best_teams(self.profiles)
        rows = candidate_rows(self.profiles, best)
        self.candidates = mu.random_opponents(rows, seed=seed, columns=tuple(sea.PROFILE_COLUMNS))

    def test_scores(self) -> DataFrame:
        return _union([mo.scored(m, self.ts.test, name) for name, m in self.models.items()])

    def predictions(self) -> DataFrame:
        return score_candidates(self.candidates, self.live)


def prediction_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plays to box scores, profiles, matchups, split, scaling, four fits,
    test accuracies (written beside the output) and the live model's
    predictions for the ten best team-seasons against drawn opponents."""
    out_dir = out_dir or work_path(spark, "prediction_run", data_tag(data_dir))
    run = LiveRun(spark, data_dir)
    mo.accuracy_of(run.test_scores()).write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    predictions = run.predictions().persist(StorageLevel.MEMORY_AND_DISK)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return predictions


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report over the live job: win rate by touchdowns, test accuracies,
    recall, tree depth sweep, tree importances and rules, the logistic
    model's confusion cells, ROC area and points, labelled predictions and odds
    ratios."""
    run = LiveRun(spark, data_dir)
    scores = run.test_scores().persist(StorageLevel.MEMORY_AND_DISK)
    logistic = scores.filter(F.col("model_id") == "logistic")
    by_td = sea.win_rate_by(run.games, "touchdowns")
    parts = [
        by_td.select(*_report("win_rate_by_touchdowns", F.col("touchdowns"), F.col("win_rate"),
                              F.col("games"))),
        mo.accuracy_of(scores).select(*_report("test_accuracy", F.col("model_id"), F.col("accuracy"),
                                               F.col("n_rows"))),
        me.recall(scores).select(*_report("recall", F.col("model_id"), F.col("recall"))),
        mo.depth_sweep(run.ts).select(*_report("tree_depth_sweep", F.col("depth"),
                                               F.col("test_accuracy"), F.col("train_accuracy"))),
        ex.feature_importance(spark, run.models["tree"], run.ts.names).select(
            *_report("tree_importance", F.col("feature"), F.col("importance"))),
        ex.tree_rules(spark, run.models["tree"], run.ts.train, run.ts.names).select(
            *_report("tree_rules", F.col("node_id"), F.col("n_rows"), F.col("rule"))),
        me.confusion_matrix(logistic).select(*_report(
            "confusion", F.format_string("actual=%d predicted=%d", "actual", "predicted"), F.col("n"))),
        me.roc_auc(logistic).select(*_report("roc_auc", F.col("model_id"), F.col("auc"))),
        me.roc_curve(logistic).select(*_report("roc_curve", F.col("fpr"), F.col("tpr"), F.col("threshold"))),
        sc.matchup_labels(run.predictions().withColumn("request_id", F.lit(None).cast("bigint")))
        .select(*_report("predictions", F.col("matchup"), F.col("proba_a_wins"),
                         F.col("predicted_winner_team"))),
        mo.odds_ratios(mo.coefficient_table(spark, run.models["logistic"], run.ts.names)).select(
            *_report("odds_ratios", F.col("feature"), F.col("odds_ratio"), F.col("coefficient"))),
    ]
    return _union(parts)


def exploration_run(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exploration over early seasons: profile the plays, fit the exploration
    models on the older box score joined to every season profile, draw
    opponents for the best and worst early team-seasons and score these
    matchups with the logistic model."""
    plays = read_plays(spark, data_dir)
    ts = tr.exploration_training_set(spark, data_dir)
    models = tr.exploration_suite(ts)
    basic = box.team_games_basic(plays).filter(F.col("season") <= va.EXPLORATION.train_cutoff)
    profiles = va.season_means(basic, va.EXPLORATION.measures).persist(StorageLevel.MEMORY_AND_DISK)
    drawn = _union([
        mu.random_opponents(candidate_rows(profiles, picked), seed=seed, columns=va.EXPLORATION.measures)
        .withColumn("group", F.lit(group))
        for group, picked in (("best", sea.best_teams(profiles)), ("worst", sea.worst_teams(profiles)))])
    scored = sc.score(drawn, mo.as_linear_model(models["logistic"], ts, threshold=va.EXPLORATION.threshold))
    parts = [
        pr.profile_numeric(plays).select(*_report("profile_mean", F.col("column_name"), F.col("mean"),
                                                  F.col("n"))),
        basic.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.avg("completion_pct").alias("m")).select(
            *_report("basic_box_score", F.col("season"), F.col("m"), F.col("n"))),
        _union([mo.accuracy_of(mo.scored(m, ts.test, name)) for name, m in models.items()]).select(
            *_report("early_test_accuracy", F.col("model_id"), F.col("accuracy"), F.col("n_rows"))),
        mo.coefficient_table(spark, models["logistic"], ts.names).select(
            *_report("early_coefficients", F.col("feature"), F.col("coefficient"))),
        scored.select(*_report(
            "drawn_matchups",
            F.format_string("%s (%d) vs %s (%d)", "team_a", "season_a", "team_b", "season_b"),
            F.col("proba_a_wins"), F.concat_ws(":", F.col("group"), F.col("winner")))),
    ]
    return _union(parts)
