"""Jobs that fit, compare and explain the game-outcome classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridiron.operators import boxscore as box
from gridiron.operators import explain as ex
from gridiron.functions.ranking import global_positions
from gridiron.operators import features as fe
from gridiron.operators import matchups as mu
from gridiron.operators import metrics as me
from gridiron.operators import models as mo
from gridiron.operators import scoring as sc
from gridiron.operators import variants as va
from gridiron.plans.features import feature_frame, live_tables
from gridiron.plans.pairings import pregame_features
from gridiron.sources.tables import read_plays, read_requests


def live_training_set(spark: SparkSession, data_dir: str) -> mo.TrainingSet:
    """Standardized, weighted 80/20 split of every real game."""
    return mo.training_set(feature_frame(spark, data_dir))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and 24 coefficients of the live balanced L2 logistic model."""
    ts = live_training_set(spark, data_dir)
    return mo.coefficient_table(spark, mo.fit_logistic(ts), ts.names)


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of each standardized feature, largest coefficient first."""
    return mo.odds_ratios(fit_logistic(spark, data_dir))


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the what-if requests with the freshly fitted live model."""
    _, profiles, frame = live_tables(spark, data_dir)
    ts = mo.training_set(frame)
    model = mo.as_linear_model(mo.fit_logistic(ts), ts)
    return sc.score_requests(read_requests(spark, data_dir), profiles, model)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced depth-4 Gini tree: part sizes and accuracies."""
    ts = live_training_set(spark, data_dir)
    return mo.fit_summary("tree", mo.fit_tree(ts), ts)


def fit_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate RBF support-vector classifier: part sizes and accuracies."""
    ts = live_training_set(spark, data_dir)
    return mo.fit_summary("kernel_svm", mo.fit_kernel_svm(ts), ts)


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network with hidden layers of 32 and 16: part sizes and accuracies."""
    ts = live_training_set(spark, data_dir)
    return mo.fit_summary("mlp", mo.fit_mlp(ts), ts)


def _suite(ts: mo.TrainingSet) -> dict[str, object]:
    return {
        "tree": mo.fit_tree(ts),
        "logistic": mo.fit_logistic(ts),
        "kernel_svm": mo.fit_kernel_svm(ts),
        "mlp": mo.fit_mlp(ts),
    }


def _test_scores(models: dict[str, object], ts: mo.TrainingSet) -> DataFrame:
    frames = [mo.scored(m, ts.test, name) for name, m in models.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four classifiers on one split; the logistic model is the
    default. One row per model with its accuracies."""
    ts = live_training_set(spark, data_dir)
    models = _suite(ts)
    summary = None
    for name, model in models.items():
        row = mo.fit_summary(name, model, ts)
        summary = row if summary is None else summary.unionByName(row)
    return summary.withColumn("is_default", F.col("model") == F.lit("logistic"))


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four live fits side by side: games used and accuracy on both
    parts. Every game counts for every model."""
    ts = live_training_set(spark, data_dir)
    rows = [mo.fit_summary(name, model, ts) for name, model in _suite(ts).items()]
    return reduce(DataFrame.unionByName, rows)


def live_model_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the fitted live model, one per held-out game."""
    ts = live_training_set(spark, data_dir)
    scores = mo.scored(mo.fit_logistic(ts), ts.test, "logistic")
    points = me.roc_curve(scores).select(F.col("threshold").alias("proba_a_wins"), "fpr", "tpr")
    placed = global_positions(scores, [F.desc("proba_a_wins"), F.asc("game_id")])
    return placed.join(points, "proba_a_wins").select("game_id", "label", "proba_a_wins", "fpr", "tpr", "position")


def kernel_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, class and calibrated probability of every game."""
    ts = live_training_set(spark, data_dir)
    model = mo.fit_kernel_svm(ts)
    parts = [model.transform(rows).withColumn("part", F.lit(part))
             for part, rows in (("train", ts.train), ("test", ts.test))]
    return parts[0].unionByName(parts[1]).select(
        "game_id", "part", "label", "margin", (F.col("margin") > 0).cast("int").alias("prediction"),
        mo.positive_probability().alias("proba_a_wins"))


def model_accuracy_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part accuracy of each of the four fitted models."""
    ts = live_training_set(spark, data_dir)
    return mo.accuracy_of(_test_scores(_suite(ts), ts)).withColumnRenamed("model_id", "model")


def best_of_runs(spark: SparkSession, data_dir: str, runs: int = 10, refit: bool = False) -> DataFrame:
    """Best network test accuracy over ``runs``. Without ``refit`` one
    fitted network is scored, as re-scoring a fitted model gives the same
    accuracy every time; with it, each run fits with its own seed."""
    ts = live_training_set(spark, data_dir)
    seeds = range(42, 42 + (runs if refit else 1))
    frames = [mo.accuracy_of(mo.scored(mo.fit_mlp(ts, seed=s), ts.test, "mlp"))
              .withColumn("seed", F.lit(s)) for s in seeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy(F.col("model_id").alias("model")).agg(
        F.lit(runs).alias("runs"), F.count(F.lit(1)).alias("fits"),
        F.max("accuracy").alias("best_accuracy"), F.avg("accuracy").alias("mean_accuracy"))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of unweighted trees of depth 2 to 19 on the fixed split."""
    return mo.depth_sweep(live_training_set(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the fitted live tree."""
    ts = live_training_set(spark, data_dir)
    return ex.feature_importance(spark, mo.fit_tree(ts), ts.names)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted live tree's nodes with rules, row counts and classes."""
    ts = live_training_set(spark, data_dir)
    return ex.tree_rules(spark, mo.fit_tree(ts), ts.train, ts.names)


# Same-game measures of the older box score used to explain a team's win
# (the scores themselves are left out).
BOX_SCORE_INPUTS = [
    "interceptions", "fumbles", "touchdowns", "fg_made", "penalty_yards", "punts_blocked",
    "sacks_allowed", "first_downs", "pass_attempts", "rush_attempts", "completions",
    "completion_pct", "total_yards", "season",
]


def box_score_classifier(spark: SparkSession, data_dir: str,
                         depths: tuple[int, ...] = (3, 5)) -> DataFrame:
    """Predict a team's win from the same game's older box score, its
    season and team indicators with unweighted trees. A null input (a team
    without pass attempts has no completion rate) counts as the training
    mean, so every row is used. The split is by game, so both teams of a game share a part."""
    games = box.team_games_basic(read_plays(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    levels = fe.team_levels(games)
    indicators = [F.when(F.col("team") == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)) for lv in levels[1:]]
    values = F.array(*[F.col(c).cast("double") for c in BOX_SCORE_INPUTS], *indicators)
    frame = games.select("game_id", F.col("won").cast("double").alias("label"),
                         values.alias("features"), fe.split_part("game_id").alias("part"))
    ts = mo.training_set(frame, BOX_SCORE_INPUTS + [f"team_{lv}" for lv in levels[1:]])
    out = None
    for d in depths:
        row = mo.fit_summary(f"box_score_tree_{d}", mo.fit_tree(ts, depth=d, weighted=False), ts)
        row = row.withColumn("depth", F.lit(d))
        out = row if out is None else out.unionByName(row)
    return out


def exploration_training_set(spark: SparkSession, data_dir: str) -> mo.TrainingSet:
    """Early seasons: the older box score, each game with every season
    profile of both teams."""
    plays = read_plays(spark, data_dir)
    games = box.team_games_basic(plays).persist(StorageLevel.MEMORY_AND_DISK)
    frame = va.feature_frame(games, va.EXPLORATION, matchups=mu.matchups(box.team_games(plays)))
    return mo.training_set(frame, va.feature_names(va.EXPLORATION))


def exploration_suite(ts: mo.TrainingSet) -> dict[str, object]:
    """The four classifiers as the exploration preset configures them."""
    logistic = mo.logistic_estimator(ts.total_weight, weighted=va.EXPLORATION.weighted_logistic)
    return {
        "tree": mo.fit_tree(ts, depth=va.EXPLORATION.tree_depth),
        "logistic": logistic.fit(ts.train),
        "kernel_svm": mo.fit_kernel_svm(ts),
        "mlp": mo.fit_mlp(ts),
    }


def exploration_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four exploration fits side by side: rows used and accuracy on
    both parts. A row is a game with one profile of each team."""
    ts = exploration_training_set(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        mo.fit_summary(name, model, ts) for name, model in exploration_suite(ts).items()])


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each season's games could be forecast from what both teams
    had shown before them, by a model of all earlier seasons."""
    return mo.season_backtest(pregame_features(spark, data_dir))


def variant_comparison(spark: SparkSession, data_dir: str,
                       variants: tuple[va.Variant, ...] = va.VARIANTS) -> DataFrame:
    """Fit the logistic model and the tree of each preset (live, legacy,
    exploration) and report their test accuracy at the preset's threshold,
    with the feature count and part sizes."""
    plays = read_plays(spark, data_dir)
    frames = []
    for v in variants:
        games = va.box_scores(plays, v).persist(StorageLevel.MEMORY_AND_DISK)
        names = va.feature_names(v)
        ts = mo.training_set(va.feature_frame(games, v), names=names)
        fitted = {
            "logistic": mo.logistic_estimator(ts.total_weight, weighted=v.weighted_logistic).fit(ts.train),
            "tree": mo.fit_tree(ts, depth=v.tree_depth),
        }
        for name, model in fitted.items():
            decided = model.transform(ts.test).select("label", va.decision(v.threshold).alias("pred"))
            frames.append(decided.agg(
                F.count(F.lit(1)).alias("n_test"),
                F.avg((F.col("pred") == F.col("label")).cast("double")).alias("test_accuracy"))
                .select(F.lit(v.name).alias("variant"), F.lit(name).alias("model"),
                        F.lit(len(names)).alias("n_features"), F.lit(v.threshold).alias("threshold"),
                        F.lit(ts.train.count()).cast("bigint").alias("n_train"), "n_test", "test_accuracy"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
