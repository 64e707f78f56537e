"""Fitting and evaluating the game-outcome classifiers with Spark MLlib.

The training table is the real-game feature matrix, standardized with the
training part's centre and population deviation and weighted by balanced
class weights. Fits are data-parallel MLlib jobs over a cached table; only
model parameters, counts and scaler statistics reach the driver.

* Logistic regression: minimises the weighted log-loss sum plus half the
  squared coefficient norm (C = 1). MLlib averages the loss over the total
  weight W, so the equivalent ``regParam`` is 1 / W, with standardization
  off because the inputs are already standardized.
* Decision tree: Gini, depth 4, balanced weights.
* Kernel SVM: an RBF kernel approximated by random Fourier features
  (Rahimi and Recht, 2007), a linear SVM on them, and a logistic fit on
  the margin for probabilities (Platt, 1999).
* Network: hidden layers of 32 and 16 units.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from gridiron.operators import features as fe
from gridiron.operators.scoring import LinearModel

LIVE_THRESHOLD = 0.48


@dataclass
class TrainingSet:
    """Standardized, weighted training and test parts of real games."""

    train: DataFrame   # game_id, label, weight, features (vector)
    test: DataFrame    # game_id, label, weight, features (vector)
    stats: list[tuple[float | None, float | None]]
    names: list[str]
    total_weight: float


def assemble_features(df: DataFrame, source: str) -> DataFrame:
    """The array ``source``, without nulls, as the vector that fits take."""
    return df.select("game_id", "label", "part", array_to_vector(F.col(source)).alias("features"))


def training_set(frame: DataFrame, names: list[str] = fe.FEATURE_NAMES) -> TrainingSet:
    """Standardize ``frame`` (game_id, label, features array, part) with the
    training part's statistics and attach balanced class weights.

    No row is left out: a null feature becomes 0, the training mean.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    stats = fe.collect_stats(fe.standardize_stats(frame.filter(F.col("part") == "train"), names))
    filled = F.transform(fe.scaled_array(stats), lambda x: F.coalesce(x, F.lit(0.0)))
    assembled = assemble_features(frame.withColumn("scaled", filled), "scaled")
    weights = fe.class_weights(assembled.filter(F.col("part") == "train"))
    weight_rows = weights.collect()  # one row per label
    total = float(sum(r["n_rows"] * r["weight"] for r in weight_rows))
    table = F.create_map(*[x for r in weight_rows for x in (F.lit(r["label"]), F.lit(r["weight"]))])
    weighted = assembled.withColumn("weight", F.coalesce(table[F.col("label")], F.lit(1.0)))
    n_train = sum(r["n_rows"] for r in weight_rows)
    train = sized(weighted.filter(F.col("part") == "train").drop("part"), n_train)
    test = sized(weighted.filter(F.col("part") == "test").drop("part"), n_train // 4)
    return TrainingSet(train, test, stats, list(names), total)


ROWS_PER_PARTITION = 20_000


def sized(df: DataFrame, rows: int) -> DataFrame:
    """Cache ``df`` in partitions of about ``ROWS_PER_PARTITION`` rows.
    Every optimizer iteration is one Spark job over the cached rows, so
    partitions sized to the data (not to the shuffle setting) keep small
    fits from paying for hundreds of near-empty tasks per iteration while
    large fits still spread across the cluster."""
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------ fits

def logistic_estimator(total_weight: float, c: float = 1.0, weighted: bool = True,
                       max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegression:
    extra = {"weightCol": "weight"} if weighted else {}
    return LogisticRegression(
        featuresCol="features", labelCol="label",
        regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial", **extra)


def fit_logistic(ts: TrainingSet, c: float = 1.0):
    est = logistic_estimator(ts.total_weight, c)
    return est.fit(ts.train)


def coefficient_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """The intercept (position 0) and one row per coefficient."""
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(k + 1, names[k], float(v)) for k, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def odds_ratios(coefficients: DataFrame) -> DataFrame:
    """Odds ratio per standardized feature, largest coefficient first. The
    table has one row per feature, so the ranking window is bounded."""
    rows = coefficients.filter(F.col("position") > 0)
    w = Window.orderBy(F.desc("coefficient"), F.asc("position"))
    return rows.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                       F.row_number().over(w).cast("int").alias("rank"))


def as_linear_model(model, ts: TrainingSet, threshold: float = LIVE_THRESHOLD) -> LinearModel:
    """A fitted logistic model in the stored-model form used for scoring."""
    return LinearModel(
        features=tuple(ts.names),
        centers=tuple(c for c, _ in ts.stats),
        scales=tuple(s for _, s in ts.stats),
        coefficients=tuple(float(v) for v in model.coefficients.toArray()),
        intercept=float(model.intercept),
        threshold=threshold)


def tree_estimator(depth: int = 4, weighted: bool = True, seed: int = 42,
                   max_bins: int = 256) -> DecisionTreeClassifier:
    extra = {"weightCol": "weight"} if weighted else {}
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth,
                                  impurity="gini", maxBins=max_bins, seed=seed, **extra)


def fit_tree(ts: TrainingSet, depth: int = 4, weighted: bool = True, seed: int = 42):
    return tree_estimator(depth, weighted, seed).fit(ts.train)


def fit_mlp(ts: TrainingSet, hidden: tuple[int, ...] = (32, 16), seed: int = 42, max_iter: int = 1000):
    layers = [len(ts.names), *hidden, 2]
    est = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=layers,
                                         seed=seed, maxIter=max_iter, blockSize=128)
    return est.fit(ts.train)


@dataclass
class KernelSvmModel:
    """Random Fourier features, a linear SVM on them and a Platt calibration."""

    weights: np.ndarray   # D x d projection
    offsets: np.ndarray   # D phases
    svm: object
    platt: object

    def transform(self, df: DataFrame) -> DataFrame:
        feats = random_fourier_features(df, self.weights, self.offsets)
        scored = self.svm.transform(feats)
        margin = vector_to_array(F.col("rawPrediction"))[1]
        with_margin = (scored.withColumn("margin", margin)
                       .withColumn("svm_prediction", F.col("prediction"))
                       .drop("prediction", "probability", "rawPrediction"))
        calibrated = self.platt.transform(
            VectorAssembler(inputCols=["margin"], outputCol="margin_vec").transform(with_margin))
        # The class comes from the margin's sign; the probability from the calibration.
        return (calibrated.drop("prediction").withColumnRenamed("svm_prediction", "prediction")
                .drop("margin_vec", "rff"))


def random_fourier_features(df: DataFrame, weights: np.ndarray, offsets: np.ndarray,
                            source: str = "features", out: str = "rff") -> DataFrame:
    """sqrt(2/D) * cos(W x + b) per row, as one vectorized Arrow batch
    product inside each task; W and b ride along in the function closure
    (D x d doubles)."""
    w = weights.astype(np.float64)
    b = offsets.astype(np.float64)
    scale = math.sqrt(2.0 / w.shape[0])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(x: pd.Series) -> pd.Series:
        mat = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[1]))
        z = scale * np.cos(mat @ w.T + b)
        return pd.Series(list(z))

    arr = vector_to_array(F.col(source))
    return df.withColumn(out, array_to_vector(project(arr))).drop(source).withColumnRenamed(out, "features")


def fit_kernel_svm(ts: TrainingSet, n_components: int = 200, gamma: float | None = None,
                   seed: int = 42, max_iter: int = 100) -> KernelSvmModel:
    """Approximate RBF support-vector classifier with probabilities
    calibrated on margins of games that the classifier had not seen. ``gamma`` defaults to 1 / d, the usual scale for
    standardized inputs."""
    d = len(ts.names)
    gamma = gamma if gamma is not None else 1.0 / d
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, d))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
    train = random_fourier_features(ts.train, weights, offsets).withColumn(
        "fold", fe.calibration_fold()).persist(StorageLevel.MEMORY_AND_DISK)

    def fitted(rows: DataFrame):
        return LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / max(rows.count(), 1),
                         maxIter=max_iter, standardization=False).fit(rows)

    def without(fold: int | None):
        """The classifier of all folds but one; none if one class is left."""
        seen = train if fold is None else train.filter(F.col("fold") != fold)
        if fold is not None and seen.select("label").distinct().count() < 2:
            return None
        return fitted(seen)

    # Independent fits of many short jobs each, so they run side by side.
    with ThreadPoolExecutor(max_workers=fe.CALIBRATION_FOLDS + 1) as pool:
        svm, *others = pool.map(without, [None, *range(fe.CALIBRATION_FOLDS)])
    unseen = [(other, train.filter(F.col("fold") == fold)) for fold, other in enumerate(others) if other is not None]
    # Too few games to leave any out: calibrate on those that were fitted.
    held_out = reduce(DataFrame.unionByName, [
        model.transform(part).select("label", vector_to_array(F.col("rawPrediction"))[1].alias("margin"))
        for model, part in unseen or [(svm, train)]])
    margins = held_out.withColumn("margin_vec", array_to_vector(F.array("margin")))
    platt = LogisticRegression(featuresCol="margin_vec", labelCol="label", regParam=0.0,
                               maxIter=100).fit(margins)
    train.unpersist()
    return KernelSvmModel(weights, offsets, svm, platt)


# ------------------------------------------------------------ evaluation

def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def scored(model, df: DataFrame, name: str) -> DataFrame:
    """model_id-free score rows (model, game_id, label, prediction, proba)
    ready for the metric operators."""
    out = model.transform(df)
    return out.select(F.lit(name).alias("model_id"), "game_id", "label",
                      F.col("prediction").cast("int").alias("prediction"),
                      positive_probability().alias("proba_a_wins"))


def accuracy_of(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def fit_summary(name: str, model, ts: TrainingSet) -> DataFrame:
    """One row: model name, part sizes, and train and test accuracy."""
    tr = accuracy_of(scored(model, ts.train, name)).select(
        "model_id", F.col("n_rows").alias("n_train"), F.col("accuracy").alias("train_accuracy"))
    te = accuracy_of(scored(model, ts.test, name)).select(
        "model_id", F.col("n_rows").alias("n_test"), F.col("accuracy").alias("test_accuracy"))
    return tr.join(te, "model_id", "full").select(
        F.col("model_id").alias("model"), *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_test")],
        "train_accuracy", "test_accuracy")


def season_backtest(games: DataFrame, parallelism: int = 4) -> DataFrame:
    """Test the logistic model on each season but the earliest, trained on
    all games of the seasons before it.

    ``games`` has game_id, season, label and the features array. One row per
    tested season: games in both parts, the share that side A won, accuracy at
    one half and mean log loss, both null if the training games share one
    label. Games without a season are left out.
    """
    games = games.select("game_id", "season", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    seasons = [r[0] for r in games.select("season").dropna().distinct().orderBy("season").collect()]

    def tested(season: int) -> DataFrame:
        part = F.when(F.col("season") < season, "train").when(F.col("season") == season, "test")
        ts = training_set(games.withColumn("part", part).dropna(subset=["part"]))
        n_train, labels = ts.train.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
        p = F.lit(None).cast("double")
        rows = ts.test
        if labels == 2:
            rows, p = fit_logistic(ts).transform(rows), positive_probability()
        rows = rows.select("label", p.alias("p"))
        return rows.agg(
            F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("share_a"),
            F.avg(((F.col("p") > 0.5) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
            F.avg(-F.log(F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")))).alias("log_loss")
        ).select(F.lit(season).cast("int").alias("season"), F.lit(n_train).cast("bigint").alias("n_train"),
                 "n_test", "share_a", "accuracy", "log_loss")

    empty = games.sparkSession.createDataFrame(
        [], "season int, n_train bigint, n_test bigint, share_a double, accuracy double, log_loss double")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(tested, seasons[1:]), empty)


def depth_sweep(ts: TrainingSet, depths: range = range(2, 20), weighted: bool = False,
                parallelism: int = 4) -> DataFrame:
    """Train and test accuracy of trees of each depth on the fixed split.
    Fits run concurrently as independent Spark jobs."""
    def run(depth: int) -> DataFrame:
        model = tree_estimator(depth, weighted).fit(ts.train)
        return fit_summary(f"tree_depth_{depth}", model, ts).withColumn("depth", F.lit(depth))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        frames = list(pool.map(run, depths))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("depth").cast("int").alias("depth"), "n_train", "n_test",
                      "train_accuracy", "test_accuracy")
