"""Jobs over the log of pre-game win probabilities and later outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import insights
from gridiron.operators import metrics as me
from gridiron.sources.tables import distinct_scores, read_model_scores, read_model_versions


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_scores(read_model_scores(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model's own class decisions."""
    return me.model_accuracy(_scores(spark, data_dir))


def predicted_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of games each model gives to side A and to side B."""
    return me.predicted_win_share(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class per model."""
    return me.confusion_matrix(_scores(spark, data_dir))


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of side-A wins each model called correctly."""
    return me.recall(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model at every distinct probability."""
    return me.roc_curve(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each model's ROC curve."""
    return me.roc_auc(_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each model's ROC curve from binned scores."""
    return me.approx_roc_auc(_scores(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation row per known model with scores."""
    return me.holdout_metrics(_scores(spark, data_dir).cache(), read_model_versions(spark, data_dir))


def threshold_confusion(spark: SparkSession, data_dir: str,
                        threshold: float = me.LIVE_THRESHOLD) -> DataFrame:
    """Confusion counts when side A is picked at the live threshold."""
    return me.threshold_confusion(_scores(spark, data_dir), threshold)


def pick_winner(spark: SparkSession, data_dir: str, threshold: float = me.LIVE_THRESHOLD) -> DataFrame:
    """Side pick of each logged probability at the live threshold."""
    return me.pick_winner(_scores(spark, data_dir), threshold)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often side A really won at each level of win probability."""
    return insights.probability_calibration(_scores(spark, data_dir))
