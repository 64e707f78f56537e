"""Jobs that answer what-if matchup requests with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import boxscore as box
from gridiron.operators import scoring as sc
from gridiron.operators import seasons as sea
from gridiron.session import data_tag, work_path
from gridiron.sources import schemas
from gridiron.sources.csv_io import read_csv, write_csv
from gridiron.sources.tables import (read_model_versions, read_model_weights, read_plays,
                                     read_requests)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sea.team_seasons(box.team_games(read_plays(spark, data_dir)))


def _model(spark: SparkSession, data_dir: str, model_id: int) -> sc.LinearModel:
    return sc.load_stored_model(read_model_versions(spark, data_dir),
                                read_model_weights(spark, data_dir), model_id)


def score_requests(spark: SparkSession, data_dir: str,
                   model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Side A's win probability for each scorable request."""
    return sc.score_requests(read_requests(spark, data_dir), _profiles(spark, data_dir),
                             _model(spark, data_dir, model_id))


def quarantine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, with a reason."""
    return sc.quarantine_requests(read_requests(spark, data_dir), _profiles(spark, data_dir))


def matchup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label per scored request."""
    return sc.matchup_labels(score_requests(spark, data_dir))


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests, most likely side-A wins first."""
    return sc.ranked_predictions(score_requests(spark, data_dir))


def predict_wide(spark: SparkSession, data_dir: str, model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Scored requests with every request column and the raw inputs."""
    return sc.predict_wide(read_requests(spark, data_dir), _profiles(spark, data_dir),
                           _model(spark, data_dir, model_id))


def predict_trace(spark: SparkSession, data_dir: str, model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Per request and input: raw, scaled and logit contribution."""
    return sc.predict_trace(read_requests(spark, data_dir), _profiles(spark, data_dir),
                            _model(spark, data_dir, model_id))


def predict_batch_scaled(spark: SparkSession, data_dir: str,
                         model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Scoring with centre and scale refitted on the scored batch."""
    return sc.predict_batch_scaled(read_requests(spark, data_dir), _profiles(spark, data_dir),
                                   _model(spark, data_dir, model_id))


def stored_odds_ratios(spark: SparkSession, data_dir: str,
                       model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Coefficient and odds ratio of each input of a stored model."""
    return sc.stored_odds_ratios(read_model_weights(spark, data_dir), model_id)


def predictions_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "predictions", data_tag(data_dir))


def write_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the requests and write them as a headed CSV folder, replacing
    earlier output; returns the rows written."""
    out_path = out_path or predictions_path(spark, data_dir)
    scored = score_requests(spark, data_dir).cache()
    write_csv(scored, out_path)
    return scored


def reload_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the predictions, then read the folder back with the declared
    schema bound by header name."""
    out_path = out_path or predictions_path(spark, data_dir)
    write_predictions(spark, data_dir, out_path)
    return read_csv(spark, out_path, schemas.PREDICTIONS)


def request_scoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        model_id: int = sc.DEFAULT_MODEL_ID) -> DataFrame:
    """Batch job: read requests with the declared schema, set aside the
    unscorable ones with a reason, score the rest with the stored model and
    write the predictions CSV. Side outputs go below ``out_dir``:
    ``quarantine`` (Parquet) and ``predictions`` (CSV), both overwritten."""
    out_dir = out_dir or work_path(spark, "request_scoring", data_tag(data_dir))
    requests = read_requests(spark, data_dir).cache()
    profiles = _profiles(spark, data_dir).cache()
    model = _model(spark, data_dir, model_id)
    quarantined = sc.quarantine_requests(requests, profiles)
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    scored = sc.score_requests(requests, profiles, model).cache()
    write_csv(scored, f"{out_dir}/predictions")
    return scored
