"""Training the live model anew and storing it if it forecasts better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import models as mo
from gridiron.operators import scoring as sc
from gridiron.plans.features import feature_frame
from gridiron.session import data_tag, work_path
from gridiron.sources import schemas
from gridiron.sources.tables import read_model_versions, read_model_weights, table_path

# By how much the mean log loss must fall for a model to replace the stored one.
LEAST_GAIN = 1e-4


def _tested(test: DataFrame, names: list[str], candidates: dict[str, sc.LinearModel]) -> dict[str, tuple]:
    """Games, accuracy and mean log loss of each candidate, in one pass. Null
    features count as the training mean. Losses come from the logit, so they
    stay finite however sure a model is."""
    won, found = F.col("label") == 1, [F.count(F.lit(1))]
    for model in candidates.values():
        logit = F.lit(model.intercept)
        for name, center, scale, weight in zip(model.features, model.centers, model.scales, model.coefficients):
            x = (F.col("features")[names.index(name)] - F.lit(center)) / F.lit(scale)
            logit = logit + F.lit(weight) * F.coalesce(x, F.lit(0.0))
        wrong = F.when(won, -logit).otherwise(logit)
        found += [F.avg(((logit > 0) == won).cast("double")),
                  F.avg(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong))))]
    n, *values = test.agg(*found).first()
    return {name: (n, *values[2 * k:2 * k + 2]) for k, name in enumerate(candidates)}


def _store(spark: SparkSession, models_dir: str, store_dir: str, model: sc.LinearModel, version: int) -> None:
    """Write ``model`` as a version beside all earlier ones. Its weights come
    first, so no reader finds a version without them."""
    versions = spark.read.schema(schemas.MODEL_VERSIONS).parquet(table_path(models_dir, "model_versions"))
    weights = spark.read.schema(schemas.MODEL_WEIGHTS).parquet(table_path(models_dir, "model_weights"))
    ids = versions.select("model_id").union(weights.select("model_id"))
    model_id = (ids.agg(F.max("model_id")).first()[0] or 0) + 1
    terms = zip(model.features, model.centers, model.scales, model.coefficients)
    new_weights = spark.createDataFrame(
        [(model_id, k + 1, *term) for k, term in enumerate(terms)], schemas.MODEL_WEIGHTS)
    new_version = spark.createDataFrame(
        [(model_id, "logistic", version, model.threshold, model.intercept, len(model.features))],
        "model_id bigint, name string, version int, threshold double, intercept double, n_features int"
    ).withColumn("trained_at", F.current_timestamp())
    same = models_dir.rstrip("/") == store_dir.rstrip("/")
    for name, old, new in (("model_weights", weights, new_weights), ("model_versions", versions, new_version)):
        rows = new if same else old.unionByName(new)
        rows.coalesce(1).write.mode("append" if same else "overwrite").parquet(table_path(store_dir, name))


def retrain_model(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                  store_dir: str | None = None) -> DataFrame:
    """Fit the live model on the training games and compare it with the stored
    one on the others. If it forecasts better, it is stored as the next version
    in ``store_dir``, with all earlier versions as they are in ``models_dir``
    (by default the folder of the plays). One row per candidate."""
    models_dir = models_dir or data_dir
    store_dir = store_dir or work_path(spark, "models", data_tag(models_dir))
    frame = feature_frame(spark, data_dir)
    ts = mo.training_set(frame)
    candidates = {"new": mo.as_linear_model(mo.fit_logistic(ts), ts)}
    versions = read_model_versions(spark, models_dir)
    last = versions.filter("name = 'logistic'").orderBy(F.desc("version"), F.desc("model_id")).first()
    if last:
        candidates["stored"] = sc.load_stored_model(versions, read_model_weights(spark, models_dir), last.model_id)
    tested = _tested(frame.filter("part = 'test'"), ts.names, candidates)
    loss, old_loss = tested["new"][2], tested["stored"][2] if last else None
    better = not last or loss is not None and loss < old_loss - LEAST_GAIN
    version = last.version + 1 if last else 1
    if better:
        _store(spark, models_dir, store_dir, candidates["new"], version)
    rows = [(name, version if name == "new" else version - 1, *tested[name], int((name == "new") == better))
            for name in candidates]
    return spark.createDataFrame(
        rows, "candidate string, version int, n_test bigint, accuracy double, log_loss double, chosen int")
