"""Readers for the stored tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder). Readers apply the declared schema so columns bind by name and the
scan only reads the columns a query projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, columns bound by name."""
    return spark.read.schema(schema).parquet(path)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "plays"), schemas.PLAYS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "matchup_requests"),
                         schemas.MATCHUP_REQUESTS)


def read_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "model_versions"),
                         schemas.MODEL_VERSIONS)


def read_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-feature scaling and coefficients. Rows equal in
    (model_id, position) are copies, so one is kept per key."""
    weights = read_declared(spark, table_path(data_dir, "model_weights"),
                            schemas.MODEL_WEIGHTS)
    return weights.dropDuplicates(["model_id", "position"])


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "model_scores"),
                         schemas.MODEL_SCORES)


def distinct_scores(scores: DataFrame) -> DataFrame:
    """The score log with each score_id once: rows sharing a score_id are
    identical copies of one delivery."""
    return scores.dropDuplicates(["score_id"])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name in its order, casting each;
    columns the frame lacks become typed nulls."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
