"""Jobs that keep stored tables current as plays arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridiron.session import data_tag, work_path
from gridiron.sources.tables import read_plays
from gridiron.streaming import incremental


def incremental_team_seasons(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             until: dt.datetime | None = None) -> DataFrame:
    """Refresh the stored season profiles from the plays ingested since the
    last run (up to ``until``), then return the stored table."""
    state_dir = state_dir or work_path(spark, "incremental_team_seasons", data_tag(data_dir))
    incremental.refresh(spark, read_plays(spark, data_dir), state_dir, until)
    return incremental.read_team_seasons(spark, state_dir)
