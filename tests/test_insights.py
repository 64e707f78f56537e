"""Reports on deciding measures and pre-game form, the repaired feed, and
stored state that outlives a stopped run."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from gridiron.operators import metrics as me
from gridiron.plans import box_scores
from gridiron.session import data_tag
from gridiron.sources import feed
from gridiron.sources.tables import read_plays
from gridiron.streaming import incremental
from oracle import assert_same


def test_roc_area_of_billions_of_scores(spark, monkeypatch):
    counts = spark.createDataFrame([(1, 0.9, 3 * 10**9, 10**9), (1, 0.1, 10**9, 3 * 10**9)],
                                   "model_id long, threshold double, pos long, neg long")
    monkeypatch.setattr(me, "threshold_counts", lambda scores: counts)
    assert me.roc_auc(None).first().auc == pytest.approx(0.75)


def test_tag_of_a_uri_ignores_the_working_directory(tmp_path, monkeypatch):
    tags = set()
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
        monkeypatch.chdir(tmp_path / name)
        tags.add(data_tag("s3://bucket/data"))
    assert len(tags) == 1


def test_season_profiles_return_after_a_stopped_run(spark, odd_dir, tmp_path, monkeypatch):
    plays, state = read_plays(spark, odd_dir), str(tmp_path / "state")
    middle = plays.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.9).alias("m")).select(
        F.timestamp_micros("m").alias("m")).first().m
    incremental.refresh(spark, plays, state, until=middle)
    # The profiles are gone, as if the run had stopped while replacing them.
    paths = incremental._paths(state) | {"seasons": str(tmp_path / "elsewhere")}
    monkeypatch.setattr(incremental, "_paths", lambda _: paths)
    incremental.refresh(spark, plays, state)
    assert_same(incremental.read_team_seasons(spark, state),
                box_scores.team_seasons(spark, odd_dir).toPandas())
