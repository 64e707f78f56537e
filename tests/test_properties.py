"""Laws the jobs must keep whatever the data: reproducible draws and
splits, pair counts, merge idempotence and order independence, incremental
refresh, bounded quantile error, and plan shape."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridiron.operators import boxscore as box
from gridiron.operators import features as fe
from gridiron.operators import matchups as mu
from gridiron.operators import seasons as sea
from gridiron.plans import box_scores, features, pairings, requests, score_log
from gridiron.sources import feed
from gridiron.sources.tables import read_plays
from gridiron.streaming import incremental


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_split_survives_repartitioning(spark, sf001):
    frame = features.feature_matrix(spark, sf001)
    a = _rows(fe.holdout_split(frame), ["game_id"])
    b = _rows(fe.holdout_split(frame.repartition(17)), ["game_id"])
    assert a == b
    parts = dict(a)
    share = sum(1 for p in parts.values() if p == "test") / len(parts)
    assert 0.1 < share < 0.3


def test_random_opponents_laws(spark, sf001):
    profiles = box_scores.team_seasons(spark, sf001).cache()
    keys = {(r["team"], r["season"]): r for r in profiles.collect()}
    drawn = mu.random_opponents(profiles, seed=7).collect()
    assert len(drawn) == len(keys)
    for r in drawn:
        assert r["team_a"] != r["team_b"]
        assert (r["team_b"], r["season_b"]) in keys
        assert r["win_rate_b"] == keys[(r["team_b"], r["season_b"])]["win_rate"]
        assert r["total_yards_a"] == keys[(r["team_a"], r["season_a"])]["total_yards"]
    again = _rows(mu.random_opponents(profiles.repartition(5), seed=7), ["team_a", "season_a"])
    assert again == _rows(mu.random_opponents(profiles, seed=7), ["team_a", "season_a"])


def test_random_opponents_covers_the_pool(spark):
    # Three made-up team-seasons: A's only possible opponents are B's rows.
    rows = [("A", 2009, 0.5, 1.0), ("B", 2009, 0.4, 2.0), ("B", 2010, 0.3, 3.0)]
    df = spark.createDataFrame(rows, "team string, season int, win_rate double, total_yards double")
    seen = set()
    for seed in range(40):
        for r in mu.random_opponents(df, seed=seed).collect():
            if r["team_a"] == "A":
                seen.add((r["team_b"], r["season_b"]))
            else:
                assert (r["team_b"], r["season_b"]) == ("A", 2009)
    assert seen == {("B", 2009), ("B", 2010)}


def test_single_team_has_no_pool(spark):
    df = spark.createDataFrame([("A", 2009, 0.5, 1.0)], "team string, season int, win_rate double, total_yards double")
    assert mu.random_opponents(df).count() == 0


def test_best_team_candidates_stay_in_the_top_ten(spark, sf001):
    best = {(r["team"], r["season"]) for r in box_scores.best_teams(spark, sf001).collect()}
    cands = pairings.best_team_candidates(spark, sf001).collect()
    assert 0 < len(cands) <= 10
    for r in cands:
        assert (r["team_a"], r["season_a"]) in best and (r["team_b"], r["season_b"]) in best
        assert r["team_a"] != r["team_b"]


def test_round_robin_counts(spark, sf001):
    profiles = box_scores.team_seasons(spark, sf001)
    teams = {r["season"]: r["n"] for r in profiles.groupBy("season").agg(F.count("*").alias("n")).collect()}
    pairs = {r["season"]: r["n"] for r in
             mu.round_robin(profiles).groupBy("season").agg(F.count("*").alias("n")).collect()}
    assert pairs == {s: t * (t - 1) for s, t in teams.items() if t > 1}
    diffs = {(r["season"], r["team_a"], r["team_b"]): r for r in mu.stat_differentials(profiles).collect()}
    for (s, a, b), r in diffs.items():
        other = diffs[(s, b, a)]
        assert r["total_yards_diff"] == pytest.approx(-other["total_yards_diff"])


def test_hypothetical_pads_the_shorter_side(spark):
    profiles = spark.createDataFrame(
        [("AAA", 2009, 0.5), ("AAA", 2010, 0.7), ("BBB", 2009, 0.2)],
        "team string, season int, win_rate double")
    # Made-up requests: lower-case code with blanks, and an unknown code.
    req = spark.createDataFrame([(1, " aaa", "BBB"), (2, "QQQ", "XYZ")],
                                "request_id long, team_a string, team_b string")
    out = _rows(mu.hypothetical_matchup(req, profiles), ["request_id", "position"])
    assert out == [(1, 1, "AAA", 2010, 0.7, "BBB", 2009, 0.2),
                   (1, 2, "AAA", 2009, 0.5, None, None, None)]


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    plays = read_plays(spark, odd_dir).cache()
    whole = tempfile.mkdtemp(prefix="merge-whole-", dir="/tmp")
    feed.merge_plays(spark, plays, f"{whole}/t")
    expected = _rows(feed.read_current_plays(spark, f"{whole}/t"), ["play_id"])
    feed.merge_plays(spark, plays, f"{whole}/t")
    assert _rows(feed.read_current_plays(spark, f"{whole}/t"), ["play_id"]) == expected

    batched = tempfile.mkdtemp(prefix="merge-batched-", dir="/tmp")
    parts = plays.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in reversed(parts):
        feed.merge_plays(spark, part, f"{batched}/t")
    assert _rows(feed.read_current_plays(spark, f"{batched}/t"), ["play_id"]) == expected
    assert len(expected) == plays.select("play_id").distinct().count()


def test_incremental_runs_equal_the_batch_profiles(spark, odd_dir):
    plays = read_plays(spark, odd_dir).cache()
    state = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    cuts = plays.agg(F.percentile_approx("ingested_at", [0.3, 0.7], 1000).alias("q")).first()["q"]
    for cut in [*cuts, None]:
        incremental.refresh(spark, plays, state, until=cut)
    assert not incremental.refresh(spark, plays, state)  # nothing new the second time
    got = incremental.read_team_seasons(spark, state)
    want = sea.team_seasons(box.team_games(plays))
    cols = ["team", "season"]
    a, b = _rows(got, cols), _rows(want.select(*got.columns), cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert x[2:] == pytest.approx(y[2:], nan_ok=True)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("job", [box_scores.team_games, box_scores.team_seasons, pairings.matchups,
                                 pairings.matchup_features, features.feature_matrix,
                                 pairings.hypothetical_matchup, requests.score_requests,
                                 requests.ranked_predictions, score_log.roc_curve])
def test_relational_plans_are_jvm_only(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_box_score_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(box_scores.completion_pct(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "FileScan" in ln or "Scan parquet" in ln][0]
    assert "description" not in scan and "ingested_at" not in scan
    assert "IsNotNull(game_id)" in plan or "isnotnull(game_id" in plan


def test_season_filter_reaches_the_scan(spark, sf001):
    plays = read_plays(spark, sf001).filter(F.col("season") <= 2011)
    plan = _plan(box.team_games(plays))
    assert "LessThanOrEqual(season,2011)" in plan



def test_csv_export_headers_bind_by_name(spark):
    # A made-up export: original headers in a shuffled order, an extra
    # column, missing-value tokens and a value with surrounding blanks.
    text = (
        "Yards.Gained,posteam,Extra,GameID,PassOutcome,Season,Penalty.Yards,Date\n"
        "12,AAA,x,7,Complete,2009,NA,2009-09-13\n"
        "NaN, BBB ,y,7,#N/A,2009,5,\n"
    )
    folder = tempfile.mkdtemp(prefix="feed-csv-", dir="/tmp")
    with open(os.path.join(folder, "plays.csv"), "w") as fh:
        fh.write(text)
    rows = feed.read_feed_csv(spark, folder).orderBy("team").collect()
    assert [r["team"] for r in rows] == [" BBB ", "AAA"]
    first, second = rows[1], rows[0]
    assert (first["yards_gained"], first["game_id"], first["pass_outcome"], first["penalty_yards"]) == \
        (12, 7, "Complete", None)
    assert first["game_date"] == "2009-09-13" and first["season"] == 2009
    assert (second["yards_gained"], second["pass_outcome"], second["penalty_yards"], second["game_date"]) == \
        (None, None, 5, None)
    assert second["play_id"] is None and second["ingested_at"] is None


def test_stored_model_scoring_broadcasts_the_profiles(spark, sf001):
    plan = _plan(requests.score_requests(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
