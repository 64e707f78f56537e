"""Box scores, season profiles and matchups on hand-worked plays.

Game 1 has a play without a team, a null return result, a penalty on the
defence and side B first in the file. Game 2 is a tie in which one team
never passes. Game 3 has one team and null scores. Game 4 has three teams,
two of them winners, and a null yardage. The expected values were worked
out by hand from the definitions.
"""

from __future__ import annotations

import pytest

from gridiron.operators import boxscore as box
from gridiron.operators import matchups as mu
from gridiron.operators import seasons as sea
from gridiron.sources import schemas
from gridiron.sources.tables import conform

PLAYS_CSV = """\
1,BBB,2009,Kickoff,20,0,0,,,,,,0,0,0,0,0,,0,0
1,BBB,2009,Pass,0,0,1,Incomplete,,,,BBB,10,0,1,0,0,0,0,0
1,AAA,2009,Pass,30,0,1,Complete,,,,BBB,5,1,0,0,0,1,0,0
1,,2009,Timeout,0,0,0,,,,,,0,0,0,0,0,,,
1,BBB,2009,Punt,9,0,0,,Fair Catch,Clean,,,0,0,0,0,0,0,0,7
1,AAA,2009,Run,-2,1,0,,,,,,0,0,0,1,0,0,7,0
1,AAA,2009,Pass,0,0,1,Incomplete,,,,,0,0,0,0,0,0,7,0
2,AAA,2009,Field Goal,0,0,0,,,,Good,,0,0,0,0,0,0,0,3
2,CCC,2009,Sack,-7,0,0,,,,,,0,0,0,0,1,0,3,3
2,CCC,2009,Pass,12,0,1,Complete,,,,,0,0,0,0,0,1,3,3
2,AAA,2009,Punt,4,0,0,,,Blocked,,,0,0,0,0,0,0,3,3
3,BBB,2012,Kickoff,25,0,0,,Touchback,,,,0,0,0,0,0,,,
4,CCC,2009,Run,1,1,0,,,,,,0,0,0,0,0,0,0,0
4,BBB,2009,Pass,8,0,1,Complete,,,,,0,0,0,0,0,0,7,0
4,AAA,2009,Pass,,0,1,Incomplete,,,,,0,0,0,0,0,0,10,7
"""
COLUMNS = ["game_id", "team", "season", "play_type", "yards_gained", "rush_attempt", "pass_attempt",
           "pass_outcome", "return_result", "punt_result", "field_goal_result", "penalized_team",
           "penalty_yards", "touchdown", "interception", "fumble", "sack", "first_down",
           "team_score", "opp_score"]
INTS = {"game_id", "season", "yards_gained", "rush_attempt", "pass_attempt", "penalty_yards",
        "touchdown", "interception", "fumble", "sack", "first_down", "team_score", "opp_score"}


def _value(name, text):
    if text == "":
        return None
    return int(text) if name in INTS else text


@pytest.fixture(scope="module")
def plays(spark):
    rows = []
    for i, line in enumerate(PLAYS_CSV.strip().splitlines()):
        values = [_value(n, t) for n, t in zip(COLUMNS, line.split(","))]
        rows.append((i, *values))
    df = spark.createDataFrame(rows, ["play_id", *COLUMNS])
    return conform(df, schemas.PLAYS)


EXPECTED_TEAM_GAMES = {
    # (game, team): (season, interceptions, fumbles, touchdowns, fg_made, penalty_yards, punts_blocked,
    #   sacks_allowed, team_score, opp_score, first_downs, completion_pct, total_yards, rushing_yards,
    #   passing_yards, return_yards_allowed, won)
    (1, "AAA"): (2009, 0, 1, 1, 0, 0, 0, 0, 7, 0, 1, 0.5, 28, -2, 30, 0, 1),
    (1, "BBB"): (2009, 1, 0, 0, 0, 10, 0, 0, 0, 7, 0, 0.0, 29, 0, 0, 20, 0),
    (2, "AAA"): (2009, 0, 0, 0, 1, 0, 1, 0, 3, 3, 0, None, 4, 0, 0, 4, 0),
    (2, "CCC"): (2009, 0, 0, 0, 0, 0, 0, 1, 3, 3, 1, 1.0, 5, 0, 12, 0, 0),
    (3, "BBB"): (2012, 0, 0, 0, 0, 0, 0, 0, None, None, 0, None, 25, 0, 0, 0, 0),
    (4, "AAA"): (2009, 0, 0, 0, 0, 0, 0, 0, 10, 7, 0, 0.0, 0, 0, 0, 0, 1),
    (4, "BBB"): (2009, 0, 0, 0, 0, 0, 0, 0, 7, 0, 0, 1.0, 8, 0, 8, 0, 1),
    (4, "CCC"): (2009, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, None, 1, 1, 0, 0, 0),
}


def test_team_games(plays):
    out = box.team_games(plays)
    assert out.columns == [f.name for f in schemas.TEAM_GAMES.fields]
    got = {(r["game_id"], r["team"]): tuple(r)[2:] for r in out.collect()}
    assert got == EXPECTED_TEAM_GAMES


def test_team_seasons_mean_of_ratios(plays):
    prof = {(r["team"], r["season"]): r for r in sea.team_seasons(box.team_games(plays)).collect()}
    aaa = prof[("AAA", 2009)]
    assert aaa["completion_pct"] == pytest.approx(0.25)  # a ratio of sums would give 1/3
    assert aaa["total_yards"] == pytest.approx(32 / 3)
    assert aaa["win_rate"] == pytest.approx(2 / 3)
    assert prof[("BBB", 2009)]["completion_pct"] == pytest.approx(0.5)
    assert prof[("BBB", 2012)]["completion_pct"] is None
    assert prof[("CCC", 2009)]["total_yards"] == pytest.approx(3.0)
    order = [(r["team"], r["season"]) for r in
             sea.standings(sea.team_seasons(box.team_games(plays))).orderBy("position").collect()]
    assert order == [("AAA", 2009), ("BBB", 2009), ("BBB", 2012), ("CCC", 2009)]


def test_matchups_sides(plays):
    out = {r["game_id"]: tuple(r)[1:] for r in mu.matchups(box.team_games(plays)).collect()}
    assert out == {
        1: ("AAA", 1, 2009, "BBB", 0, 2009),
        2: ("AAA", 0, 2009, "CCC", 0, 2009),
        4: ("AAA", 1, 2009, "BBB", 1, 2009),
    }


def test_join_fan_outs(plays):
    games = box.team_games(plays)
    profiles = sea.team_seasons(games)
    m = mu.matchups(games)
    assert mu.matchup_features(m, profiles).count() == 3
    assert mu.matchup_features_any_season(m, profiles).count() == 5
    assert mu.round_robin(profiles).count() == 6


def test_basic_box_score_counts_all_penalties(plays):
    basic = {(r["game_id"], r["team"]): r for r in box.team_games_basic(plays).collect()}
    assert basic[(1, "AAA")]["penalty_yards"] == 5
    assert basic[(1, "BBB")]["penalty_yards"] == 10
    assert basic[(1, "AAA")]["pass_attempts"] == 2
    assert basic[(1, "AAA")]["completions"] == 1
