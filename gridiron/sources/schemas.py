"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema binds columns by name: a column missing from
the files comes back null and extra columns are ignored, so an upstream
change in column order or an added column never shifts values.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def _struct(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PLAYS = _struct(
    "play_id bigint, game_id bigint, game_date string, season int, quarter int, "
    "time_secs int, drive int, down int, team string, def_team string, "
    "play_type string, description string, yards_gained int, rush_attempt int, "
    "pass_attempt int, pass_outcome string, return_result string, "
    "punt_result string, field_goal_result string, penalized_team string, "
    "penalty_yards int, touchdown int, interception int, fumble int, sack int, "
    "safety int, first_down int, team_score int, opp_score int, "
    "ingested_at timestamp")

# The typed plays table written by the ingest job: game_date parsed to a date.
TYPED_PLAYS = _struct(
    ", ".join(
        f"{f.name} date" if f.name == "game_date" else f"{f.name} {f.dataType.simpleString()}"
        for f in PLAYS.fields))

MATCHUP_REQUESTS = _struct(
    "request_id bigint, team_a string, season_a int, team_b string, "
    "season_b int, channel string, requested_at timestamp")

MODEL_VERSIONS = _struct(
    "model_id bigint, name string, version int, threshold double, "
    "intercept double, n_features int, trained_at timestamp")

MODEL_WEIGHTS = _struct(
    "model_id bigint, position int, feature string, center double, "
    "scale double, coefficient double")

MODEL_SCORES = _struct(
    "score_id bigint, model_id bigint, game_id bigint, label int, "
    "proba_a_wins double, prediction int, scored_at timestamp")

PREDICTIONS = _struct(
    "request_id bigint, team_a string, season_a int, team_b string, "
    "season_b int, proba_a_wins double, winner string, "
    "predicted_winner_team string")

TEAM_GAMES = _struct(
    "game_id bigint, team string, season int, interceptions bigint, "
    "fumbles bigint, touchdowns bigint, fg_made bigint, penalty_yards bigint, "
    "punts_blocked bigint, sacks_allowed bigint, team_score int, opp_score int, "
    "first_downs bigint, completion_pct double, total_yards bigint, "
    "rushing_yards bigint, passing_yards bigint, return_yards_allowed bigint, "
    "won int")

# Integer play columns other than the keys, in table order.
NUMERIC_PLAY_COLUMNS = [
    f.name for f in PLAYS.fields
    if isinstance(f.dataType, T.IntegerType)]
