"""Box scores: one row per (game, team in possession) from play rows.

Every box score is a single ``groupBy(game_id, team).agg(...)``: Spark
aggregates partially inside each scan task (map-side combine), shuffles only
the partial rows on the game key and finishes there. A team that holds a large
share of all plays costs nothing extra, because no task ever sees more than
its own partial rows per game.

Measures are a mapping of output name to aggregate expression, so the live
and the older box score are two configurations of one operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions import columns as C

GAME_KEYS = ["game_id", "team"]


def with_keys(plays: DataFrame) -> DataFrame:
    """Plays that belong to a (game, team) group: both keys non-null."""
    return plays.filter(F.col("game_id").isNotNull() & F.col("team").isNotNull())


def live_measures() -> dict[str, Column]:
    """The fifteen aggregated measures of the live box score, in output
    order (the win flag is derived after aggregation)."""
    return {
        "interceptions": C.sum0("interception"),
        "fumbles": C.sum0("fumble"),
        "touchdowns": C.sum0("touchdown"),
        "fg_made": C.count_equal("field_goal_result", "Good"),
        # Only penalties charged to the team in possession count.
        "penalty_yards": C.sum0(F.when(F.col("penalized_team") == F.col("team"),
                                       F.col("penalty_yards"))),
        "punts_blocked": C.count_equal("punt_result", "Blocked"),
        "sacks_allowed": C.sum0("sack"),
        "team_score": F.max("team_score"),
        "opp_score": F.max("opp_score"),
        "first_downs": C.sum0("first_down"),
        "completion_pct": C.ratio(C.count_equal("pass_outcome", "Complete"),
                                  C.sum0("pass_attempt")),
        "total_yards": C.sum0("yards_gained"),
        "rushing_yards": C.sum0(C.rushing_yards()),
        "passing_yards": C.sum0(C.passing_yards()),
        "return_yards_allowed": C.sum0(C.return_yards()),
    }


def basic_measures() -> dict[str, Column]:
    """Measures of the older box score: every penalty counts, attempts and
    completions are kept, and yards are not split by play kind."""
    return {
        "interceptions": C.sum0("interception"),
        "fumbles": C.sum0("fumble"),
        "touchdowns": C.sum0("touchdown"),
        "fg_made": C.count_equal("field_goal_result", "Good"),
        "penalty_yards": C.sum0("penalty_yards"),
        "punts_blocked": C.count_equal("punt_result", "Blocked"),
        "sacks_allowed": C.sum0("sack"),
        "team_score": F.max("team_score"),
        "opp_score": F.max("opp_score"),
        "first_downs": C.sum0("first_down"),
        "pass_attempts": C.sum0("pass_attempt"),
        "rush_attempts": C.sum0("rush_attempt"),
        "completions": C.count_equal("pass_outcome", "Complete"),
        "completion_pct": C.ratio(C.count_equal("pass_outcome", "Complete"),
                                  C.sum0("pass_attempt")),
        "total_yards": C.sum0("yards_gained"),
    }


def box_score(plays: DataFrame, measures: dict[str, Column],
              with_season: bool = True, with_win: bool = True) -> DataFrame:
    """Aggregate plays per (game_id, team) with the given measures.

    ``season`` is the smallest season of the group's plays. ``won`` is 1 when
    the team's own maximum score beats its own maximum opponent score; each
    side is judged on its own rows only.
    """
    aggs = []
    if with_season:
        aggs.append(F.min("season").alias("season"))
    aggs += [expr.alias(name) for name, expr in measures.items()]
    out = with_keys(plays).groupBy(*GAME_KEYS).agg(*aggs)
    if with_win:
        out = out.withColumn("won", C.win_flag())
    return out


def team_games(plays: DataFrame) -> DataFrame:
    """The live box score: sixteen measures per (game, team)."""
    return box_score(plays, live_measures())


def team_games_basic(plays: DataFrame) -> DataFrame:
    """The older box score."""
    return box_score(plays, basic_measures())


def play_yards(plays: DataFrame) -> DataFrame:
    """Each play's yards split into rushing and passing yards."""
    return plays.select("play_id", "yards_gained",
                        C.rushing_yards().alias("rushing_yards"),
                        C.passing_yards().alias("passing_yards"))


def return_yards(plays: DataFrame) -> DataFrame:
    """Each play's returned kick yards."""
    return plays.select("play_id", "play_type", "return_result",
                        C.return_yards().cast("int").alias("return_yards"))


def completion_pct(plays: DataFrame) -> DataFrame:
    """Completions, attempts and their ratio per (game, team)."""
    out = with_keys(plays).groupBy(*GAME_KEYS).agg(
        C.count_equal("pass_outcome", "Complete").alias("completions"),
        C.sum0("pass_attempt").alias("attempts"))
    return out.withColumn("completion_pct", C.ratio("completions", "attempts"))


def win_flag(plays: DataFrame) -> DataFrame:
    """Score maxima of a team's own possessions and the resulting win flag."""
    out = with_keys(plays).groupBy(*GAME_KEYS).agg(
        F.max("team_score").alias("team_score"), F.max("opp_score").alias("opp_score"))
    return out.withColumn("won", C.win_flag())


def outcome_counts(plays: DataFrame) -> DataFrame:
    """Made field goals, blocked punts and completions per (game, team)."""
    return with_keys(plays).groupBy(*GAME_KEYS).agg(
        C.count_equal("field_goal_result", "Good").alias("fg_made"),
        C.count_equal("punt_result", "Blocked").alias("punts_blocked"),
        C.count_equal("pass_outcome", "Complete").alias("completions"))


def own_penalty_yards(plays: DataFrame) -> DataFrame:
    """Penalty yards charged to the team in possession per (game, team)."""
    return with_keys(plays).groupBy(*GAME_KEYS).agg(
        C.sum0(F.when(F.col("penalized_team") == F.col("team"), F.col("penalty_yards")))
        .alias("penalty_yards"))


def game_results(team_games_df: DataFrame) -> DataFrame:
    """The slim result table: game, team, win flag and season."""
    return team_games_df.select("game_id", "team", "won", "season")


GAME_TOTAL_COLUMNS = [
    "quarter", "time_secs", "drive", "down", "yards_gained", "rush_attempt",
    "pass_attempt", "penalty_yards", "touchdown", "interception", "fumble",
    "sack", "safety", "first_down", "team_score", "opp_score",
]


def game_totals(plays: DataFrame) -> DataFrame:
    """Sum of every numeric play column per (game, team, date text, season);
    identifiers and text are not summed."""
    keys = ["game_id", "team", "game_date", "season"]
    grouped = plays.filter(F.col("game_id").isNotNull() & F.col("team").isNotNull()
                           & F.col("game_date").isNotNull() & F.col("season").isNotNull())
    return grouped.groupBy(*keys).agg(*[C.sum0(c).alias(c) for c in GAME_TOTAL_COLUMNS])


# DuckDB statement of the live box score over a ``plays`` view, used by the
# tests as an independent oracle.
TEAM_GAMES_SQL = """
SELECT game_id, team, season, interceptions, fumbles, touchdowns, fg_made,
       penalty_yards, punts_blocked, sacks_allowed, team_score, opp_score,
       first_downs, completion_pct, total_yards, rushing_yards, passing_yards,
       return_yards_allowed,
       CAST(CASE WHEN team_score > opp_score THEN 1 ELSE 0 END AS INTEGER) AS won
FROM (
  SELECT game_id, team, min(season) AS season,
    CAST(coalesce(sum(interception), 0) AS BIGINT) AS interceptions,
    CAST(coalesce(sum(fumble), 0) AS BIGINT) AS fumbles,
    CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS touchdowns,
    count(*) FILTER (WHERE field_goal_result = 'Good') AS fg_made,
    CAST(coalesce(sum(CASE WHEN penalized_team = team THEN penalty_yards END), 0) AS BIGINT) AS penalty_yards,
    count(*) FILTER (WHERE punt_result = 'Blocked') AS punts_blocked,
    CAST(coalesce(sum(sack), 0) AS BIGINT) AS sacks_allowed,
    max(team_score) AS team_score,
    max(opp_score) AS opp_score,
    CAST(coalesce(sum(first_down), 0) AS BIGINT) AS first_downs,
    CASE WHEN coalesce(sum(pass_attempt), 0) = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE pass_outcome = 'Complete'))::DOUBLE / sum(pass_attempt) END AS completion_pct,
    CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS total_yards,
    CAST(coalesce(sum(yards_gained * rush_attempt), 0) AS BIGINT) AS rushing_yards,
    CAST(coalesce(sum(yards_gained * pass_attempt), 0) AS BIGINT) AS passing_yards,
    CAST(coalesce(sum(CASE WHEN play_type IN ('Kickoff', 'Punt')
                           AND (return_result IS NULL OR return_result NOT IN ('Touchback', 'Fair Catch'))
                      THEN yards_gained ELSE 0 END), 0) AS BIGINT) AS return_yards_allowed
  FROM plays
  WHERE game_id IS NOT NULL AND team IS NOT NULL
  GROUP BY game_id, team
) g
"""

TEAM_GAMES_BASIC_SQL = """
SELECT game_id, team, season, interceptions, fumbles, touchdowns, fg_made,
       penalty_yards, punts_blocked, sacks_allowed, team_score, opp_score,
       first_downs, pass_attempts, rush_attempts, completions,
       CASE WHEN pass_attempts = 0 THEN NULL ELSE completions::DOUBLE / pass_attempts END AS completion_pct,
       total_yards,
       CAST(CASE WHEN team_score > opp_score THEN 1 ELSE 0 END AS INTEGER) AS won
FROM (
  SELECT game_id, team, min(season) AS season,
    CAST(coalesce(sum(interception), 0) AS BIGINT) AS interceptions,
    CAST(coalesce(sum(fumble), 0) AS BIGINT) AS fumbles,
    CAST(coalesce(sum(touchdown), 0) AS BIGINT) AS touchdowns,
    count(*) FILTER (WHERE field_goal_result = 'Good') AS fg_made,
    CAST(coalesce(sum(penalty_yards), 0) AS BIGINT) AS penalty_yards,
    count(*) FILTER (WHERE punt_result = 'Blocked') AS punts_blocked,
    CAST(coalesce(sum(sack), 0) AS BIGINT) AS sacks_allowed,
    max(team_score) AS team_score,
    max(opp_score) AS opp_score,
    CAST(coalesce(sum(first_down), 0) AS BIGINT) AS first_downs,
    CAST(coalesce(sum(pass_attempt), 0) AS BIGINT) AS pass_attempts,
    CAST(coalesce(sum(rush_attempt), 0) AS BIGINT) AS rush_attempts,
    count(*) FILTER (WHERE pass_outcome = 'Complete') AS completions,
    CAST(coalesce(sum(yards_gained), 0) AS BIGINT) AS total_yards
  FROM plays
  WHERE game_id IS NOT NULL AND team IS NOT NULL
  GROUP BY game_id, team
) g
"""

PLAY_YARDS_SQL = """
SELECT play_id, yards_gained, yards_gained * rush_attempt AS rushing_yards,
       yards_gained * pass_attempt AS passing_yards
FROM plays
"""

RETURN_YARDS_SQL = """
SELECT play_id, play_type, return_result,
       CAST(CASE WHEN play_type IN ('Kickoff', 'Punt')
                  AND (return_result IS NULL OR return_result NOT IN ('Touchback', 'Fair Catch'))
                 THEN yards_gained ELSE 0 END AS INTEGER) AS return_yards
FROM plays
"""

COMPLETION_PCT_SQL = """
SELECT game_id, team, completions, attempts,
       CASE WHEN attempts = 0 THEN NULL ELSE completions::DOUBLE / attempts END AS completion_pct
FROM (
  SELECT game_id, team,
         count(*) FILTER (WHERE pass_outcome = 'Complete') AS completions,
         CAST(coalesce(sum(pass_attempt), 0) AS BIGINT) AS attempts
  FROM plays WHERE game_id IS NOT NULL AND team IS NOT NULL
  GROUP BY game_id, team
) g
"""

WIN_FLAG_SQL = """
SELECT game_id, team, team_score, opp_score,
       CAST(CASE WHEN team_score > opp_score THEN 1 ELSE 0 END AS INTEGER) AS won
FROM (
  SELECT game_id, team, max(team_score) AS team_score, max(opp_score) AS opp_score
  FROM plays WHERE game_id IS NOT NULL AND team IS NOT NULL
  GROUP BY game_id, team
) g
"""

OUTCOME_COUNTS_SQL = """
SELECT game_id, team,
       count(*) FILTER (WHERE field_goal_result = 'Good') AS fg_made,
       count(*) FILTER (WHERE punt_result = 'Blocked') AS punts_blocked,
       count(*) FILTER (WHERE pass_outcome = 'Complete') AS completions
FROM plays WHERE game_id IS NOT NULL AND team IS NOT NULL
GROUP BY game_id, team
"""

OWN_PENALTY_YARDS_SQL = """
SELECT game_id, team,
       CAST(coalesce(sum(CASE WHEN penalized_team = team THEN penalty_yards END), 0) AS BIGINT) AS penalty_yards
FROM plays WHERE game_id IS NOT NULL AND team IS NOT NULL
GROUP BY game_id, team
"""

GAME_RESULTS_SQL = f"""
SELECT game_id, team, won, season FROM ({TEAM_GAMES_SQL}) tg
"""

GAME_TOTALS_SQL = """
SELECT game_id, team, game_date, season,
""" + ",\n".join(f"  CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in GAME_TOTAL_COLUMNS) + """
FROM plays
WHERE game_id IS NOT NULL AND team IS NOT NULL AND game_date IS NOT NULL AND season IS NOT NULL
GROUP BY game_id, team, game_date, season
"""
