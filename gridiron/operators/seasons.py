"""Season profiles, records and rankings built on box scores.

A season profile has one row per (team, season). Teams and seasons do not
grow with the play volume, so every table at this grain is bounded by the
number of team codes times seasons; orderings over it use a single window,
while anything at game grain is aggregated by key with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.ranking import bounded_broadcast, small_positions
from gridiron.operators.boxscore import TEAM_GAMES_SQL
from gridiron.sources.feed import UPSERT_PLAYS_SQL

# The fifteen averaged measures of a season profile, in output order.
PROFILE_MEASURES = [
    "interceptions", "fumbles", "touchdowns", "fg_made", "penalty_yards",
    "punts_blocked", "sacks_allowed", "team_score", "opp_score", "first_downs",
    "completion_pct", "total_yards", "rushing_yards", "passing_yards",
    "return_yards_allowed",
]
# All sixteen profile columns: the measures and the win rate.
PROFILE_COLUMNS = PROFILE_MEASURES + ["win_rate"]

SEASON_KEYS = ["team", "season"]


def team_seasons(team_games: DataFrame) -> DataFrame:
    """Unweighted mean of every game measure per (team, season); nulls are
    skipped, so completion_pct is a mean of per-game ratios. win_rate is the
    mean win flag."""
    aggs = [F.avg(F.col(m).cast("double")).alias(m) for m in PROFILE_MEASURES]
    aggs.append(F.avg(F.col("won").cast("double")).alias("win_rate"))
    return team_games.filter(F.col("season").isNotNull()).groupBy(*SEASON_KEYS).agg(*aggs)


def win_rate_by(team_games: DataFrame, stat: str) -> DataFrame:
    """Number of team-games and mean win flag per value of one statistic."""
    return (team_games.groupBy(F.col(stat).alias(stat))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.col("won").cast("double")).alias("win_rate")))


def win_rate_by_stats(team_games: DataFrame, stats: list[str]) -> DataFrame:
    """Long table of win rates by value for several statistics at once.

    The statistics are unpivoted into (stat, stat_value) first, so one
    aggregation (with map-side combine) serves them all.
    """
    long = team_games.select(
        "won",
        F.explode(F.array(*[
            F.struct(F.lit(s.lower()).alias("stat"), F.col(s).cast("bigint").alias("stat_value"))
            for s in stats])).alias("kv"))
    return (long.groupBy(F.col("kv.stat").alias("stat"), F.col("kv.stat_value").alias("stat_value"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.col("won").cast("double")).alias("win_rate")))


def season_record(team_games: DataFrame) -> DataFrame:
    """Games played and won per (team, season), aggregated by key."""
    return (team_games.filter(F.col("season").isNotNull()).groupBy(*SEASON_KEYS)
            .agg(F.count(F.lit(1)).alias("games"),
                 F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins")))


def season_wins_per_game(team_games: DataFrame) -> DataFrame:
    """Each team-game with its team's season win total.

    Computed as a keyed aggregate joined back on (team, season) rather than a
    window partitioned by team: a team holding a large share of all games
    would otherwise put its whole history into one window task. The season
    table is bounded by teams times seasons; it is broadcast after a count.
    """
    games = team_games.filter(F.col("season").isNotNull())
    totals = games.groupBy(*SEASON_KEYS).agg(
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("season_wins"))
    out = games.join(bounded_broadcast(totals, 1_000_000), SEASON_KEYS)
    return out.select("game_id", "team", "season", "won", "season_wins")


def standings_order():
    return [F.desc("win_rate"), F.asc("team"), F.asc("season")]


def standings(profiles: DataFrame) -> DataFrame:
    """Team-seasons by win rate, best first; ties broken by team then season."""
    return small_positions(profiles.select("team", "season", "win_rate"), standings_order())


def best_teams(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k best team-seasons with their yards and completion rate."""
    top = (profiles.select("team", "season", "win_rate", "total_yards", "completion_pct")
           .orderBy(*standings_order()).limit(k))
    return small_positions(top, standings_order())


def worst_teams(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k worst team-seasons: the standings order fully reversed."""
    order = [F.asc("win_rate"), F.desc("team"), F.desc("season")]
    bottom = profiles.select("team", "season", "win_rate").orderBy(*order).limit(k)
    return small_positions(bottom, order)


def distinct_team_seasons(best: DataFrame, worst: DataFrame) -> DataFrame:
    """Distinct (team, season) pairs among the best and worst team-seasons."""
    return best.select(*SEASON_KEYS).unionByName(worst.select(*SEASON_KEYS)).distinct()


def most_blocked_punts(team_games: DataFrame, first_n: int = 10_000) -> DataFrame:
    """Among the first ``first_n`` team-games by (game, team), the ones with
    most blocked punts first. The cut is a top-k (each task keeps at most
    ``first_n`` rows), so the final ordering runs over a bounded set."""
    head = (team_games.select("game_id", "team", "punts_blocked")
            .orderBy("game_id", "team").limit(first_n))
    order = [F.desc("punts_blocked"), F.asc("game_id"), F.asc("team")]
    return small_positions(head, order)


# ---------------------------------------------------------------- oracles
# DuckDB statements over a ``plays`` view, used by the tests.

TEAM_SEASONS_SQL = f"""
SELECT team, season,
""" + ",\n".join(f"  avg({m}::DOUBLE) AS {m}" for m in PROFILE_MEASURES) + f""",
  avg(won::DOUBLE) AS win_rate
FROM ({TEAM_GAMES_SQL}) tg
WHERE season IS NOT NULL
GROUP BY team, season
"""

WIN_RATE_BY_TOUCHDOWNS_SQL = f"""
SELECT touchdowns, count(*) AS games, avg(won::DOUBLE) AS win_rate
FROM ({TEAM_GAMES_SQL}) tg GROUP BY touchdowns
"""

WIN_RATE_BY_STAT_SQL = f"""
WITH tg AS ({TEAM_GAMES_SQL}),
saf AS (
  SELECT game_id, team, CAST(coalesce(sum(safety), 0) AS BIGINT) AS safeties
  FROM plays WHERE game_id IS NOT NULL AND team IS NOT NULL GROUP BY game_id, team),
long AS (
  SELECT 'touchdowns' AS stat, touchdowns AS stat_value, won FROM tg
  UNION ALL SELECT 'sacks_allowed', sacks_allowed, won FROM tg
  UNION ALL SELECT 'safeties', s.safeties, tg.won FROM tg JOIN saf s USING (game_id, team))
SELECT stat, stat_value, count(*) AS games, avg(won::DOUBLE) AS win_rate
FROM long GROUP BY stat, stat_value
"""

SEASON_RECORD_SQL = f"""
SELECT team, season, count(*) AS games, CAST(coalesce(sum(won), 0) AS BIGINT) AS wins
FROM ({TEAM_GAMES_SQL}) tg WHERE season IS NOT NULL GROUP BY team, season
"""

SEASON_WINS_PER_GAME_SQL = f"""
SELECT game_id, team, season, won,
       CAST(sum(won) OVER (PARTITION BY team, season) AS BIGINT) AS season_wins
FROM ({TEAM_GAMES_SQL}) tg WHERE season IS NOT NULL
"""

STANDINGS_SQL = f"""
SELECT team, season, win_rate,
       CAST(row_number() OVER (ORDER BY win_rate DESC, team, season) AS INTEGER) AS position
FROM ({TEAM_SEASONS_SQL}) ts
"""

BEST_TEAMS_SQL = f"""
SELECT team, season, win_rate, total_yards, completion_pct,
       CAST(row_number() OVER (ORDER BY win_rate DESC, team, season) AS INTEGER) AS position
FROM ({TEAM_SEASONS_SQL}) ts
QUALIFY position <= 10
"""

WORST_TEAMS_SQL = f"""
SELECT team, season, win_rate,
       CAST(row_number() OVER (ORDER BY win_rate ASC, team DESC, season DESC) AS INTEGER) AS position
FROM ({TEAM_SEASONS_SQL}) ts
QUALIFY position <= 10
"""

DISTINCT_TEAM_SEASONS_SQL = f"""
SELECT team, season FROM ({BEST_TEAMS_SQL}) b
UNION
SELECT team, season FROM ({WORST_TEAMS_SQL}) w
"""

MOST_BLOCKED_PUNTS_SQL = f"""
WITH head AS (
  SELECT game_id, team, punts_blocked FROM ({TEAM_GAMES_SQL}) tg
  ORDER BY game_id, team LIMIT 10000)
SELECT game_id, team, punts_blocked,
       CAST(row_number() OVER (ORDER BY punts_blocked DESC, game_id, team) AS INTEGER) AS position
FROM head
"""

# Box scores and profiles over each play's latest delivery: the same
# statements over the plays with repeats and superseded versions removed.
TEAM_GAMES_CURRENT_SQL = TEAM_GAMES_SQL.replace("FROM plays", f"FROM ({UPSERT_PLAYS_SQL}) current_plays")

TEAM_SEASONS_CURRENT_SQL = TEAM_SEASONS_SQL.replace(
    f"FROM ({TEAM_GAMES_SQL}) tg", f"FROM ({TEAM_GAMES_CURRENT_SQL}) tg")
