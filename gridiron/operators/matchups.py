"""Pairing teams: real games, sampled opponents and hypothetical matchups.

Side A of a real game is the alphabetically first team (binary order), not
the home team. Season profiles have one row per (team, season), a table
bounded by team codes times seasons, so joins against it broadcast the
profile side after counting it (``bounded_broadcast``); game-grain inputs
are never shuffled for those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import columns as C
from gridiron.functions.ranking import bounded_broadcast
from gridiron.operators.seasons import PROFILE_COLUMNS, TEAM_SEASONS_SQL
from gridiron.operators.boxscore import TEAM_GAMES_SQL

MATCHUP_COLUMNS = ["game_id", "team_a", "won_a", "season_a", "team_b", "won_b", "season_b"]

# Rows of a profile-grain table under which it is broadcast once counted.
PROFILE_BROADCAST_ROWS = 1_000_000


def game_sides(team_games: DataFrame) -> DataFrame:
    """Number the teams of each game 1, 2, ... in binary order of the code.

    The window is partitioned by game, so each window task holds only the
    few teams of the games hashed to it.
    """
    w = Window.partitionBy("game_id").orderBy(F.asc("team"))
    return team_games.select("game_id", "team", "season", "won",
                             F.row_number().over(w).cast("int").alias("side"))


def matchups(team_games: DataFrame) -> DataFrame:
    """One row per game with sides 1 and 2: side A's team, win flag and
    season, then side B's. Games with one team vanish; a third side is
    ignored. Each side keeps its own win flag.

    After the side window the rows are already partitioned by game, so the
    per-game fold into one row needs no further shuffle.
    """
    sides = game_sides(team_games).filter(F.col("side") <= 2)

    def pick(side: int, c: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(c)))

    folded = sides.groupBy("game_id").agg(
        pick(1, "team").alias("team_a"), pick(1, "won").alias("won_a"),
        pick(1, "season").alias("season_a"), pick(2, "team").alias("team_b"),
        pick(2, "won").alias("won_b"), pick(2, "season").alias("season_b"),
        F.max("side").alias("_sides"))
    return folded.filter(F.col("_sides") == 2).select(*MATCHUP_COLUMNS)


def season_slice(matchups_df: DataFrame, cutoff: int = 2011) -> DataFrame:
    """Real matchups whose side-A season is at most ``cutoff``."""
    return matchups_df.filter(F.col("season_a").isNotNull() & (F.col("season_a") <= cutoff))


def _side_profile(profiles: DataFrame, suffix: str, columns: list[str],
                  team_name: str, season_name: str) -> DataFrame:
    return profiles.select(
        F.col("team").alias(team_name), F.col("season").alias(season_name),
        *[F.col(c).alias(f"{c}_{suffix}") for c in columns])


def matchup_features(matchups_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Real games with both sides' season profiles (the training table).

    A game lacking either profile is dropped. The profile side is broadcast
    after a size check, so the game side is joined where it lies.
    """
    prof = bounded_broadcast(profiles, PROFILE_BROADCAST_ROWS)
    side_a = _side_profile(prof, "a", PROFILE_COLUMNS, "team_a", "season_a")
    side_b = _side_profile(prof, "b", PROFILE_COLUMNS, "team_b", "season_b")
    out = (matchups_df.join(side_a, ["team_a", "season_a"])
           .join(side_b, ["team_b", "season_b"]))
    return out.select(*MATCHUP_COLUMNS,
                      *[f"{c}_a" for c in PROFILE_COLUMNS],
                      *[f"{c}_b" for c in PROFILE_COLUMNS])


def matchup_features_any_season(matchups_df: DataFrame, profiles: DataFrame,
                                columns: tuple[str, ...] = ("win_rate", "total_yards")) -> DataFrame:
    """Real games joined on team alone: one row per game and pair of profile
    seasons, so a game fans out to seasons(A) x seasons(B) rows. The joined
    profile seasons are kept, so rows stay distinct."""
    prof = bounded_broadcast(profiles.select("team", "season", *columns), PROFILE_BROADCAST_ROWS)
    side_a = prof.select(F.col("team").alias("team_a"), F.col("season").alias("profile_season_a"),
                         *[F.col(c).alias(f"{c}_a") for c in columns])
    side_b = prof.select(F.col("team").alias("team_b"), F.col("season").alias("profile_season_b"),
                         *[F.col(c).alias(f"{c}_b") for c in columns])
    out = matchups_df.join(side_a, "team_a").join(side_b, "team_b")
    ordered = []
    for c in columns:
        ordered += [f"{c}_a", f"{c}_b"]
    return out.select("game_id", "team_a", "season_a", "won_a", "team_b", "season_b", "won_b",
                      "profile_season_a", "profile_season_b", *ordered)


def random_opponents(rows: DataFrame, seed: int = 42, purpose: str = "opponent",
                     columns: tuple[str, ...] = ("win_rate", "total_yards")) -> DataFrame:
    """Pair each (team, season) row with one row of a different team, drawn
    uniformly with replacement over the rows of all other teams.

    No pairs are enumerated. The n rows are numbered 0..n-1 in (team, season)
    order, so each team owns a contiguous block [start, start + count). Side A
    draws ``r = hash(seed, team, season) mod (n - count)`` and takes ordinal
    ``r`` below its block, else ``r + count``; an equi-join on the ordinal
    fetches the opponent. A team with no other team to face gets no row. The
    draw depends only on the seed and the side-A key, so reruns and any
    partitioning give the same pairs.

    ``rows`` has one row per (team, season); its size is bounded by teams
    times seasons, so the numbering windows run over a bounded table.
    """
    base = rows.select("team", "season", *columns)
    everything = Window.partitionBy()
    per_team = Window.partitionBy("team")
    numbered = (base
                .withColumn("ordinal",
                            F.row_number().over(Window.orderBy("team", "season")).cast("bigint") - 1)
                .withColumn("n", F.count(F.lit(1)).over(everything))
                .withColumn("start", F.min("ordinal").over(per_team))
                .withColumn("block", F.count(F.lit(1)).over(per_team)))
    side_a = numbered.filter(F.col("n") > F.col("block"))
    draw = F.pmod(C.seeded_hash(purpose, seed, "team", "season"), F.col("n") - F.col("block"))
    side_a = side_a.withColumn("_r", draw).withColumn(
        "opponent_ordinal",
        F.when(F.col("_r") < F.col("start"), F.col("_r")).otherwise(F.col("_r") + F.col("block")))
    opp = numbered.select(F.col("ordinal").alias("opponent_ordinal"),
                          F.col("team").alias("team_b"), F.col("season").alias("season_b"),
                          *[F.col(c).alias(f"{c}_b") for c in columns])
    paired = side_a.join(F.broadcast(opp), "opponent_ordinal")
    ordered = []
    for c in columns:
        ordered += [F.col(c).alias(f"{c}_a"), F.col(f"{c}_b")]
    return paired.select(F.col("team").alias("team_a"), F.col("season").alias("season_a"),
                         "team_b", "season_b", *ordered)


def ranked_profiles(profiles: DataFrame) -> DataFrame:
    """Each team's season profiles numbered by win rate (best first), then
    season. The window is per team over a bounded table."""
    w = Window.partitionBy("team").orderBy(F.desc("win_rate"), F.asc("season"))
    return profiles.select("team", "season", "win_rate",
                           F.row_number().over(w).cast("int").alias("position"))


def hypothetical_matchup(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each requested pair, both teams' season profiles side by side by
    rank; the shorter side is padded with nulls.

    Request codes are trimmed and upper-cased. Each request expands to
    positions 1..max(len A, len B) and looks both sides up by (team,
    position) in the broadcast ranked profiles: no shuffle of the requests
    and no full outer join.
    """
    ranked = bounded_broadcast(ranked_profiles(profiles), PROFILE_BROADCAST_ROWS)
    counts = F.broadcast(ranked.groupBy("team").agg(F.max("position").alias("n")))
    req = requests.select("request_id",
                          C.normalize_code("team_a").alias("code_a"),
                          C.normalize_code("team_b").alias("code_b"))
    req = (req.join(counts.select(F.col("team").alias("code_a"), F.col("n").alias("n_a")), "code_a", "left")
              .join(counts.select(F.col("team").alias("code_b"), F.col("n").alias("n_b")), "code_b", "left"))
    n_max = F.greatest(F.coalesce("n_a", F.lit(0)), F.coalesce("n_b", F.lit(0)))
    req = req.filter(n_max > 0).withColumn("position", F.explode(F.sequence(F.lit(1), n_max)))
    side_a = ranked.select(F.col("team").alias("code_a"), "position",
                           F.col("team").alias("team_a"), F.col("season").alias("season_a"),
                           F.col("win_rate").alias("win_rate_a"))
    side_b = ranked.select(F.col("team").alias("code_b"), "position",
                           F.col("team").alias("team_b"), F.col("season").alias("season_b"),
                           F.col("win_rate").alias("win_rate_b"))
    out = req.join(side_a, ["code_a", "position"], "left").join(side_b, ["code_b", "position"], "left")
    return out.select("request_id", F.col("position").cast("int").alias("position"),
                      "team_a", "season_a", "win_rate_a", "team_b", "season_b", "win_rate_b")


ROUND_ROBIN_COLUMNS = ("win_rate", "total_yards", "sacks_allowed")


def round_robin(profiles: DataFrame, columns: tuple[str, ...] = ROUND_ROBIN_COLUMNS) -> DataFrame:
    """Every ordered pair of different teams within a season.

    The pairs are the result itself: t(t-1) rows for a season of t teams.
    The input is the bounded profile table (teams and seasons do not grow
    with the plays), joined to itself on season with the inequality as a
    join condition.
    """
    prof = profiles.select("team", "season", *columns)
    a = prof.select(F.col("team").alias("team_a"), "season", *[F.col(c).alias(f"{c}_a") for c in columns])
    b = bounded_broadcast(
        prof.select(F.col("team").alias("team_b"), "season", *[F.col(c).alias(f"{c}_b") for c in columns]),
        PROFILE_BROADCAST_ROWS)
    pairs = a.join(b, (a["season"] == b["season"]) & (a["team_a"] != b["team_b"])).drop(b["season"])
    ordered = []
    for c in columns:
        ordered += [f"{c}_a", f"{c}_b"]
    return pairs.select("season", "team_a", "team_b", *ordered)


DIFFERENTIAL_MEASURES = ("total_yards", "sacks_allowed", "touchdowns", "win_rate")


def stat_differentials(profiles: DataFrame,
                       measures: tuple[str, ...] = DIFFERENTIAL_MEASURES) -> DataFrame:
    """Side A minus side B of chosen season measures over every same-season
    ordered pair of teams."""
    pairs = round_robin(profiles, measures)
    return pairs.select("season", "team_a", "team_b",
                        *[(F.col(f"{m}_a") - F.col(f"{m}_b")).alias(f"{m}_diff") for m in measures])


# ---------------------------------------------------------------- oracles
# DuckDB statements over a ``plays`` view, used by the tests.

GAME_SIDES_SQL = f"""
SELECT game_id, team, season, won,
       CAST(row_number() OVER (PARTITION BY game_id ORDER BY team) AS INTEGER) AS side
FROM ({TEAM_GAMES_SQL}) tg
"""

MATCHUPS_SQL = f"""
WITH s AS ({GAME_SIDES_SQL})
SELECT a.game_id, a.team AS team_a, a.won AS won_a, a.season AS season_a,
       b.team AS team_b, b.won AS won_b, b.season AS season_b
FROM s a JOIN s b ON a.game_id = b.game_id AND a.side = 1 AND b.side = 2
"""

SEASON_SLICE_SQL = f"""
SELECT * FROM ({MATCHUPS_SQL}) m WHERE season_a IS NOT NULL AND season_a <= 2011
"""

MATCHUP_FEATURES_SQL = f"""
WITH m AS ({MATCHUPS_SQL}), p AS ({TEAM_SEASONS_SQL})
SELECT m.game_id, m.team_a, m.won_a, m.season_a, m.team_b, m.won_b, m.season_b,
""" + ",\n".join(f"  pa.{c} AS {c}_a" for c in PROFILE_COLUMNS) + ",\n" + \
    ",\n".join(f"  pb.{c} AS {c}_b" for c in PROFILE_COLUMNS) + """
FROM m JOIN p pa ON pa.team = m.team_a AND pa.season = m.season_a
       JOIN p pb ON pb.team = m.team_b AND pb.season = m.season_b
"""

MATCHUP_FEATURES_ANY_SEASON_SQL = f"""
WITH m AS ({MATCHUPS_SQL}), p AS ({TEAM_SEASONS_SQL})
SELECT m.game_id, m.team_a, m.season_a, m.won_a, m.team_b, m.season_b, m.won_b,
       pa.season AS profile_season_a, pb.season AS profile_season_b,
       pa.win_rate AS win_rate_a, pb.win_rate AS win_rate_b,
       pa.total_yards AS total_yards_a, pb.total_yards AS total_yards_b
FROM m JOIN p pa ON pa.team = m.team_a JOIN p pb ON pb.team = m.team_b
"""

HYPOTHETICAL_MATCHUP_SQL = f"""
WITH p AS ({TEAM_SEASONS_SQL}),
r AS (SELECT team, season, win_rate,
             row_number() OVER (PARTITION BY team ORDER BY win_rate DESC, season) AS position FROM p),
q AS (SELECT request_id, upper(trim(team_a)) AS code_a, upper(trim(team_b)) AS code_b FROM matchup_requests),
a AS (SELECT q.request_id, r.position, r.team, r.season, r.win_rate FROM q JOIN r ON r.team = q.code_a),
b AS (SELECT q.request_id, r.position, r.team, r.season, r.win_rate FROM q JOIN r ON r.team = q.code_b)
SELECT coalesce(a.request_id, b.request_id) AS request_id,
       CAST(coalesce(a.position, b.position) AS INTEGER) AS position,
       a.team AS team_a, a.season AS season_a, a.win_rate AS win_rate_a,
       b.team AS team_b, b.season AS season_b, b.win_rate AS win_rate_b
FROM a FULL OUTER JOIN b ON a.request_id = b.request_id AND a.position = b.position
"""

ROUND_ROBIN_SQL = f"""
WITH p AS ({TEAM_SEASONS_SQL})
SELECT a.season, a.team AS team_a, b.team AS team_b,
       a.win_rate AS win_rate_a, b.win_rate AS win_rate_b,
       a.total_yards AS total_yards_a, b.total_yards AS total_yards_b,
       a.sacks_allowed AS sacks_allowed_a, b.sacks_allowed AS sacks_allowed_b
FROM p a JOIN p b ON a.season = b.season AND a.team <> b.team
"""

STAT_DIFFERENTIALS_SQL = f"""
WITH p AS ({TEAM_SEASONS_SQL})
SELECT a.season, a.team AS team_a, b.team AS team_b,
       a.total_yards - b.total_yards AS total_yards_diff,
       a.sacks_allowed - b.sacks_allowed AS sacks_allowed_diff,
       a.touchdowns - b.touchdowns AS touchdowns_diff,
       a.win_rate - b.win_rate AS win_rate_diff
FROM p a JOIN p b ON a.season = b.season AND a.team <> b.team
"""
