"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Comparisons on codes and outcomes are exact: case and
blanks matter, as the feed delivers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kick plays whose yardage is a return, and the results that mean no return.
KICK_PLAY_TYPES = ["Kickoff", "Punt"]
NO_RETURN_RESULTS = ["Touchback", "Fair Catch"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rushing_yards() -> Column:
    """Yards of a play credited to rushing: yards times the rush flag."""
    return F.col("yards_gained") * F.col("rush_attempt")


def passing_yards() -> Column:
    """Yards of a play credited to passing: yards times the pass flag."""
    return F.col("yards_gained") * F.col("pass_attempt")


def return_yards() -> Column:
    """Yards a kick play counts as returned.

    A Kickoff or Punt whose return result is null, or neither Touchback nor
    Fair Catch, returns its yards; every other play returns 0. The explicit
    null branch matters: ``NOT IN`` alone is null for a null result and would
    lose those yards.
    """
    result = F.col("return_result")
    returned = F.col("play_type").isin(*KICK_PLAY_TYPES) & (
        result.isNull() | ~result.isin(*NO_RETURN_RESULTS))
    return F.when(returned, F.col("yards_gained")).otherwise(F.lit(0))


def sum0(c: str | Column) -> Column:
    """Sum that treats null as 0 and is 0 over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")


def count_equal(c: str, value: str) -> Column:
    """Rows whose column equals a value exactly; 0 when none."""
    return F.count_if(F.col(c) == F.lit(value)).cast("bigint")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that is null, not an error, when the denominator is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def win_flag(team_score: str | Column = "team_score",
             opp_score: str | Column = "opp_score") -> Column:
    """1 when the team's score beats the opponent's, else 0; ties and null
    scores give 0."""
    return F.when(col(team_score) > col(opp_score), F.lit(1)).otherwise(F.lit(0)).cast("int")


def normalize_code(c: str | Column) -> Column:
    """A team code as users mean it: surrounding blanks removed, upper case."""
    return F.upper(F.trim(col(c)))


def seeded_hash(purpose: str, seed: int, *keys: str | Column) -> Column:
    """A reproducible 32-bit hash of ``'<purpose>:<seed>:<key>[:<key>...]'``.

    The first eight hex digits of the MD5 of the text, read as an unsigned
    integer. It depends only on the key values, never on partitioning or row
    order, so draws and splits are the same on every run and cluster size.
    """
    parts = [F.lit(f"{purpose}:{seed}")]
    for k in keys:
        parts.append(col(k).cast("string"))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def week_start(day: str | Column) -> Column:
    """The Tuesday on or before a date: games run from Thursday to Monday."""
    return F.date_sub(col(day), F.pmod(F.datediff(col(day), F.lit("1970-01-06")), F.lit(7)))
