"""Scoring what-if matchups with a stored logistic model.

A stored model is 24 rows of (feature, centre, scale, coefficient) plus an
intercept and a threshold: a fixed, tiny parameter set. It is read to the
driver once and applied as one projection of literal arithmetic, so scoring
a request table of any size is a map-only job (after two broadcast lookups
of the bounded season-profile table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import columns as C
from gridiron.functions.ranking import bounded_broadcast, global_positions
from gridiron.operators.seasons import PROFILE_MEASURES, TEAM_SEASONS_SQL

DEFAULT_MODEL_ID = 103
PROFILE_BROADCAST_ROWS = 1_000_000

SCORED_COLUMNS = ["request_id", "team_a", "season_a", "team_b", "season_b",
                  "proba_a_wins", "winner", "predicted_winner_team"]


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic model on standardized features."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float
    threshold: float


def load_stored_model(versions: DataFrame, weights: DataFrame, model_id: int) -> LinearModel:
    """Read one stored model's parameters (bounded: one row per feature)."""
    rows = weights.filter(F.col("model_id") == model_id).orderBy("position").collect()
    head = versions.filter(F.col("model_id") == model_id).select("intercept", "threshold").collect()
    if not rows or not head:
        raise ValueError(f"model {model_id} has no stored weights or version row")
    return LinearModel(
        features=tuple(r["feature"] for r in rows),
        centers=tuple(r["center"] for r in rows),
        scales=tuple(r["scale"] for r in rows),
        coefficients=tuple(r["coefficient"] for r in rows),
        intercept=float(head[0]["intercept"] or 0.0),
        threshold=float(head[0]["threshold"]),
    )


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with codes trimmed and upper-cased; raw codes kept aside."""
    return requests.select(
        "request_id", F.col("team_a").alias("raw_team_a"), F.col("team_b").alias("raw_team_b"),
        C.normalize_code("team_a").alias("team_a"), "season_a",
        C.normalize_code("team_b").alias("team_b"), "season_b", "channel", "requested_at")


def with_profiles(requests: DataFrame, profiles: DataFrame,
                  measures: list[str] = PROFILE_MEASURES) -> DataFrame:
    """Attach side A's profile for (team_a, season_a) and side B's for
    (team_b, season_b); requests lacking either are dropped. The profile
    table is bounded by teams times seasons and broadcast after a count."""
    prof = bounded_broadcast(profiles.select("team", "season", *measures), PROFILE_BROADCAST_ROWS)
    a = prof.select(F.col("team").alias("team_a"), F.col("season").alias("season_a"),
                    *[F.col(m).alias(f"{m}_a") for m in measures])
    b = prof.select(F.col("team").alias("team_b"), F.col("season").alias("season_b"),
                    *[F.col(m).alias(f"{m}_b") for m in measures])
    return requests.join(a, ["team_a", "season_a"]).join(b, ["team_b", "season_b"])


def raw_features(model: LinearModel) -> Column:
    """The model's inputs x in model position order."""
    return F.array(*[F.col(f).cast("double") for f in model.features])


def _logit(model: LinearModel, centers=None, scales=None) -> Column:
    centers = centers if centers is not None else model.centers
    scales = scales if scales is not None else model.scales
    z = F.lit(model.intercept)
    for f, c, s, w in zip(model.features, centers, scales, model.coefficients):
        z = z + F.lit(w) * ((F.col(f).cast("double") - F.lit(c)) / F.lit(s))
    return z


def _decide(model: LinearModel, proba: Column) -> tuple[Column, Column]:
    winner = (F.when(proba.isNull(), F.lit(None).cast("string"))
              .when(proba >= F.lit(model.threshold), F.lit("A")).otherwise(F.lit("B")))
    team = F.when(winner == "A", F.col("team_a")).when(winner == "B", F.col("team_b"))
    return winner, team


def score(enriched: DataFrame, model: LinearModel, centers=None, scales=None) -> DataFrame:
    """Add proba_a_wins, winner and predicted_winner_team; any null input
    makes all three null."""
    proba = F.lit(1.0) / (F.lit(1.0) + F.exp(-_logit(model, centers, scales)))
    out = enriched.withColumn("proba_a_wins", proba)
    winner, team = _decide(model, F.col("proba_a_wins"))
    return out.withColumn("winner", winner).withColumn("predicted_winner_team", team)


def score_requests(requests: DataFrame, profiles: DataFrame, model: LinearModel) -> DataFrame:
    """Win probability of side A for each scorable request."""
    enriched = with_profiles(normalized_requests(requests), profiles)
    return score(enriched, model).select(*SCORED_COLUMNS)


def quarantine_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the first reason that applies:
    a missing season, a code with no profile in any season, or no profile
    for the requested season."""
    req = normalized_requests(requests)
    keys = bounded_broadcast(profiles.select("team", "season"), PROFILE_BROADCAST_ROWS)
    # From the cached keys, so that the plays behind the profiles are read once.
    known = bounded_broadcast(keys.select("team").distinct(), PROFILE_BROADCAST_ROWS)
    flagged = (req
               .join(known.select(F.col("team").alias("team_a"), F.lit(True).alias("known_a")),
                     "team_a", "left")
               .join(known.select(F.col("team").alias("team_b"), F.lit(True).alias("known_b")),
                     "team_b", "left")
               .join(keys.select(F.col("team").alias("team_a"), F.col("season").alias("season_a"),
                                 F.lit(True).alias("has_a")), ["team_a", "season_a"], "left")
               .join(keys.select(F.col("team").alias("team_b"), F.col("season").alias("season_b"),
                                 F.lit(True).alias("has_b")), ["team_b", "season_b"], "left"))
    unscorable = flagged.filter(F.col("has_a").isNull() | F.col("has_b").isNull())
    reason = (F.when(F.col("season_a").isNull() | F.col("season_b").isNull(), F.lit("missing_season"))
              .when(F.col("known_a").isNull() | F.col("known_b").isNull(), F.lit("unknown_team"))
              .otherwise(F.lit("no_profile")))
    return unscorable.select("request_id", "team_a", "season_a", "team_b", "season_b",
                             reason.alias("reason"))


def matchup_labels(scored: DataFrame) -> DataFrame:
    """Readable 'AAA (2009) vs BBB (2012)' label per scored request."""
    label = F.format_string("%s (%d) vs %s (%d)", "team_a", "season_a", "team_b", "season_b")
    return scored.select("request_id", label.alias("matchup"), "proba_a_wins", "predicted_winner_team")


def ranked_predictions(scored: DataFrame) -> DataFrame:
    """Scored requests by side A's probability, most likely first. The
    ordinal is assigned without moving all rows into one task."""
    rows = scored.filter(F.col("proba_a_wins").isNotNull()).select(
        "request_id", "proba_a_wins", "predicted_winner_team")
    return global_positions(rows, [F.desc("proba_a_wins"), F.asc("request_id")])


def predict_wide(requests: DataFrame, profiles: DataFrame, model: LinearModel) -> DataFrame:
    """Scored requests with the raw request columns and the 24 inputs."""
    enriched = with_profiles(normalized_requests(requests), profiles)
    scored = score(enriched.withColumn("features", raw_features(model)), model)
    return scored.select("request_id", "raw_team_a", "raw_team_b", "channel", "requested_at",
                         "team_a", "season_a", "team_b", "season_b", "features",
                         "proba_a_wins", "winner")


def predict_trace(requests: DataFrame, profiles: DataFrame, model: LinearModel) -> DataFrame:
    """One row per request and model input: raw value, scaled value and
    its contribution to the logit, with both class probabilities."""
    enriched = with_profiles(normalized_requests(requests), profiles)
    scored = score(enriched.withColumn("raw", raw_features(model)), model)
    pos = F.col("k") + 1

    def pick(values) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), pos)

    long = scored.select("request_id", "proba_a_wins", F.posexplode("raw").alias("k", "x"))
    scaled = (F.col("x") - pick(model.centers)) / pick(model.scales)
    return long.select(
        "request_id", pos.cast("int").alias("position"), pick(model.features).alias("feature"),
        F.col("x").alias("raw"), scaled.alias("scaled"),
        (pick(model.coefficients) * scaled).alias("contribution"),
        F.col("proba_a_wins").alias("proba_a"), (F.lit(1.0) - F.col("proba_a_wins")).alias("proba_b"))


def predict_batch_scaled(requests: DataFrame, profiles: DataFrame, model: LinearModel) -> DataFrame:
    """Opt-in scoring that refits centre and scale on the scored batch
    itself (repeats included), keeping the stored coefficients. Results
    depend on the batch; the refit is one global aggregation."""
    enriched = with_profiles(normalized_requests(requests), profiles).cache()
    aggs = []
    for k, f in enumerate(model.features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"c{k}"), F.stddev_pop(x).alias(f"s{k}")]
    stats = enriched.agg(*aggs).collect()[0]
    centers = [stats[f"c{k}"] for k in range(len(model.features))]
    scales = [1.0 if stats[f"s{k}"] == 0 else stats[f"s{k}"] for k in range(len(model.features))]
    scored = score(enriched, model, centers, scales)
    return scored.select("request_id", "proba_a_wins", "winner", "predicted_winner_team")


def stored_odds_ratios(weights: DataFrame, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Coefficient and odds ratio of each input of a stored model, largest
    coefficient first. One model's rows are bounded by its feature count."""
    rows = weights.filter(F.col("model_id") == model_id)
    w = Window.partitionBy("model_id").orderBy(F.desc("coefficient"), F.asc("position"))
    return rows.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                       F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- oracles
# DuckDB statements over the stored tables for the default model. Profiles
# are unpivoted to (team, season, measure, x) and joined to the weights.

_PROFILE_LONG_SQL = " UNION ALL ".join(
    f"SELECT team, season, '{m}' AS measure, {m} AS x FROM p" for m in PROFILE_MEASURES)

_SCORING_BASE_SQL = f"""
WITH p AS ({TEAM_SEASONS_SQL}),
pl AS ({_PROFILE_LONG_SQL}),
q AS (SELECT request_id, team_a AS raw_team_a, team_b AS raw_team_b,
             upper(trim(team_a)) AS team_a, season_a, upper(trim(team_b)) AS team_b, season_b,
             channel, requested_at
      FROM matchup_requests),
sc AS (SELECT q.* FROM q
       WHERE EXISTS (SELECT 1 FROM p WHERE p.team = q.team_a AND p.season = q.season_a)
         AND EXISTS (SELECT 1 FROM p WHERE p.team = q.team_b AND p.season = q.season_b)),
w AS (SELECT DISTINCT position, feature, center, scale, coefficient FROM model_weights
      WHERE model_id = {DEFAULT_MODEL_ID}),
v AS (SELECT intercept, threshold FROM model_versions WHERE model_id = {DEFAULT_MODEL_ID}),
terms AS (
  SELECT sc.request_id, w.position, w.feature, w.center, w.scale, w.coefficient, pl.x
  FROM sc CROSS JOIN w
  LEFT JOIN pl ON pl.measure = regexp_replace(w.feature, '_[ab]$', '')
   AND ((right(w.feature, 2) = '_a' AND pl.team = sc.team_a AND pl.season = sc.season_a)
     OR (right(w.feature, 2) = '_b' AND pl.team = sc.team_b AND pl.season = sc.season_b))),
lg AS (SELECT request_id,
              CASE WHEN count(x) = count(*) THEN sum(coefficient * (x - center) / scale) END
                + (SELECT intercept FROM v) AS logit
       FROM terms GROUP BY request_id),
scored AS (
  SELECT sc.*, 1.0 / (1.0 + exp(-lg.logit)) AS proba_a_wins
  FROM sc JOIN lg USING (request_id)),
decided AS (
  SELECT scored.*,
         CASE WHEN proba_a_wins IS NULL THEN NULL
              WHEN proba_a_wins >= (SELECT threshold FROM v) THEN 'A' ELSE 'B' END AS winner
  FROM scored)
"""

SCORE_REQUESTS_SQL = _SCORING_BASE_SQL + """
SELECT request_id, team_a, season_a, team_b, season_b, proba_a_wins, winner,
       CASE winner WHEN 'A' THEN team_a WHEN 'B' THEN team_b END AS predicted_winner_team
FROM decided
"""

MATCHUP_LABELS_SQL = _SCORING_BASE_SQL + """
SELECT request_id, team_a || ' (' || season_a || ') vs ' || team_b || ' (' || season_b || ')' AS matchup,
       proba_a_wins, CASE winner WHEN 'A' THEN team_a WHEN 'B' THEN team_b END AS predicted_winner_team
FROM decided
"""

RANKED_PREDICTIONS_SQL = _SCORING_BASE_SQL + """
SELECT request_id, proba_a_wins, CASE winner WHEN 'A' THEN team_a WHEN 'B' THEN team_b END AS predicted_winner_team,
       CAST(row_number() OVER (ORDER BY proba_a_wins DESC, request_id) AS INTEGER) AS position
FROM decided WHERE proba_a_wins IS NOT NULL
"""

PREDICT_WIDE_SQL = _SCORING_BASE_SQL + """
SELECT d.request_id, d.raw_team_a, d.raw_team_b, d.channel, d.requested_at, d.team_a, d.season_a,
       d.team_b, d.season_b, f.features, d.proba_a_wins, d.winner
FROM decided d JOIN (SELECT request_id, list(x ORDER BY position) AS features FROM terms GROUP BY request_id) f
USING (request_id)
"""

PREDICT_TRACE_SQL = _SCORING_BASE_SQL + """
SELECT t.request_id, t.position, t.feature, t.x AS raw, (t.x - t.center) / t.scale AS scaled,
       t.coefficient * (t.x - t.center) / t.scale AS contribution,
       d.proba_a_wins AS proba_a, 1.0 - d.proba_a_wins AS proba_b
FROM terms t JOIN decided d USING (request_id)
"""

PREDICT_BATCH_SCALED_SQL = _SCORING_BASE_SQL + """,
st AS (SELECT position, avg(x) AS c, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS s
       FROM terms GROUP BY position),
lg2 AS (SELECT t.request_id,
               CASE WHEN count(t.x) = count(*) THEN sum(t.coefficient * (t.x - st.c) / st.s) END
                 + (SELECT intercept FROM v) AS logit
        FROM terms t JOIN st USING (position) GROUP BY t.request_id),
r AS (SELECT sc.request_id, sc.team_a, sc.team_b, 1.0 / (1.0 + exp(-lg2.logit)) AS proba_a_wins
      FROM sc JOIN lg2 USING (request_id))
SELECT request_id, proba_a_wins,
       CASE WHEN proba_a_wins IS NULL THEN NULL WHEN proba_a_wins >= (SELECT threshold FROM v) THEN 'A' ELSE 'B' END AS winner,
       CASE WHEN proba_a_wins IS NULL THEN NULL WHEN proba_a_wins >= (SELECT threshold FROM v) THEN team_a ELSE team_b END
         AS predicted_winner_team
FROM r
"""

QUARANTINE_REQUESTS_SQL = f"""
WITH p AS ({TEAM_SEASONS_SQL}),
q AS (SELECT request_id, upper(trim(team_a)) AS team_a, season_a, upper(trim(team_b)) AS team_b, season_b
      FROM matchup_requests)
SELECT request_id, team_a, season_a, team_b, season_b,
       CASE WHEN season_a IS NULL OR season_b IS NULL THEN 'missing_season'
            WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.team = q.team_a)
              OR NOT EXISTS (SELECT 1 FROM p WHERE p.team = q.team_b) THEN 'unknown_team'
            ELSE 'no_profile' END AS reason
FROM q
WHERE NOT (EXISTS (SELECT 1 FROM p WHERE p.team = q.team_a AND p.season = q.season_a)
       AND EXISTS (SELECT 1 FROM p WHERE p.team = q.team_b AND p.season = q.season_b))
"""

STORED_ODDS_RATIOS_SQL = f"""
SELECT feature, coefficient, exp(coefficient) AS odds_ratio,
       CAST(row_number() OVER (ORDER BY coefficient DESC, position) AS INTEGER) AS rank
FROM (SELECT DISTINCT position, feature, coefficient FROM model_weights WHERE model_id = {DEFAULT_MODEL_ID}) w
"""
