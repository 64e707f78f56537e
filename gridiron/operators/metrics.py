"""Evaluation metrics over scored games.

Every metric accepts any DataFrame with ``model_id``, ``label`` (1 when side
A won), ``prediction`` (the model's own class) and ``proba_a_wins``. Counts
are aggregated per model with map-side partial aggregation, so a model that
owns most of the log adds no skew.

The ROC curve needs running sums over scores in descending order. A single
window per model would put a large model's whole log into one task, so the
scores are first grouped per distinct value, then cut into fixed score
buckets: running sums run within (model, bucket) windows and a small
broadcast table adds the totals of all higher buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridiron.functions.ranking import bounded_broadcast

LIVE_THRESHOLD = 0.48
ROC_BUCKETS = 1024
APPROX_AUC_BINS = 1 << 16


def _labelled(scores: DataFrame, pred: str | None = "prediction") -> DataFrame:
    cond = F.col("label").isNotNull()
    if pred:
        cond = cond & F.col(pred).isNotNull()
    return scores.filter(cond)


def model_accuracy(scores: DataFrame) -> DataFrame:
    """Rows with a known outcome and a class decision, and the share of
    them decided correctly, per model."""
    return (_labelled(scores).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))


def predicted_win_share(scores: DataFrame) -> DataFrame:
    """Share of games each model gives to side A, and to side B."""
    out = (scores.filter(F.col("prediction").isNotNull()).groupBy("model_id")
           .agg(F.avg(F.col("prediction").cast("double")).alias("share_a")))
    return out.withColumn("share_b", F.lit(1.0) - F.col("share_a"))


def _cells(actual: Column, predicted: Column) -> list[Column]:
    out = []
    for a in (0, 1):
        for p in (0, 1):
            out.append(F.count_if((actual == a) & (predicted == p)).alias(f"n_{a}{p}"))
    return out


def _unpivot_cells(df: DataFrame) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n_{a}{p}").alias("n"))
        for a in (0, 1) for p in (0, 1)]))
    return df.select("model_id", cells.alias("c")).select(
        "model_id", F.col("c.actual").cast("int").alias("actual"),
        F.col("c.predicted").cast("int").alias("predicted"), F.col("c.n").cast("bigint").alias("n"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Counts of actual against predicted class per model; all four cells,
    empty ones as 0."""
    per_model = _labelled(scores).groupBy("model_id").agg(
        *_cells(F.col("label"), F.col("prediction")))
    return _unpivot_cells(per_model)


def threshold_decision(threshold: float = LIVE_THRESHOLD) -> Column:
    """Side A picked when its probability is at or above the threshold."""
    return F.when(F.col("proba_a_wins") >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def threshold_confusion(scores: DataFrame, threshold: float = LIVE_THRESHOLD) -> DataFrame:
    """Confusion counts when side A is picked at ``threshold`` (inclusive)
    instead of the model's own decision."""
    rows = _labelled(scores, "proba_a_wins")
    per_model = rows.groupBy("model_id").agg(*_cells(F.col("label"), threshold_decision(threshold)))
    return _unpivot_cells(per_model)


def recall(scores: DataFrame) -> DataFrame:
    """Share of side-A wins called correctly; 0 without side-A wins."""
    out = _labelled(scores).groupBy("model_id").agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"))
    return out.withColumn(
        "recall", F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
                             F.lit(0.0)))


def pick_winner(scores: DataFrame, threshold: float = LIVE_THRESHOLD) -> DataFrame:
    """Side pick per score at ``threshold`` and whether it agrees with the
    model's own class."""
    p = F.col("proba_a_wins")
    winner = F.when(p.isNull(), F.lit(None)).when(p >= F.lit(threshold), F.lit("A")).otherwise(F.lit("B"))
    scored = scores.select("score_id", "model_id", "proba_a_wins", "prediction", winner.alias("winner"))
    agrees = (F.when(F.col("winner").isNull() | F.col("prediction").isNull(), F.lit(None))
              .when(((F.col("winner") == "A") & (F.col("prediction") == 1))
                    | ((F.col("winner") == "B") & (F.col("prediction") == 0)), F.lit(1))
              .otherwise(F.lit(0)).cast("int"))
    return scored.select("score_id", "model_id", "proba_a_wins", "winner", agrees.alias("agrees"))


def threshold_counts(scores: DataFrame) -> DataFrame:
    """Positive and negative rows per (model, distinct score)."""
    return (_labelled(scores, "proba_a_wins")
            .groupBy("model_id", F.col("proba_a_wins").alias("threshold"))
            .agg(F.count_if(F.col("label") == 1).alias("pos"),
                 F.count_if(F.col("label") == 0).alias("neg")))


def _bucket(c: Column, buckets: int) -> Column:
    return F.least(F.greatest(F.floor(c * F.lit(buckets)), F.lit(0)), F.lit(buckets)).cast("int")


def _cumulative(counts: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """Per (model, score): running positives (tp) and negatives (fp) at or
    above the score, its 1-based point number in descending score order,
    and the model's totals P and N."""
    # Read twice, and far smaller than the log of scores behind them.
    g = counts.withColumn("bucket", _bucket(F.col("threshold"), buckets)).cache()
    per_bucket = g.groupBy("model_id", "bucket").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"), F.count(F.lit(1)).alias("bnum"))
    higher = Window.partitionBy("model_id").orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model_id")
    # One row per (model, bucket): bounded by models times buckets.
    offsets = per_bucket.select(
        "model_id", "bucket",
        F.coalesce(F.sum("bpos").over(higher), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(higher), F.lit(0)).alias("oneg"),
        F.coalesce(F.sum("bnum").over(higher), F.lit(0)).alias("onum"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"))
    offsets = bounded_broadcast(offsets)
    within = Window.partitionBy("model_id", "bucket").orderBy(F.desc("threshold"))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = g.join(offsets, ["model_id", "bucket"])
    return j.select(
        "model_id", "threshold", "pos", "neg", "P", "N",
        (F.col("opos") + F.sum("pos").over(running)).alias("tp"),
        (F.col("oneg") + F.sum("neg").over(running)).alias("fp"),
        (F.col("onum") + F.row_number().over(within)).cast("int").alias("point"))


def _rate(x: Column, total: Column, both_present: Column) -> Column:
    return F.when(both_present, x.cast("double") / total.cast("double"))


def roc_curve(scores: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """False- and true-positive rate at every distinct score, plus the
    origin as point 0. Rates are null for a model without positives or
    without negatives."""
    cum = _cumulative(threshold_counts(scores), buckets)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    points = cum.select("model_id", "point", "threshold",
                        _rate(F.col("fp"), F.col("N"), both).alias("fpr"),
                        _rate(F.col("tp"), F.col("P"), both).alias("tpr"))
    origin = (cum.groupBy("model_id").agg(F.first("P").alias("P"), F.first("N").alias("N"))
              .select("model_id", F.lit(0).cast("int").alias("point"),
                      F.lit(None).cast("double").alias("threshold"),
                      F.when(both, F.lit(0.0)).alias("fpr"), F.when(both, F.lit(0.0)).alias("tpr")))
    return origin.unionByName(points)


def roc_auc(scores: DataFrame, buckets: int = ROC_BUCKETS) -> DataFrame:
    """Trapezoid area under the ROC curve, i.e. the chance that a positive
    outscores a negative with ties counting one half; null without both
    classes."""
    cum = _cumulative(threshold_counts(scores), buckets)
    area = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") * F.lit(0.5))
    out = cum.groupBy("model_id").agg(F.sum(area).alias("_area"), F.first("P").alias("P"),
                                      F.first("N").alias("N"))
    return out.select("model_id", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                         F.col("_area") / (F.col("P").cast("double") * F.col("N")))
                      .alias("auc"))


def approx_roc_auc(scores: DataFrame, bins: int = APPROX_AUC_BINS) -> DataFrame:
    """Area under the ROC curve from scores grouped into ``bins`` equal-width
    bins per model; pairs within one bin count one half. The binned table
    is bounded by models times bins, whatever the log size."""
    rows = _labelled(scores, "proba_a_wins")
    per_bin = rows.groupBy("model_id", _bucket(F.col("proba_a_wins"), bins).alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    above = Window.partitionBy("model_id").orderBy(F.desc("bin")).rowsBetween(
        Window.unboundedPreceding, -1)
    step = per_bin.select("model_id", "pos", "neg",
                          F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above"))
    out = step.groupBy("model_id").agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") * F.lit(0.5))).alias("_area"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return out.select("model_id", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                         F.col("_area") / (F.col("P").cast("double") * F.col("N")))
                      .alias("auc"))


def holdout_metrics(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """One evaluation row per known model that has scores: rows, accuracy,
    recall, ROC area and side-A share, with the model's name and version."""
    models = scores.select("model_id").distinct().join(
        versions.select("model_id", "name", "version"), "model_id")
    acc = model_accuracy(scores)
    rec = recall(scores).select("model_id", "recall")
    auc = roc_auc(scores)
    share = predicted_win_share(scores).select("model_id", "share_a")
    out = (models.join(acc, "model_id", "left").join(rec, "model_id", "left")
           .join(auc, "model_id", "left").join(share, "model_id", "left"))
    return out.select("model_id", "name", "version",
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      "accuracy", "recall", "auc", "share_a")


# ---------------------------------------------------------------- oracles
# DuckDB statements over a ``model_scores`` view, used by the tests.

DISTINCT_SCORES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY scored_at) AS _k FROM model_scores) d
WHERE _k = 1
"""

MODEL_ACCURACY_SQL = f"""
SELECT model_id, count(*) AS n_rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({DISTINCT_SCORES_SQL}) s WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model_id
"""

PREDICTED_WIN_SHARE_SQL = f"""
SELECT model_id, avg(prediction::DOUBLE) AS share_a, 1 - avg(prediction::DOUBLE) AS share_b
FROM ({DISTINCT_SCORES_SQL}) s WHERE prediction IS NOT NULL GROUP BY model_id
"""

_CELLS_SQL = """
SELECT m.model_id, CAST(a.v AS INTEGER) AS actual, CAST(p.v AS INTEGER) AS predicted,
       CAST(count(r.model_id) AS BIGINT) AS n
FROM (SELECT DISTINCT model_id FROM r0) m
CROSS JOIN (VALUES (0), (1)) a(v) CROSS JOIN (VALUES (0), (1)) p(v)
LEFT JOIN r0 r ON r.model_id = m.model_id AND r.actual = a.v AND r.predicted = p.v
GROUP BY m.model_id, a.v, p.v
"""

CONFUSION_MATRIX_SQL = f"""
WITH r0 AS (SELECT model_id, label AS actual, prediction AS predicted FROM ({DISTINCT_SCORES_SQL}) s
            WHERE label IS NOT NULL AND prediction IS NOT NULL)
{_CELLS_SQL}
"""

THRESHOLD_CONFUSION_SQL = f"""
WITH r0 AS (SELECT model_id, label AS actual, CASE WHEN proba_a_wins >= {LIVE_THRESHOLD} THEN 1 ELSE 0 END AS predicted
            FROM ({DISTINCT_SCORES_SQL}) s WHERE label IS NOT NULL AND proba_a_wins IS NOT NULL)
{_CELLS_SQL}
"""

RECALL_SQL = f"""
SELECT model_id, tp, fn, coalesce(CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END, 0.0) AS recall
FROM (SELECT model_id,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM ({DISTINCT_SCORES_SQL}) s WHERE label IS NOT NULL AND prediction IS NOT NULL
      GROUP BY model_id) t
"""

PICK_WINNER_SQL = f"""
SELECT score_id, model_id, proba_a_wins,
       CASE WHEN proba_a_wins IS NULL THEN NULL WHEN proba_a_wins >= {LIVE_THRESHOLD} THEN 'A' ELSE 'B' END AS winner,
       CAST(CASE WHEN proba_a_wins IS NULL OR prediction IS NULL THEN NULL
                 WHEN (proba_a_wins >= {LIVE_THRESHOLD} AND prediction = 1)
                   OR (proba_a_wins < {LIVE_THRESHOLD} AND prediction = 0) THEN 1 ELSE 0 END AS INTEGER) AS agrees
FROM ({DISTINCT_SCORES_SQL}) s
"""

_ROC_BASE_SQL = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) d WHERE label IS NOT NULL AND proba_a_wins IS NOT NULL),
t AS (SELECT model_id, proba_a_wins AS threshold,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model_id, proba_a_wins),
c AS (SELECT model_id, threshold, pos, neg,
             sum(pos) OVER (PARTITION BY model_id ORDER BY threshold DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_id ORDER BY threshold DESC) AS fp,
             row_number() OVER (PARTITION BY model_id ORDER BY threshold DESC) AS point,
             sum(pos) OVER (PARTITION BY model_id) AS P,
             sum(neg) OVER (PARTITION BY model_id) AS N
      FROM t)
"""

ROC_CURVE_SQL = _ROC_BASE_SQL + """
SELECT model_id, CAST(point AS INTEGER) AS point, threshold,
       CASE WHEN P > 0 AND N > 0 THEN fp::DOUBLE / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN tp::DOUBLE / P END AS tpr
FROM c
UNION ALL
SELECT model_id, 0, NULL::DOUBLE,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN 0.0 END,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN 0.0 END
FROM c GROUP BY model_id
"""

ROC_AUC_SQL = _ROC_BASE_SQL + """
SELECT model_id,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (tp - 0.5 * pos)) / (max(P)::DOUBLE * max(N)) END AS auc
FROM c GROUP BY model_id
"""

HOLDOUT_METRICS_SQL = f"""
WITH m AS (SELECT DISTINCT s.model_id, v.name, v.version
           FROM ({DISTINCT_SCORES_SQL}) s JOIN model_versions v ON v.model_id = s.model_id)
SELECT m.model_id, m.name, m.version, CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows, a.accuracy,
       r.recall, u.auc, w.share_a
FROM m
LEFT JOIN ({MODEL_ACCURACY_SQL}) a ON a.model_id = m.model_id
LEFT JOIN ({RECALL_SQL}) r ON r.model_id = m.model_id
LEFT JOIN ({ROC_AUC_SQL}) u ON u.model_id = m.model_id
LEFT JOIN ({PREDICTED_WIN_SHARE_SQL}) w ON w.model_id = m.model_id
"""


# Shares of a Poisson draw with mean 1 that are at most 0, 1, 2, ...
_POISSON_1 = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]


def metric_confidence(scores: DataFrame, seed: int = 42, redraws: int = 400, bins: int = 200,
                      least_games: int = 30) -> DataFrame:
    """Accuracy and area under the curve of each model with the range that 95 %
    of random redraws of its games give.

    A redraw takes each game as often as a Poisson draw of mean 1 says, which is
    how often a game comes up when as many games as there are get drawn with
    replacement. The draw is a hash of the game, so all redraws are made in one
    pass, wherever the rows are. For the ranges, a model's scores are grouped
    into ``bins`` of about equal size; the values themselves are exact. Models
    with fewer than ``least_games`` games have no range.
    """
    rows = scores.filter("label is not null and prediction is not null and proba_a_wins is not null")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = _cumulative(threshold_counts(rows)).select(
        "model_id", F.col("threshold").alias("proba_a_wins"),
        F.floor(bins * (F.col("tp") + F.col("fp") - 1) / (F.col("P") + F.col("N"))).cast("int").alias("bin"))
    games = rows.join(ranked, ["model_id", "proba_a_wins"]).groupBy("model_id", "game_id", "bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
        F.count_if(F.col("label") == F.col("prediction")).alias("right"))
    uniform = F.pmod(F.xxhash64(F.lit(seed), "game_id", "draw"), F.lit(1 << 50)) / float(1 << 50)
    drawn = games.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(redraws)))).withColumn("u", uniform)
    drawn = drawn.withColumn("times", sum((F.col("u") >= share).cast("int") for share in _POISSON_1)).filter("times > 0")
    sums = drawn.groupBy("model_id", "draw", "bin").agg(
        *[F.sum(F.col(c) * F.col("times")).alias(c) for c in ("pos", "neg", "right")])
    above = Window.partitionBy("model_id", "draw").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    each = sums.groupBy("model_id", "draw").agg(
        (F.sum("right") / F.sum(F.col("pos") + F.col("neg"))).alias("accuracy"),
        F.try_divide(F.sum(F.col("neg") * (F.col("before") + F.col("pos") / 2)),
                     F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))
    ranges = each.groupBy("model_id").agg(*[
        F.percentile(metric, F.array(F.lit(0.025), F.lit(0.975))).alias(f"{metric}_range")
        for metric in ("accuracy", "auc")])
    values = (rows.groupBy("model_id").agg(F.count_distinct("game_id").alias("n_games"))
              .join(model_accuracy(rows), "model_id").join(roc_auc(rows), "model_id").join(ranges, "model_id"))
    metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"{m}_range").alias("range"))
                                 for m in ("accuracy", "auc")]))
    known = (F.col("n_games") >= least_games) & F.col("m.value").isNotNull()
    return values.select("model_id", "n_games", metric.alias("m")).select(
        "model_id", "m.metric", "n_games", "m.value", F.when(known, F.col("m.range")[0]).alias("low"),
        F.when(known, F.col("m.range")[1]).alias("high"))
