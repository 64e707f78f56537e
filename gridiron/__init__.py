"""Play-by-play football analytics and game-outcome prediction on Spark.

The package turns raw play records into per-game box scores and season
profiles, pairs teams into real, sampled and hypothetical matchups, fits and
compares classifiers with Spark MLlib, and returns win probabilities,
evaluation metrics and feature effects as DataFrames.

Sub-packages:

* ``sources``    -- typed readers and writers for the play feed, requests,
                    score logs, stored models and CSV exports.
* ``functions``  -- reusable column expressions (yard attribution, win flag,
                    seeded hashing, code normalisation, global ordinals).
* ``operators``  -- DataFrame-to-DataFrame building blocks (box scores,
                    season profiles, matchups, features, metrics, scoring,
                    profiling, model fitting and explanation).
* ``plans``      -- runnable jobs of ``(spark, data_dir)`` that read the
                    tables and compose operators.
* ``streaming``  -- Structured Streaming and incremental jobs over the feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
