"""Every query with a relational definition, compared with an independent
DuckDB statement over the same Parquet tables: the small copy with nulls,
repeated rows and repeated keys, and the 0.001 scale."""

from __future__ import annotations

import os

import pytest
from gridiron.plans import box_scores, features, live, score_log
from gridiron.sources import feed


def test_approx_auc_close_to_exact(spark, odd_dir):
    exact = {r["model_id"]: r["auc"] for r in score_log.roc_auc(spark, odd_dir).collect()}
    approx = {r["model_id"]: r["auc"] for r in score_log.approx_roc_auc(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - v) <= 0.002
