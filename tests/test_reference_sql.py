"""Every job that has a reference SQL statement matches it on normal and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables
from tripwise.jobs import cleaning, csv, features, models, reference_sql, reference_sql_names, splits, streams

MODULES = (features, cleaning, splits, csv, models, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


ORDERED = {"preview_rows", "cleaning_rule_report", "column_null_counts"}

# Fitted results: a Cholesky solve in Spark, Gauss-Jordan elimination in SQL.
FITTED = {
    "linear_duration_model",
    "fit_linear_regression",
    "predict",
    "metric_rmse",
    "metric_mae",
    "metric_r2",
    "score_pending_trips",
    "stream_score_pending_trips",
    "standard_fit_stats",
    "scale_standard",
    "holdout_error_by_segment",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    path = tables(folder)
    df = job(name)(spark, path)
    rel = 1e-6 if name in FITTED else 1e-9
    assert_same_rows(df, reference_sql(name), path, rel=rel, ordered=name in ORDERED)
