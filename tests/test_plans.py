"""Plan shapes the jobs rely on for scale: pruned scans, map-side aggregation, no Python."""

import re

import pytest

from contrail.plans import lookup, sentiment, stats


def explain(spark, df):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_export_scan_prunes_unused_columns(spark, base):
    plan = explain(spark, lookup.index_range_filter(spark, base, 1, 1000))
    assert "seat_type" not in plan and "recommended" not in plan


def test_breakdown_aggregates_before_the_shuffle(spark, base):
    plan = explain(spark, stats.sentiment_breakdown(spark, base))
    assert re.search(r"HashAggregate \(\d+\)\s+\+- Exchange \(\d+\)\s+\+- HashAggregate", plan)
    assert "partial_count" in plan and "hashpartitioning(airline" in plan


@pytest.mark.parametrize("job", [sentiment.score_raw_reviews,
                                 stats.top_negative_terms_per_airline])
def test_default_paths_run_no_python(spark, base, job):
    plan = explain(spark, job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
