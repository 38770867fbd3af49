"""Plan shape: native expressions only, windows partitioned by machine, results independent of partitioning."""

from __future__ import annotations

import pytest

from panelcast.plans import catalog

PLANNED = ["clean_feed_to_panel", "fit_ses_model", "evaluate_forecast_rmse", "merged_daily_totals", "gap_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["merged_daily_totals", "typed_feed", "capped_values_log", "gap_report", "scored_pairs"])
def test_no_python_evaluation(spark, small_tables, name):
    plan = _plan(getattr(catalog, name)(spark, small_tables))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_windows_have_partition_keys(spark, small_tables):
    df = catalog.aligned_daily_grid(spark, small_tables)
    plan = _plan(df)
    assert "Window" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "atm_id" in line.split("Window [", 1)[1], line


def test_panel_does_not_depend_on_partition_count(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = catalog.merged_daily_totals(spark, small_tables).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = catalog.merged_daily_totals(spark, small_tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)


def test_scan_prunes_columns(spark, small_tables):
    df = catalog.prepare_observations(spark, small_tables)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read_columns = scan.split("[", 1)[1].split("]", 1)[0]
    assert "total_withdrawn_amount_kwd" in read_columns
    assert "total_deposited_amount_kwd" not in read_columns and "region" not in read_columns


def test_capping_never_raises_a_value(spark, small_tables):
    log = catalog.capped_values_log(spark, small_tables)
    assert log.filter("capped > original").count() == 0
