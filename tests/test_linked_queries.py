"""Queries that state parts of the same result agree with each other over whole tables."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.operators import planning
from panelcast.plans import catalog, jobs
from panelcast.sources import work_dir


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_exported_features_come_back_whole(spark, request, which):
    tables = request.getfixturevalue(which)
    exported, built = catalog.export_feature_table_csv(spark, tables), catalog.build_feature_table(spark, tables)
    assert exported.dtypes == built.dtypes
    # Sums of equal rows may differ in the last bits between two runs.
    rounded = [[f"round({c}, 6) as {c}" if kind == "double" else c for c, kind in t.dtypes] for t in (exported, built)]
    left, right = (t.selectExpr(*columns) for t, columns in zip((exported, built), rounded))
    assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0


def test_models_on_clean_and_raw_rows(spark, small_tables):
    rows = catalog.fit_models_on_clean_panel(spark, small_tables).collect()
    raw = {r.model: (r.rows_scored, r.rmse_kwd, r.rmse_cnt) for r in rows if r.trained_on == "raw"}
    known = {r.model: (r.rows_scored, r.rmse_kwd, r.rmse_cnt) for r in catalog.model_comparison_holdout(spark, small_tables).collect()}
    assert len(rows) == 6 and raw.keys() == known.keys()
    for model, figures in known.items():
        assert raw[model] == pytest.approx(figures)
    assert all(0 < r.median_abs_error_kwd < r.rmse_kwd for r in rows)


def test_errors_by_horizon_add_up(spark, small_tables):
    days = catalog.ses_backtest_by_horizon(spark, small_tables).collect()
    weeks = [r for r in catalog.rolling_origin_backtest(spark, small_tables).collect() if r.model == "ses"]
    assert sorted(r.days_ahead for r in days) == list(range(1, 8)) and len({r.dow for r in days}) == 7
    assert sum(r.rows_scored for r in days) == sum(r.rows_scored for r in weeks)
    squares = [math.fsum(r.rows_scored * r.rmse_kwd**2 for r in rows if r.rows_scored) for rows in (days, weeks)]
    assert squares[0] == pytest.approx(squares[1])


def test_best_model_forecast_takes_each_machines_model(spark, small_tables):
    best = {r.atm_id: r.best_model for r in catalog.best_model_per_atm(spark, small_tables).collect()}
    every = {(r.model, r.atm_id, r.dt): (r[3], r[4]) for r in catalog.predict_all_models(spark, small_tables).collect()}
    rows = catalog.best_model_forecast(spark, small_tables).collect()
    assert {(r.atm_id, r.dt) for r in rows} == {(r.atm_id, r.dt) for r in catalog.distinct_requests(spark, small_tables).collect()}
    assert len(rows) == len({(r.atm_id, r.dt) for r in rows})
    for r in rows:
        assert r.model == best.get(r.atm_id, "ses") and (r[3], r[4]) == every[r.model, r.atm_id, r.dt]


def test_ambiguous_ids_stay_apart(spark):
    register = spark.createDataFrame([("ATM_7",), ("atm_8",), ("ATM_8",)], "atm_id string")
    ids = spark.createDataFrame([("atm_7 ",), ("Atm_8",), ("ATM_8",), ("\tATM_9",)], "atm_id string")
    matches = planning.match_ids(ids, register)
    found = {r.atm_id: (r.registered_id, r.candidates) for r in matches.collect()}
    assert found == {"atm_7 ": ("ATM_7", 1), "Atm_8": (None, 2), "ATM_8": ("ATM_8", 2), "\tATM_9": (None, 0)}
    feed = spark.createDataFrame([(1, "atm_7 "), (2, "Atm_8"), (3, None)], "row_seq long, atm_id string")
    assert sorted(planning.use_registered_ids(feed, matches).collect()) == [(1, "ATM_7"), (2, "Atm_8"), (3, None)]


def test_panel_files_are_in_order(spark, small_tables):
    out = work_dir(spark, "ordered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.write_panel(catalog.typed_history(spark, small_tables), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(out.removeprefix("file:")).glob("part-*"))
    table = pa.concat_tables([pq.read_table(f, columns=["atm_id", "dt"]) for f in files])
    rows = list(zip(table["atm_id"].to_pylist(), table["dt"].to_pylist(), strict=True))
    assert len(files) > 1 and rows == sorted(rows)
