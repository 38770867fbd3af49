"""Feeds in other layouts, empty results, oversized counts and same-named exports, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.parsing import round_count
from panelcast.operators import clean
from panelcast.plans import jobs
from panelcast.sources import MissingColumnsError, read_feed

HEAD = "dt,atm_id,total_withdrawn_amount_kwd,total_withdraw_txn_count"
LINES = ["2024-01-01,A,10,1", "2024-01-01,A,5,2", "2024-01-03,B,7,3"]


def write(folder, lines, name="feed.csv"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder / name)


@pytest.mark.parametrize("head", [HEAD, "﻿ DT , Atm_ID,TOTAL_WITHDRAWN_AMOUNT_KWD , Total_Withdraw_Txn_Count", "dt,atm_id,withdrawn_kwd,withdraw_count"])
def test_csv_feeds_in_their_own_layout(spark, tmp_path, head):
    path = write(tmp_path, [head, *LINES])
    feed = read_feed(spark, path, "csv", with_measures=True)
    assert [r.total_withdrawn_amount_kwd for r in feed.orderBy(spec.ORDER).collect()] == ["10", "5", "7"]
    panel = clean.clean_panel(clean.type_feed(feed)).orderBy(spec.ENTITY).collect()
    assert [(r.atm_id, r.withdrawn_kwd) for r in panel] == [("A", 15.0), ("B", 7.0)]


def test_training_needs_the_withdrawal_measures(spark, tmp_path):
    path = write(tmp_path, ["dt,atm_id,amount", "2024-01-01,A,10"])
    with pytest.raises(MissingColumnsError, match="total_withdrawn_amount_kwd"):
        jobs.train_job(spark, path, str(tmp_path / "out"), fmt="csv")


def test_an_empty_result_keeps_the_earlier_panel(spark, tmp_path):
    good = clean.type_feed(read_feed(spark, write(tmp_path, [HEAD, *LINES]), "csv"))
    bad = clean.type_feed(read_feed(spark, write(tmp_path, [HEAD, "no day,A,10,1"], "bad.csv"), "csv"))
    path = str(tmp_path / "panel")
    jobs.write_clean_outputs(good, path, None)
    with pytest.raises(jobs.EmptyResultError):
        jobs.write_clean_outputs(bad, path, None)
    assert spark.read.parquet(path).count() == 2


def test_counts_beyond_a_bigint(spark):
    rows = spark.createDataFrame([(1e300,), (2.5,), (None,), (-1.0,)], "c double").select(round_count(F.col("c")).alias("c"))
    assert [r.c for r in rows.collect()] == [2**63 - 1024, 2, 0, 0]


def test_the_published_forecast_can_be_scored(spark, tmp_path):
    holdout = write(tmp_path, [HEAD, *LINES])
    forecast = spark.createDataFrame([("2024-01-01", "A", 12.0, 3), ("2024-01-03", "B", 7.0, 3)], "dt string, atm_id string, a double, c long")
    published = forecast.select(F.col("dt").cast("date"), "atm_id", F.col("a").alias(spec.PRED_AMOUNT), F.col("c").alias(spec.PRED_COUNT))
    published.coalesce(1).write.csv(str(tmp_path / "forecast"), header=True)
    score = jobs.evaluate_job(spark, str(tmp_path / "forecast"), holdout, "csv").first().asDict()
    assert any(abs((value or 0) - 4.5**0.5) < 1e-9 for value in score.values() if isinstance(value, float))
