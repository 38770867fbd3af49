"""Small hand-worked cases for cleaning, features, models and scoring.

Every input row here is made up for the test; expected values were worked out
by hand from the rules the operators document.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import audit, clean, features, models, ses
from panelcast.sources import FEED_SCHEMA

D = dt.date


def feed(spark, rows):
    """Feed rows (row_seq, dt, atm_id, amount, count, region, dup_flag) as raw text."""
    full = [
        (seq, day, atm, amount, count, None, None, region, flag, None)
        for seq, day, atm, amount, count, region, flag in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


DIRTY = [
    (1, "2024-01-04", "A", "100", "4", None, "0"),
    (2, "2024-01-04", "A", "50", "2", "North", "0"),
    (3, "2024-01-05", "A", "-20", "1", "North", "0"),
    (4, "2024-01-05", "A", "999", "9", "North", " Yes "),
    (5, "2024-01-07", "A", "abc", "3", None, None),
    (6, "2024-01-08", "A", "200", "8", "North", "no"),
    (7, "not-a-date", "A", "10", "1", "North", "0"),
    (8, "2024-01-04", None, "10", "1", "North", "0"),
    (9, "2024-01-04", "B", "70", "5", "South", "0"),
]


@pytest.fixture()
def dirty(spark):
    return clean.type_feed(feed(spark, DIRTY))


def test_clean_panel_with_calendar(dirty):
    panel = features.calendar_features(clean.clean_panel(dirty))
    rows = {
        (r.atm_id, r.dt): (r.region, r.withdrawn_kwd, r.withdraw_count, r.dow, r.is_weekend)
        for r in panel.collect()
    }
    assert rows[("A", D(2024, 1, 4))] == ("North", 150.0, 6.0, 3, 0)
    assert rows[("A", D(2024, 1, 5))] == ("North", 0.0, 1.0, 4, 1)
    assert rows[("A", D(2024, 1, 6))] == ("North", None, None, 5, 1)
    assert rows[("A", D(2024, 1, 7))] == ("North", 0.0, 3.0, 6, 0)
    region, amount, count, dow, weekend = rows[("A", D(2024, 1, 8))]
    assert (region, dow, weekend) == ("North", 0, 0)
    assert amount == pytest.approx(199.25, abs=1e-9) and count == pytest.approx(7.97, abs=1e-9)
    assert rows[("B", D(2024, 1, 4))] == ("South", 70.0, 5.0, 3, 0)
    assert len(rows) == 6


def test_cleaning_audit(dirty):
    r = audit.cleaning_audit(dirty).first()
    assert (r.null_key_rows, r.flagged_rows, r.negative_withdrawn) == (2, 1, 1)
    assert (r.kept_rows, r.merged_rows, r.aligned_rows) == (6, 5, 6)


def test_trainers_see_raw_rows(dirty):
    obs = models.prepare_observations(dirty).filter(F.col("atm_id") == "A").orderBy("row_seq")
    assert [r.withdrawn_kwd for r in obs.collect()] == [100.0, 50.0, 0.0, 999.0, 0.0, 200.0]
    assert [r.withdraw_count for r in obs.collect()] == [4.0, 2.0, 1.0, 9.0, 3.0, 8.0]
    prepared = models.prepare_observations(dirty)
    naive = models.fit_naive(prepared).filter("atm_id = 'A'").first()
    assert (naive.last_withdrawn_kwd, naive.last_withdraw_count) == (200.0, 8.0)
    ma = models.fit_moving_average(prepared).filter("atm_id = 'A'").first()
    assert (ma.ma_kwd, ma.ma_cnt, ma.n_used, ma.window) == (312.25, 5.5, 4, 14)


def _ses(spark, values):
    rows = [(i, D(2024, 1, 1) + dt.timedelta(days=i), "S", float(v), float(v)) for i, v in enumerate(values)]
    obs = spark.createDataFrame(rows, "row_seq long, dt date, atm_id string, withdrawn_kwd double, withdraw_count double")
    return ses.fit_ses(obs).first(), ses.ses_alpha_grid(obs)


@pytest.mark.parametrize(
    "values, alpha, level",
    [([7], 0.3, 7.0), ([10, 20], 0.05, 10.5), ([0, 0, 0], 0.05, 0.0), ([10, 20, 30, 40], 0.95, 39.47375)],
)
def test_ses_cases(spark, values, alpha, level):
    fit, _ = _ses(spark, values)
    assert fit.alpha_kwd == pytest.approx(alpha, abs=1e-12)
    assert fit.ses_level_kwd == pytest.approx(level, abs=1e-9)
    assert fit.n_used_kwd == len(values)


def test_ses_trend_error_and_alpha_grid(spark):
    _, grid = _ses(spark, [10, 20, 30, 40])
    best = grid.filter("measure = 'withdrawn_kwd'").orderBy("sse").first()
    assert best.sse == pytest.approx(321.025625, abs=1e-9)
    alphas = sorted(r.alpha for r in grid.filter("measure = 'withdrawn_kwd'").collect())
    assert len(alphas) == 19 and alphas[7] == 0.05 + 7 * ((0.95 - 0.05) / 18)


def _plain_ses(values):
    """(sse, alpha, level) per constant by the stated recursion."""
    out = []
    for alpha in ses.ALPHAS:
        level, sse = values[0], 0.0
        for y in values[1:]:
            sse += (y - level) ** 2
            level = alpha * y + (1 - alpha) * level
        out.append((sse, alpha, level))
    return out


def _long_and_short_series(spark):
    """H holds most rows and is parted between tasks; F is flat; T has two values."""
    rows = [(i, D(2024, 1, 1) + dt.timedelta(days=i // 70), "H", float((i * 37) % 101), float(i % 13)) for i in range(4000)]
    rows += [(5000 + i, D(2024, 1, 5) + dt.timedelta(days=i), "F", 33.3, 0.1) for i in range(300)]
    rows += [(6000 + i, D(2024, 1, 7) + dt.timedelta(days=i), "T", 10.0 * (i + 1), 5.0) for i in range(2)]
    return rows, spark.createDataFrame(
        rows, "row_seq long, dt date, atm_id string, withdrawn_kwd double, withdraw_count double"
    )


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffle partitions apart, so that series are cut as on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ses_of_series_parted_between_tasks_matches_the_plain_recursion(spark, many_tasks):
    rows, obs = _long_and_short_series(spark)
    assert ses.series_slices(obs, ["withdrawn_kwd"]).filter("atm_id = 'H'").count() > 3
    fits = {r.atm_id: r for r in ses.fit_ses(obs).collect()}
    grid = {(r.atm_id, r.measure, r.alpha): r for r in ses.ses_alpha_grid(obs).collect()}
    for atm in "HFT":
        for at, measure in ((3, "withdrawn_kwd"), (4, "withdraw_count")):
            plain = _plain_ses([r[at] for r in rows if r[2] == atm])
            for sse, alpha, level in plain:
                found = grid[atm, measure, alpha]
                assert (found.sse, found.level) == (pytest.approx(sse, rel=1e-12, abs=1e-20), pytest.approx(level, rel=1e-12))
            best = min(plain)
            assert fits[atm]["alpha_kwd" if at == 3 else "alpha_cnt"] == best[1]
        assert fits[atm].n_used_kwd == sum(r[2] == atm for r in rows)


def test_ses_before_several_days_equals_separate_fits(spark, many_tasks):
    _, obs = _long_and_short_series(spark)
    days = [D(2024, 1, 6), D(2024, 1, 20), D(2024, 12, 31)]
    together = ses.ses_grids(obs, before=days)
    for day in days:
        one = {r.atm_id: r for r in ses.best_fit(together.filter(F.col("before") == F.lit(day))).collect()}
        alone = {r.atm_id: r for r in ses.fit_ses(obs.filter(F.col("dt") < F.lit(day))).collect()}
        assert one.keys() == alone.keys()
        for atm, fit in alone.items():
            exact = ["alpha_kwd", "alpha_cnt", "n_used_kwd", "last_train_dt"]
            assert [one[atm][c] for c in exact] == [fit[c] for c in exact]
            assert one[atm].ses_level_kwd == pytest.approx(fit.ses_level_kwd, rel=1e-12)
            assert one[atm].ses_level_cnt == pytest.approx(fit.ses_level_cnt, rel=1e-12)


def test_trailing_means_stay_within_machine(spark):
    rows = [(D(2024, 1, 1) + dt.timedelta(days=i), "A", float(i + 1)) for i in range(10)]
    rows += [(D(2024, 1, 1), "B", 100.0)]
    panel = spark.createDataFrame(rows, "dt date, atm_id string, withdrawn_kwd double")
    out = features.trailing_means(panel, measures=["withdrawn_kwd"]).orderBy("atm_id", "dt").collect()
    ma7 = [r.withdrawn_kwd_ma7 for r in out]
    ma14 = [r.withdrawn_kwd_ma14 for r in out]
    assert ma7[:4] == [None] * 4 and ma7[4] == 2.5 and ma7[9] == 6.0
    assert ma14[:8] == [None] * 8 and ma14[8] == 4.5 and ma14[9] == 5.0
    assert ma7[10] is None and ma14[10] is None


def test_predictions_round_and_keep_repeats(spark):
    requests = spark.createDataFrame(
        [(D(2025, 10, 1), "A"), (D(2025, 10, 1), "A"), (D(2025, 10, 1), "Z")], "dt date, atm_id string"
    )
    naive = spark.createDataFrame([("A", 5.0, 32.5)], "atm_id string, last_withdrawn_kwd double, last_withdraw_count double")
    ma = spark.createDataFrame([("A", 5.0, 35.5, 14, 14)], "atm_id string, ma_kwd double, ma_cnt double, window long, n_used long")
    p_naive = models.predict_naive(requests, naive).collect()
    p_ma = models.predict_moving_average(requests, ma).collect()
    assert sorted((r.atm_id, r.predicted_withdraw_count) for r in p_naive) == [("A", 32), ("A", 32), ("Z", 0)]
    assert sorted((r.atm_id, r.predicted_withdrawn_kwd, r.predicted_withdraw_count) for r in p_ma) == [
        ("A", 5.0, 36),
        ("Z", 0.0, 0),
    ]


def _preds(spark, rows):
    full = [(D(2024, 1, day), atm, float(v), float(v)) for atm, day, v in rows]
    return spark.createDataFrame(
        full, "dt date, atm_id string, predicted_withdrawn_kwd double, predicted_withdraw_count double"
    )


def test_parsing_rules(spark):
    # Made-up raw text covering the accepted and rejected spellings.
    texts = ["12", " 12.5 ", "-3", "1e3", "+.5", "12,345.500", "abc", "#VALUE!", "NaN", "inf", "12d", "1e999", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from panelcast.functions import parse_day, parse_number

    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [12.0, 12.5, -3.0, 1000.0, 0.5, None, None, None, None, None, None, None, None, None]
    days = ["2024-01-05", " 2024-01-05 13:45:00 ", "2023-02-30", "31/12/2021", "not-a-date", "2024-01-05 25:00:00", None]
    dd = spark.createDataFrame([(t,) for t in days], "t string").select(parse_day("t")).collect()
    assert [r[0] for r in dd] == [D(2024, 1, 5), D(2024, 1, 5), None, None, None, None, None]
    assert spec.MEASURES[0] == "withdrawn_kwd"
