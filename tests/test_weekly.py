"""Weekday forecasts against a plain recursion in numpy, and by hand."""

import datetime as dt

import numpy as np

from panelcast.operators import ses, weekly
from panelcast.plans import catalog

MONDAY = dt.date(2024, 1, 1)


def forecast(spark, series, horizon=7):
    """Forecasts for the days of one week: series maps a machine to {day number: value}."""
    rows = [(m, MONDAY + dt.timedelta(days=d), float(y), float(y)) for m, ys in series.items() for d, y in ys.items()]
    panel = spark.createDataFrame(rows, "atm_id string, dt date, withdrawn_kwd double, withdraw_count double")
    asked = [(m, MONDAY + dt.timedelta(days=700 + d)) for m in [*series, "unknown"] for d in range(horizon)]
    requests = spark.createDataFrame(asked + asked[:3] + [(None, MONDAY)], "atm_id string, dt date")
    params = weekly.fit_levels(panel, weekly.weekday_factors(panel))
    out = {}
    for r in weekly.predict(requests, params).collect():
        assert (r.atm_id, r.dt.weekday()) not in out
        out[r.atm_id, r.dt.weekday()] = (r.predicted_withdrawn_kwd, r.predicted_withdraw_count)
    return out


def plain(ys):
    usual = np.median(list(ys.values()))
    factor = np.ones(7)
    for day in range(7):
        own = [y for d, y in ys.items() if d % 7 == day]
        if own and usual:
            factor[day] = np.median(own) / usual
    values = [y / factor[d % 7] for d, y in sorted(ys.items()) if factor[d % 7]]
    best = None
    for alpha in ses.ALPHAS:
        level, sse = values[0], 0.0
        for y in values[1:]:
            sse += (y - level) ** 2
            level = alpha * y + (1 - alpha) * level
        if best is None or sse < best[0]:
            best = (sse, level)
    return best[1] * factor


def test_mondays_and_tuesdays(spark):
    weeks = {7 * w: 10 for w in range(10)} | {7 * w + 1: 30 for w in range(10)}
    found = forecast(spark, {"m": weeks, "closed": {0: 0, 1: 0, 2: 0}})
    assert [found["m", d] for d in range(3)] == [(10, 10), (30, 30), (20, 20)]
    assert {found[m, d] for m in ("closed", "unknown") for d in range(7)} == {(0, 0)}


def test_equals_a_plain_recursion(spark):
    draw = np.random.default_rng(4)
    series = {}
    for i, n in enumerate([1, 5, 40, 200]):
        days = draw.choice(300, n, replace=False)
        # Sundays are closed for some machines: their factor is 0.
        series[f"m{i}"] = {int(d): 0.0 if i > 1 and d % 7 == 6 else float(draw.gamma(3, 20) * (1 + d % 7)) for d in days}
    found = forecast(spark, series)
    for m, ys in series.items():
        np.testing.assert_allclose([found[m, d][0] for d in range(7)], plain(ys), rtol=1e-9)


def test_query_answers_each_request_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = catalog.weekday_ses_forecast(spark, tables)
    assert found.columns == ["dt", "atm_id", "predicted_withdrawn_kwd", "predicted_withdraw_count"]
    asked = catalog.distinct_requests(spark, tables)
    assert found.count() == asked.count()
    assert asked.join(found, ["dt", "atm_id"], "left_anti").isEmpty()
    assert found.where("predicted_withdrawn_kwd > 0").count() > 0
