"""SES folds, one-step errors and exact quantiles against plain recursions and numpy."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest

from panelcast.operators import ses

FIRST = dt.date(2024, 1, 1)


def observations(spark, series):
    rows = [(i, FIRST + dt.timedelta(days=i // 3), m, float(y), float(y) / 7) for m, ys in series.items() for i, y in enumerate(ys)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "row_seq long, dt date, atm_id string, withdrawn_kwd double, withdraw_count double")


def plain(ys, alpha):
    level, errors = ys[0], []
    for y in ys[1:]:
        errors.append(y - level)
        level = alpha * y + (1 - alpha) * level
    return level, errors


@pytest.fixture(scope="module")
def series():
    draw = np.random.default_rng(2)
    made = {f"m{i}": draw.gamma(2, 50, size).round(2).tolist() for i, size in enumerate([1, 2, 3, 50, 51, 400, 7])}
    return made | {"busy": draw.gamma(2, 50, 20_000).round(2).tolist(), "same": [7.0] * 40, "example": [10.0, 20.0, 30.0]}


@pytest.fixture(params=[1, 13])
def spread(spark, request):
    """The busy machine in one task, and over many."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranges_equal_a_plain_recursion(spark, series, spread):
    obs = observations(spark, series)
    fits = {r.atm_id: r for r in ses.fit_ses(obs).collect()}
    found = {r.atm_id: r for r in ses.forecast_ranges(obs, tempfile.mkdtemp(prefix="panelcast-ranges-")).collect()}
    assert found.keys() == fits.keys() == series.keys()
    for m, ys in series.items():
        if len(ys) > 1:
            errors = {a: sum(e * e for e in plain(ys, a)[1]) for a in ses.ALPHAS}
            best = min(errors, key=lambda a: (errors[a], a))
            # A series cut in two is summed up in another order, which can settle a tie otherwise.
            assert fits[m].alpha_kwd == best or (spread > 1 and errors[fits[m].alpha_kwd] == pytest.approx(errors[best], abs=1e-9))
        level, errors = plain(ys, fits[m].alpha_kwd)
        assert found[m].forecast_kwd == pytest.approx(level, rel=1e-9) and found[m].errors == len(errors)
        if errors:
            low, high = np.maximum(level + np.quantile(errors, [0.05, 0.95]), 0)
            assert (found[m].low_kwd, found[m].high_kwd) == (pytest.approx(low, abs=1e-6), pytest.approx(high, abs=1e-6))
        else:
            assert found[m].low_kwd is None and found[m].high_kwd is None
    assert (found["example"].low_kwd, found["example"].high_kwd) == (pytest.approx(39.5), pytest.approx(39.95))
