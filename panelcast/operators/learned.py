"""A learned daily-withdrawal forecast trained on the feature table.

Direct multi-horizon regression: a request for day ``d`` issued at origin ``o``
(the last known day) is described only by what is known at ``o`` -- the
machine's recent level (means over the last 7, 28 and 56 days), its mean on
the request's weekday over the last eight weeks -- plus the request's own
calendar (weekend flag, days ahead). Training replays that situation inside
the history: for origins ``o`` 28 days apart, over all of it, it builds the same
features from the days up to ``o`` and labels them with the panel's withdrawals on
the 28 days after ``o``. The label never comes from the holdout.

Everything is grouped aggregates and joins on the machine id; the regression is
Spark MLlib's linear regression with the normal-equation solver, which sums
its small Gram matrix across partitions and is deterministic for given data.
Machines without recent history (new machines) take fleet-wide fallbacks, so
every request gets a forecast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import spec

K, D = spec.ENTITY, spec.DAY
Y = spec.AMOUNT

HORIZON = 28
HISTORY_DAYS = 56
LEVELS = {"level7": 7, "level28": 28, "level56": 56}
FEATURES = ["level7", "level28", "level56", "dow_mean", "is_weekend", "horizon"]


def _origin_before(day: Column, last: _dt.date) -> Column:
    """The origin whose following ``HORIZON`` days hold ``day``; origins lie ``HORIZON`` days apart, the last on ``last``."""
    periods = F.floor(F.datediff(F.lit(last), day) / HORIZON) + 1
    return F.date_sub(F.lit(last), (periods * HORIZON).cast("int"))


def origin_stats(features: DataFrame, last: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Per origin and machine (and weekday): withdrawal means over the ``HISTORY_DAYS`` days up to the origin."""
    first = F.date_add(_origin_before(F.col(D), last), HORIZON)
    final = F.least(F.date_add(D, HISTORY_DAYS - 1), F.lit(last))
    origins = F.when(first <= final, F.sequence(first, final, F.expr(f"interval {HORIZON} days")))
    days = features.filter(F.col(Y).isNotNull()).select(K, D, "dow", Y, F.explode(origins).alias("origin"))
    recent = {name: F.when(F.datediff("origin", D) < n, F.col(Y)) for name, n in LEVELS.items()}
    machine = days.groupBy("origin", K).agg(*[F.avg(y).alias(name) for name, y in recent.items()])
    weekday = days.groupBy("origin", K, "dow").agg(F.avg(Y).alias("dow_mean"))
    return machine, weekday


def describe(rows: DataFrame, features: DataFrame, last: _dt.date) -> DataFrame:
    """Attach what was known at each row's origin to rows of (origin, machine, day, dow, is_weekend, ...).

    Machines without recent history take the fleet's means; an origin before all history drops its rows.
    """
    machine, weekday = origin_stats(features, last)
    fleet = machine.groupBy("origin").agg(*[F.avg(c).alias(f"_fleet_{c}") for c in LEVELS])
    joined = (
        rows.join(machine, ["origin", K], "left")
        .join(weekday, ["origin", K, "dow"], "left")
        # One row for each 28 days of history.
        .join(F.broadcast(fleet), "origin")
    )
    level56 = F.coalesce("level56", "_fleet_level56")
    level28 = F.coalesce("level28", "level56", "_fleet_level28", "_fleet_level56")
    level7 = F.coalesce("level7", "level28", "level56", "_fleet_level7", "_fleet_level56")
    return joined.withColumns(
        {
            "level7": level7,
            "level28": level28,
            "level56": level56,
            "dow_mean": F.coalesce("dow_mean", level28),
            "horizon": F.datediff(D, "origin").cast("double"),
            "is_weekend": F.col("is_weekend").cast("double"),
        }
    ).drop("_fleet_level7", "_fleet_level28", "_fleet_level56")


def training_rows(features: DataFrame, last: _dt.date) -> DataFrame:
    """Every labelled day of the history, described as of the latest origin before it."""
    targets = features.filter(F.col(Y).isNotNull()).select(
        K, D, "dow", "is_weekend", F.col(Y).alias("label"), _origin_before(F.col(D), last).alias("origin")
    )
    return describe(targets, features, last).select(K, D, *FEATURES, "label")


def fit(train: DataFrame) -> PipelineModel:
    """Least-squares fit of the label on the features (normal equations, deterministic)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0)
    return Pipeline(stages=[assembler, regression]).fit(train)


def request_rows(
    requests: DataFrame, origin: _dt.date, weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND
) -> DataFrame:
    """Distinct (day, machine) requests with the origin and the calendar columns that the features need."""
    dow = F.weekday(D)
    return requests.select(
        F.lit(origin).alias("origin"), K, D, dow.alias("dow"), dow.isin(*sorted(set(weekend_days))).cast("int").alias("is_weekend")
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Non-negative withdrawal forecasts for described request rows."""
    scored = model.transform(rows)
    return scored.select(D, K, F.greatest(F.col("prediction"), F.lit(0.0)).alias(spec.PRED_AMOUNT))
