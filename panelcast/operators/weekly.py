"""Forecasts that follow each machine's weekly pattern: a smoothed level times a factor for the weekday."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import round_count
from panelcast.operators.models import distinct_requests
from panelcast.operators.ses import ses_grids

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER


def weekday_factors(panel: DataFrame) -> DataFrame:
    """Per machine and measure, an array of seven factors, Monday first.

    A factor is the median of the weekday's values over the median of all. It is 1 for a weekday without
    values, and 1 for all if the machine's median is 0.
    """

    def factors(m: str) -> Column:
        usual = F.median(m)
        by_day = [F.median(F.when(F.weekday(D) == day, F.col(m))) for day in range(7)]
        return F.array(*[F.when(usual == 0, 1.0).otherwise(F.coalesce(x / F.nullif(usual, F.lit(0.0)), F.lit(1.0))) for x in by_day])

    return panel.groupBy(K).agg(*[factors(m).alias(f"factors_{suffix}") for m, suffix in spec.MODEL_MEASURES.items()])


def fit_levels(panel: DataFrame, factors: DataFrame) -> DataFrame:
    """``factors`` with each measure's level: SES over the values divided by their weekday's factor.

    Days whose factor is 0 say nothing about the level and are left out. A machine that has no others
    gets no level.
    """
    joined = panel.join(factors, K)
    levels = []
    for m, suffix in spec.MODEL_MEASURES.items():
        factor = F.col(f"factors_{suffix}")[F.weekday(D)]
        known = joined.where((factor != 0) & F.col(m).isNotNull())
        grids = ses_grids(known.select(K, D, F.lit(0).cast("long").alias(SEQ), (F.col(m) / factor).alias(m)), [m])
        best = F.array_min(F.transform(f"grid_{m}", lambda g: F.struct(g["sse"], g["alpha"], g["level"])))
        levels.append(grids.select(K, F.greatest(best["level"], F.lit(0.0)).alias(f"level_{suffix}")))
    return reduce(lambda params, level: params.join(level, K, "left"), levels, factors)


def predict(typed_requests: DataFrame, params: DataFrame) -> DataFrame:
    """Each distinct machine-day gets the level times its weekday's factor; machines without a model get 0."""

    def forecast(suffix: str) -> Column:
        return F.coalesce(F.col(f"level_{suffix}") * F.col(f"factors_{suffix}")[F.weekday(D)], F.lit(0.0))

    return distinct_requests(typed_requests).join(params, K, "left").select(
        D, K, forecast("kwd").alias(spec.PRED_AMOUNT), round_count(forecast("cnt")).alias(spec.PRED_COUNT)
    )
