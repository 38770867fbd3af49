"""Baseline forecasting models fitted on raw observations: last value, moving average, SES.

The trainers deliberately read the raw feed, not the clean panel: flagged
copies, repeated days and outliers all stay in. Their own cleaning is
:func:`prepare_observations`. Forecasts are flat: a machine's every requested
day gets the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import round_count
from panelcast.operators.clean import drop_null_keys, together

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER
AMOUNT, COUNT = spec.AMOUNT, spec.COUNT

MA_WINDOW = 14

NAIVE_COLUMNS = [K, "last_withdrawn_kwd", "last_withdraw_count"]
MA_COLUMNS = [K, "ma_kwd", "ma_cnt", "window", "n_used"]
SES_COLUMNS = [
    K,
    "ses_level_kwd",
    "ses_level_cnt",
    "alpha_kwd",
    "alpha_cnt",
    "n_used_kwd",
    "n_used_cnt",
    "last_train_dt",
]


def prepare_observations(typed: DataFrame) -> DataFrame:
    """Keyed raw rows with both withdrawal measures as non-negative numbers (missing -> 0).

    No flag filter, merge, alignment or cap; ``row_seq`` is kept to order
    repeated days.
    """
    zero = F.lit(0.0)
    return drop_null_keys(typed).select(
        SEQ,
        D,
        K,
        *[F.greatest(F.coalesce(F.col(m), zero), zero).alias(m) for m in (AMOUNT, COUNT)],
    )


def fit_naive(obs: DataFrame) -> DataFrame:
    """Each machine's latest observation (latest day, then latest arrival), even if zero-filled."""
    last = F.max_by(F.struct(AMOUNT, COUNT), F.struct(D, SEQ))
    return obs.groupBy(K).agg(last.alias("_last")).select(
        K,
        F.col(f"_last.{AMOUNT}").alias("last_withdrawn_kwd"),
        F.col(f"_last.{COUNT}").alias("last_withdraw_count"),
    )


def last_report_per_day(obs: DataFrame) -> DataFrame:
    """The last-arrived observation of each machine-day, taken whole."""
    last = F.max(F.struct(SEQ, AMOUNT, COUNT))
    return together(obs, K, D).groupBy(K, D).agg(last.alias("_last")).select(
        F.col(f"_last.{SEQ}").alias(SEQ),
        D,
        K,
        F.col(f"_last.{AMOUNT}").alias(AMOUNT),
        F.col(f"_last.{COUNT}").alias(COUNT),
    )


def latest_observations(obs: DataFrame, n: int = MA_WINDOW) -> DataFrame:
    """The ``n`` latest observed days of each machine (gaps skipped); recency 1 is the latest.

    A per-machine top-k: Spark plans it with a window group limit, so each task
    keeps only ``n`` rows per machine before the final window.
    """
    daily = last_report_per_day(obs)
    w = Window.partitionBy(K).orderBy(F.col(D).desc())
    return (
        daily.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)
        .select(K, D, "recency", AMOUNT, COUNT)
    )


def fit_moving_average(obs: DataFrame, window: int = MA_WINDOW) -> DataFrame:
    """Mean of each machine's last ``window`` observed days (fewer for short series), floored at 0."""
    recent = latest_observations(obs, window)
    zero = F.lit(0.0)
    return recent.groupBy(K).agg(
        F.greatest(F.avg(AMOUNT), zero).alias("ma_kwd"),
        F.greatest(F.avg(COUNT), zero).alias("ma_cnt"),
        F.lit(window).cast("long").alias("window"),
        F.count(F.lit(1)).alias("n_used"),
    )


def distinct_requests(typed_requests: DataFrame) -> DataFrame:
    """Distinct machine-days to forecast; ids are exact text."""
    return drop_null_keys(typed_requests.select(D, K)).distinct()


def _attach(requests: DataFrame, params: DataFrame, amount: str, count: str) -> DataFrame:
    """Left-join a parameter table; machines without a model forecast 0."""
    zero = F.lit(0.0)
    joined = requests.select(D, K).join(params.select(K, amount, count), K, "left")
    return joined.select(
        D,
        K,
        F.greatest(F.coalesce(F.col(amount), zero), zero).alias(spec.PRED_AMOUNT),
        round_count(count).alias(spec.PRED_COUNT),
    )


def predict_naive(typed_requests: DataFrame, params: DataFrame) -> DataFrame:
    """Every keyed request row (repeats kept) gets the machine's last value."""
    requests = drop_null_keys(typed_requests.select(D, K))
    return _attach(requests, params, "last_withdrawn_kwd", "last_withdraw_count")


def predict_moving_average(typed_requests: DataFrame, params: DataFrame) -> DataFrame:
    """Each distinct machine-day gets the machine's moving average."""
    return _attach(distinct_requests(typed_requests), params, "ma_kwd", "ma_cnt")


def predict_ses(typed_requests: DataFrame, params: DataFrame) -> DataFrame:
    """Each distinct machine-day gets the machine's smoothed level."""
    return _attach(distinct_requests(typed_requests), params, "ses_level_kwd", "ses_level_cnt")


MODEL_NAMES = ("naive", "moving_average", "ses")


def predict_all(typed_requests: DataFrame, naive: DataFrame, moving_average: DataFrame, ses: DataFrame) -> DataFrame:
    """All three models' forecasts in one table, tagged by model."""
    parts = [
        predict_naive(typed_requests, naive).withColumn("model", F.lit("naive")),
        predict_moving_average(typed_requests, moving_average).withColumn("model", F.lit("moving_average")),
        predict_ses(typed_requests, ses).withColumn("model", F.lit("ses")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("model", *spec.PREDICTION_COLUMNS)


def publish_forecast(predictions: DataFrame, model: str = "ses") -> DataFrame:
    """The final four-column forecast of one model (the published one is always SES)."""
    return predictions.filter(F.col("model") == model).select(*spec.PREDICTION_COLUMNS)


def join_models(naive: DataFrame, moving_average: DataFrame, ses: DataFrame) -> DataFrame:
    """The three parameter tables side by side, one row per machine."""
    return naive.join(moving_average, K, "inner").join(ses, K, "inner")


def next_days_forecast(ses_params: DataFrame, days: int = 7) -> DataFrame:
    """Flat SES forecasts for the ``days`` days after each machine's last training day."""
    horizon = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon")
    expanded = ses_params.select(K, "last_train_dt", "ses_level_kwd", "ses_level_cnt", horizon)
    return expanded.select(
        F.date_add("last_train_dt", F.col("horizon")).alias(D),
        K,
        F.col("horizon").cast("int").alias("horizon"),
        F.col("ses_level_kwd").alias(spec.PRED_AMOUNT),
        round_count("ses_level_cnt").alias(spec.PRED_COUNT),
    )
