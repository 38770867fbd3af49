"""Batch jobs with input and output locations as arguments: train, predict, evaluate.

Training and prediction are separate entry points that meet only through the
parameter tables on storage, so they can run on different schedules. Each job
writes its outputs with one action per table; the typed feed is persisted once
so all outputs of a training run come from one scan of the raw feed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast import spec
from panelcast.operators import clean, evaluate, features, models, ses
from panelcast.sources import (
    PANEL_SCHEMA,
    non_empty,
    read_exports,
    read_feed,
    read_submissions,
    read_table,
    require_columns,
    write_table,
)

K, D = spec.ENTITY, spec.DAY

NAIVE_SCHEMA = T.StructType(
    [
        T.StructField(K, T.StringType()),
        T.StructField("last_withdrawn_kwd", T.DoubleType()),
        T.StructField("last_withdraw_count", T.DoubleType()),
    ]
)
MA_SCHEMA = T.StructType(
    [
        T.StructField(K, T.StringType()),
        T.StructField("ma_kwd", T.DoubleType()),
        T.StructField("ma_cnt", T.DoubleType()),
        T.StructField("window", T.LongType()),
        T.StructField("n_used", T.LongType()),
    ]
)
SES_SCHEMA = T.StructType(
    [
        T.StructField(K, T.StringType()),
        T.StructField("ses_level_kwd", T.DoubleType()),
        T.StructField("ses_level_cnt", T.DoubleType()),
        T.StructField("alpha_kwd", T.DoubleType()),
        T.StructField("alpha_cnt", T.DoubleType()),
        T.StructField("n_used_kwd", T.LongType()),
        T.StructField("n_used_cnt", T.LongType()),
        T.StructField("last_train_dt", T.DateType()),
    ]
)
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField(D, T.DateType()),
        T.StructField(K, T.StringType()),
        T.StructField(spec.PRED_AMOUNT, T.DoubleType()),
        T.StructField(spec.PRED_COUNT, T.LongType()),
    ]
)
MODEL_SCHEMAS = {"naive": NAIVE_SCHEMA, "moving_average": MA_SCHEMA, "ses": SES_SCHEMA}


class EmptyResultError(RuntimeError):
    """Raised when a job would publish an empty table."""


@dataclass(frozen=True)
class TrainOutputs:
    """Where a training run wrote its tables."""

    panel: str
    features: str
    naive: str
    moving_average: str
    ses: str

    def model(self, name: str) -> str:
        return {"naive": self.naive, "moving_average": self.moving_average, "ses": self.ses}[name]


def train_outputs(out_dir: str) -> TrainOutputs:
    base = out_dir.rstrip("/")
    return TrainOutputs(
        panel=f"{base}/clean_panel",
        features=f"{base}/features",
        naive=f"{base}/model_naive",
        moving_average=f"{base}/model_moving_average",
        ses=f"{base}/model_ses",
    )


def save_params(params: DataFrame, path: str) -> None:
    """Write a parameter table ordered by machine, replacing an earlier one."""
    write_table(params, path, order_by=[K])


def save_models(obs: DataFrame, out_dir: str) -> TrainOutputs:
    """Fit the three models on prepared observations, which are worked out once, and write their tables."""
    out = train_outputs(out_dir)
    obs = obs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_params(models.fit_naive(obs), out.naive)
        save_params(models.fit_moving_average(obs), out.moving_average)
        save_params(ses.fit_ses(obs), out.ses)
    finally:
        obs.unpersist()
    return out


def load_params(spark: SparkSession, path: str, model: str) -> DataFrame:
    """Read a saved parameter table back with the model's fixed schema."""
    return read_table(spark, path, MODEL_SCHEMAS[model])


def write_panel(typed: DataFrame, path: str, q: float = spec.CAP_QUANTILE) -> None:
    """Write the clean panel, unless no report is left to clean (every kept report gives a row)."""
    if not non_empty(clean.kept_reports(typed)):
        raise EmptyResultError(f"no rows remained after cleaning; nothing written to {path}")
    write_table(clean.clean_panel(typed, q, to_sort=True), path, order_by=[K, D])


def write_clean_outputs(
    typed: DataFrame,
    panel_path: str,
    features_path: str | None,
    weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND,
    q: float = spec.CAP_QUANTILE,
) -> None:
    """Write the clean panel (and optionally the feature table), ordered by machine and day.

    An empty result is an error, found before an earlier panel is replaced.
    """
    write_panel(typed, panel_path, q)
    panel = read_table(typed.sparkSession, panel_path, PANEL_SCHEMA)
    if features_path:
        write_features(panel, features_path, weekend_days)


def write_features(
    panel: DataFrame, path: str, weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND, fmt: str = "parquet"
) -> None:
    """Write the feature table of a stored panel, ordered by machine and day.

    The narrow panel is dealt by ranges of machines; the wide feature table is never shuffled.
    """
    write_table(features.feature_table(panel.repartitionByRange(K), weekend_days), path, order_by=[K, D], fmt=fmt)


def clean_exports(spark: SparkSession, exports: Sequence[str], panel_path: str, fmt: str = "csv") -> DataFrame:
    """Clean a feed delivered as several exports into the panel at ``panel_path``; an empty result leaves it as it was."""
    write_panel(clean.type_feed(read_exports(spark, exports, fmt)), panel_path)
    return read_table(spark, panel_path, PANEL_SCHEMA)


def forecast_from_files(spark: SparkSession, history_path: str, holdout_path: str, out_dir: str, fmt: str = "csv") -> DataFrame:
    """Train on one file, forecast the machine-days of another, publish, and score the published file against it."""
    trained = train_job(spark, history_path, f"{out_dir}/train", fmt=fmt)
    predicted = predict_job(spark, holdout_path, trained, f"{out_dir}/predict", fmt)
    published = f"{out_dir}/published"
    write_table(read_predictions(spark, predicted.final), published, order_by=[K, D], fmt=fmt)
    return evaluate_job(spark, published, holdout_path, fmt)


def train_job(
    spark: SparkSession,
    feed_path: str,
    out_dir: str,
    weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND,
    fmt: str = "parquet",
) -> TrainOutputs:
    """Clean the feed, build features and fit all three models; one scan of the raw feed.

    The models are fitted on the trainers' own preparation of the raw rows, not
    on the clean panel: flagged copies and outliers are part of their input.
    """
    out = train_outputs(out_dir)
    typed = clean.type_feed(read_feed(spark, feed_path, fmt, with_measures=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_clean_outputs(typed, out.panel, out.features, weekend_days)
        obs = models.prepare_observations(typed)
        save_params(models.fit_naive(obs), out.naive)
        save_params(models.fit_moving_average(obs), out.moving_average)
        save_params(ses.fit_ses(obs), out.ses)
    finally:
        typed.unpersist()
    return out


@dataclass(frozen=True)
class PredictOutputs:
    """Where a prediction run wrote its tables."""

    naive: str
    moving_average: str
    ses: str
    final: str

    def model(self, name: str) -> str:
        return {"naive": self.naive, "moving_average": self.moving_average, "ses": self.ses}[name]


def predict_outputs(out_dir: str) -> PredictOutputs:
    base = out_dir.rstrip("/")
    return PredictOutputs(
        naive=f"{base}/predictions_naive",
        moving_average=f"{base}/predictions_moving_average",
        ses=f"{base}/predictions_ses",
        final=f"{base}/predictions",
    )


def predict_model(spark: SparkSession, requests: DataFrame, model_path: str, model: str) -> DataFrame:
    """One saved model's forecasts for typed request rows."""
    params = load_params(spark, model_path, model)
    fn = {
        "naive": models.predict_naive,
        "moving_average": models.predict_moving_average,
        "ses": models.predict_ses,
    }[model]
    return fn(requests, params)


def predict_job(
    spark: SparkSession,
    requests_path: str,
    trained: TrainOutputs,
    out_dir: str,
    fmt: str = "parquet",
) -> PredictOutputs:
    """Forecast the requests with the three saved models; publish the SES forecast last."""
    out = predict_outputs(out_dir)
    requests = clean.type_feed(read_feed(spark, requests_path, fmt)).select(D, K)
    for model in models.MODEL_NAMES:
        write_table(predict_model(spark, requests, trained.model(model), model), out.model(model), order_by=[K, D])
    publish(spark, out.ses, out.final)
    return out


def publish(spark: SparkSession, ses_predictions_path: str, final_path: str) -> None:
    """Copy the SES forecast into the final four-column table, replacing the previous one."""
    final = read_table(spark, ses_predictions_path, PREDICTION_SCHEMA).select(*spec.PREDICTION_COLUMNS)
    write_table(final, final_path, order_by=[K, D])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PREDICTION_SCHEMA)


def holdout_actuals(typed_holdout: DataFrame) -> DataFrame:
    """The clean panel of the holdout feed: the actuals forecasts are scored against."""
    return clean.clean_panel(typed_holdout)


def evaluate_submissions(raw_submissions: DataFrame, typed_holdout: DataFrame) -> DataFrame:
    """Scored pairs of repaired submissions and repaired holdout actuals."""
    require_columns(raw_submissions, [D, K, spec.PRED_AMOUNT, spec.PRED_COUNT], "predictions")
    repaired = evaluate.repair_actuals(holdout_actuals(typed_holdout))
    kept = evaluate.latest_submission(evaluate.parse_submissions(raw_submissions))
    return evaluate.score(kept, repaired)


def evaluate_job(spark: SparkSession, submissions_path: str, holdout_path: str, fmt: str = "parquet") -> DataFrame:
    """The evaluation job: one row with rows scored and RMSE of amounts and counts."""
    raw = read_submissions(spark, submissions_path, fmt)
    holdout = clean.type_feed(read_feed(spark, holdout_path, fmt))
    return evaluate.rmse(evaluate_submissions(raw, holdout))
