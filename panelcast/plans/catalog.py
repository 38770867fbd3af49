"""Named queries over a folder of the cash-machine tables.

Each function takes a Spark session and the folder holding the Parquet tables
(``atm_feed``, ``atm_feed_test``, ``forecast_submissions``, ``atm_metadata``,
``atm_region_lookup``) and returns a DataFrame. Queries whose job includes
writing tables write them to a fresh run folder under the session's
``spark.checkpoint.dir`` and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from pyspark.ml import PipelineModel

from panelcast.operators import audit, clean, evaluate, features, learned, models, planning, quality, reports, ses, weekly
from panelcast.plans import backtest, jobs, scheduled
from panelcast.sources import (
    PANEL_SCHEMA,
    read_feed,
    read_lookup,
    read_metadata,
    read_submissions,
    read_table,
    stored,
    table_path,
    work_dir,
    write_table,
)

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER

HISTORY, HOLDOUT, SUBMISSIONS = "atm_feed", "atm_feed_test", "forecast_submissions"
REGISTER, LOOKUP = "atm_metadata", "atm_region_lookup"


# ---------------------------------------------------------------- inputs


def raw_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, table_path(tables, HISTORY))


def typed_history(spark: SparkSession, tables: str) -> DataFrame:
    return clean.type_feed(raw_history(spark, tables))


def typed_holdout(spark: SparkSession, tables: str) -> DataFrame:
    return clean.type_feed(read_feed(spark, table_path(tables, HOLDOUT)))


def register(spark: SparkSession, tables: str) -> DataFrame:
    return read_metadata(spark, table_path(tables, REGISTER))


def lookup(spark: SparkSession, tables: str) -> DataFrame:
    return read_lookup(spark, table_path(tables, LOOKUP))


def _merged(spark: SparkSession, tables: str) -> DataFrame:
    return clean.merge_daily(clean.kept_reports(typed_history(spark, tables)))


def _panel(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_panel(typed_history(spark, tables))


def _observations(spark: SparkSession, tables: str) -> DataFrame:
    return models.prepare_observations(typed_history(spark, tables))


# ---------------------------------------------------------------- cleaning


def typed_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Every history row with each column cast by the feed's parsing rules."""
    return typed_history(spark, tables).select(*clean.TYPED_COLUMNS)


def drop_flagged_reports(spark: SparkSession, tables: str) -> DataFrame:
    """History rows, as given, minus those flagged as re-sent copies."""
    return clean.drop_flagged(raw_history(spark, tables))


def merged_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row per machine-day with summed measures and the first known region."""
    return _merged(spark, tables)


def first_report_values_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """One row per machine-day; each column its first known value in arrival order."""
    kept = clean.drop_flagged(clean.drop_null_keys(typed_history(spark, tables)))
    return clean.first_per_key(kept, [*spec.MEASURES, spec.REGION, spec.REPORTED])


def aligned_daily_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Every machine-day of each machine's span, gap days flagged, before capping."""
    return clean.align_daily(_merged(spark, tables), keep_gap_flag=True)


def atm_quantile_caps(spark: SparkSession, tables: str) -> DataFrame:
    """Exact 99.5th-percentile cap per machine and measure."""
    return clean.quantile_caps(_merged(spark, tables))


def approx_atm_quantile_caps(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 99.5th-percentile caps from mergeable quantile sketches."""
    return clean.quantile_caps(_merged(spark, tables), approx_accuracy=10_000)


def approx_clean_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The clean panel with approximate caps."""
    return clean.clean_panel(typed_history(spark, tables), approx_accuracy=10_000)


def clean_feed_to_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaning job: write the clean panel ordered by machine and day, return it."""
    out = work_dir(spark, "clean_feed_to_panel")
    jobs.write_clean_outputs(typed_history(spark, tables), f"{out}/clean_panel", None)
    return read_table(spark, f"{out}/clean_panel", PANEL_SCHEMA)


def build_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """The feature job: write the feature table ordered by machine and day, return it."""
    out = work_dir(spark, "build_feature_table")
    jobs.write_clean_outputs(typed_history(spark, tables), f"{out}/clean_panel", f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def export_clean_panel_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the clean panel as headered UTF-8 CSV and read it back with the panel schema."""
    out = work_dir(spark, "export_clean_panel_csv")
    panel = clean.clean_panel(typed_history(spark, tables), to_sort=True)
    write_table(panel, f"{out}/clean_panel_csv", order_by=[K, D], fmt="csv")
    return read_table(spark, f"{out}/clean_panel_csv", PANEL_SCHEMA, fmt="csv")


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What each cleaning stage removes, clips, merges and adds."""
    return audit.cleaning_audit(typed_history(spark, tables))


def panel_summary(spark: SparkSession, tables: str) -> DataFrame:
    """First and last day, rows and machines of the clean panel."""
    return audit.panel_summary(_panel(spark, tables))


# ---------------------------------------------------------------- features and reports


def _features(spark: SparkSession, tables: str) -> DataFrame:
    return features.feature_table(_panel(spark, tables))


def daily_fleet_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_fleet_totals(_panel(spark, tables))


def region_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reports.region_daily_totals(_panel(spark, tables))


def top_atms_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_machines_by_region(_panel(spark, tables))


def weekday_demand_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekday_profile(_features(spark, tables))


def location_type_demand(spark: SparkSession, tables: str) -> DataFrame:
    return reports.location_type_demand(_panel(spark, tables), register(spark, tables))


def net_cash_flow_daily(spark: SparkSession, tables: str) -> DataFrame:
    return reports.net_cash_flow(_panel(spark, tables))


def monthly_atm_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_machine_totals(_panel(spark, tables))


def approx_distinct_atms_per_day(spark: SparkSession, tables: str) -> DataFrame:
    kept = clean.drop_flagged(clean.drop_null_keys(typed_history(spark, tables)))
    return reports.approx_machines_per_day(kept)


def approx_region_demand_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_region_quantiles(_panel(spark, tables))


def atm_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Write the machine dimension (replacing the previous one) and return it."""
    out = work_dir(spark, "atm_dimension")
    write_table(reports.machine_dimension(register(spark, tables), lookup(spark, tables)), out, order_by=[K])
    return spark.read.parquet(out)


# ---------------------------------------------------------------- quality


def quarantine_bad_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Write quarantined reports and the accepted feed to their own tables; return the quarantine."""
    out = work_dir(spark, "quarantine_bad_reports")
    classified = quality.classify_reports(raw_history(spark, tables))
    write_table(quality.quarantined(classified), f"{out}/quarantine")
    write_table(quality.accepted(classified), f"{out}/accepted_feed")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_bad_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Write unusable or superseded submission lines to their own table; return it."""
    out = work_dir(spark, "quarantine_bad_submissions")
    raw = read_submissions(spark, table_path(tables, SUBMISSIONS))
    write_table(quality.quarantine_submissions(raw), out)
    return spark.read.parquet(out)


def feed_quality_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return quality.feed_quality_by_day(raw_history(spark, tables))


def late_report_profile(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_report_profile(typed_history(spark, tables))


def repeated_report_stats(spark: SparkSession, tables: str) -> DataFrame:
    return quality.repeated_report_stats(raw_history(spark, tables))


def gap_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.gap_report(_merged(spark, tables))


def capped_values_log(spark: SparkSession, tables: str) -> DataFrame:
    return quality.capped_values_log(_merged(spark, tables))


def atm_activity_spans(spark: SparkSession, tables: str) -> DataFrame:
    return quality.activity_spans(typed_history(spark, tables))


def lifecycle_violations(spark: SparkSession, tables: str) -> DataFrame:
    kept = clean.drop_flagged(clean.drop_null_keys(typed_history(spark, tables)))
    return quality.lifecycle_violations(kept, register(spark, tables))


def region_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    typed = typed_history(spark, tables)
    kept = clean.drop_flagged(typed.filter(F.col(D).isNotNull()))
    return quality.region_conflicts(kept, register(spark, tables), lookup(spark, tables))


def atm_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.coverage(
        register(spark, tables), lookup(spark, tables), typed_history(spark, tables), typed_holdout(spark, tables)
    )


# ---------------------------------------------------------------- models


def prepare_observations(spark: SparkSession, tables: str) -> DataFrame:
    return _observations(spark, tables)


def last_report_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return models.last_report_per_day(_observations(spark, tables))


def latest_observations(spark: SparkSession, tables: str) -> DataFrame:
    return models.latest_observations(_observations(spark, tables))


def _fit_and_save(spark: SparkSession, tables: str, name: str, model: str, fit) -> DataFrame:
    out = work_dir(spark, name)
    jobs.save_params(fit(_observations(spark, tables)), out)
    return jobs.load_params(spark, out, model)


def fit_naive_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the last-value model on the raw history and write its parameter table."""
    return _fit_and_save(spark, tables, "fit_naive_model", "naive", models.fit_naive)


def fit_moving_average_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the 14-observation moving average and write its parameter table."""
    return _fit_and_save(spark, tables, "fit_moving_average_model", "moving_average", models.fit_moving_average)


def fit_ses_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit SES per machine and measure and write its parameter table."""
    return _fit_and_save(spark, tables, "fit_ses_model", "ses", ses.fit_ses)


def model_roundtrip_ses(spark: SparkSession, tables: str) -> DataFrame:
    """Save the SES parameters and read them back typed with the fixed schema."""
    return _fit_and_save(spark, tables, "model_roundtrip_ses", "ses", ses.fit_ses)


def ses_alpha_grid(spark: SparkSession, tables: str) -> DataFrame:
    return ses.ses_alpha_grid(_observations(spark, tables))


def train_all_models(spark: SparkSession, tables: str) -> DataFrame:
    """The training job: panel, features and three parameter tables from one scan; models joined."""
    trained = jobs.train_job(spark, table_path(tables, HISTORY), work_dir(spark, "train_all_models"))
    return models.join_models(
        jobs.load_params(spark, trained.naive, "naive"),
        jobs.load_params(spark, trained.moving_average, "moving_average"),
        jobs.load_params(spark, trained.ses, "ses"),
    )


def distinct_requests(spark: SparkSession, tables: str) -> DataFrame:
    return models.distinct_requests(typed_holdout(spark, tables))


def unseen_atm_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct holdout requests for machine ids that have no training observation."""
    seen = _observations(spark, tables).select(K).distinct()
    return models.distinct_requests(typed_holdout(spark, tables)).join(seen, K, "left_anti").select(D, K)


def _trained(spark: SparkSession, tables: str, name: str) -> tuple[jobs.TrainOutputs, str]:
    base = work_dir(spark, name)
    return jobs.train_job(spark, table_path(tables, HISTORY), f"{base}/train"), base


def _predict_one(spark: SparkSession, tables: str, name: str, model: str) -> DataFrame:
    base = work_dir(spark, name)
    obs = _observations(spark, tables)
    fit = {"naive": models.fit_naive, "moving_average": models.fit_moving_average, "ses": ses.fit_ses}[model]
    jobs.save_params(fit(obs), f"{base}/model")
    pred = jobs.predict_model(spark, typed_holdout(spark, tables), f"{base}/model", model)
    write_table(pred, f"{base}/predictions", order_by=[K, D])
    return jobs.read_predictions(spark, f"{base}/predictions")


def predict_naive(spark: SparkSession, tables: str) -> DataFrame:
    """Every keyed holdout request row forecast with the machine's last value."""
    return _predict_one(spark, tables, "predict_naive", "naive")


def predict_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return _predict_one(spark, tables, "predict_moving_average", "moving_average")


def predict_ses(spark: SparkSession, tables: str) -> DataFrame:
    return _predict_one(spark, tables, "predict_ses", "ses")


def _fit_predict_all(spark: SparkSession, tables: str, name: str) -> jobs.PredictOutputs:
    """Fit the three models (parameter tables only) and run the prediction job on them."""
    base = work_dir(spark, name)
    trained = jobs.save_models(_observations(spark, tables), f"{base}/train")
    return jobs.predict_job(spark, table_path(tables, HOLDOUT), trained, f"{base}/predict")


def _tagged(spark: SparkSession, predicted: jobs.PredictOutputs) -> DataFrame:
    parts = [
        jobs.read_predictions(spark, predicted.model(m)).withColumn("model", F.lit(m)) for m in models.MODEL_NAMES
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("model", *spec.PREDICTION_COLUMNS)


def predict_all_models(spark: SparkSession, tables: str) -> DataFrame:
    """The prediction job: three saved models, three prediction tables and the final forecast."""
    return _tagged(spark, _fit_predict_all(spark, tables, "predict_all_models"))


def publish_final_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The final four-column forecast: always the SES model's."""
    return _predict_one(spark, tables, "publish_final_forecast", "ses").select(*spec.PREDICTION_COLUMNS)


def train_and_publish_ses(spark: SparkSession, tables: str) -> DataFrame:
    """End to end: the training job, then the prediction job on its parameter tables."""
    trained, base = _trained(spark, tables, "train_and_publish_ses")
    predicted = jobs.predict_job(spark, table_path(tables, HOLDOUT), trained, f"{base}/predict")
    return jobs.read_predictions(spark, predicted.final)


def restartable_forecast_run(spark: SparkSession, tables: str) -> DataFrame:
    """The scheduled forecast job run in its own folder; a re-run there resumes after the last finished stage."""
    layout = scheduled.run_forecast_job(
        spark, table_path(tables, HISTORY), table_path(tables, HOLDOUT), work_dir(spark, "restartable_forecast_run")
    )
    return jobs.read_predictions(spark, layout.predicted.final)


def fleet_next_week_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Seven flat SES days after each machine's last training day."""
    return models.next_days_forecast(ses.fit_ses(_observations(spark, tables)), days=7)


def region_forecast_totals(spark: SparkSession, tables: str) -> DataFrame:
    forecast = publish_final_forecast(spark, tables)
    return reports.region_forecast_totals(forecast, register(spark, tables))


# ---------------------------------------------------------------- evaluation


def holdout_actuals(spark: SparkSession, tables: str) -> DataFrame:
    """Write the holdout actuals table and return it."""
    out = work_dir(spark, "holdout_actuals")
    write_table(jobs.holdout_actuals(typed_holdout(spark, tables)), out, order_by=[K, D])
    return read_table(spark, out, PANEL_SCHEMA)


def repaired_actuals(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate.repair_actuals(jobs.holdout_actuals(typed_holdout(spark, tables)))


def _repaired(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate.repair_actuals(jobs.holdout_actuals(typed_holdout(spark, tables)))


def _submissions(spark: SparkSession, tables: str) -> DataFrame:
    raw = read_submissions(spark, table_path(tables, SUBMISSIONS))
    return evaluate.latest_submission(evaluate.parse_submissions(raw))


def complete_prediction_grid(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate.complete_grid(_submissions(spark, tables), _repaired(spark, tables))


def scored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate.score(_submissions(spark, tables), _repaired(spark, tables))


def evaluate_forecast_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """The evaluation job over the submitted forecasts and the holdout feed."""
    return jobs.evaluate_job(spark, table_path(tables, SUBMISSIONS), table_path(tables, HOLDOUT))


def eval_checks(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate.eval_checks(scored_pairs(spark, tables))


def model_comparison_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE of each model's holdout forecast against the repaired holdout actuals."""
    predictions = predict_all_models(spark, tables)
    pairs = backtest.score_models(predictions, stored(_repaired(spark, tables), "repaired_actuals"), ["model"], [])
    return evaluate.rmse(pairs, ["model"], groups=backtest.model_groups(spark))


def per_atm_forecast_error(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE and bias of the published forecast per machine."""
    forecast = publish_final_forecast(spark, tables).withColumn(
        spec.PRED_COUNT, F.col(spec.PRED_COUNT).cast("double")
    )
    pairs = evaluate.score(forecast, _repaired(spark, tables))
    return pairs.groupBy(K).agg(
        *evaluate.rmse_columns(),
        F.avg(F.col(spec.PRED_AMOUNT) - F.col(spec.AMOUNT)).alias("bias_kwd"),
    )


# ---------------------------------------------------------------- learned model


def feature_model_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Train a regression on the history's feature table, save it, forecast the distinct holdout requests.

    The model is fitted on the whole history, and only on it, and is read back
    from storage before forecasting, as a separate prediction job would.
    """
    out = work_dir(spark, "feature_model_forecast")
    jobs.write_clean_outputs(typed_history(spark, tables), f"{out}/clean_panel", f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    last = feats.agg(F.max(D)).first()[0]
    # The fit reads its rows more than once.
    model = learned.fit(stored(learned.training_rows(feats, last), "training_rows"))
    model.write().overwrite().save(f"{out}/model")

    requests = learned.request_rows(models.distinct_requests(typed_holdout(spark, tables)), last)
    pred = learned.predict(PipelineModel.load(f"{out}/model"), learned.describe(requests, feats, last))
    write_table(pred, f"{out}/predictions", order_by=[K, D])
    return spark.read.parquet(f"{out}/predictions").select(D, K, spec.PRED_AMOUNT)


# ---------------------------------------------------------------- backtests


def backtest_last_28_days(spark: SparkSession, tables: str) -> DataFrame:
    """All three models refitted before the last 28 history days and scored on them."""
    return backtest.backtest(typed_history(spark, tables), days=28)


def rolling_origin_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """All three models scored from eight weekly forecast origins at the end of the history."""
    return backtest.rolling_origin_backtest(typed_history(spark, tables))


def best_model_per_atm(spark: SparkSession, tables: str) -> DataFrame:
    """Per machine, the model with the lowest amount error in the 28-day backtest."""
    return backtest.best_model_per_machine(backtest.backtest_pairs(typed_history(spark, tables), days=28))


def ses_backtest_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """The SES error of the rolling-origin backtest by days ahead."""
    return backtest.errors_by_horizon(typed_history(spark, tables))


def best_model_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Every requested machine-day forecast by the machine's best model of the backtest, SES where it has none."""
    out = work_dir(spark, "best_model_forecast")
    forecasts = predict_all_models(spark, tables).distinct()
    best = best_model_per_atm(spark, tables).select(K, F.col("best_model").alias("_best"))
    chosen = forecasts.join(best, K, "left").where(F.col("model") == F.coalesce("_best", F.lit("ses")))
    chosen.select(D, K, "model", spec.PRED_AMOUNT, spec.PRED_COUNT).write.parquet(f"{out}/chosen")
    chosen = spark.read.parquet(f"{out}/chosen")
    write_table(chosen.select(*spec.PREDICTION_COLUMNS), f"{out}/published", order_by=[K, D])
    return chosen


def fit_models_on_clean_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The three models fitted on the clean panel's reported days and on raw rows, scored on the holdout alike."""
    base = work_dir(spark, "fit_models_on_clean_panel")
    reported = clean_feed_to_panel(spark, tables).where(F.col(spec.AMOUNT).isNotNull())
    on_panel = models.prepare_observations(reported.withColumn(SEQ, F.lit(0).cast("long")))
    repaired = stored(_repaired(spark, tables), "repaired_actuals")
    pairs = []
    for trained_on, obs in (("clean_panel", on_panel), ("raw", _observations(spark, tables))):
        trained = jobs.save_models(obs, f"{base}/{trained_on}")
        predicted = jobs.predict_job(spark, table_path(tables, HOLDOUT), trained, f"{base}/{trained_on}/predict")
        scored = backtest.score_models(_tagged(spark, predicted), repaired, ["model"], [])
        pairs.append(scored.withColumn("trained_on", F.lit(trained_on)))
    both = stored(pairs[0].unionByName(pairs[1]).withColumn("fit", F.concat_ws(" ", "trained_on", "model")), "scored_pairs")
    keys = [(f"{t} {m}", t, m) for t in ("clean_panel", "raw") for m in models.MODEL_NAMES]
    groups = spark.createDataFrame(keys, "fit string, trained_on string, model string")
    scores = backtest.with_median_error(both, "fit", evaluate.rmse(both, ["fit"], groups=groups))
    return groups.join(scores, "fit").drop("fit")


# ---------------------------------------------------------------- planning


def forecast_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Each machine's forecast with the range that nine in ten days should fall into."""
    return ses.forecast_ranges(_observations(spark, tables), work_dir(spark, "forecast_ranges"))


def cash_out_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of days on which a machine reported but dispensed nothing."""
    return planning.cash_out_episodes(_features(spark, tables))


def suspected_keying_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Reports of both feeds whose amount is far too large for their number of withdrawals."""
    feeds = {"history": typed_history(spark, tables), "holdout": typed_holdout(spark, tables)}
    history, holdout = (typed.withColumn("feed", F.lit(name)) for name, typed in feeds.items())
    columns = ["feed", SEQ, K, D, spec.AMOUNT, spec.COUNT, "kwd_per_withdrawal", "usual_kwd_per_withdrawal"]
    return planning.keying_errors(history.unionByName(holdout)).select(*columns)


def match_atm_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The registered id of every id in the feeds and submissions; also writes the history under those ids."""
    out = work_dir(spark, "match_atm_ids")
    names = {HISTORY: "history_rows", HOLDOUT: "holdout_rows", SUBMISSIONS: "submission_rows"}
    rows = [spark.read.parquet(table_path(tables, name)).select(K, F.lit(column).alias("_in")) for name, column in names.items()]
    seen = rows[0].unionByName(rows[1]).unionByName(rows[2]).where(F.col(K).isNotNull())
    counts = seen.groupBy(K).agg(*[F.count_if(F.col("_in") == column).alias(column) for column in names.values()])
    write_table(planning.match_ids(counts, register(spark, tables)), f"{out}/ids")
    matches = spark.read.parquet(f"{out}/ids")
    write_table(planning.use_registered_ids(raw_history(spark, tables), matches), f"{out}/feed")
    return matches


def model_comparison_repaired_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """The three models trained and scored on feeds without copies and keying errors, under registered ids.

    Both repaired feeds are written, and beside them how many reports each repair left out or changed.
    """
    out = work_dir(spark, "model_comparison_repaired_feeds")
    write_table(suspected_keying_errors(spark, tables), f"{out}/keying_errors")
    errors = spark.read.parquet(f"{out}/keying_errors")
    for feed, name in (("history", HISTORY), ("holdout", HOLDOUT)):
        raw = read_feed(spark, table_path(tables, name))
        ids = raw.where(F.col(K).isNotNull()).select(K).distinct()
        matches = planning.match_ids(ids, register(spark, tables))
        write_table(planning.mark_repairs(raw, errors.where(F.col("feed") == feed), matches), f"{out}/{feed}_marked")
        marked = spark.read.parquet(f"{out}/{feed}_marked")
        reasons = [F.count_if(F.col("left_out") == reason).alias(reason) for reason in ("flagged", "keying_error", "copy")]
        write_table(marked.agg(*reasons, F.count_if("renamed").alias("renamed")), f"{out}/{feed}_repairs")
        write_table(marked.where("left_out is null").select(*raw.columns), table_path(out, name))
    return model_comparison_holdout(spark, out)


def new_machine_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Requests for machines without history, forecast from machines of the same location type."""
    fit = ses.fit_ses(_observations(spark, tables))
    return planning.new_machine_forecast(unseen_atm_requests(spark, tables), fit, register(spark, tables))


def weekday_ses_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Save levels and weekday factors fitted on the clean panel, and forecast the holdout requests from them."""
    out = work_dir(spark, "weekday_ses_forecast")
    reported = clean_feed_to_panel(spark, tables).where(F.col(spec.AMOUNT).isNotNull())
    write_table(weekly.weekday_factors(reported), f"{out}/factors")
    write_table(weekly.fit_levels(reported, spark.read.parquet(f"{out}/factors")), f"{out}/params")
    forecast = weekly.predict(typed_holdout(spark, tables), spark.read.parquet(f"{out}/params"))
    write_table(forecast, f"{out}/forecast", order_by=[K, D])
    return spark.read.parquet(f"{out}/forecast")


def export_feature_table_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the feature table as headered UTF-8 CSV beside the clean panel's export, and read it back typed."""
    out = work_dir(spark, "export_feature_table_csv")
    jobs.write_clean_outputs(typed_history(spark, tables), f"{out}/clean_panel", f"{out}/features")
    panel = read_table(spark, f"{out}/clean_panel", PANEL_SCHEMA)
    write_table(panel, f"{out}/clean_panel_csv", order_by=[K, D], fmt="csv")
    jobs.write_features(panel, f"{out}/features_csv", fmt="csv")
    return read_table(spark, f"{out}/features_csv", spark.read.parquet(f"{out}/features").schema, fmt="csv")
