"""Steps whose work must not grow faster than the feed: what is dealt out, stored once, or read in parts."""

from panelcast.operators import clean, models, quality
from panelcast.plans import catalog
from panelcast.sources import read_feed


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def before_shuffle(df):
    return plan(df).rsplit("Exchange", 1)[1]


def test_daily_merge_deals_reports_out_before_merging(spark, small_tables):
    typed = catalog.typed_history(spark, small_tables)
    assert "Aggregate" not in before_shuffle(clean.merge_daily(clean.kept_reports(typed)))
    assert "Aggregate" not in before_shuffle(models.last_report_per_day(models.prepare_observations(typed)))


def test_copies_are_dealt_out_before_counting(spark, small_tables):
    assert "Aggregate" not in before_shuffle(quality.repeated_report_stats(catalog.raw_history(spark, small_tables)))


def test_comparison_of_fits_reads_stored_pairs(spark, small_tables):
    assert "repaired_actuals" not in plan(catalog.fit_models_on_clean_panel(spark, small_tables))


def test_csv_without_line_breaks_is_read_in_parts(spark, tmp_path):
    lines = [f'2024-01-01,"A ""{i}""",{i}' for i in range(2000)]
    cases = {"plain": lines, "broken": [*lines, '2024-01-01,"A\nB",1'], "return": [*lines, '2024-01-01,"A\rB",1']}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for name, rows in cases.items():
            (tmp_path / name).write_text("\n".join(["dt,atm_id,withdrawn_kwd", *rows, ""]), newline="")
            feed = read_feed(spark, str(tmp_path / name), "csv")
            assert (feed.select("atm_id").rdd.getNumPartitions() > 1) == (name == "plain")
            found = [(r.atm_id, r.total_withdrawn_amount_kwd) for r in feed.orderBy("row_seq").collect()]
            assert found[:2000] == [(f'A "{i}"', str(i)) for i in range(2000)] and len(found) == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
