"""Writing sorted panels and feature tables with few shuffles."""

import datetime as dt

from panelcast import spec
from panelcast.operators import clean, features
from panelcast.plans import jobs

K, D = spec.ENTITY, spec.DAY
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 5)]


def _typed(spark):
    rows = [
        (100 * m + i, day, f"M{m}", 10.0 * i, 1.0, None, None, None if i == 0 else f"R{i}", None, day)
        for m in range(5)
        for i, day in enumerate(DAYS)
    ]
    measures = ", ".join(f"{m} double" for m in spec.MEASURES)
    schema = f"row_seq long, dt date, atm_id string, {measures}, region string, dup_flag string, reported_dt date"
    return spark.createDataFrame(rows, schema)


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_sorting_the_panel_needs_no_further_shuffle(spark):
    panel = clean.clean_panel(_typed(spark), to_sort=True)
    assert _exchanges(panel.orderBy(K, D)) == _exchanges(panel) == 2
    assert sorted(panel.collect()) == sorted(clean.clean_panel(_typed(spark)).collect())


def test_leading_days_take_the_first_known_region(spark):
    regions = [row.region for row in clean.clean_panel(_typed(spark)).where("atm_id = 'M0'").orderBy(D).collect()]
    assert regions == ["R1", "R1", "R1", "R1", "R2"]


def test_features_are_written_in_order_as_computed(spark, tmp_path):
    panel = clean.clean_panel(_typed(spark)).localCheckpoint()
    jobs.write_features(panel, str(tmp_path / "features"))
    found = spark.read.parquet(str(tmp_path / "features"))
    assert found.orderBy(K, D).collect() == features.feature_table(panel).orderBy(K, D).collect()
