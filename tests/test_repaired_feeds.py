"""Repairs of raw feeds: what goes, what is renamed, and models scored on the result."""

from panelcast.operators import planning
from panelcast.plans import catalog

FEED = (
    "row_seq long, dt string, atm_id string, total_withdrawn_amount_kwd string, "
    "total_withdraw_txn_count string, dup_flag string"
)


def test_repairs_of_a_small_feed(spark):
    # Made-up reports: number, day, machine, amount, count, flag; then what should happen to them.
    cases = [
        (1, "2024-01-01", "A", "10", "2", None, "A", None, False),
        (2, "2024-01-01", "a ", "10.0", "2", "0", "A", "copy", True),
        (3, "2024-01-01", "A", "10", None, None, "A", None, False),
        (4, "2024-01-01 08:00:00", "A", "10", "", None, "A", "copy", False),
        (5, "2024-01-02", "A", "10", "2", "yes", "A", "flagged", False),
        (6, "2024-01-02", "A", "10", "2", None, "A", None, False),
        (7, "2024-01-03", "A", "900", "2", None, "A", "keying_error", False),
        (8, "2024-01-03", "A", "900", "2", None, "A", None, False),
        (9, None, "A", "10", "2", None, "A", None, False),
        (10, None, "A", "10", "2", None, "A", None, False),
        (11, "2024-01-01", None, "10", "2", None, None, None, False),
        (12, "2024-01-01", None, "10", "2", None, None, None, False),
        (13, "2024-01-04", "A", "0", "0", None, "A", None, False),
        (14, "2024-01-04", "A", "0", "0", None, "A", None, False),
        (15, "2024-01-04", "other", "5", "1", None, "other", None, False),
    ]
    feed = spark.createDataFrame([case[:6] for case in cases], FEED)
    register = spark.createDataFrame([("A",)], "atm_id string")
    matches = planning.match_ids(feed.where("atm_id is not null").select("atm_id").distinct(), register)
    errors = spark.createDataFrame([(7,)], "row_seq long")
    marked = planning.mark_repairs(feed, errors, matches)
    assert marked.columns == [*feed.columns, "left_out", "renamed"]
    found = {r.row_seq: (r.atm_id, r.left_out, r.renamed) for r in marked.collect()}
    assert found == {case[0]: case[6:] for case in cases}


def test_models_are_scored_on_the_repaired_feeds(spark, data_root):
    rows = catalog.model_comparison_repaired_feeds(spark, f"{data_root}/sf0.001").collect()
    given = {r.model: r for r in catalog.model_comparison_holdout(spark, f"{data_root}/sf0.001").collect()}
    assert sorted(r.model for r in rows) == ["moving_average", "naive", "ses"]
    assert all(r.rows_scored > 0 and r.rmse_kwd < given[r.model].rmse_kwd for r in rows)
