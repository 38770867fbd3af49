"""One-row summaries of what cleaning did and of the resulting panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import is_truthy

K, D = spec.ENTITY, spec.DAY

_NEGATIVE_NAMES = {
    "withdrawn_kwd": "negative_withdrawn",
    "withdraw_count": "negative_withdraw_count",
    "deposited_kwd": "negative_deposited",
    "deposit_count": "negative_deposit_count",
}


def cleaning_audit(typed: DataFrame) -> DataFrame:
    """Rows removed, clipped, merged and added by each cleaning stage, in stage order.

    Computed per machine first (a partial aggregate keyed by machine), then
    summed, so merged and aligned counts need no second pass over the feed.
    """
    keyed = F.col(K).isNotNull() & F.col(D).isNotNull()
    kept = keyed & ~is_truthy(spec.FLAG)
    kept_day = F.when(kept, F.col(D))
    per_machine = typed.groupBy(K).agg(
        F.count_if(~keyed).alias("null_key_rows"),
        F.count_if(keyed & is_truthy(spec.FLAG)).alias("flagged_rows"),
        *[F.count_if(kept & (F.col(m) < 0)).alias(n) for m, n in _NEGATIVE_NAMES.items()],
        F.count_if(kept).alias("kept_rows"),
        F.count_distinct(kept_day).alias("merged_rows"),
        (F.datediff(F.max(kept_day), F.min(kept_day)) + 1).alias("aligned_rows"),
    )
    cols = ["null_key_rows", "flagged_rows", *_NEGATIVE_NAMES.values(), "kept_rows", "merged_rows", "aligned_rows"]
    return per_machine.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def panel_summary(panel: DataFrame) -> DataFrame:
    """First day, last day, rows (gap days included) and distinct machines of a panel."""
    return panel.agg(
        F.min(D).alias("first_dt"),
        F.max(D).alias("last_dt"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(K).alias("atms"),
    )
