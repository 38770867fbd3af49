"""From a dirty report feed to a gap-free, outlier-capped daily panel.

Plan shape: reports are dealt by machine and day for the merge, so a machine that
reports hundreds of times a day is spread over tasks and reduced to one row per
day before anything is shuffled by machine. Everything after the
merge (alignment, region fill, caps) runs in one window stage partitioned by
machine; a machine's panel is bounded by the days in its span, not by the
number of reports it sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import clip_non_negative, is_truthy, parse_day, parse_number
from panelcast.sources.tables import FEED_REQUIRED, require_columns

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER

TYPED_COLUMNS = [SEQ, D, K, *spec.MEASURES, spec.REGION, spec.FLAG, spec.REPORTED]


def type_feed(raw: DataFrame) -> DataFrame:
    """Cast every raw feed column by the feed's parsing rules, dropping nothing.

    Days and numbers that do not parse become null; machine ids, regions and
    flags stay exact text. Optional columns the export lacks come back null.
    """
    require_columns(raw, FEED_REQUIRED, "feed")
    present = set(raw.columns)

    def text(name: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast("string")

    return raw.select(
        F.col(SEQ).cast("long").alias(SEQ),
        parse_day(text(D)).alias(D),
        text(K).alias(K),
        *[parse_number(text(src)).alias(dst) for dst, src in spec.MEASURE_SOURCES.items()],
        text(spec.REGION).alias(spec.REGION),
        text(spec.FLAG).alias(spec.FLAG),
        parse_day(text(spec.REPORTED)).alias(spec.REPORTED),
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str] = (K, D)) -> DataFrame:
    """Rows with every key present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def drop_flagged(df: DataFrame, flag: str = spec.FLAG) -> DataFrame:
    """Drop reports the sender marked as re-sent copies; null flags stay."""
    if flag not in df.columns:
        return df
    return df.filter(~is_truthy(flag))


def clip_measures(df: DataFrame, measures: Sequence[str] = spec.MEASURES) -> DataFrame:
    """Negative measures (reversals) become 0; nulls stay null."""
    return df.withColumns({m: clip_non_negative(m) for m in measures})


def kept_reports(typed: DataFrame) -> DataFrame:
    """The reports cleaning keeps: keyed, not flagged, negatives clipped."""
    return clip_measures(drop_flagged(drop_null_keys(typed)))


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with those of each key in one task, for an aggregate that leaves most of them.

    Where nearly every row has a key of its own, merging before the shuffle saves little, but holds all
    rows that a task reads. A stream keeps its own partitioning by state.
    """
    return rows if rows.isStreaming else rows.repartition(*keys)


def merge_daily(kept: DataFrame, measures: Sequence[str] = spec.MEASURES) -> DataFrame:
    """One row per machine-day: measures summed, region the first non-null in arrival order.

    A day that had reports whose values were all null sums to 0; a day with no
    report is absent here and becomes a null gap only when aligned.
    """
    region_first = F.min_by(F.col(spec.REGION), F.when(F.col(spec.REGION).isNotNull(), F.col(SEQ)))
    return together(kept, K, D).groupBy(K, D).agg(
        region_first.alias(spec.REGION),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures],
    ).select(D, K, spec.REGION, *measures)


def first_per_key(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per machine-day; each column independently takes its first non-null value in arrival order."""
    return together(typed, K, D).groupBy(K, D).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in columns]
    ).select(D, K, *columns)


def align_daily(
    merged: DataFrame,
    measures: Sequence[str] = spec.MEASURES,
    cap_quantile: float | None = None,
    approx_accuracy: int | None = None,
    keep_gap_flag: bool = False,
) -> DataFrame:
    """Every machine gets one row per day from its own first to last reported day.

    Added days have null measures; region is filled forward by day, then
    backward. With ``cap_quantile`` each measure is also lowered to the
    machine's quantile of its merged values (linear interpolation; with
    ``approx_accuracy`` an approximate quantile instead).

    Join-free: each reported day explodes into itself plus the gap days up to the
    next report, so the input is shuffled once and never joined back to itself.
    All windows share one order, so it is also sorted only once.
    """
    by_day = Window.partitionBy(K).orderBy(D)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    region_fwd = F.last(spec.REGION, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Days without an earlier region all come before the machine's first one.
    region_first = F.first(spec.REGION, ignorenulls=True).over(whole)
    next_day = F.lead(D).over(by_day)

    cols = {
        "_days": F.sequence(F.col(D), F.coalesce(F.date_sub(next_day, 1), F.col(D))),
        spec.REGION: F.coalesce(region_fwd, region_first),
    }
    if cap_quantile is not None:
        for m in measures:
            if approx_accuracy:
                cap = F.percentile_approx(m, cap_quantile, approx_accuracy).over(whole)
            else:
                cap = F.percentile(m, F.lit(cap_quantile)).over(whole)
            cols[m] = F.when(F.col(m) > cap, cap).otherwise(F.col(m))
    stage = merged.withColumns(cols)

    exploded = stage.select(
        K,
        spec.REGION,
        *measures,
        F.posexplode("_days").alias("_pos", "_day"),
    )
    gap = F.col("_pos") > 0
    out = exploded.select(
        F.col("_day").alias(D),
        K,
        spec.REGION,
        *[F.when(~gap, F.col(m)).alias(m) for m in measures],
        *([gap.alias("is_gap")] if keep_gap_flag else []),
    )
    return out


def clean_panel(
    typed: DataFrame, q: float = spec.CAP_QUANTILE, approx_accuracy: int | None = None, to_sort: bool = False
) -> DataFrame:
    """Typed feed to the clean panel: keep, merge, align, fill region, cap.

    Order matters: negatives are clipped before summing and caps are taken
    over merged days, never over raw reports or gap days. ``to_sort`` deals the
    machines over tasks by ranges of their ids, so that sorting the panel by
    machine and day needs no further shuffle.
    """
    merged = merge_daily(kept_reports(typed))
    if to_sort:
        merged = merged.repartitionByRange(K)
    return align_daily(merged, cap_quantile=q, approx_accuracy=approx_accuracy).select(*spec.PANEL_COLUMNS)


def quantile_caps(
    merged: DataFrame, q: float = spec.CAP_QUANTILE, approx_accuracy: int | None = None
) -> DataFrame:
    """Per machine and measure, the ``q`` quantile of its non-null merged values.

    Exact quantiles use linear interpolation between the two nearest ranks;
    ``approx_accuracy`` switches to Spark's mergeable quantile sketch, whose
    partial aggregates combine map-side for machines with very long series.
    """
    def cap(m: str) -> Column:
        if approx_accuracy:
            return F.percentile_approx(m, q, approx_accuracy)
        return F.percentile(m, F.lit(q))

    return merged.groupBy(K).agg(*[cap(m).alias(f"cap_{m}") for m in spec.MEASURES])
