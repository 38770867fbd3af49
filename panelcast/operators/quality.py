"""Feed validation and data-quality profiles.

Each check depends only on a row itself or on rows sharing its key, so every
profile is one scan plus at most one shuffle by its grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import is_truthy, parse_day, parse_number, region_key
from panelcast.operators.clean import together

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER
QUARANTINE_COLUMNS = [SEQ, "raw_dt", "raw_atm_id", "reason"]


def classify_reports(raw: DataFrame) -> DataFrame:
    """Raw feed rows with the first rule that each fails as ``reason`` (null for accepted rows)."""
    # Each measure is read by two rules, so it is parsed beforehand.
    parsed = raw.withColumns({f"_{dst}": parse_number(src) for dst, src in spec.MEASURE_SOURCES.items()})
    reason = F.when(F.col(K).isNull(), "missing_atm_id").when(parse_day(D).isNull(), "bad_dt")
    reason = reason.when(is_truthy(spec.FLAG), "flagged")
    for dst, src in spec.MEASURE_SOURCES.items():
        label = {"withdrawn_kwd": "bad_withdrawn", "withdraw_count": "bad_withdraw_count",
                 "deposited_kwd": "bad_deposited", "deposit_count": "bad_deposit_count"}[dst]
        reason = reason.when(F.col(src).isNotNull() & F.col(f"_{dst}").isNull(), label)
    reason = reason.when(F.least(*[F.col(f"_{m}") for m in spec.MEASURES]) < 0, "negative")
    return parsed.withColumn("reason", reason).select(*raw.columns, "reason")


def quarantined(classified: DataFrame) -> DataFrame:
    """Failing rows in the quarantine layout."""
    return classified.filter(F.col("reason").isNotNull()).select(
        SEQ, F.col(D).alias("raw_dt"), F.col(K).alias("raw_atm_id"), "reason"
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Rows that pass every rule, in the raw layout."""
    return classified.filter(F.col("reason").isNull()).drop("reason")


def quarantine_submissions(raw: DataFrame) -> DataFrame:
    """Each unusable or superseded submission line with the first rule it fails."""
    day = parse_day(D)
    amount = parse_number(spec.PRED_AMOUNT)
    count = parse_number(spec.PRED_COUNT)
    keyed = F.col(K).isNotNull() & day.isNotNull()
    latest = F.max(F.when(keyed, F.col(SEQ))).over(Window.partitionBy(K, day))
    with_latest = raw.withColumn("_latest", latest)
    negative = F.coalesce(amount < 0, F.lit(False)) | F.coalesce(count < 0, F.lit(False))
    reason = (
        F.when(F.col(K).isNull(), "missing_atm_id")
        .when(day.isNull(), "bad_dt")
        .when(F.col(SEQ) < F.col("_latest"), "superseded")
        .when(amount.isNull(), "bad_amount")
        .when(count.isNull(), "bad_count")
        .when(negative, "negative")
    )
    return (
        with_latest.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(SEQ, F.col(D).alias("raw_dt"), F.col(K).alias("raw_atm_id"), "reason")
    )


def feed_quality_by_day(raw: DataFrame) -> DataFrame:
    """Per valid day: rows, null ids, flagged rows, unparsable and negative amounts, distinct machines."""
    src = spec.MEASURE_SOURCES[spec.AMOUNT]
    day = raw.select(
        parse_day(D).alias(D),
        K,
        spec.FLAG,
        F.col(src).alias("_raw"),
        parse_number(src).alias("_amount"),
    ).filter(F.col(D).isNotNull())
    return day.groupBy(D).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(K).isNull()).alias("null_atm_id"),
        F.count_if(is_truthy(spec.FLAG)).alias("flagged"),
        F.count_if(F.col("_raw").isNotNull() & F.col("_amount").isNull()).alias("bad_withdrawn"),
        F.count_if(F.col("_amount") < 0).alias("negative_withdrawn"),
        F.count_distinct(K).alias("atms"),
    )


def late_report_profile(typed: DataFrame) -> DataFrame:
    """Rows and flagged rows per reporting lag in days (report day minus business day)."""
    both = typed.filter(F.col(D).isNotNull() & F.col(spec.REPORTED).isNotNull())
    return both.groupBy(F.datediff(spec.REPORTED, D).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_truthy(spec.FLAG)).alias("flagged"),
    )


def repeated_report_stats(raw: DataFrame) -> DataFrame:
    """Per machine: re-sent copies (all text but row_seq and flag equal), flagged or not.

    The copy groups are an aggregate on the eight text columns (nulls group
    together); each group's first-arrived row is the original, the rest repeats.
    """
    copy_key = [c for c in raw.columns if c not in (SEQ, spec.FLAG)]
    groups = together(raw, *copy_key).groupBy(*copy_key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_truthy(spec.FLAG)).alias("_flagged"),
        F.min_by(is_truthy(spec.FLAG), F.col(SEQ)).alias("_first_flagged"),
    )
    repeats = groups.filter((F.col("_n") > 1) & F.col(K).isNotNull()).select(
        K,
        (F.col("_n") - 1).alias("_repeats"),
        (F.col("_flagged") - F.col("_first_flagged").cast("long")).alias("_flagged_repeats"),
    )
    return repeats.groupBy(K).agg(
        F.sum("_repeats").cast("long").alias("repeats"),
        F.sum("_flagged_repeats").cast("long").alias("flagged_repeats"),
    ).withColumn("unflagged_repeats", F.col("repeats") - F.col("flagged_repeats"))


def gap_report(merged: DataFrame) -> DataFrame:
    """Per machine: span, never-reported days and the longest outage, from the reported days alone.

    The gap after a reported day is the distance to the next one minus one, so
    no aligned rows need to be generated.
    """
    w = Window.partitionBy(K).orderBy(D)
    gaps = merged.select(K, D, (F.datediff(F.lead(D).over(w), F.col(D)) - 1).alias("_gap"))
    per = gaps.groupBy(K).agg(
        F.min(D).alias("first_dt"),
        F.max(D).alias("last_dt"),
        F.count(F.lit(1)).alias("_reported"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
    span = (F.datediff("last_dt", "first_dt") + 1).cast("long")
    return per.select(
        K,
        "first_dt",
        "last_dt",
        span.alias("span_days"),
        (span - F.col("_reported")).alias("gap_days"),
        "longest_gap",
    )


def capped_values_log(merged: DataFrame, q: float = spec.CAP_QUANTILE) -> DataFrame:
    """Every merged value that capping lowers, with the cap, one row per (machine, day, measure)."""
    whole = Window.partitionBy(K)
    with_caps = merged.withColumns({f"_cap_{m}": F.percentile(m, F.lit(q)).over(whole) for m in spec.MEASURES})
    stacked = with_caps.select(
        K,
        D,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("original"), F.col(f"_cap_{m}").alias("capped"))
                    for m in spec.MEASURES
                ]
            )
        ),
    )
    return stacked.filter(F.col("original") > F.col("capped"))


def activity_spans(typed: DataFrame) -> DataFrame:
    """Per reported machine id: first and last day, distinct days and rows sent (flags ignored)."""
    keyed = typed.filter(F.col(K).isNotNull() & F.col(D).isNotNull())
    return keyed.groupBy(K).agg(
        F.min(D).alias("first_dt"),
        F.max(D).alias("last_dt"),
        F.count_distinct(D).alias("reported_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def lifecycle_violations(kept: DataFrame, register: DataFrame) -> DataFrame:
    """Kept reports dated before the register's install day or after its retirement day."""
    reg = register.select(K, "installed_date", "decommissioned_date")
    joined = kept.select(SEQ, K, D).join(reg, K, "inner")
    kind = F.when(F.col(D) < F.col("installed_date"), "before_install").when(
        F.col("decommissioned_date").isNotNull() & (F.col(D) > F.col("decommissioned_date")), "after_decommission"
    )
    return (
        joined.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select(SEQ, K, D, "installed_date", "decommissioned_date", "kind")
    )


def region_conflicts(kept_feed: DataFrame, register: DataFrame, lookup: DataFrame) -> DataFrame:
    """Machines whose normalised region differs between feed, register and lookup."""
    def key_sets(df: DataFrame, name: str) -> DataFrame:
        keyed = df.filter(F.col(K).isNotNull()).select(K, region_key(spec.REGION).alias("_r"))
        return keyed.groupBy(K).agg(F.array_sort(F.collect_set("_r")).alias(name))

    feed = key_sets(kept_feed, "feed_regions")
    looked = key_sets(lookup, "lookup_regions")
    reg = register.filter(F.col(K).isNotNull()).select(K, region_key(spec.REGION).alias("metadata_region"))
    empty = F.array().cast("array<string>")
    joined = feed.join(reg, K, "full").join(looked, K, "full").select(
        K,
        F.coalesce("feed_regions", empty).alias("feed_regions"),
        "metadata_region",
        F.coalesce("lookup_regions", empty).alias("lookup_regions"),
    )
    every = F.array_distinct(
        F.concat(
            "feed_regions",
            "lookup_regions",
            F.when(F.col("metadata_region").isNotNull(), F.array("metadata_region")).otherwise(empty),
        )
    )
    return joined.filter(F.size(every) > 1)


def coverage(register: DataFrame, lookup: DataFrame, history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Which sources each machine id appears in; history and holdout count rows with a valid day."""
    flags = ["in_metadata", "in_lookup", "in_history", "in_holdout"]

    def tagged(df: DataFrame, flag: str) -> DataFrame:
        ids = df.filter(F.col(K).isNotNull()).select(K).distinct()
        return ids.select(K, *[F.lit(f == flag).alias(f) for f in flags])

    parts = [
        tagged(register, "in_metadata"),
        tagged(lookup, "in_lookup"),
        tagged(history.filter(F.col(D).isNotNull()), "in_history"),
        tagged(holdout.filter(F.col(D).isNotNull()), "in_holdout"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = union.groupBy(K).agg(*[F.bool_or(f).alias(f) for f in flags])
    return out.withColumn("has_model", F.col("in_history"))
