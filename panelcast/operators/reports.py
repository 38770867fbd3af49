"""Cash-planning reports over the clean panel and the published forecast.

All are grouped aggregates with map-side partial aggregation; dimension data
(the machine register) joins by machine id and Spark picks the join method
from the register's runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import region_key

K, D = spec.ENTITY, spec.DAY
AMOUNT, COUNT = spec.AMOUNT, spec.COUNT


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_fleet_totals(panel: DataFrame) -> DataFrame:
    """Per day: machines reporting, machines in span, capped withdrawals summed."""
    return panel.groupBy(D).agg(
        F.count(AMOUNT).alias("atms_reporting"),
        F.count(F.lit(1)).alias("atms_in_span"),
        _sum0(AMOUNT).alias(AMOUNT),
        _sum0(COUNT).alias(COUNT),
    )


def region_daily_totals(panel: DataFrame) -> DataFrame:
    """Per day and normalised region: machines and the four measures summed."""
    return panel.groupBy(D, region_key(spec.REGION).alias(spec.REGION)).agg(
        F.count(F.lit(1)).alias("atms"),
        *[_sum0(m).alias(m) for m in spec.MEASURES],
    )


def top_machines_by_region(panel: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` machines with the largest capped withdrawals per region (region of the latest row)."""
    per_machine = panel.groupBy(K).agg(
        F.max_by(spec.REGION, D).alias("_region"),
        _sum0(AMOUNT).alias("total_withdrawn_kwd"),
    )
    keyed = per_machine.withColumn(spec.REGION, region_key("_region"))
    w = Window.partitionBy(spec.REGION).orderBy(F.col("total_withdrawn_kwd").desc(), F.col(K).asc())
    return (
        keyed.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(spec.REGION, "rank", K, "total_withdrawn_kwd")
    )


def weekday_profile(features: DataFrame) -> DataFrame:
    """Per machine and weekday: reported days and mean withdrawals (gap days excluded)."""
    reported = features.filter(F.col(AMOUNT).isNotNull())
    return reported.groupBy(K, "dow").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(AMOUNT).alias("mean_withdrawn_kwd"),
        F.avg(COUNT).alias("mean_withdraw_count"),
    )


def location_type_demand(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Monthly machines and withdrawals per normalised location type of the register."""
    types = register.select(K, region_key("location_type").alias("location_type"))
    joined = panel.select(K, D, AMOUNT).join(types, K, "left")
    return joined.groupBy("location_type", F.trunc(D, "month").alias("month")).agg(
        F.count_distinct(K).alias("machines"),
        _sum0(AMOUNT).alias(AMOUNT),
    )


def net_cash_flow(panel: DataFrame) -> DataFrame:
    """Withdrawals minus deposits per machine-day where both are known (capped values)."""
    both = panel.filter(F.col(AMOUNT).isNotNull() & F.col("deposited_kwd").isNotNull())
    return both.select(K, D, AMOUNT, "deposited_kwd", (F.col(AMOUNT) - F.col("deposited_kwd")).alias("net_kwd"))


def monthly_machine_totals(panel: DataFrame) -> DataFrame:
    """Per machine and month: panel days, reported days and summed withdrawals."""
    return panel.groupBy(K, F.trunc(D, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(AMOUNT).alias("reported_days"),
        _sum0(AMOUNT).alias(AMOUNT),
        _sum0(COUNT).alias(COUNT),
    )


def region_forecast_totals(forecast: DataFrame, register: DataFrame) -> DataFrame:
    """Published forecast summed per day and normalised register region."""
    regions = register.select(K, region_key(spec.REGION).alias("_region"))
    joined = forecast.join(regions, K, "left")
    return joined.groupBy(D, F.col("_region").alias(spec.REGION)).agg(
        F.count(F.lit(1)).alias("atms"),
        F.sum(spec.PRED_AMOUNT).alias(spec.PRED_AMOUNT),
        F.sum(spec.PRED_COUNT).cast("long").alias(spec.PRED_COUNT),
    )


def machine_dimension(register: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per machine id in the register or the lookup.

    Register values win; region and location type fall back to the lookup,
    whose repeated or conflicting rows are reduced to one value per column.
    """
    looked = lookup.groupBy(K).agg(
        F.min(spec.REGION).alias("_lk_region"),
        F.min("location_type").alias("_lk_type"),
    )
    reg = register.withColumn("_in_metadata", F.lit(True))
    joined = reg.join(looked, K, "full")
    in_meta = F.coalesce(F.col("_in_metadata"), F.lit(False))
    return joined.select(
        K,
        "name",
        F.coalesce("location_type", "_lk_type").alias("location_type"),
        F.coalesce(spec.REGION, "_lk_region").alias(spec.REGION),
        "latitude",
        "longitude",
        "installed_date",
        "decommissioned_date",
        in_meta.alias("in_metadata"),
        (in_meta & F.col("decommissioned_date").isNull()).alias("active"),
    )


def approx_machines_per_day(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct machines per day (HyperLogLog++, mergeable partial sketches)."""
    return kept.groupBy(D).agg(F.approx_count_distinct(K, rsd).cast("double").alias("approx_atms"))


def approx_region_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of daily withdrawals per normalised region."""
    reported = panel.filter(F.col(AMOUNT).isNotNull())
    q = F.percentile_approx(AMOUNT, [0.5, 0.95], accuracy)
    per = reported.groupBy(region_key(spec.REGION).alias(spec.REGION)).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return per.select(
        spec.REGION,
        "rows",
        F.col("_q")[0].alias("p50_withdrawn_kwd"),
        F.col("_q")[1].alias("p95_withdrawn_kwd"),
    )
