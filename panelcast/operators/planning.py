"""For cash planning: outages, keying errors, machine ids, and forecasts for machines without history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions import is_truthy, parse_day, parse_number, round_count, strip_space
from panelcast.operators.quantiles import exact_quantiles

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER
AMOUNT, COUNT = spec.AMOUNT, spec.COUNT


def cash_out_episodes(features: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a machine reported but dispensed nothing, with the demand missed.

    The demand of such a day is taken to be the mean of the week before the run (0 if too few days of it
    were reported). A day without a report ends a run.
    """
    empty = features.where((F.col(AMOUNT) == 0) & (F.col(COUNT) == 0)).select(K, D, f"{AMOUNT}_ma7")
    # Consecutive days less their number in the machine's list are one and the same day.
    run = F.date_sub(D, F.row_number().over(Window.partitionBy(K).orderBy(D)))
    episodes = empty.withColumn("_run", run).groupBy(K, "_run").agg(
        F.min(D).alias("first_dt"),
        F.max(D).alias("last_dt"),
        F.count("*").alias("days"),
        F.min_by(f"{AMOUNT}_ma7", D).alias("expected_kwd"),
    )
    return episodes.drop("_run").withColumn("missed_kwd", F.col("days") * F.col("expected_kwd"))


def keying_errors(typed: DataFrame, factor: float = 10.0) -> DataFrame:
    """Reports whose amount per withdrawal is more than ``factor`` times the machine's median.

    Only reports with an amount and a count above 0 are compared. All columns of ``typed`` stay, and both
    figures are added.
    """
    rated = typed.where(F.col(K).isNotNull() & (F.col(AMOUNT) > 0) & (F.col(COUNT) > 0))
    rated = rated.withColumn("kwd_per_withdrawal", F.col(AMOUNT) / F.col(COUNT))
    usual = exact_quantiles(rated, K, "kwd_per_withdrawal", [0.5])
    usual = usual.select(K, F.col("quantiles")[0].alias("usual_kwd_per_withdrawal"))
    return rated.join(usual, K).where(F.col("kwd_per_withdrawal") > factor * F.col("usual_kwd_per_withdrawal"))


def match_ids(ids: DataFrame, register: DataFrame) -> DataFrame:
    """For every machine id of ``ids`` the registered id that it stands for, and how many could be meant.

    Ids match without surrounding white space and letter case. An id that is registered exactly as it is
    stands for itself; otherwise a single match counts, and none of several.
    """
    name = F.lower(strip_space(K))
    known = register.where(F.col(K).isNotNull()).select(K).distinct()
    by_name = known.groupBy(name.alias("_name")).agg(F.count("*").alias("candidates"), F.min(K).alias("_only"))
    found = ids.withColumn("_name", name).join(by_name, "_name", "left").join(known.withColumn("_exact", F.col(K)), K, "left")
    registered = F.coalesce("_exact", F.when(F.col("candidates") == 1, F.col("_only")))
    found = found.withColumns({"registered_id": registered, "candidates": F.coalesce("candidates", F.lit(0))})
    return found.select(K, "registered_id", "candidates", *[c for c in ids.columns if c != K])


def use_registered_ids(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """``feed`` with every matched machine id replaced by the registered one, all else unchanged."""
    joined = feed.join(matches.select(K, "registered_id"), K, "left")
    return joined.withColumn(K, F.coalesce("registered_id", K)).select(*feed.columns)


def mark_repairs(feed: DataFrame, errors: DataFrame, matches: DataFrame) -> DataFrame:
    """Every raw report under its registered machine id, with what repairing the feed does to it.

    ``left_out`` says why a report should go: 'flagged' by its sender as a re-sent copy, 'keying_error' if
    its row_seq is in ``errors``, or 'copy' if an earlier report that stays has the same machine, day,
    amount and count. It is null for reports that stay. ``renamed`` tells whether the id was replaced.
    Reports without machine, day or an amount above 0 are never copies.
    """
    known = errors.select(SEQ).distinct().withColumn("_error", F.lit(True))
    joined = feed.join(known, SEQ, "left").join(matches.select(K, "registered_id"), K, "left")
    first = F.when(is_truthy(spec.FLAG), "flagged").when(F.col("_error"), "keying_error")
    marked = joined.withColumns({
        "_first": first,
        "renamed": first.isNull() & F.coalesce(F.col("registered_id") != F.col(K), F.lit(False)),
        K: F.coalesce("registered_id", K),
        "_day": parse_day(F.col(D)),
        "_amount": parse_number(F.col(spec.MEASURE_SOURCES[AMOUNT])),
        "_count": parse_number(F.col(spec.MEASURE_SOURCES[COUNT])),
    })
    comparable = F.col("_first").isNull() & F.col(K).isNotNull() & F.col("_day").isNotNull() & F.coalesce(F.col("_amount") > 0, F.lit(False))
    # The others are spread by their number, as they could fill one group.
    alike = Window.partitionBy(K, "_day", "_amount", "_count", F.when(~comparable, F.col(SEQ))).orderBy(SEQ)
    copy = F.when(comparable & (F.rank().over(alike) > 1), "copy")
    return marked.withColumn("left_out", F.coalesce("_first", copy)).select(*feed.columns, "left_out", "renamed")


def new_machine_forecast(requests: DataFrame, ses_params: DataFrame, register: DataFrame) -> DataFrame:
    """Forecast machines without a model by the mean level of the machines of their location type.

    Where the type is unknown or has no models, all machines count; without any model the forecast is 0.
    """
    kind = F.lower(strip_space("location_type")).alias("_type")
    types = register.select(K, kind).where("_type is not null")
    means = [F.count("*").alias("peers"), F.avg("ses_level_kwd").alias("_kwd"), F.avg("ses_level_cnt").alias("_cnt")]
    peers = ses_params.join(types, K).groupBy("_type").agg(*means)
    everyone = ses_params.agg(*means).select(*[F.col(c).alias(f"_all{c}") for c in ("peers", "_kwd", "_cnt")])
    # The last table has one row.
    found = requests.join(types, K, "left").join(peers, "_type", "left").crossJoin(F.broadcast(everyone))
    return found.select(
        D,
        K,
        F.coalesce("peers", "_allpeers").alias("peers"),
        F.coalesce("_kwd", "_all_kwd", F.lit(0.0)).alias(spec.PRED_AMOUNT),
        round_count(F.coalesce("_cnt", "_all_cnt")).alias(spec.PRED_COUNT),
    )
