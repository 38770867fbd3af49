"""Simple exponential smoothing (SES) fitted for every machine and smoothing constant.

For a series y[0..n-1] in (day, arrival) order and a constant a: the level
starts at y[0] with error 0; each later value first adds (y - level)^2 to the
error, then moves the level to a*y + (1-a)*level. The fit keeps the constant
with the least error; on equal error the smallest constant wins.

The observations are range-partitioned and sorted by machine, day and arrival,
so a machine with a large share of all rows is spread over many tasks. Each
task folds its rows as they stream by and keeps one small summary per slice of
a series, started from the slice's own first value. A level that comes in
higher by d leaves every later error lower by d*(1-a)^i, so slices can be
joined in order without reading their rows again. A series that lies in one
slice, and the first slice of any other, is folded exactly as stated above.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators.quantiles import exact_quantiles

K, D, SEQ = spec.ENTITY, spec.DAY, spec.ORDER

# The 19 smoothing constants 0.05, 0.10, ..., 0.95, computed as start + i * step in doubles.
ALPHAS = [0.05 + i * ((0.95 - 0.05) / 18) for i in range(19)]
# Constant reported for a one-value series, where no constant can be chosen.
SINGLE_VALUE_ALPHA = 0.3


class _Slices:
    """Running folds of neighbouring slices: for each a row per measure and a column per constant."""

    ALPHA = np.array(ALPHAS)
    KEPT = 1 - ALPHA
    STATE = ("level", "sse", "lean")

    def __init__(self, first: np.ndarray):
        self.first = first
        self.level = np.repeat(first[:, :, None], len(ALPHAS), axis=2)
        self.sse = np.zeros_like(self.level)
        self.lean = np.zeros_like(self.level)  # sum of (1-a)^i * error i
        self.decay = np.ones((len(first), 1, len(ALPHAS)))

    def fold(self, values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        """Go on with ``sizes`` rows of ``values`` for each slice: all slices take their next row together."""
        order = np.argsort(-sizes, kind="stable")
        level, sse, lean, decay = (state[order] for state in (self.level, self.sse, self.lean, self.decay))
        for k, rows in in_step(begins[order], sizes[order]):
            y = values[rows][:, :, None]
            error = y - level[:k]
            sse[:k] += error * error
            lean[:k] += decay[:k] * error
            decay[:k] *= self.KEPT
            level[:k] = y * self.ALPHA + self.KEPT * level[:k]
        self.level[order], self.sse[order], self.lean[order], self.decay[order] = level, sse, lean, decay


def in_step(begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Walk through runs of rows side by side, the longest first: how many still have a row, and those rows."""
    left = len(sizes)
    for place in range(int(sizes[0]) if left else 0):
        while sizes[left - 1] <= place:
            left -= 1
        yield left, begins[:left] + place


def together(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Join small batches into tables of about ``rows`` rows, so that many series are folded at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(*keys: np.ndarray | pa.ChunkedArray) -> np.ndarray:
    """The rows at which any of the columns changes, with the first."""
    changed = np.zeros(len(keys[0]), dtype=bool)
    changed[:1] = True
    for key in keys:
        differs = key[1:] != key[:-1] if isinstance(key, np.ndarray) else pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)).to_numpy()
        changed[1:] |= differs
    return np.flatnonzero(changed)


def _in_order(obs: DataFrame, *columns: str) -> DataFrame:
    """The observations in the order of their series, spread over tasks by their number only."""
    ordered = obs.select(K, D, SEQ, *[F.col(c).cast("double").alias(c) for c in columns])
    return ordered.repartitionByRange(K, D, SEQ).sortWithinPartitions(K, D, SEQ, *columns)


def series_slices(
    obs: DataFrame, measures: Sequence[str] = (spec.AMOUNT, spec.COUNT), cuts: Sequence[dt.date] = ()
) -> DataFrame:
    """Summaries of slices: at most one per machine, task and span between two days of ``cuts``."""
    schema = f"{K} string, part int, first_dt date, first_seq bigint, last_dt date, n bigint, " + ", ".join(
        f"first_{m} double, level_{m} array<double>, sse_{m} array<double>, lean_{m} array<double>" for m in measures
    )
    cut_days = np.array(sorted(cuts), dtype="datetime64[D]").astype(np.int32)

    def as_rows(keys: dict[str, pa.Array], done: _Slices, some: slice) -> pa.RecordBatch:
        columns = {name: column[some] for name, column in keys.items()}
        for i, m in enumerate(measures):
            columns[f"first_{m}"] = pa.array(done.first[some, i])
            for name in done.STATE:
                flat = getattr(done, name)[some, i]
                ends = np.arange(len(flat) + 1, dtype=np.int32) * len(ALPHAS)
                columns[f"{name}_{m}"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
        return pa.RecordBatch.from_pydict(columns)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[dict[str, pa.Array], _Slices] | None = None  # may go on in the next table
        for table in together(batches):
            machines, days = table.column(0), table.column(1).cast(pa.int32()).to_numpy()
            parts = np.searchsorted(cut_days, days, side="right").astype(np.int32)
            values = np.column_stack([c.to_numpy() for c in table.columns[3:]])
            starts = run_starts(machines, parts)
            sizes = np.diff([*starts, len(days)])
            slices, begins, n = _Slices(values[starts]), starts + 1, sizes.copy()
            keys = {K: machines.take(starts).combine_chunks(), "part": pa.array(parts[starts]), "first_dt": table.column(1).take(starts).combine_chunks()}
            keys["first_seq"] = table.column(2).take(starts).combine_chunks()
            if last is not None:
                before, open_slice = last
                if (before[K][0], before["part"][0]) == (keys[K][0], keys["part"][0]):
                    for name in ("first", "decay", *slices.STATE):
                        getattr(slices, name)[0] = getattr(open_slice, name)[-1]
                    begins[0] -= 1
                    n[0] += before["n"][0].as_py()
                    for name in ("first_dt", "first_seq"):
                        keys[name] = pa.concat_arrays([before[name], keys[name][1:]])
                else:
                    yield as_rows(before, open_slice, slice(-1, None))
            slices.fold(values, begins, starts + sizes - begins)
            keys |= {"last_dt": table.column(1).take(starts + sizes - 1).combine_chunks(), "n": pa.array(n.astype(np.int64))}
            if len(starts) > 1:
                yield as_rows(keys, slices, slice(0, -1))
            last = {name: column[-1:] for name, column in keys.items()}, slices
        if last is not None:
            yield as_rows(*last, slice(-1, None))

    return _in_order(obs, *measures).mapInArrow(fold, schema)


def _series_grid(slices: Column, measure: str) -> Column:
    """array<struct<alpha, sse, level>> of the series that the ordered slices make up."""
    first = F.element_at(slices, 1)
    rest = F.slice(slices, F.lit(2), F.size(slices))

    def per_alpha(a: Column, i: Column) -> Column:
        def step(before: Column, s: Column) -> Column:
            kept = 1 - before["alpha"]
            miss = s[f"first_{measure}"] - before["level"]
            ahead = -kept * miss  # how far the level is above the slice's own after its first value
            decay = F.pow(kept, s["n"] - 1)
            squares = (1 - decay * decay) / (1 - kept * kept)
            sse = s[f"sse_{measure}"][i] - 2 * ahead * s[f"lean_{measure}"][i] + ahead * ahead * squares
            return F.struct(
                before["alpha"].alias("alpha"),
                (before["sse"] + miss * miss + sse).alias("sse"),
                (s[f"level_{measure}"][i] + decay * ahead).alias("level"),
            )

        start = F.struct(
            a.alias("alpha"), first[f"sse_{measure}"][i].alias("sse"), first[f"level_{measure}"][i].alias("level")
        )
        return F.aggregate(rest, start, step)

    return F.transform(F.array(*[F.lit(a) for a in ALPHAS]), per_alpha)


def ses_grids(
    obs: DataFrame,
    measures: Sequence[str] = (spec.AMOUNT, spec.COUNT),
    before: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Per machine: series length, last day and, per measure, the (alpha, sse, level) grid.

    With ``before``, one such row per machine and day of the list, fitted on the
    observations before that day and marked with it in a column ``before``. All
    of them come from one pass over the observations.
    """
    return join_slices(series_slices(obs, measures, before or ()), measures, before)


def join_slices(
    slices: DataFrame,
    measures: Sequence[str] = (spec.AMOUNT, spec.COUNT),
    before: Sequence[dt.date] | None = None,
) -> DataFrame:
    """The grids of the series that ``slices`` make up, as :func:`ses_grids` gives them."""
    series = slices.groupBy(K).agg(
        F.sort_array(F.collect_list(F.struct("first_dt", "first_seq", *[c for c in slices.columns if c not in (K, "first_dt", "first_seq")]))).alias("_s")
    )
    keys = [K]
    if before is not None:
        days = F.array(*[F.lit(d) for d in sorted(before)]).cast("array<date>")
        series = series.select(K, "_s", F.explode(days).alias("before"))
        series = series.withColumn("_s", F.filter("_s", lambda s: s["first_dt"] < F.col("before"))).where(F.size("_s") > 0)
        keys.append("before")
    return series.select(
        *keys,
        F.aggregate("_s", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("n"),
        F.element_at("_s", -1)["last_dt"].alias("last_train_dt"),
        *[_series_grid(F.col("_s"), m).alias(f"grid_{m}") for m in measures],
    )


def alpha_grid_rows(grids: DataFrame, measures: Sequence[str] = (spec.AMOUNT, spec.COUNT)) -> DataFrame:
    """One row per (machine, measure, constant) with its error and unfloored final level."""
    parts = [
        grids.select(K, F.lit(m).alias("measure"), F.inline(f"grid_{m}")) for m in measures
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(K, "measure", "alpha", "sse", "level")


def best_fit(grids: DataFrame) -> DataFrame:
    """The SES parameter table: best constant and floored level per machine and measure.

    ``array_min`` over (sse, alpha, level) structs picks the least error and, on
    equal error, the smallest constant.
    """
    best = grids.select(
        K,
        "n",
        "last_train_dt",
        *[
            F.array_min(F.transform(f"grid_{m}", lambda g: F.struct(g["sse"], g["alpha"], g["level"]))).alias(
                f"_best_{m}"
            )
            for m in spec.MODEL_MEASURES
        ],
    )
    single = F.col("n") == 1
    cols = {}
    for m, suffix in spec.MODEL_MEASURES.items():
        cols[f"ses_level_{suffix}"] = F.greatest(F.col(f"_best_{m}.level"), F.lit(0.0))
        cols[f"alpha_{suffix}"] = F.when(single, F.lit(SINGLE_VALUE_ALPHA)).otherwise(F.col(f"_best_{m}.alpha"))
        cols[f"n_used_{suffix}"] = F.col("n")
    order = ["ses_level_kwd", "ses_level_cnt", "alpha_kwd", "alpha_cnt", "n_used_kwd", "n_used_cnt"]
    return best.select(K, *[cols[c].alias(c) for c in order], "last_train_dt")


def fit_ses(obs: DataFrame) -> DataFrame:
    """Fit SES per machine on prepared observations."""
    return best_fit(ses_grids(obs))


def ses_alpha_grid(obs: DataFrame) -> DataFrame:
    """Every machine, measure and constant with its one-step squared error and final level."""
    return alpha_grid_rows(ses_grids(obs))


def one_step_errors(obs: DataFrame, measure: str, alphas: DataFrame, path: str) -> DataFrame:
    """Every observation after a machine's first, less the level just before it: atm_id, error.

    ``alphas`` has each machine's constant as ``alpha``. A busy machine's series is spread over tasks. Each
    folds its slice from the slice's own first value and writes that to ``path``; the true levels at the
    slices' starts are then handed on from slice to slice, and correct the errors after them.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for table in together(batches):
            machines, (y, alpha) = table.column(0), (c.to_numpy() for c in table.columns[3:])
            starts = run_starts(machines)
            sizes = np.diff([*starts, len(y)])
            place = np.arange(len(y)) - np.repeat(starts, sizes)
            level, kept, begins = y[starts], 1 - alpha[starts], starts + 1
            error, levels = y.copy(), y.copy()
            if last is not None and last[0] == machines[0].as_py():
                place[: sizes[0]] += last[1]
                level[0], begins[0] = last[2], 0
            order = np.argsort(begins - starts - sizes, kind="stable")
            level, kept = level[order], kept[order]
            for k, rows in in_step(begins[order], (starts + sizes - begins)[order]):
                error[rows] = y[rows] - level[:k]
                level[:k] = alpha[rows] * y[rows] + kept[:k] * level[:k]
                levels[rows] = level[:k]
            decay = np.power(1 - alpha, np.maximum(place - 1, 0))
            last = machines[-1].as_py(), int(place[-1]) + 1, levels[-1]
            columns = [machines.combine_chunks(), pa.array(np.full(len(y), part, dtype=np.int32)), pa.array(place), *map(pa.array, (error, decay, levels))]
            yield pa.RecordBatch.from_arrays(columns, [K, "part", "place", "error", "decay", "level"])

    joined = obs.join(alphas.select(K, "alpha"), K)
    schema = f"{K} string, part int, place bigint, error double, decay double, level double"
    _in_order(joined, measure, "alpha").mapInArrow(fold, schema).write.parquet(path)
    rows = obs.sparkSession.read.parquet(path)

    # In a slice's first row, error is the value itself.
    slices = rows.groupBy(K, "part").agg(
        F.min_by("error", "place").alias("first"), F.max_by("level", "place").alias("last"), F.max("place").alias("more")
    )
    series = slices.groupBy(K).agg(F.sort_array(F.collect_list(F.struct("part", "first", "last", "more"))).alias("slices"))
    series = series.join(alphas.select(K, (1 - F.col("alpha")).alias("kept")), K)

    def hand_on(done: Column, own: Column) -> Column:
        start = F.element_at(done, -1)["end"]
        ahead = F.coalesce(F.col("kept") * (start - own["first"]), F.lit(0.0))
        end = own["last"] + ahead * F.pow("kept", own["more"])
        return F.concat(done, F.array(F.struct(own["part"].alias("part"), start.alias("start"), ahead.alias("ahead"), end.alias("end"))))

    nothing = F.array(F.struct(F.lit(-1).alias("part"), *[F.lit(None).cast("double").alias(c) for c in ("start", "ahead", "end")]))
    starts = series.select(K, F.inline(F.aggregate("slices", nothing, hand_on)))
    true_error = F.when(F.col("place") == 0, F.col("error") - F.col("start")).otherwise(F.col("error") - F.col("ahead") * F.col("decay"))
    return rows.join(starts, [K, "part"]).select(K, true_error.alias("error")).where("error is not null")


def forecast_ranges(obs: DataFrame, path: str, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Each machine's amount forecast, and the range that its past one-step errors give it.

    The range runs from the ``low`` to the ``high`` quantile of the errors, added to the forecast, and not below
    0. A machine with one observation has no errors and no range. ``path`` takes the fit and the errors.
    """
    fit_ses(obs).write.parquet(f"{path}/fit")
    fit = obs.sparkSession.read.parquet(f"{path}/fit").select(K, F.col("ses_level_kwd").alias("forecast_kwd"), F.col("alpha_kwd").alias("alpha"))
    errors = one_step_errors(obs, spec.AMOUNT, fit, f"{path}/errors")
    off = exact_quantiles(errors, K, "error", [low, high])

    def bound(i: int) -> Column:
        return F.when(F.col("n") > 0, F.greatest(F.col("forecast_kwd") + F.col("quantiles")[i], F.lit(0.0)))

    return fit.join(off, K, "left").select(
        K, "forecast_kwd", bound(0).alias("low_kwd"), bound(1).alias("high_kwd"), F.coalesce("n", F.lit(0)).cast("bigint").alias("errors")
    )
