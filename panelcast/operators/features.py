"""Calendar, lag and trailing-mean features over the clean daily panel.

All windows are partitioned by machine and ordered by day, the same
partitioning the panel was built with, so no extra exchange is planned when
features follow :func:`panelcast.operators.clean.clean_panel`. On the panel
every machine has one row per day, so a lag of L rows is a lag of L days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec

K, D = spec.ENTITY, spec.DAY

LAGS = (1, 7, 14)
WINDOWS = (7, 14)
CALENDAR_COLUMNS = ["dow", "is_weekend", "dom", "month"]


def min_periods(window: int) -> int:
    """Non-null values a trailing mean needs: 4 of 7, 8 of 14."""
    return max(3, int(0.6 * window))


def calendar_features(df: DataFrame, weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND) -> DataFrame:
    """Adds dow (Monday 0), is_weekend (0/1), dom and month."""
    dow = F.weekday(D)
    return df.withColumns(
        {
            "dow": dow,
            "is_weekend": dow.isin(*sorted(set(weekend_days))).cast("int"),
            "dom": F.dayofmonth(D),
            "month": F.month(D),
        }
    )


def lag_features(df: DataFrame, measures: Sequence[str] = spec.MEASURES, lags: Sequence[int] = LAGS) -> DataFrame:
    """Adds ``{m}_lag{L}``: the value L rows earlier within the machine."""
    w = Window.partitionBy(K).orderBy(D)
    return df.withColumns({f"{m}_lag{L}": F.lag(m, L).over(w) for m in measures for L in lags})


def trailing_means(
    df: DataFrame, measures: Sequence[str] = spec.MEASURES, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Adds ``{m}_ma{W}``: mean of the previous W rows (current excluded), set only with enough non-nulls.

    The frame never crosses into another machine's rows.
    """
    base = Window.partitionBy(K).orderBy(D)
    cols = {}
    for m in measures:
        for W in windows:
            frame = base.rowsBetween(-W, -1)
            cols[f"{m}_ma{W}"] = F.when(F.count(m).over(frame) >= min_periods(W), F.avg(m).over(frame))
    return df.withColumns(cols)


def feature_columns(measures: Sequence[str] = spec.MEASURES) -> list[str]:
    """Names of the engineered lag and mean columns, in table order."""
    return [f"{m}_{s}" for m in measures for s in [*(f"lag{L}" for L in LAGS), *(f"ma{W}" for W in WINDOWS)]]


def impute_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Engineered features that are still missing become 0; base measures keep their nulls."""
    return df.fillna(0.0, subset=list(columns))


def feature_table(
    panel: DataFrame,
    weekend_days: Iterable[int] = spec.DEFAULT_WEEKEND,
    impute: bool = True,
) -> DataFrame:
    """Clean panel plus calendar, lag and trailing-mean features (31 columns)."""
    out = trailing_means(lag_features(calendar_features(panel, weekend_days)))
    engineered = feature_columns()
    if impute:
        out = impute_features(out, engineered)
    return out.select(*spec.PANEL_COLUMNS, *CALENDAR_COLUMNS, *engineered)
