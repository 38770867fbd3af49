"""Readers and writers for the cash-machine tables.

Every read uses an explicit schema (no inference) after checking that required
columns exist, so a renamed export column fails loudly instead of turning into
a column of nulls.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec

_TEXT = T.StringType()

# The raw feed as exported: every value is text, row_seq is the export line position.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("dt", _TEXT),
        T.StructField("atm_id", _TEXT),
        T.StructField("total_withdrawn_amount_kwd", _TEXT),
        T.StructField("total_withdraw_txn_count", _TEXT),
        T.StructField("total_deposited_amount_kwd", _TEXT),
        T.StructField("total_deposit_txn_count", _TEXT),
        T.StructField("region", _TEXT),
        T.StructField("dup_flag", _TEXT),
        T.StructField("reported_dt", _TEXT),
    ]
)
FEED_REQUIRED = ("row_seq", "dt", "atm_id")

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("dt", _TEXT),
        T.StructField("atm_id", _TEXT),
        T.StructField("predicted_withdrawn_kwd", _TEXT),
        T.StructField("predicted_withdraw_count", _TEXT),
    ]
)
SUBMISSION_REQUIRED = ("row_seq", "dt", "atm_id", "predicted_withdrawn_kwd", "predicted_withdraw_count")

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("atm_id", _TEXT),
        T.StructField("name", _TEXT),
        T.StructField("location_type", _TEXT),
        T.StructField("region", _TEXT),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("installed_date", T.DateType()),
        T.StructField("decommissioned_date", T.DateType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("atm_id", _TEXT),
        T.StructField("region", _TEXT),
        T.StructField("location_type", _TEXT),
    ]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("atm_id", _TEXT),
        T.StructField("region", _TEXT),
        *[T.StructField(m, T.DoubleType()) for m in spec.MEASURES],
    ]
)


# Headered CSV that spreadsheet tools read: quotes doubled rather than backslash-escaped,
# white space inside values kept, dates as YYYY-MM-DD. A null is an empty field, an empty text two quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading needs a spelling of null that no text has, or empty texts would turn into nulls.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\0", "emptyValue": ""}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job requires."""


class CollidingColumnsError(ValueError):
    """Raised when several headers of an input stand for the same column."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required column(s) {missing}; found {df.columns}")


def _read_with_schema(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str], fmt: str, what: str
) -> DataFrame:
    """The columns of ``schema``, found by name whatever the case and white space of the headers.

    Measures may also stand under their short names, which count where the long one is missing. Optional
    columns that are missing are null. A table without ``row_seq`` gets one from the order of its lines.
    A CSV file is read by one task if its texts hold line breaks, and by many otherwise; an empty field is null.
    """
    reader, headers = spark.read.format(fmt), None
    if fmt == "csv":
        reader = reader.options(escape='"', multiLine=not _one_record_per_line(spark, path))
        first = reader.load(path).first()
        headers = [h or "" for h in first] if first else []
        reader = reader.options(header=True)
    raw = reader.load(path)
    names = [h.strip("\ufeff \t\r\n").lower() for h in headers or raw.columns]
    twice = sorted({n for n in names if n and names.count(n) > 1})
    if twice:
        raise CollidingColumnsError(f"{what} has several columns called {twice}; found {headers or raw.columns}")
    found = {name: f"`{c.replace('`', '``')}`" for name, c in zip(names, raw.columns, strict=True)}
    for short, source in spec.MEASURE_SOURCES.items():
        if short in found:
            found.setdefault(source, found[short])
    missing = [c for c in required if c not in found and c != spec.ORDER]
    if missing:
        raise MissingColumnsError(f"{what} is missing required column(s) {missing}; found {raw.columns}")
    if spec.ORDER in schema.fieldNames() and spec.ORDER not in found:
        raw, found[spec.ORDER] = _with_line_order(raw), spec.ORDER
    return raw.select(
        *[F.col(found[f.name]).cast(f.dataType).alias(f.name) if f.name in found else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


# Fields that are closed at the end of their line; possessive, so that a long line is passed once.
_CLOSED_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'


def _one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files at ``path`` ends outside quotes, so that they can be cut at any line."""
    lines = spark.read.text(path, lineSep="\n")
    cut = F.col("value").contains("\r") | F.col("value").contains('"')
    closed = F.col("value").rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\z")
    return lines.where(cut & ~closed).isEmpty()


def _with_line_order(raw: DataFrame) -> DataFrame:
    """Number the rows by file name and place in the file; tasks may read the parts in any order."""
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    marked = raw.select("*", *[F.col(c).alias(f"_part{i}") for i, c in enumerate(place)])
    # One row for each file, or part of one, that a task reads.
    parts = marked.select("_part0", "_part1").distinct()
    parts = parts.withColumn("_part", F.row_number().over(Window.orderBy("_part0", "_part1")).cast("long"))
    line = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    numbered = marked.withColumn("_line", line).join(parts, ["_part0", "_part1"])
    return numbered.withColumn(spec.ORDER, F.shiftleft("_part", 33) + F.col("_line")).drop("_part0", "_part1", "_part", "_line")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", with_measures: bool = False) -> DataFrame:
    """Scan a raw feed export (history or holdout) as text with ``row_seq`` as bigint.

    ``with_measures`` demands the withdrawal measures, without which no model can be fitted.
    """
    required = [*FEED_REQUIRED, *[spec.MEASURE_SOURCES[m] for m in spec.MODEL_MEASURES if with_measures]]
    return _read_with_schema(spark, path, FEED_SCHEMA, required, fmt, f"feed {path}")


def read_exports(spark: SparkSession, paths: Sequence[str], fmt: str = "csv") -> DataFrame:
    """Several exports of one feed as one, each with its own header layout; later exports arrived later."""
    feeds = [read_feed(spark, path, fmt) for path in paths]
    numbered = [feed.withColumn(spec.ORDER, F.col(spec.ORDER) + F.lit(i << 50)) for i, feed in enumerate(feeds)]
    return reduce(DataFrame.unionByName, numbered)


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan externally submitted forecasts as text."""
    return _read_with_schema(spark, path, SUBMISSION_SCHEMA, SUBMISSION_REQUIRED, fmt, f"submissions {path}")


def read_metadata(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the machine register."""
    return _read_with_schema(spark, path, METADATA_SCHEMA, ("atm_id",), fmt, f"register {path}")


def read_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the hand-kept machine-to-region lookup."""
    return _read_with_schema(spark, path, LOOKUP_SCHEMA, ("atm_id",), fmt, f"region lookup {path}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``, replacing an earlier table there.

    ``order_by`` gives the files a total order (a range-partitioned sort), so
    readers that concatenate the part files see the rows in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` back with its fixed schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's outputs under the cluster's shared checkpoint folder.

    The root is the session's ``spark.checkpoint.dir`` (shared storage on a
    cluster); each call gets its own sub-folder, so runs never overwrite each other.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = root.rstrip("/")
    return "/".join([root, "panelcast", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that a plan using its rows several times works them out once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def non_empty(df: DataFrame) -> bool:
    """True when ``df`` has at least one row (reads at most one row)."""
    return len(df.select(F.lit(1)).take(1)) > 0
