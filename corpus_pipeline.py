"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the stage before it kept, and
returns what it keeps. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import byte_pairs, decontaminate, line_dedup, near_dedup, quality
from panelcast.sources import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return quality.keep_good(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages; a document that was nothing else stays with an empty text."""
    return line_dedup.drop_repeated_lines(docs, f"{work_dir(spark, 'lines')}/selected")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, work_dir(spark, "near"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document, and the text that they decode to: doc_id, ids, text.

    The ids are written before they are decoded: in one stage, both steps would keep Python processes of their own.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    path = work_dir(spark, "ids")
    byte_pairs.encode_texts(docs.select("doc_id", "text"), ranks).select("doc_id", "ids").write.parquet(path)
    return byte_pairs.decode_ids(spark.read.parquet(path), ranks).selectExpr("doc_id", "ids", "decode(decoded, 'UTF-8') as text")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte pairs", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
