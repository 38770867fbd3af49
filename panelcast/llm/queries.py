"""Each operator applied to the whole ``documents`` table of a folder, with one digest row per document.

Every function takes ``(spark, tables)``, the folder's path, and reads it with Spark only.
"""

from __future__ import annotations

import os
import secrets as random_keys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    byte_pairs,
    decontaminate,
    language_model,
    line_dedup,
    private_data,
    quality,
    secrets,
    token_files,
    toxicity,
    whitening,
)
from panelcast.sources import work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, on the machines that run the tasks too."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the documents into token files and read back where each lies, with a checksum of its ids."""
    path = f"{work_dir(spark, 'tokens')}/ids"
    token_files.write_token_files(_table(spark, tables, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def compression_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Words, symbols and repeats of every document, and whether the quality rules keep it."""
    return quality.quality_report(_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "compression",
        "bad_chunks",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in every document: counts by kind, and all spans as kind:start:end."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("found", lambda s: s.base)

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(_table(spark, tables, "documents")).select(
        "doc_id",
        *[count(rule.kind) for rule in secrets.BASE_RULES],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def private_data_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """The documents' texts with personal data replaced by linked pseudonyms, and how many were replaced.

    Without the setting spark.panelcast.pseudonymKey, each call draws a key that nobody keeps.
    """
    key = spark.conf.get("spark.panelcast.pseudonymKey", None) or random_keys.token_hex(32)
    return private_data.pseudonymize(_table(spark, tables, "documents"), key).select("doc_id", "text", "n_replaced")


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, also an edited one, and where."""
    return decontaminate.find_overlaps(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The documents' texts without later copies of repeated passages."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, f"{work_dir(spark, 'lines')}/selected")


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document by byte pairs and decode the ids again: counts and digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fold."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    return toxicity.score_toxicity(docs, labels, f"{work_dir(spark, 'toxicity')}/features")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document under a unigram and a maximum-entropy model of the corpus."""
    return language_model.score_texts(_table(spark, tables, "documents"), work_dir(spark, "language_model"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding's first eight whitened coordinates, on a scale of 1/1024 and far from 0.

    ``deviation`` is the vector's exact squared distance from the mean, times n squared; null beyond a long.
    """
    scaled = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    usable = _table(spark, tables, "embeddings").where(whitening.usable(F.col("embedding")))
    vectors = usable.select("vec_id", scaled.alias("x"))
    model = whitening.fit_whitening(vectors, f"{work_dir(spark, 'whitening')}/blocks", "x")
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    length = F.size("x") == len(model.mean)
    sums = vectors.where(length).agg(*[F.sum(F.col("x")[i]) for i in range(len(model.mean))]).first()
    off = F.zip_with("x", F.array(*[F.lit(s) for s in sums]), lambda c, s: F.try_subtract(F.try_multiply(F.lit(model.n).cast("long"), c), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, c: F.try_add(total, F.try_multiply(c, c)))
    found = whitening.whiten(vectors.where(length).withColumn("deviation", deviation), model, "x")
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
