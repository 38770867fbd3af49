"""Benchmark decontamination: find documents that contain benchmark passages, edits allowed.

Spaced seeds: a mask picks some word positions of a short span and ignores the rest,
so two spans give the same hash although words at ignored positions differ. Every span of
every text is hashed under several masks and joined with the benchmark's hashes. A hit fixes how
the two texts line up; along that line all words of the benchmark item are then compared.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# However the changed words lie in an item of 9 to 18 words, one of these masks matches while 60% are the same.
# Longer items can be cut into parts of such lengths, and at least one part has its 60% too.
MASKS = (
    "11011",
    "10100011",
    "111001",
    "1001011",
    "11101",
    "110000101",
    "100010011",
    "11010001",
    "101011",
    "101000011",
    "100010101",
    "100000111",
)
LEAST_WORDS = 9
BROADCAST_SEEDS = 4_000_000  # at most 16 bytes each in a broadcast; more are joined by shuffle


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs without white space, punctuation at the ends dropped."""
    parts = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D.,;:!?\"()]+"), "")
    return F.transform(parts, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, name: str) -> DataFrame:
    """(name, seed, place) of every span of a text's ``words`` under every mask that fits in there."""
    size = F.size("words")
    places = texts.select(name, "words", F.explode(F.when(size > 0, F.sequence(F.lit(0), size - 1))).alias("place"))

    def seed(number: int, mask: str) -> Column:
        picked = [F.get("words", F.col("place") + i) for i, mark in enumerate(mask) if mark == "1"]
        return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked))

    seeds = F.array(*[seed(number, mask) for number, mask in enumerate(MASKS)])
    return places.select(name, "place", F.explode(seeds).alias("seed")).where("seed is not null")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6, min_words: int = 20) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, place, n_item_words, n_same_words.

    An item counts as found where, lined up at word ``place`` of the document, at least
    ``min_share`` of its words or ``min_words`` words are the same. One row is given for each
    document and item, at the best place. Items of fewer than ``LEAST_WORDS`` words are too short to be
    evidence and are never found; null and empty texts match nothing; rows that repeat an id count once.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
    seeds = _seeds(items, "item_id").withColumnRenamed("place", "item_place")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    spans = _seeds(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id")
    lined_up = (
        spans.join(seeds, "seed")
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("place"))
        .distinct()
    )

    def same_words(words: Column) -> Column:
        def same(i: Column) -> Column:
            return F.when(i + F.col("place") >= 0, F.get(words, i + F.col("place"))) == F.get("item_words", i)

        return F.size(F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), same))

    # Documents with a hit are read again. Their words go through a one-element array, so that they are hashed once.
    counted = F.transform(F.array(word_hashes(F.col("text"))), same_words)[0]
    return (
        lined_up.join(items.withColumnRenamed("words", "item_words"), "item_id")
        .join(docs.select("doc_id", "text"), "doc_id")
        .select("doc_id", "item_id", "place", F.size("item_words").alias("n_item_words"), counted.alias("n_same_words"))
        .where((F.col("n_same_words") >= min_words) | (F.col("n_same_words") >= min_share * F.col("n_item_words")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_same_words", -F.col("place"), "n_item_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("place"), "best.n_item_words", "best.n_same_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, in which no benchmark item is found."""
    found = find_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
