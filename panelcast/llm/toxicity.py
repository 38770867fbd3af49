"""Toxicity: gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned from the labelled documents: words that occur far more often in toxic ones.
The features are the density and weight of its words, how many stand near a second-person word,
capitals, punctuation, and letters replaced by digits or symbols. Labelled rows are dealt by a hash
of their id: most fit the trees, the others fit the calibration of their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import IS_SPACE, LOWER, Texts, Words, find_words, hash_words, slices

SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú usted ustedes su vosotros"
NEAR = 5  # words
FEATURES = "words weight top hits density near capitals exclamations questions marks replaced".split()

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SWAPPED = np.zeros(256, dtype=bool)
_SWAPPED[[*range(48, 58), *map(ord, "*@$!#")]] = True
_PLAIN = LOWER.copy()  # what isn't a letter or digit parts words of the lexicon
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 0x20


def fold(name: Column) -> Column:
    """0 to 4, by the CRC-32 of the id as text; documents of fold 0 are held out from all learning."""
    return F.crc32(name.cast("string").cast("binary")) % 5


def score_toxicity(docs: DataFrame, labels: DataFrame, path: str, max_labelled: int = 20_000) -> DataFrame:
    """Score every document: doc_id, held_out, score from 0 to 1 and predicted (1 from 0.5 on).

    At most ``max_labelled`` labelled rows outside fold 0 are learned from, chosen by a hash of the id.
    Rows whose label is null are left out. If no labelled document is left, the score is 0; if all have
    one label, it is that label. Null and empty texts are scored like any other, by their features; rows
    without a doc_id are held out. ``path`` takes the feature table.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null").select("doc_id", "toxic").where(fold(F.col("doc_id")) != 0)
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    lexicon = _learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))

    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                names = batch.column(0).slice(texts.first_row, len(texts))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(text_features(texts, lexicon).ravel()), len(FEATURES))
                yield pa.RecordBatch.from_arrays([names, rows.cast(pa.list_(pa.float64()))], ["doc_id", "found"])

    docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found array<double>").write.parquet(path)
    table = spark.read.parquet(path).withColumn("features", array_to_vector("found"))
    labelled = table.join(F.broadcast(known), "doc_id").withColumn("label", F.col("toxic").cast("double")).cache()
    return _with_scores(table, labelled).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id")) == 0, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _with_scores(table: DataFrame, labelled: DataFrame) -> DataFrame:
    calibrate = fold(F.col("doc_id")) == 1
    seen = {(r[0], r[1]) for r in labelled.select(calibrate, "label").distinct().collect()}
    if not {(part, label) for part in (True, False) for label in (0.0, 1.0)} <= seen:
        constant = max((label for _, label in seen), default=0.0) if len({label for _, label in seen}) < 2 else None
        if constant is not None:
            return table.withColumn("score", F.lit(constant))
        calibrate = F.lit(True)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=1)
    model = trees.fit(labelled if len(seen) < 4 else labelled.where(~calibrate))
    chance = vector_to_array("probability")[1].alias("chance")
    fitted = model.transform(labelled.where(calibrate)).select("label", chance)
    curve = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(fitted)
    return curve.transform(model.transform(table).select("*", chance))


def _learn_lexicon(labelled: DataFrame, least: int = 5, most: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Ascending word hashes and their weights: the log of how much likelier toxic documents hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(0)):
                words, hashes = _plain_words(texts)
                for i in range(len(texts)):
                    own = np.unique(hashes[words.first[i] : words.first[i + 1]]).view(np.int64)
                    own = np.append(own, 0)  # counts the documents
                    label = np.full(len(own), toxic[texts.first_row + i], dtype=np.int32)
                    yield pa.RecordBatch.from_pydict({"word": own, "toxic": label})

    seen = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "word bigint, toxic int")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    total = counts.where("word = 0").first()
    if total is None:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    weight = F.log((F.col("t") + 0.5) / (total.t + 1)) - F.log((F.col("c") + 0.5) / (total.c + 1))
    top = counts.where(f"word != 0 and t >= {least}").select("word", weight.alias("weight")).where("weight > 1.5")
    rows = sorted(map(tuple, top.orderBy(F.desc("weight"), "word").limit(most).collect()))
    return np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=float)


def _plain_words(texts: Texts) -> tuple[Words, np.ndarray]:
    plain = Texts(texts.first_row, _PLAIN[texts.data], texts.offsets)
    words = find_words(plain)
    return words, hash_words(plain.data, words)


def _second_person() -> np.ndarray:
    (texts,) = slices(pa.array([SECOND_PERSON]))
    return np.sort(_plain_words(texts)[1])


def text_features(texts: Texts, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of ``FEATURES`` for each text."""
    words, hashes = _plain_words(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), words.per_text)
    listed, weights = lexicon
    if len(listed):
        at = np.minimum(np.searchsorted(listed, hashes.view(np.int64)), len(listed) - 1)
        hit = np.flatnonzero(listed[at] == hashes.view(np.int64))
        weight = weights[at[hit]]
    else:
        hit, weight = np.zeros(0, dtype=np.int64), np.zeros(0)
    people = np.flatnonzero(np.isin(hashes, _second_person()))
    near = np.zeros(len(hit))
    if len(people):
        after = np.minimum(np.searchsorted(people, hit), len(people) - 1)
        for other in (people[after], people[np.maximum(after - 1, 0)]):
            near = np.maximum(near, (np.abs(other - hit) <= NEAR) & (owner[other] == owner[hit]))
    top = np.zeros(n)
    np.maximum.at(top, owner[hit], weight)

    data = texts.data
    letter = _LETTER[data]
    swapped = np.zeros(len(data), dtype=bool)
    swapped[1:-1] = _SWAPPED[data[1:-1]] & letter[:-2] & letter[2:]

    def total(mask: np.ndarray) -> np.ndarray:
        places = np.searchsorted(np.flatnonzero(mask), texts.offsets)
        return np.diff(places).astype(float)

    n_words, n_letters = np.maximum(words.per_text, 1), np.maximum(total(letter), 1)
    hits = np.bincount(owner[hit], minlength=n)
    return np.column_stack(
        [
            np.log1p(words.per_text),
            np.bincount(owner[hit], weight, n) / np.sqrt(n_words),
            top,
            hits,
            hits / n_words,
            np.bincount(owner[hit], near, n),
            total((data >= 65) & (data <= 90)) / n_letters,
            total(data == ord("!")) / n_words,
            total(data == ord("?")) / n_words,
            total((data < 128) & ~letter & ~IS_SPACE[data]) / n_words,
            total(swapped) / n_words,
        ]
    )
