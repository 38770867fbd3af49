"""LM scoring: a hashed maximum-entropy model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times that of the word
within its class. Classes are octaves of relative frequency, crossed with the kind of the word's last
letter; words within a class follow their smoothed counts. The class is predicted from hashed features:
the word before, the one before that (a skip feature) and both together. The weights are trained over
all training documents in rounds: in each, every task takes gradient steps on its share of the round's
documents from the same weights, and the changes are averaged.

The corpus is first written as blocks of documents whose words are numbers into the block's own
dictionary. Counts over the whole corpus are joined to the dictionaries, not to the words. A task holds
one block at a time, however many it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import LOWER, find_words, hash_words, mix, slices

BLOCK_BYTES = 24 << 20
ROW_TOKENS = 1 << 18  # whole documents of about so many tokens share a row once they are coded
OCTAVES, ENDINGS = 10, 4
CLASSES = OCTAVES * ENDINGS
BUCKETS = 1 << 12  # rows of weights for each of the three features
ROUNDS = 3
BATCH = 1 << 13
RATE = 0.3
END = 1  # stands for the end of a text among the word hashes

_ENDING = np.full(256, 3, dtype=np.uint8)  # digits, marks and other letters
_ENDING[list(b"aeiou")] = 0
_ENDING[list(b"nrstmlz")] = 1
_ENDING[list(b"bcdfghjkpqvwxy")] = 2


def held_out(name: Column) -> Column:
    """Whether a document is kept from training: its id's CRC-32 as text leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(name.cast("string").cast("binary")) % 7 == 2, F.lit(True))


@dataclass
class Totals:
    """What scoring needs of the whole corpus: training tokens, distinct words, and the mass of each class."""

    tokens: int
    distinct: int
    mass: np.ndarray  # smoothed counts of the words of a class; the last also holds unknown words


def score_texts(docs: DataFrame, path: str) -> DataFrame:
    """Score every document with a unigram model and with the trained one.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score; the scores are log10
    probabilities of the text. Words are lower-cased (A-Z) and each text ends with an end token, the only
    one of null and empty texts. Rows without a doc_id are scored but not trained on. Without training
    documents nothing is known and both scores are 0. ``path`` takes intermediate tables.
    """
    spark = docs.sparkSession
    _write_blocks(docs, f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "endings")).alias("at", "entry"))
    entries = entries.select("block", "at", "entry.*")
    vocabulary = entries.groupBy("words").agg(F.sum("counts").alias("count"), F.max("endings").alias("ending"))
    vocabulary.where("count > 0").write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    totals = _totals(vocabulary)
    known = entries.select("block", "at", "words").join(vocabulary.select("words", "count"), "words")
    _write_scored(blocks, known.select(F.col("block").alias("in_block"), "at", "count"), totals, f"{path}/coded")
    coded = spark.read.parquet(f"{path}/coded")
    return _score(coded, train(coded, totals), totals)


def _write_blocks(docs: DataFrame, path: str) -> None:
    """Blocks of whole documents: their ids, word numbers, and a dictionary with training counts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            out = batch.column(2).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(1), BLOCK_BYTES):
                texts.data = LOWER[texts.data]
                words = find_words(texts)
                hashes = hash_words(texts.data, words)
                stops = words.first[1:]
                hashes = np.insert(hashes, stops, np.uint64(END))
                endings = np.insert(_ENDING[texts.data[words.ends - 1]], stops, np.uint8(3))
                lengths = words.per_text + 1
                del words  # the largest arrays; the next step needs the room
                found, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
                own = out[texts.first_row : texts.first_row + len(texts)].astype(bool)
                counts = np.bincount(numbers[np.repeat(~own, lengths)], minlength=len(found))
                columns = {
                    "block": pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()),
                    "doc_ids": [batch.column(0).slice(texts.first_row, len(texts))],
                    "held_out": [own],
                    "lengths": [lengths.astype(np.int64)],
                    "numbers": [numbers.astype("<u4").tobytes()],
                    "words": [found.view(np.int64)],
                    "counts": [counts.astype(np.int64)],
                    "endings": [endings[first].astype(np.int32)],
                }
                yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else _one(v) for k, v in columns.items()})
                number += 1

    schema = (
        f"block bigint, doc_ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, numbers binary, "
        "words array<bigint>, counts array<bigint>, endings array<int>"
    )
    _write_large(docs.select("doc_id", "text", held_out(F.col("doc_id"))).mapInArrow(run, schema), path, rows=1)


def _write_large(rows_of_many: DataFrame, path: str, rows: int) -> None:
    """Write files of ``rows`` rows each: Parquet files are held whole in memory until they have a hundred rows."""
    rows_of_many.write.options(compression="zstd", maxRecordsPerFile=rows).parquet(path)


def _one(values: list) -> pa.Array:
    """A column of one row."""
    (value,) = values
    if isinstance(value, bytes):
        return pa.array([value], pa.binary())
    flat = value if isinstance(value, pa.Array) else pa.array(value)
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)


def _octave(count: np.ndarray | Column, tokens: int):
    """0 for words that make up half of all tokens, 1 for a quarter, and so on; the rarest share the last."""
    if isinstance(count, Column):
        return F.least(F.floor(F.log2(F.lit(float(tokens)) / count) / 2), F.lit(OCTAVES - 1))
    return np.minimum(np.log2(tokens / np.maximum(count, 1)) // 2, OCTAVES - 1).astype(np.int64)


def _totals(vocabulary: DataFrame) -> Totals:
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    mass = np.zeros(CLASSES)
    if tokens:
        group = (_octave(F.col("count"), tokens) * ENDINGS + F.col("ending")).cast("int").alias("class")
        for row in vocabulary.groupBy(group).agg(F.sum(F.col("count") + 1).alias("mass")).collect():
            mass[row["class"]] = row["mass"]
        mass[-1] += 1
    return Totals(tokens, distinct, mass)


def _write_scored(blocks: DataFrame, known: DataFrame, totals: Totals, path: str) -> None:
    """Replace word numbers by what the model needs: a feature bucket and a class for each token.

    ``known`` has a row for each word of a block's dictionary that training documents have: in_block, at, count.
    """
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    columns = ["doc_ids", "held_out", "lengths", "numbers", "words", "endings"]

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        doc_ids, out, lengths, numbers, words, endings = (block.column(c)[0] for c in columns)
        words, lengths = words.values.to_numpy(), lengths.values.to_numpy()
        count = np.zeros(len(words), dtype=np.int64)
        count[found.column("at").to_numpy()] = found.column("count").to_numpy()
        group = _octave(count, max(totals.tokens, 1)) * ENDINGS + endings.values.to_numpy()
        group[count == 0] = CLASSES - 1
        numbers = np.frombuffer(numbers.as_py(), "<u4")
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + 1) / (totals.tokens + totals.distinct + 1))
        within = np.log10((count + 1) / np.maximum(totals.mass[group], 1)) if totals.tokens else base * 0
        codes = (mix(words.view(np.uint64)) % np.uint64(BUCKETS)).astype(np.uint32) << 8 | group.astype(np.uint32)
        firsts = np.flatnonzero(np.diff(starts // ROW_TOKENS, prepend=-1))
        rows = []
        for first, end in zip(firsts, [*firsts[1:], len(lengths)], strict=True):
            own = numbers[starts[first] : starts[end - 1] + lengths[end - 1]]
            at = starts[first:end] - starts[first]
            values = [
                _one([doc_ids.values[first:end]]),
                _one([out.values[first:end]]),
                _one([lengths[first:end]]),
                _one([np.add.reduceat((count > 0)[own].astype(np.int64), at)]),
                _one([np.add.reduceat(base[own], at)]),
                _one([np.add.reduceat(within[own], at)]),
                _one([codes[own].astype("<u4").tobytes()]),
            ]
            rows.append(pa.RecordBatch.from_arrays(values, ["doc_ids", "held_out", "lengths", "known", "base", "within", "codes"]))
        return pa.Table.from_batches(rows)

    schema = (
        f"doc_ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, known array<bigint>, "
        "base array<double>, within array<double>, codes binary"
    )
    pairs = blocks.select("block", *columns).groupBy("block").cogroup(known.groupBy("in_block"))
    _write_large(pairs.applyInArrow(run, schema), path, rows=16)


def _features(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three rows of weights for each token, from the two tokens before it in its text; and its class."""
    bucket, starts = (codes >> 8).astype(np.int32), np.cumsum(lengths) - lengths
    rows = np.zeros((3, len(codes)), dtype=np.int32)
    rows[0, 1:], rows[1, 2:] = bucket[:-1], bucket[:-2]
    rows[:2, starts] = 0
    rows[1, starts[lengths > 1] + 1] = 0
    rows[2] = (rows[0] * 31 + rows[1] * 17 + 7) % BUCKETS + 2 * BUCKETS
    rows[1] += BUCKETS
    return rows, (codes & 0xFF).astype(np.uint8)


def _log_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log probabilities of all classes for each token."""
    x = weights[rows[0]] + weights[rows[1]] + weights[rows[2]] + weights[-1]
    x -= x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train(coded: DataFrame, totals: Totals) -> np.ndarray:
    """The weights after one pass over all training documents, dealt over ``ROUNDS`` rounds.

    Their size is fixed by BUCKETS and CLASSES, whatever the size of the corpus.
    """
    weights = np.zeros((3 * BUCKETS + 1, CLASSES), dtype=np.float32)
    weights[-1] = np.log(np.maximum(totals.mass, 1e-3) / max(totals.mass.sum(), 1))
    for turn in range(ROUNDS if totals.tokens else 0):
        start = coded.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.value.copy(), np.full(len(start.value), 1e-2, dtype=np.float32), 0
            for batch in batches:
                for i in range(batch.num_rows):
                    lengths, out = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (0, 1))
                    codes = np.frombuffer(batch.column(2)[i].as_py(), "<u4")
                    used = ~out.astype(bool) & (np.arange(len(out)) % ROUNDS == turn)
                    rows, group = _features(codes[np.repeat(used, lengths)], lengths[used])
                    seen += len(group)
                    for at in range(0, len(group), BATCH):
                        _step(own, squares, rows[:, at : at + BATCH], group[at : at + BATCH])
            if seen:
                change = (own - start.value) * seen
                for part, values in enumerate(np.array_split(change, 64)):
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seen": [seen], "change": [values.tobytes()]})

        changes = coded.select("lengths", "held_out", "codes").mapInArrow(run, "part int, seen bigint, change binary")
        summed = changes.groupBy("part").applyInArrow(_add_up, "part int, seen bigint, change binary")
        parts = sorted(summed.collect())
        start.destroy()
        if parts:
            change = np.concatenate([np.frombuffer(row.change, dtype=np.float32) for row in parts])
            weights = weights + change.reshape(weights.shape) / np.float32(parts[0].seen)
    return weights


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one part of the weight changes over all tasks, a batch at a time."""
    seen, total, part = 0, 0, None
    for batch in batches:
        for i in range(batch.num_rows):
            part, more, change = (column[i].as_py() for column in batch.columns)
            seen, total = seen + more, total + np.frombuffer(change, dtype=np.float32)
    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seen": [seen], "change": [total.tobytes()]})


def _step(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, group: np.ndarray) -> None:
    """One gradient step on a batch of tokens, slower for rows that have moved much."""
    error = np.exp(_log_chances(weights, rows))
    error[np.arange(len(group)), group] -= 1
    for row in rows:
        order = np.argsort(row, kind="stable")
        moved, first = np.unique(row[order], return_index=True)
        gradient = np.add.reduceat(error[order], first, axis=0)
        squares[moved] += (gradient**2).sum(axis=1)
        weights[moved] -= RATE * gradient / np.sqrt(squares[moved])[:, None]


def _score(coded: DataFrame, weights: np.ndarray, totals: Totals) -> DataFrame:
    kind = coded.schema["doc_ids"].dataType.elementType.simpleString()
    model = coded.sparkSession.sparkContext.broadcast(weights)
    tokens = totals.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, out, lengths, known, base, within = (batch.column(c)[i].values for c in range(6))
                score = within.to_numpy().copy()
                if tokens:
                    rows, group = _features(np.frombuffer(batch.column(6)[i].as_py(), "<u4"), lengths.to_numpy())
                    chance = np.empty(len(group))
                    for at in range(0, len(group), BATCH):
                        part = slice(at, at + BATCH)
                        chance[part] = _log_chances(model.value, rows[:, part])[np.arange(len(group[part])), group[part]]
                    starts = np.cumsum(lengths.to_numpy()) - lengths.to_numpy()
                    score += np.add.reduceat(chance, starts) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, out, lengths, known, pa.array(np.full(len(out), tokens, dtype=np.int64)), base, pa.array(score)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    return coded.mapInArrow(run, schema)
