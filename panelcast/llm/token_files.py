"""Token ids as directly addressable binary files.

A file set is a Parquet folder whose rows are segments of whole documents in ascending
document order. A segment's ids are cut into chunks of eight bits, one level for each
chunk. A level stores the chunks of the ids that reach it, and, unless it is the last, a
bitmap that tells which of them continue on the next level, with a directory of running
counts of its bits. The place of an id on the next level is the number of continuing ids
before it, which the directory gives at once, so any single id is read without decoding
its neighbours. The payload is stored uncompressed for that reason.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000  # distinct pieces whose ids a worker remembers before it starts afresh
COUNT_EVERY = 512  # bits of a bitmap for each entry of its directory

# The characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class PieceEncoder:
    """Encode texts with a byte-level BPE tokenizer file, each distinct piece once.

    Byte-level BPE never merges across the start of a run of white space, so a text's ids are
    those of its pieces (white space, then other characters) put together.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._sizes[i] = len(token)  # one character stands for one byte

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self._pieces.findall(text) for text in texts]
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces: those that can stand in a row as one text, the others singly."""
        row = [piece for piece in new if piece[0] in " \n" and not piece[-1].isspace()]
        for at in range(0, len(row), 10_000):
            part = row[at : at + 10_000]
            ids = self._ids("".join(part))
            ends = np.cumsum([len(piece.encode()) for piece in part])
            stops = (np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1) * 4
            raw = memoryview(ids.tobytes())
            starts = [0, *stops[:-1].tolist()]
            self._known.update(zip(part, [bytes(raw[a:b]) for a, b in zip(starts, stops.tolist(), strict=True)], strict=True))
        for piece in new.difference(row):
            self._known[piece] = self._ids(piece).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(array("I", found.ids), dtype="<u4")


_encoders: dict[str, PieceEncoder] = {}


def encoder_for(tokenizer_file: str) -> PieceEncoder:
    """This process's encoder of a file; Python workers outlive tasks, and so do their pieces."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids below 2**32 as levels of eight-bit chunks with bitmaps and their directories."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    depth = max(1, (int(ids.max()).bit_length() + 7) // 8) if len(ids) else 1
    parts = [np.array([depth], dtype="<u8").tobytes()]
    for level in range(depth):
        parts.append(np.array([len(ids)], dtype="<u8").tobytes())
        parts.append((ids & 0xFF).astype(np.uint8).tobytes())
        ids = ids >> 8
        if level < depth - 1:
            more = ids > 0
            ends = np.add.reduceat(more, np.arange(0, len(more), COUNT_EVERY), dtype="<u4") if len(more) else []
            parts.append(np.concatenate([[0], np.cumsum(ends)[:-1]]).astype("<u4").tobytes() if len(more) else b"")
            parts.append(np.packbits(more, bitorder="little").tobytes())
            ids = ids[more]
    return b"".join(parts)


def _levels(payload: bytes) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Each level's chunks, directory and bitmap, as views of the payload."""
    depth, at = int(np.frombuffer(payload, "<u8", 1)[0]), 8
    for level in range(depth):
        count = int(np.frombuffer(payload, "<u8", 1, at)[0])
        chunks, at = np.frombuffer(payload, np.uint8, count, at + 8), at + 8 + count
        if level == depth - 1:
            yield chunks, None, None
            return
        entries, size = -(-count // COUNT_EVERY), -(-count // 8)
        directory = np.frombuffer(payload, "<u4", entries, at)
        yield chunks, directory, np.frombuffer(payload, np.uint8, size, at + 4 * entries)
        at += 4 * entries + size


def read_id(payload: bytes, place: int) -> int:
    """One id of a segment, by its place, without decoding any other."""
    value = 0
    for level, (chunks, directory, bitmap) in enumerate(_levels(payload)):
        value |= int(chunks[place]) << (8 * level)
        if bitmap is None or not bitmap[place >> 3] >> (place & 7) & 1:
            return value
        from_bit = place // COUNT_EVERY * COUNT_EVERY
        before = np.unpackbits(bitmap[from_bit >> 3 : (place >> 3) + 1], bitorder="little")[: place - from_bit]
        place = int(directory[place // COUNT_EVERY]) + int(before.sum())
    return value


def unpack_ids(payload: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = places = None
    for level, (chunks, _, bitmap) in enumerate(_levels(payload)):
        if ids is None:
            ids, places = chunks.astype("<u4"), np.arange(len(chunks))
        else:
            ids[places] |= chunks.astype("<u4") << np.uint32(8 * level)
        if bitmap is not None:
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` to each document and write the file set to ``path``.

    A null or empty text is its end id alone. Repeated doc_ids keep all their rows, ordered by
    text. An empty table gives an empty file set. Other columns are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        names, ids = [], []
        size = 0

        def segment() -> pa.RecordBatch:
            counts = [len(x) // 4 for x in ids]
            columns = [[shard], [start], [names], [counts], [pack_ids(np.frombuffer(b"".join(ids), "<u4"))]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

        fields = pa.schema(
            [
                ("shard", pa.int32()),
                ("start", pa.int64()),
                ("doc_ids", pa.list_(id_type)),
                ("counts", pa.list_(pa.int64())),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                for name, own in zip(part.column(0).to_pylist(), encoder_for(tokenizer_file).encode(texts), strict=True):
                    names.append(name)
                    ids.append(own + end)
                    size += len(ids[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        start, size, names, ids = start + size, 0, [], []
        if names:
            yield segment()

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()
    schema = f"shard int, start bigint, doc_ids array<{kind}>, counts array<bigint>, payload binary"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids before it in the whole set), n_tokens, ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, start, names, counts, payload = (column[i] for column in batch.columns)
                counts = np.array(counts.as_py(), dtype=np.int64)
                ends = np.cumsum(counts)
                ids = memoryview(unpack_ids(payload.as_py())).cast("B")
                sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": np.full(len(counts), shard.as_py(), dtype=np.int32),
                        "doc_id": names.values,
                        "start": start.as_py() + ends - counts,
                        "n_tokens": counts,
                        "ids_crc32": np.array(sums, dtype=np.int64),
                    }
                )

    schema = f"shard int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    documents = segments.mapInArrow(run, schema)
    # One row for each task that wrote the files: small enough to sum up in order and to broadcast.
    shards = segments.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
