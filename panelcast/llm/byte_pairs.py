"""Byte-level BPE encoding and decoding with DuckDB queries inside each Spark task.

The rank file gives the vocabulary; every way to put a token together from two others is a
row of a merge table. A text is split by the tokenizer's pattern, and each piece that a
worker has not seen yet becomes rows of (piece, place, token), one for each byte. A recursive
query joins neighbouring tokens with the merge table and contracts the pair of least rank in
each piece, from the left, until no pair is left. Decoding joins ids with the vocabulary and
puts the bytes together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

CACHED_PIECES = 1_000_000  # distinct pieces whose ids a worker remembers; beyond it, only those of the texts at hand

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A merge is "sole" if the merged token is part of a token of lower rank: such a token must get
# its chance before the next equal pair is contracted. All other equal pairs go at once.
MERGES = """
CREATE TABLE merges AS
WITH cuts AS (SELECT id, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM vocabulary),
pairs AS (
    SELECT a.id AS l, b.id AS r, c.id AS merged
    FROM cuts c JOIN vocabulary a ON a.bytes = left(c.bytes, c.cut) JOIN vocabulary b ON b.bytes = substr(c.bytes, c.cut + 1)
)
SELECT *, merged IN (SELECT l FROM pairs WHERE merged < l UNION SELECT r FROM pairs WHERE merged < r) AS sole FROM pairs
"""

# Each step contracts one pair of every piece. A piece without pairs is not carried on.
ENCODE = """
WITH RECURSIVE state AS (
    SELECT piece, place, token, 0 AS step FROM start
    UNION ALL
    SELECT s.piece, s.place, CASE WHEN s.place = b.best & 4294967295 THEN (b.best >> 32)::INT ELSE s.token END, s.step + 1
    FROM state s JOIN (
        SELECT a.piece, min(m.merged::BIGINT << 32 | a.place) AS best,
            arg_min(a.next_place, m.merged::BIGINT << 32 | a.place) AS gone
        FROM (
            SELECT piece, place, token, lead(token) OVER w AS following, lead(place) OVER w AS next_place
            FROM state WINDOW w AS (PARTITION BY piece ORDER BY place)
        ) a JOIN merges m ON m.l = a.token AND m.r = a.following
        GROUP BY a.piece
    ) b ON b.piece = s.piece
    WHERE s.place <> b.gone
)
SELECT piece, list(token ORDER BY place) AS ids
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

# The same for long pieces, where each step contracts all equal pairs at once.
ENCODE_LONG = """
WITH RECURSIVE state AS (
    SELECT piece, place, token, 0 AS step FROM start
    UNION ALL
    SELECT piece, place, CASE WHEN taken THEN best ELSE token END, step + 1
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY piece ORDER BY place) AS gone
        FROM (
            SELECT *, coalesce(merged = best AND CASE WHEN sole THEN hit = 1
                ELSE (row_number() OVER (PARTITION BY piece, merged = best, number - hit ORDER BY place)) % 2 = 1 END, false) AS taken
            FROM (
                SELECT *, count(*) FILTER (merged = best) OVER (PARTITION BY piece ORDER BY place) AS hit
                FROM (
                    SELECT s.*, m.merged, m.sole, min(m.merged) OVER (PARTITION BY piece) AS best
                    FROM (
                        SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY place) AS following,
                            row_number() OVER (PARTITION BY piece ORDER BY place) AS number
                        FROM state
                    ) s LEFT JOIN merges m ON m.l = s.token AND m.r = s.following
                )
                WHERE best IS NOT NULL
            )
        )
    )
    WHERE NOT gone
)
SELECT piece, list(token ORDER BY place) AS ids
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

DECODE = """
SELECT text, unhex(array_to_string(list(bytes ORDER BY place), '')) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class BytePairs:
    """One process's DuckDB tables of a rank file, and the ids of the pieces it has seen."""

    LONG = 100  # bytes from which on a piece counts as long
    TOGETHER = 1 << 19  # bytes of pieces, or of texts, in one query

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        tokens = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [token.hex().upper() for token in ranks]})
        self._query("CREATE TABLE vocabulary AS SELECT * FROM tokens", tokens=tokens)
        self._query(MERGES)
        self._of_byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self._split = regex.compile(PATTERN).findall
        # A piece that is a token as a whole is not put together.
        self._tokens = {token: np.array([rank], dtype="<u4").tobytes() for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation | None:
        for name, table in tables.items():
            self._db.register(name, table)
        return self._db.sql(sql)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        needed = set().union(*split)
        if len(self._known) > CACHED_PIECES:
            self._known = {piece: self._known[piece] for piece in needed & self._known.keys()}
        short, long, size = [], [], 0
        for piece in needed.difference(self._known):
            raw = piece.encode()
            if raw in self._tokens:
                self._known[piece] = self._tokens[raw]
            elif len(raw) >= self.LONG:
                long.append((piece, raw))
            else:
                short.append((piece, raw))
                size += len(raw)
                if size >= self.TOGETHER:
                    self._contract(short, ENCODE)
                    short, size = [], 0
        self._contract(short, ENCODE)
        self._contract(long, ENCODE_LONG)
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def _contract(self, pieces: list[tuple[str, bytes]], sql: str) -> None:
        if not pieces:
            return
        raw = np.frombuffer(b"".join(raw for _, raw in pieces), dtype=np.uint8)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(raw) for _, raw in pieces])
        start = pa.table({"piece": owner, "place": np.arange(len(raw), dtype=np.int32), "token": self._of_byte[raw]})
        ids = self._query(sql, start=start).to_arrow_table()["ids"].combine_chunks()
        flat, ends = ids.values.to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        for (piece, _), a, b in zip(pieces, ends[:-1], ends[1:], strict=True):
            self._known[piece] = flat[a:b]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for; ids outside the vocabulary stand for none."""
        ids = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(own) // 4 for own in encoded])
        table = pa.table({"text": owner, "place": np.arange(len(ids), dtype=np.int64), "id": ids})
        found = self._query(DECODE, ids=table).to_arrow_table()
        out = [b""] * len(encoded)
        for text, raw in zip(found["text"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            out[text] = raw
        return out


_models: dict[str, BytePairs] = {}


def model_for(rank_file: str) -> BytePairs:
    """This process's tables of a file; Python workers outlive tasks, and so do the tables."""
    if rank_file not in _models:
        _models[rank_file] = BytePairs(rank_file)
    return _models[rank_file]


def _groups(values: list, most: int) -> Iterator[slice]:
    """Neighbouring values of about ``most`` characters or bytes together."""
    start = size = 0
    for i, value in enumerate(values):
        size += len(value)
        if size >= most or i == len(values) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _apply(frame: DataFrame, column: str, result: str, body, empty: str | bytes) -> DataFrame:
    """``frame`` with ``result``, a binary column made from ``column`` by ``body`` over groups of rows."""
    others = frame.drop(result)
    names = [*others.columns, result]
    place = names.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                values = [value or empty for value in rows.column(place).to_pylist()]
                for group in _groups(values, 4 * BytePairs.TOGETHER):
                    made = pa.array(body(values[group]), pa.binary())
                    part = rows.slice(group.start, group.stop - group.start)
                    yield pa.RecordBatch.from_arrays([*part.columns, made], names=names)

    return others.mapInArrow(run, StructType([*others.schema, StructField(result, BinaryType())]))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    Special tokens are never made: their strings are ordinary text. A null or empty text has no
    ids. All rows and other columns stay; a column of the input that is called ids gives way.
    """
    return _apply(docs, "text", "ids", lambda texts: model_for(rank_file).encode(texts), "")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``ids`` stand for; none for null."""
    return _apply(encoded, "ids", "decoded", lambda ids: model_for(rank_file).decode(ids), b"")
