"""Quality rules: reject repetitive or incompressible documents by their zstandard ratio.

Ordinary prose compresses to a share of its size that depends mostly on its length.
A document is rejected when its ratio leaves the band for its length, or when too many
of its fixed-size chunks leave the chunk band: a long text may hide a repeated part in
an unremarkable total. Two plain rules come first: too few words, and too many words
inside repeated three-word runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import Texts, find_words, hash_windows, hash_words, slices

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules. A band row is (from this many bytes, lowest ratio, highest ratio).

    Prose of 300 bytes keeps about 0.65 of its size, of 1 KB 0.53, of 4 KB 0.47 and of 30 KB 0.42. Random letters and
    digits keep 0.75 and more at any length, filled-in templates 0.36 at 300 bytes and soon below 0.2. The bands lie
    between these, with room for plainer and richer prose.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.35, 1.50),
        (256, 0.42, 0.84),
        (512, 0.36, 0.78),
        (1024, 0.32, 0.71),
        (2048, 0.30, 0.67),
        (4096, 0.27, 0.64),
        (16384, 0.24, 0.62),
    )
    chunk_bytes: int = 2048
    chunk_band: tuple[float, float] = (0.28, 0.68)
    max_bad_chunks: float = 0.3
    level: int = 3


REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression double, bad_chunks double, base_failed boolean, kept boolean"
)


def quality_report(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Measure and judge every document: one row per row of ``docs`` with doc_id and the measures.

    A null or empty text has no words, ratio 0 and is not kept. Repeated rows are judged
    alike. Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            report = _judge(batch.column(1), limits)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **report})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_id_type(docs)}, {REPORT}")


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged; only the verdicts come back from Python."""

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        return pa.array(_judge(text, limits)["kept"].astype(bool))

    return docs.where(good("text"))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _judge(column: pa.Array, limits: QualityLimits) -> dict[str, np.ndarray]:
    names = [part.split()[0] for part in REPORT.split(", ")]
    parts: list[dict[str, np.ndarray]] = [_judge_slice(texts, limits) for texts in slices(column)]
    if not parts:
        return {name: np.zeros(0, dtype=bool if name in ("base_failed", "kept") else float) for name in names}
    return {name: np.concatenate([part[name] for part in parts]) for name in names}


def _judge_slice(texts: Texts, limits: QualityLimits) -> dict[str, np.ndarray]:
    words = find_words(texts)
    n_words = words.per_text
    repeated = _words_in_repeats(texts, words)
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    whole_chars = in_word & ((texts.data & 0xC0) != 0x80)  # a code point's first byte
    symbols = SYMBOLS[texts.data]
    squeeze = zstandard.ZstdCompressor(level=limits.level, write_content_size=False).compress
    n = len(texts)
    chars, marks, same_lines = (np.zeros(n, dtype=np.int64) for _ in range(3))
    ratio, bad = np.zeros(n), np.zeros(n)
    for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
        if a == b:
            continue
        chars[i], marks[i] = np.count_nonzero(whole_chars[a:b]), np.count_nonzero(symbols[a:b])
        text = texts.data[a:b].tobytes()
        lines = text.split(b"\n")
        if len(set(lines)) < len(lines):
            same_lines[i] = sum(c - 1 for line, c in Counter(lines).items() if c > 1 and line.strip())
        ratio[i] = len(squeeze(text)) / len(text)
        bad[i] = _bad_chunks(text, squeeze, limits)
    sizes = np.diff(texts.offsets)
    band = np.searchsorted([row[0] for row in limits.bands], sizes, side="right") - 1
    low, high = (np.array([row[k] for row in limits.bands])[band] for k in (1, 2))
    failed = (n_words < limits.min_words) | (repeated > limits.max_repeat_share * n_words)
    kept = ~failed & (ratio >= low) & (ratio <= high) & (bad <= limits.max_bad_chunks)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": marks,
        "n_dup_lines": same_lines,
        "n_repeat_words": repeated,
        "compression": ratio,
        "bad_chunks": bad,
        "base_failed": failed,
        "kept": kept,
    }


def _bad_chunks(text: bytes, squeeze, limits: QualityLimits) -> float:
    """Share of chunks outside the chunk band; a text below two chunks has none to judge.

    Where the last chunk would be shorter than the others, it begins earlier.
    """
    size = limits.chunk_bytes
    if len(text) < 2 * size:
        return 0.0
    low, high = limits.chunk_band
    starts = [min(at, len(text) - size) for at in range(0, len(text), size)]
    outside = sum(not low <= len(squeeze(text[at : at + size])) / size <= high for at in starts)
    return outside / len(starts)


def _words_in_repeats(texts: Texts, words) -> np.ndarray:
    """Per text, the words inside a three-word run that occurs at least twice in it."""
    values, places = hash_windows(hash_words(texts.data, words), words, 3)
    covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
    owner = np.searchsorted(words.first, places, side="right") - 1
    order = np.lexsort((values, owner))
    values, owner, places = values[order], owner[order], places[order]
    twin = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    again = np.zeros(len(values), dtype=bool)
    again[1:] |= twin
    again[:-1] |= twin
    for step in range(3):
        covered[places[again] + step] = 1
    sums = np.concatenate([[0], np.cumsum(covered)])
    return sums[words.first[1:]] - sums[words.first[:-1]]
