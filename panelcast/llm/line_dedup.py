"""Line dedup: delete later copies of passages that repeat across or within documents.

A passage is a run of whole lines with at least ``min_words`` words. The shortest such runs that
begin and that end at each line together cover every passage from its first line to its last.
In each of them the line with the smallest hash is selected (winnowing): equal runs always select
equal lines, so a passage that repeats is sure to share a selected line, while most text
selects few lines. Selected lines that occur only once are dropped by a join on their hash.
For the others the runs around them, to both sides, are compared by hash; every run but its
first occurrence is deleted, and overlapping runs add up to the whole repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import BASE, INVERSE, Texts, Words, find_words, hash_words, mix, powers, slices

RUNS = "line bigint, runs array<struct<run:bigint,first:int,last:int>>"


def repeated_lines(docs: DataFrame, path: str, min_words: int = 40) -> DataFrame:
    """The lines to delete: doc_id and ``cuts``, an array of (first, last) line numbers from 0.

    Order is by doc_id, then by line, so the first occurrence in that order stays. A run counts as
    repeated within a document only if it begins after its first occurrence ends. Lines compare
    without the white space around them, and lines without words are passed over. Rows without a
    doc_id are left alone; rows that repeat a doc_id count as one document. Null, empty and short
    texts have nothing to delete. ``path`` takes the table of selected lines.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                found = select_lines(texts, min_words)
                names = batch.column(0).take(pa.array(found.pop("text") + texts.first_row))
                yield pa.RecordBatch.from_pydict({"doc_id": names, **found})

    known = docs.where("doc_id is not null").select("doc_id", "text")
    known.mapInArrow(run, f"doc_id {kind}, {RUNS}").write.parquet(path)
    selected = docs.sparkSession.read.parquet(path)
    again = selected.groupBy("line").count().where("count > 1").select("line")
    runs = selected.join(again, "line").select("doc_id", F.inline("runs"))
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "first", "last")).alias("kept"), F.count("*").alias("n"))
    later = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") > F.col("kept.last"))
    cuts = runs.join(first.where("n > 1").select("run", "kept"), "run").where(later)
    return cuts.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))


def drop_repeated_lines(docs: DataFrame, path: str, min_words: int = 40) -> DataFrame:
    """``docs`` with all rows and columns, later copies of passages deleted from ``text``."""
    cuts = repeated_lines(docs, path, min_words).withColumnsRenamed({"doc_id": "_cut_doc", "cuts": "_cuts"})
    joined = docs.join(cuts, docs["doc_id"] == cuts["_cut_doc"], "left")
    # Line numbers of a document's cuts, then its lines without them.
    lines = F.split("text", "\n", -1)
    gone = F.flatten(F.transform("_cuts", lambda cut: F.sequence(cut["first"], cut["last"])))
    left = F.array_join(
        F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.element_at(F.col("_lines"), i + 1)
        ),
        "\n",
    )
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(left)
    marked = joined.withColumn("_lines", F.when(F.col("_cuts").isNotNull(), lines))
    return marked.select(*[text.alias("text") if c == "text" else joined[c] for c in docs.columns])


def select_lines(texts: Texts, min_words: int) -> dict[str, object]:
    """The selected lines of some texts, each with the runs that selected it."""
    words = find_words(texts)
    breaks = np.union1d(np.flatnonzero(texts.data == 0x0A) + 1, texts.offsets)
    at = np.searchsorted(words.starts, breaks)
    filled = np.flatnonzero(at[:-1] < at[1:])  # lines with words
    low, high = at[filled], at[filled + 1]
    hashes = hash_words(texts.data, Words(words.starts[low], words.ends[high - 1], words.first))
    owner = np.searchsorted(texts.offsets, breaks[filled], side="right") - 1
    number = filled - np.searchsorted(breaks, texts.offsets[owner])
    # The shortest runs from each line on and up to each line; a run must lie within its text.
    total = np.concatenate([[0], np.cumsum(high - low)])
    stop = np.searchsorted(total, total[:-1] + min_words)
    onward = np.flatnonzero(stop <= np.searchsorted(owner, owner, side="right"))
    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    upto = np.flatnonzero(begin >= np.searchsorted(owner, owner))
    places = np.concatenate([onward * len(total) + stop[onward], begin[upto] * len(total) + upto + 1])
    begin, stop = np.divmod(np.unique(places), len(total))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    run = mix((sums[stop] - sums[begin]) * powers(INVERSE, len(hashes) + 1)[begin])
    chosen = begin.copy()
    open_runs, step = np.arange(len(begin)), 1
    while len(open_runs := open_runs[begin[open_runs] + step < stop[open_runs]]):
        other = begin[open_runs] + step
        better = hashes[other] <= hashes[chosen[open_runs]]
        chosen[open_runs[better]] = other[better]
        step += 1
    # In this order neither end of the runs moves back, and so neither does the line they select.
    heads = np.flatnonzero(np.diff(chosen, prepend=-1))
    runs = pa.StructArray.from_arrays(
        [
            pa.array(run.view(np.int64)),
            pa.array(number[begin].astype(np.int32)),
            pa.array(number[stop - 1].astype(np.int32)),
        ],
        ["run", "first", "last"],
    )
    return {
        "text": owner[chosen[heads]],
        "line": hashes[chosen[heads]].view(np.int64),
        "runs": pa.ListArray.from_arrays(pa.array(np.append(heads, len(begin)).astype(np.int32)), runs),
    }
