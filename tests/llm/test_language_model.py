"""Unigram scores against plain counting, and the trained model on held-out documents."""

import math
import random
import tempfile
import zlib
from collections import Counter

import pytest

from panelcast.llm import language_model


def score(spark, docs):
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    return {r.doc_id: r for r in language_model.score_texts(table, tempfile.mkdtemp(prefix="panelcast-lm-") + "/lm").collect()}


def test_scores(spark):
    pick = random.Random(9)
    tongues = [["".join(pick.choices(a, k=pick.randint(1, 6))) for _ in range(200)] for a in ("abcde", "nrstu")]
    docs = [(5000, None), (5001, ""), (5002, "unheard-of words only")]
    for i in range(1500):
        words = tongues[i % 2]
        text = [words[min(int(pick.expovariate(0.05)), 199)] for _ in range(pick.randint(1, 60))]
        docs.append((i, " ".join(text).title()))
    rows = score(spark, docs)
    assert len(rows) == len(docs)
    tokens = {i: [*(t or "").lower().encode().split(), None] for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[i], len(own), n)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    unseen = [r for i, r in rows.items() if held[i] and i < 5000]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in rows.values())


def test_without_training_documents(spark):
    assert score(spark, []) == {}
    (only,) = [i for i in range(50) if zlib.crc32(str(i).encode()) % 7 == 2][:1]
    row = score(spark, [(only, "a b")])[only]
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


def test_each_block_has_a_file_of_its_own(spark, tmp_path):
    docs = spark.range(300, numPartitions=1).selectExpr("id AS doc_id", "concat('word', id, ' and word', id % 7) AS text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = language_model.score_texts(docs, f"{tmp_path}/lm").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(i, 4) for i in range(300)]
    files = spark.read.parquet(f"{tmp_path}/lm/blocks").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in files] == [1, 1, 1]
