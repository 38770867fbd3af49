"""Toxicity scores on documents held out from learning."""

import random
import tempfile
import zlib

from panelcast.llm import toxicity


def score(spark, docs, labels):
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, toxic int")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    path = tempfile.mkdtemp(prefix="panelcast-toxic-") + "/features"
    return {r.doc_id: r for r in toxicity.score_toxicity(table, known, path).collect()}


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(300)]
    docs, labels = [(9000, None), (9001, "")], []
    for i in range(800):
        text = pick.choices(words, k=pick.randint(20, 80))
        if i % 4 == 0:
            # Made-up insults.
            for _ in range(2):
                text.insert(pick.randrange(len(text)), pick.choice(["you", ""]) + " " + pick.choice(["grumblewit,", "Noodlehead", "sockbrain!"]))
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    rows = score(spark, docs, labels)
    assert len(rows) == 802 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    held = [i for i, r in rows.items() if r.held_out and i < 800]
    assert sum(rows[i].predicted == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert rows[9000].predicted == rows[9001].predicted == 0


def test_missing_labels(spark):
    docs = [(1, "a"), (2, None)]
    assert {r.score for r in score(spark, docs, []).values()} == {0.0}
    assert {r.score for r in score(spark, docs, [(1, 1), (2, 1), (3, None)]).values()} == {1.0}
    assert score(spark, [], [(1, 1)]) == {}
