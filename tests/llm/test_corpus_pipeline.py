"""All stages of the corpus pipeline over a small made-up corpus."""

import random
import tempfile

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_out_what_it_should(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("aeioulnrstdm", k=pick.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    texts = {i: "\n".join(prose(40) for _ in range(5)) for i in range(60)}
    clean = set(texts)
    texts[100], texts[101], texts[102] = None, "", "too short"
    texts[103] = "again and again " * 200
    texts[7] = prose(200)
    texts[104] = f"changed {texts[7]}"  # a near copy, whose only line differs
    leak = prose(45)
    texts[105] = "\n".join([prose(80), leak, prose(80)])
    passage = prose(70)
    texts[106], texts[107] = f"{prose(90)}\n{passage}", f"{passage}\n{prose(90)}"

    folder = tempfile.mkdtemp(prefix="panelcast-corpus-")
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    copies = {7, 104}
    assert clean - copies <= found.keys() <= clean | {104, 106, 107}
    assert len(copies & found.keys()) == 1
    for i in clean - copies:
        assert found[i].text == texts[i] and len(np.frombuffer(found[i].ids, "<u4")) > 0
    assert sum(passage in found[i].text for i in (106, 107)) == 1
    assert 105 not in found and all(len(found[i].text) > 300 for i in (106, 107))
