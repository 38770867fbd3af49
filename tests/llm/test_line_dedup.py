"""Repeated passages against a brute-force search over all runs of lines."""

import tempfile

from panelcast.llm import line_dedup

PASSAGE = "\n".join(f"passage line {i} has exactly seven words" for i in range(8))


def dedup(spark, texts, min_words=40):
    rows = [(i, text, "x", i) for i, text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string, first int")
    path = tempfile.mkdtemp(prefix="panelcast-lines-") + "/lines"
    out = line_dedup.drop_repeated_lines(docs, path, min_words)
    assert out.columns == docs.columns
    return out.collect()


def expected(texts, min_words):
    """Delete every run of enough words, however long, that occurred before."""
    seen, out = {}, {}
    for name, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.split()]
        cut = set()
        for k in range(len(full)):
            count = 0
            for stop in range(k, len(full)):
                count += len(lines[full[stop]].split())
                if count >= min_words:
                    key = tuple(lines[i].strip() for i in full[k : stop + 1])
                    first = seen.setdefault(key, (name, full[k], full[stop]))
                    if first[0] != name or full[k] > first[2]:
                        cut |= set(range(full[k], full[stop] + 1))
        out[name] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return out


def test_later_copies_go_and_the_rest_stays(spark):
    texts = [
        (5, "own start of five\n" + PASSAGE + "\n\nown end"),
        (2, PASSAGE),
        (9, PASSAGE.replace("line 3", "row 3")),
        (11, "short repeated line\n" * 3 + "unique"),
        (12, "short repeated line\nother"),
        (20, "the same five words again\n" * 30),
        (21, " ".join(["long"] * 60) + "\nshort"),
        (22, "x\n  " + " ".join(["long"] * 60) + "  \ny\n"),
        (30, None),
        (31, ""),
        (None, PASSAGE),
    ]
    found = {row.doc_id: row.text for row in dedup(spark, texts)}
    assert found.pop(None) == PASSAGE
    assert found == expected(texts, 40)
    assert found[2] == PASSAGE and found[5] == "own start of five\n\nown end"
    assert found[22] == "x\ny\n" and found[12] == texts[4][1]


def test_a_passage_goes_up_to_its_last_line(spark):
    passage = " ".join(["long"] * 59) + "\n" + " ".join(["short"] * 18)
    found = {row.doc_id: row.text for row in dedup(spark, [(1, passage), (2, f"own start\n{passage}\nown end")])}
    assert found == {1: passage, 2: "own start\nown end"}


def test_random_lines(spark):
    import random

    pick = random.Random(3)
    lines = [" ".join(pick.choices("abcdefg", k=pick.randint(0, 6))) for _ in range(12)]
    texts = [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 25)))) for i in range(150)]
    assert {row.doc_id: row.text for row in dedup(spark, texts, 9)} == expected(texts, 9)


def test_empty_table(spark):
    assert dedup(spark, []) == []
