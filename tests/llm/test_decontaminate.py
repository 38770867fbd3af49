"""Benchmark passages in documents, with and without edits."""

import random

from panelcast.llm.decontaminate import drop_contaminated, find_overlaps

_pick = random.Random(5)
WORDS = ["".join(_pick.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]


def prose(n):
    return _pick.choices(WORDS, k=n)


def frames(spark, docs, items):
    return (
        spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, item_id string, place int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def test_edited_passages_are_found_and_others_not(spark):
    item, short, tiny = prose(40), prose(16), prose(5)
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    once = [w if i != 7 else "changed" for i, w in enumerate(short)]
    docs = [
        (1, " ".join(prose(50) + item + prose(50))),
        (2, "\n".join(prose(3) + edited).upper()),
        (3, " ".join(once) + "."),
        (4, " ".join(prose(300) + item[:12] + prose(20))),
        (5, " ".join(prose(30) + item[:22])),
        (6, " ".join(tiny)),
        (7, None),
        (8, ""),
        (9, " ".join(item[20:])),
        (9, " ".join(item[20:])),
    ]
    table, benchmark = frames(spark, docs, [(10, " ".join(item)), (11, ", ".join(short)), (12, " ".join(tiny)), (13, None), (14, "")])
    found = {(r.doc_id, r.item_id): (r.place, r.n_item_words, r.n_same_words) for r in find_overlaps(table, benchmark).collect()}
    assert found == {
        (1, 10): (50, 40, 40),
        (2, 10): (3, 40, 35),
        (3, 11): (0, 16, 15),
        (5, 10): (30, 40, 22),
        (9, 10): (-20, 40, 20),
    }
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert sorted(row.doc_id for row in left.collect()) == [4, 6, 7, 8]


def test_any_single_substitution_in_sixteen_words_is_found(spark):
    item = prose(16)
    docs = [(i, " ".join([*item[:i], "changed", *item[i + 1 :]])) for i in range(16)]
    assert find_overlaps(*frames(spark, docs, [(1, " ".join(item))])).count() == 16


def test_items_with_many_substitutions_are_found(spark):
    items = {n: prose(n) for n in (9, 16, 20, 37, 59)}
    docs = []
    for words in items.values():
        docs.append(["changed" if i % 4 == 3 else w for i, w in enumerate(words)])
        for share in (0.2, 0.3, 0.4):
            for _ in range(40):
                gone = _pick.sample(range(len(words)), int(share * len(words)))
                docs.append(["changed" if i in gone else w for i, w in enumerate(words)])
    texts = [(i, " ".join(prose(5) + words + prose(5))) for i, words in enumerate(docs)]
    found = find_overlaps(*frames(spark, texts, [(n, " ".join(words)) for n, words in items.items()])).collect()
    assert sorted((r.doc_id, r.item_id, r.place) for r in found) == [(i, len(words), 5) for i, words in enumerate(docs)]


def test_empty_tables(spark):
    assert find_overlaps(*frames(spark, [], [(1, "a b")])).count() == 0
    assert find_overlaps(*frames(spark, [(1, "a b")], [])).count() == 0
