"""The manifest against a plain recursive tree over small tables, whole and tampered with."""

import hashlib
import tempfile

import numpy as np
import pytest

from panelcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, _):
    fields = [None if x is None else str(x) for x in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if x is None else f"{len(x.encode())}:{x}" for x in fields])


def tree(level):
    """The root, and each leaf's siblings on the way there, as (before, after)."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 16])))
        level, at = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


def expected(rows):
    """doc_id to (leaf, subroot, root, proof)."""
    names = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r[0], leaf(*r)) for r in rows if r[3] == name) for name in names]
    trees = [tree([digest for _, digest in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    return {
        doc_id: (digest, subroot, root, sha(*[a + b for a, b in path + top]))
        for group, (subroot, paths), top in zip(groups, trees, above)
        for (doc_id, digest), path in zip(group, paths)
    }


def check(spark, rows, changed):
    path = tempfile.mkdtemp(prefix="panelcast-manifest-") + "/m"
    manifest.write_manifest(spark.createDataFrame(rows, SCHEMA), path)
    found = manifest.verify(spark.createDataFrame(changed, SCHEMA), path).collect()
    assert len(found) == len(changed)
    return {r.doc_id: r for r in found}


@pytest.mark.parametrize("large", [1, 17, 4096, 9000])
def test_equals_a_plain_tree(spark, large):
    rows = [(i * 3, f"Text ü {i}", "en", "big", i, "x") for i in range(large)]
    rows += [(-1, None, None, None, None, None), (-2, "", "de", "", 0, None), (-3, "A", "fr", "Zoo", 1, None), (-4, "b", "fr", "zoo", 1, None)]
    # A made-up change of some texts.
    changed = [(i, t + "!" if t and i % 5 == 0 else t, *rest) for i, t, *rest in rows]
    found, wanted = check(spark, rows[::-1], changed), expected(rows)
    for before, now in zip(rows, changed, strict=True):
        row = found[before[0]]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == wanted[before[0]]
        assert row.verified == (before == now) == (row.folded_root == row.root)


def test_many_sources(spark):
    rows = [(i, "t", "en", f"s{i}", i, None) for i in range(5000)]
    found, wanted = check(spark, rows, rows), expected(rows)
    assert all(r.verified and (r.leaf, r.subroot, r.root, r.proof_sha256) == wanted[i] for i, r in found.items())


def test_unknown_repeated_and_no_rows(spark):
    rows = [(1, "a", "en", "s", 1, None), (1, "a", "en", "s", 1, None), (2, "b", "en", "s", 1, None)]
    found = check(spark, rows, [*rows, (3, "c", "en", "s", 1, None), (4, "b", "en", "other", 1, None)])
    assert found[1].verified and found[2].verified
    assert not found[3].verified and found[3].leaf is None and not found[4].verified
    assert not check(spark, [], rows[2:])[2].verified
    assert check(spark, rows, []) == {}


def test_addresses_keep_subtrees_together():
    for levels in (1, 2, 3, 4):
        places = manifest.addresses(levels)
        assert sorted(np.concatenate(places)) == list(range(sum(16**i for i in range(levels))))
    # Of four levels, the upper two come first, then each lower subtree in one piece.
    top, second, third, fourth = manifest.addresses(4)
    assert top[0] == 0 and second.max() == 16 and third[1] - third[0] == 17
    assert list(fourth[:16]) == list(range(third[0] + 1, third[0] + 17))
