"""Hash trees against a plain recursive build."""

import hashlib

import pytest

from barwright.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _path(levels, at):
    steps = []
    for level in levels[:-1]:
        first = at // 3 * 3
        steps.append("".join(level[first:at]) + "*" + "".join(level[at + 1:first + 3]))
        at //= 3
    return steps


@pytest.mark.parametrize("band", [1, 2, 6])
def test_proofs_equal_a_plain_build(spark, monkeypatch, band):
    monkeypatch.setattr(manifest, "BAND", band)
    sizes = {"b": 40, None: 3, "": 1, "é": 10, "a": 27, "Z": 2, "long source": 4}
    rows = [(100 * k + 7 * i, source, None if i % 5 == 0 else "en", i, None if i == 1 else f"é {source}\n{i}", "clash")
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    changed = {rows[0][0], rows[30][0], rows[-1][0]}
    copy = [(*r[:4], "other", r[5]) if r[0] in changed else r for r in rows if r[0] != rows[5][0]]
    found = manifest.verify_documents(spark.createDataFrame(rows, FIELDS).repartition(3), spark.createDataFrame(copy, FIELDS)).collect()
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in rows if r[1] == s]) for s in sources}
    upper = _tree([trees[s][-1][0] for s in sources])
    own = {s: [r[0] for r in rows if r[1] == s] for s in sources}
    got = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for row in rows:
        r, source = got[row[0]], row[1]
        path = _path(trees[source], own[source].index(row[0])) + _path(upper, sources.index(source))
        assert (r.leaf, r.subroot, r.root, r.path) == (_leaf(row), trees[source][-1][0], upper[-1][0], "/".join(path))
        assert r.verified == (row[0] not in changed and row[0] != rows[5][0])
        assert (r.folded_root is None) == (row[0] == rows[5][0])


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None)], FIELDS)
    (row,) = manifest.verify_documents(one, one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.path == "" and row.verified
    assert manifest.verify_documents(one.limit(0), one).count() == 0
