"""The manifest against trees built node by node, with odd rows among the leaves."""

import hashlib

import pytest

from ratingkit.llm.merkle_manifest import verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, path string, arrived string"


def combined(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return combined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes, arity):
    """The root, and for each leaf what stands before and after its nodes."""
    paths = [[] for _ in nodes]
    level, width = nodes, 1
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = i // width
            first = at - at % arity
            path.append((level[first:at], level[at + 1:first + arity]))
        level, width = [combined(level[i:i + arity]) for i in range(0, len(level), arity)], width * arity
    return level[0], paths


def expected(rows, arity):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
    trees = [tree([leaf(r[:5]) for r in groups[name]], arity) for name in names]
    root, tops = tree([t[0] for t in trees], arity)
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for r, path in zip(groups[name], paths):
            digest = leaf((*r[:4], r[7]))
            for before, after in path + top:
                digest = combined(before + [digest] + after)
            proof = combined(x for before, after in path + top for x in before + after)
            out.append((r[0], leaf(r[:5]), subroot, root, proof, digest, digest == root))
    return out


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_same_as_trees_built_node_by_node(spark, arity):
    # Made-up rows; some texts are altered on purpose to stand for damaged copies.
    rows = [(i, f"site{i % 3}", "en", i, f"Text {i}", "x", "y", f"text {i}" if i % 5 == 0 else f"Text {i}")
            for i in range(90)]
    rows += [(1000 + i, "big", None, None, "é" * i, "", "", "é" * i) for i in range(40)]
    rows += [(None, None, None, None, None, None, None, None), (7, "", "en", 1, "", "", "", None),
             (8, "alone", "en", 1, "a:b-", "", "", "a:b-"), (1, "site1", "en", 1, "Text 1", "x", "y", "Text 1"),
             (9, "ü", "en", 1, "long " * 50_000, "", "", "long " * 50_000)]
    got = verified_manifest(spark.createDataFrame(rows, SCHEMA), {"text": "arrived"}, arity=arity)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows, arity)))


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "", "", "")], SCHEMA)
    row = verified_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert verified_manifest(one.limit(0)).count() == 0
