"""Exact duplicates against a plain grouping of small made-up texts."""

import hashlib
import re

from ratingkit.llm.exact_dedup import exact_duplicates

ROWS = [(3, "a b"), (1, "ab"), (2, "a  b"), (4, "other"), (5, None), (6, ""), (7, " \n"),
        (None, "ab"), (8, "x" * 50_000), (9, "x" * 50_000 + " "), (10, "once"), (4, "other"),
        (11, "A b"), (12, "a\u00a0b")]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((i, t or ""))
    out = []
    for text, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, best, len(members), digest) for i, _ in members]
    return out


def test_groups_and_survivors(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    got = exact_duplicates(docs).collect()
    key = lambda r: (str(r[0]), r[3])
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == \
        sorted(expected(ROWS), key=key)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_small_filter_changes_nothing(spark):
    rows = [(i, f"text {i % 700}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tight = exact_duplicates(docs, hashes=1).drop("row").collect()
    assert sorted(map(tuple, tight)) == sorted(map(tuple, exact_duplicates(docs).collect()))
    assert sum(r.kept for r in tight) == 700


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
