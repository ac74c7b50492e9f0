"""Near-duplicate classes against a comparison of all pairs of small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components
from ratingkit.llm.near_dedup import drop_near_duplicates, near_duplicates


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    for c in "\t\n\x0b\x0c\r":
        text = lower(text).replace(c, " ")
    words = [w for w in text.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "Few words", "few  words", "few words here"]
    for length, copies in ((40, 60), (120, 90), (300, 20), (12, 10)):
        base = [rng.choice(words) for _ in range(length)]
        for k in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(copy) if k % 7 else " ".join(copy).upper())
    texts += [" ".join(rng.choice(words) for _ in range(50)) for _ in range(50)]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"max_sets": 12}, {"max_shingles": 900}])
def test_classes_match_all_pairs(spark, limits):
    rows = corpus()
    sets = {i: shingles(t) for i, t in rows}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
            and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(near, sets)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in near_duplicates(docs, percent=85, **limits).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_id_repeated_rows_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (7, text, 2), (7, text, 2), (8, text + " more", 3), (7, "else", 4), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert got == [("7", "7", True)] * 3 + [("8", "7", False), ("None", "7", False), ("None", "None", True)]
    assert sorted(r.digest for r in drop_near_duplicates(docs).collect()) == [2, 2, 4, 5]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0


def test_long_chains_are_one_component(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(500, 501), (502, 501), (900, 900)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{n: 0 for n in chain}, 500: 500, 501: 500, 502: 500}
    assert len(got) == 203
