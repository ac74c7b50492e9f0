"""Counts against plain Python, probabilities that add up, and held-out documents."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.llm import class_lm
from ratingkit.llm.class_lm import score_texts
from ratingkit.llm.corpus import read_corpus
from ratingkit.llm.word_classes import ADDED, class_steps, exchange_classes, move_words


def likelihood(pairs, own, classes):
    member = np.eye(classes)[own]
    steps = member.T @ pairs @ member
    plain = [np.sum(x * np.log(np.maximum(x, 1))) for x in (steps, steps.sum(0), steps.sum(1))]
    return plain[0] - plain[1] - plain[2]


def test_exchange_finds_alternating_classes():
    """Units of two kinds that always take turns."""
    rng = np.random.default_rng(1)
    kind = rng.integers(2, size=40)
    pairs = rng.integers(1, 50, (40, 40)) * (kind[:, None] != kind)
    own = exchange_classes(pairs, 2)
    assert len(set(zip(own, kind))) == 2


def test_exchange_ends_where_no_move_helps():
    pairs = np.random.default_rng(2).integers(0, 9, (12, 12)) ** 3
    own = exchange_classes(pairs, 3, rounds=50)
    best = likelihood(pairs, own, 3)
    for unit in range(12):
        for other in range(3):
            moved = own.copy()
            moved[unit] = other
            assert likelihood(pairs, moved, 3) <= best + 1e-6


def test_a_word_moves_to_the_likeliest_class():
    """One word at a time, against the likelihood of the whole table; blocks of any size give the same."""
    rng = np.random.default_rng(5)
    pairs, own = rng.integers(0, 9, (30, 30)) ** 3, rng.integers(0, 4, 30)
    np.fill_diagonal(pairs, 0)
    member = np.eye(4, dtype=int)[own]
    around = np.concatenate([pairs @ member, pairs.T @ member], 1)
    word, slot = np.nonzero(around)
    moved = move_words(word, slot, around[word, slot], own, member.T @ pairs @ member)
    assert (moved == move_words(word, slot, around[word, slot], own, member.T @ pairs @ member, block=9)).all()
    better = 0
    for unit in range(30):
        alone = own.copy()
        alone[unit] = moved[unit]
        better += likelihood(pairs, alone, 4) >= likelihood(pairs, own, 4)
    assert better >= 28 and (moved != own).any()


def test_probabilities_add_up():
    rng = np.random.default_rng(3)
    pairs, own = rng.integers(0, 20, (6, 6)), np.array([0, 1, 2, 2, 1, 0])
    words = np.array([1, 3, 2, 0, 5, 1])
    tokens = words * 4
    chances = 10 ** class_steps(pairs, own, tokens, words)
    mass = np.bincount(own, tokens + ADDED * words) + ADDED
    assert np.allclose(chances @ mass, 1)


def test_counts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "CHUNK", 300)
    texts = ["The cat sat", "the\tDOG sat\n", None, "", "  ", "É é cat", "a\x01b", "word " * 30_000, "the cat sat"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(60)]
    rows += [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, units string"), classes=4).collect()
    docs = [(i, zlib.crc32(str(i).encode()) % 10 == 0 if i is not None else False,
             (t or "").encode().lower().split() + [b""]) for i, t, _ in rows]
    counts = Counter(w for _, out, words in docs if not out for w in words)
    total = sum(counts.values())
    want = [(i, out, len(words), sum(counts[w] > 0 for w in words), total, round(sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), 4)) for i, out, words in docs]
    assert sorted(map(repr, ((*r[:5], round(r.base_score, 4)) for r in got))) == sorted(map(repr, want))
    assert all(r.score < 0 and r.perplexity > 1 for r in got)


def test_rare_words_of_one_ending_get_classes_of_their_own(spark):
    """Made-up words: some only follow "the", others only follow "to", and half of both kinds end alike."""
    rows = [(i, f"the a{i % 1500}xx to b{i % 1400}xx" if i % 2 else f"the a{i % 1500}no to b{i % 1400}ve")
            for i in range(3000)]
    ids = [i for i in range(3000, 3100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 10]
    rows += [(ids[0], "the a5xx to b5xx"), (ids[1], "the b5xx to a5xx")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), classes=8).collect()}
    right, wrong = got[ids[0]], got[ids[1]]
    assert right.n_known == wrong.n_known == 5 and math.isclose(right.base_score, wrong.base_score)
    assert right.score > wrong.score + 2


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(60)], "doc_id long, text string")
    assert score_texts(docs.limit(0)).count() == 0
    unseen = docs.where(class_lm.held_out("doc_id"))
    got = score_texts(unseen).collect()
    assert got and all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 and math.isfinite(r.score)
                       for r in got)


def test_held_out_documents_are_likelier_than_by_single_words(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    docs = read_corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    tokens, base, score = score_texts(docs).where("held_out").agg(
        F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert score / tokens > base / tokens + 0.2
