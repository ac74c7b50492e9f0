"""The tagger against all tag sequences of short chains, and on held-out documents."""

import itertools
import os

import numpy as np
import pytest

from ratingkit.llm.corpus import read_corpus
from ratingkit.llm.crf import marginals
from ratingkit.llm.toxic_spans import score_toxicity


def test_marginals_match_all_tag_sequences():
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(size=(3, 6)) * 2, rng.normal(size=(2, 2))
    got, moves = marginals(scores, steps)
    total = np.zeros((2, 2))
    for row, own in zip(scores, got):
        z, toxic, changes = 0, np.zeros(6), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=6):
            weight = np.exp(row @ np.array(tags) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
            z, toxic = z + weight, toxic + weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                changes[a, b] += weight
        assert np.allclose(own, toxic / z)
        total += changes / z
    assert np.allclose(moves, total)


def test_held_out_documents(spark):
    """Some toxic texts hold only words that clean texts of this small table hold as well."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    got = score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    caught = [r.predicted for r in got if r.toxic]
    clean = [r.predicted for r in got if not r.toxic]
    assert sum(caught) >= 0.75 * len(caught) and sum(clean) <= 0.01 * len(clean)


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "..."), (None, "some words"), (4, "w " * 20_000), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (4, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = score_toxicity(docs, known).collect()
        assert len(got) == len(rows) and all(0 <= r.score < 0.5 and r.predicted == 0 for r in got)
    assert score_toxicity(docs.limit(0), labels).count() == 0
