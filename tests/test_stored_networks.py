"""Stored networks applied to the given tables, against one request at a time in NumPy."""

import math

import numpy as np
import pytest

from ratingkit.plans import modeling
from ratingkit.sources.tables import read_table, training_ratings


def table(spark, folder, name):
    return read_table(spark, folder, name).collect()


def layers(spark, folder, model):
    rows = sorted((r for r in table(spark, folder, "network_layers") if r.model == model), key=lambda r: r.unit)

    def apply(name, x):
        return np.array([r.bias + np.dot(r.weights, x) for r in rows if r.layer == name])
    return apply, np.array([r.bias for r in rows if r.layer == "encoder"])


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    """Per request: its isbn, field vectors in order, and biases."""
    known = {(r.field, r.label): (r.bias, r.factors) for r in table(spark, small_dir, "field_embeddings")}
    users = {r.user_id: (r.bias, r.factors) for r in table(spark, small_dir, "reader_factors")}
    books = {r.isbn: (r.bias, r.factors) for r in table(spark, small_dir, "book_factors")}
    out = {}
    for row in modeling.context_join(spark, small_dir).where("split = 'test'").collect():
        found = [users.get(row.user_id, (0, None)), books.get(row.isbn, (0, None))]
        for field in modeling.ENCODED_ORDER[2:]:
            value = row[field]
            label = "unknown" if value is None else str(int(value)) if field.endswith("range") else value
            found.append(known.get((field, label), known[field, "unknown"]))
        out[row.row_id] = row.isbn, [np.array(v or [0.0] * 16, float) for _, v in found], [b for b, _ in found]
    return out


def close(got, want):
    got = {r.row_id: r.predict for r in got.collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] is value is None or math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


def test_rating_history_is_never_broadcast(spark, small_dir):
    vocab = modeling.vocabulary(spark, small_dir).checkpoint()
    codes = modeling.train_item_codes(training_ratings(read_table(spark, small_dir, "book_ratings")), vocab)
    assert "Broadcast" not in codes._jdf.queryExecution().executedPlan().toString()
