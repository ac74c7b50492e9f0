"""Streams: the same tables for batches of any size and after a stop in between."""

import random

import pyarrow as pa
import pytest

from ratingkit.plans import training
from ratingkit.sources.tables import read_table, training_ratings
from ratingkit.streaming.deliveries import COLUMNS, _lowest_copies, ingest_deliveries, quarantined
from ratingkit.streaming.requests import save_request_model, score_requests, score_stream


def deliveries():
    """A made-up feed: later copies differ, and some first copies are invalid."""
    rng, out = random.Random(4), []
    for row_id in range(60):
        for number in sorted(rng.sample(range(1, 7), rng.choice([1, 1, 2, 3]))):
            out.append((row_id, number, rng.randrange(9), f"{rng.randrange(99):010}", rng.choice([None, 0, 11, 3, 7, 9])))
    return out


def test_lines_keep_their_first_valid_copy(spark, tmp_path):
    feed = deliveries()
    lines = {}
    for copy in sorted(feed, key=lambda c: c[1]):
        if copy[4] in range(1, 11):
            lines.setdefault(copy[0], copy)
    bad = sorted((r, d, "null_rating" if v is None else "rating_out_of_range")
                 for r, d, _, _, v in feed if v not in range(1, 11))
    for files, stops in ((1, ()), (2, (3,)), (6, (1, 4))):
        incoming, out = str(tmp_path / f"in{files}"), str(tmp_path / f"out{files}")
        for number in range(1, 7):
            part = [c for c in feed if c[1] == number]
            spark.createDataFrame(part, COLUMNS).coalesce(1).write.mode("append").parquet(incoming)
            if number in stops:
                ingest_deliveries(spark, incoming, out, files)
        got = ingest_deliveries(spark, incoming, out, files)
        assert sorted(map(tuple, got.collect())) == sorted(lines.values())
        assert sorted(map(tuple, quarantined(spark, out).collect())) == bad


def test_copies_of_many_lines_are_compared_in_one_call():
    """Made-up copies in several record batches, with a line without an id and one without a delivery."""
    ids, numbers = [*range(5000), None, 7, None, 3, 5001], [*[4] * 5000, 2, 1, 1, None, None]
    copies = pa.table({"row_id": pa.array(ids, pa.int64()), "delivery": pa.array(numbers, pa.int32())})
    got = pa.Table.from_batches(_lowest_copies(iter(copies.to_batches(max_chunksize=900)))).to_pylist()
    want = {**dict.fromkeys(range(5000), 4), None: 1, 7: 1, 5001: None}
    assert len(got) == len(want) and {r["row_id"]: r["delivery"] for r in got} == want
    assert list(_lowest_copies(iter([]))) == []


@pytest.fixture(scope="module")
def saved(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "mf")
    save_request_model(training_ratings(read_table(spark, small_dir, "book_ratings")), path, rank=4, max_iter=3)
    return path


def test_requests_are_scored_by_themselves(spark, small_dir, saved, tmp_path):
    requests = read_table(spark, small_dir, "rating_requests")
    new = spark.createDataFrame([(-1, -5, "0000000000", 0), (-2, -5, "0000000000", 0)], requests.schema)
    requests = requests.unionByName(new)
    want = {r.row_id: r.rating for r in score_requests(requests, saved).collect()}
    assert len(want) == requests.count() and all(1 <= v <= 10 for v in want.values()) and want[-1] == want[-2]
    for files in (1, 4):
        incoming, out = str(tmp_path / f"in{files}"), str(tmp_path / f"out{files}")
        for part in range(3):
            requests.where(f"pmod(row_id, 3) = {part}").repartition(2).write.mode("append").parquet(incoming)
            if part == 1:
                score_stream(spark, incoming, saved, out, files)
        got = score_stream(spark, incoming, saved, out, files).collect()
        assert len(got) == len(want) and all(abs(want[r.row_id] - r.rating) < 1e-9 for r in got)
    one = requests.where("row_id = -1")
    assert abs(score_requests(one, saved).first().rating - want[-1]) < 1e-9


def test_id_codes_beat_the_mean(spark, sf_dir):
    error = training.holdout_rmse(spark, sf_dir, "mf")
    assert error["model"] < error["mean"]
