"""Hand-worked edge cases of the column expressions and small operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratingkit.functions import numeric as N
from ratingkit.functions import text as X
from ratingkit.operators import clean as K
from ratingkit.operators import encode as E
from ratingkit.operators import profile as P
from ratingkit.operators import scoring as SC


def one_col(spark, values, dtype="string", name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


LOCATIONS = [
    ("Timmins, Ontario, Canada", ("canada", "ontario", "timmins")),
    ("new york, new york, usa", ("usa", "new york", None)),
    ("n/a, n/a, n/a", (None, None, None)),
    ("seattle, washington,", (None, "washington", "seattle")),
    ("ottawa, ,", (None, None, "ottawa")),
    ("st. john, a, b, canada", ("canada", "b", "a")),
    ("köln, 12 nrw, germany", ("germany", " nrw", "kln")),
    ("singapore, n/a, singapore", ("singapore", None, None)),
    ("usa", ("usa", None, None)),
    ("\tSeattle ,\tWA,  USA ", ("usa", "wa", "seattle")),
    (None, (None, None, None)),
]


def test_parse_location(spark):
    df = spark.createDataFrame([(i, loc) for i, (loc, _) in enumerate(LOCATIONS)],
                               "user_id long, location string")
    got = {r.user_id: (r.location_country, r.location_state, r.location_city)
           for r in K.parse_location(df).collect()}
    for i, (_, want) in enumerate(LOCATIONS):
        assert got[i] == want, LOCATIONS[i]


def test_parse_location_ignores_case(spark):
    df = spark.createDataFrame([(1, "Paris, ILE, France"), (2, "PARIS, ile, FRANCE")],
                               "user_id long, location string")
    rows = K.parse_location(df).orderBy("user_id").collect()
    assert tuple(rows[0])[1:] == tuple(rows[1])[1:]


def test_split_location_raw_modes(spark):
    df = spark.createDataFrame([(1, "a, b, c, d"), (2, "solo"), (3, None), (4, " x ,  y")],
                               "user_id long, location string")
    rest = {r.user_id: (r.city, r.state, r.country) for r in K.split_location_raw(df).collect()}
    last = {r.user_id: (r.city, r.state, r.country)
            for r in K.split_location_raw(df, "last").collect()}
    assert rest[1] == ("a", "b", "c, d") and last[1] == ("a", "b", "d")
    assert rest[2] == ("solo", None, None) and last[2] == ("solo", None, "solo")
    assert rest[3] == (None, None, None)
    assert rest[4] == ("x", "y", None) and last[4] == ("x", "y", "y")


def test_impute_location_cases(spark):
    rows = [(1, "usa", "wa", "seattle"), (2, None, "wa", None), (3, "usa", None, "seattle"),
            (4, None, None, "seattle"), (5, "uk", None, "seattle"), (6, None, None, "nowhere")]
    df = spark.createDataFrame(rows, "user_id long, location_country string, "
                                     "location_state string, location_city string")
    got = {r.user_id: (r.location_country, r.location_state, r.location_city)
           for r in K.impute_location(df).collect()}
    assert got[2] == ("usa", "wa", None)
    assert got[3] == ("usa", "wa", "seattle")
    assert got[4] == ("usa", "wa", "seattle")
    assert got[5] == ("uk", None, "seattle")
    assert got[6] == (None, None, "nowhere")


def test_impute_location_counts_ties_and_null_only_groups(spark):
    rows = [
        # State "wa": countries usa twice (one reader repeated), canada twice -> tie, canada.
        (1, "usa", "wa", "a"), (2, "usa", "wa", "a"), (3, "canada", "wa", "b"),
        (4, "canada", "wa", "c"), (5, None, "wa", None),
        # State "zz" is known only with a missing country: no donor.
        (6, None, "zz", "d"), (7, None, "zz", None),
        # City "e": states x (3 readers) and y (2); countries q (3 readers) and p (2).
        (8, "p", "x", "e"), (9, "p", "x", "e"), (10, "q", "x", "e"),
        (11, None, "y", "e"), (12, "q", "y", "e"), (13, None, None, "e"),
        # City "e" with country "q": states x once and y once -> tie, x.
        (14, "q", None, "e"),
    ]
    df = spark.createDataFrame(rows, "user_id long, location_country string, "
                                     "location_state string, location_city string")
    got = {r.user_id: (r.location_country, r.location_state, r.location_city)
           for r in K.impute_location(df).collect()}
    assert got[5] == ("canada", "wa", None)
    assert got[6] == (None, "zz", "d") and got[7] == (None, "zz", None)
    assert got[13] == ("q", "x", "e")
    assert got[14] == ("q", "x", "e")
    assert got[1] == ("usa", "wa", "a")


def test_mode_fill_takes_smallest_on_tie(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 1.0), (3, 3.0), (4, 1.0), (5, None)],
                               "user_id long, age double")
    out = K.fill_mode(df, ["age"]).where("user_id = 5").first()
    assert out.age == 1.0


def test_clip_and_decade_keep_null(spark):
    df = one_col(spark, [5.0, 29.0, 99.0, None], "double")
    rows = df.select(N.clip("v", 19, 57).alias("c")).select(
        "c", N.decade("c").alias("d")).collect()
    assert [(r.c, r.d) for r in rows] == [(19.0, 10.0), (29.0, 20.0), (57.0, 50.0), (None, None)]


def test_age_bins(spark):
    df = one_col(spark, [17.0, 18.0, 99.0, 100.0, -1.0, None], "double")
    got = [r[0] for r in df.select(N.cut_bins("v")).collect()]
    assert got == ["0-17", "18-24", "65+", None, None, None]


def test_first_category_and_list(spark):
    values = ["['A', 'B']", "A, B", "[]", "['A'", None, "['A', 'B, c']", "Fiction",
              '["Kid\'s", \'X\']']
    df = one_col(spark, values)
    rows = df.select(X.first_category("v").alias("f"), X.category_list("v").alias("l")).collect()
    assert [r.f for r in rows[:5]] == ["'A'", "A", "", "'A", None]
    assert rows[5].l == ["A", "B, c"]
    assert rows[6].l == [] and rows[4].l == [] and rows[3].l == []
    assert rows[7].l == ["Kid's", "X"]


def test_clean_text_and_lengths(spark):
    df = one_col(spark, ["It's  (ok)", "@@", None, "héllo wörld", "a b\tc"])
    rows = df.select(X.clean_text("v").alias("c"), X.char_count("v").alias("n"),
                     X.word_count("v").alias("w")).collect()
    assert [r.c for r in rows[:3]] == ["It s ok ", "None", "None"]
    assert rows[3].c == "h llo w rld"
    assert (rows[2].n, rows[2].w) == (0, 0)
    assert (rows[4].n, rows[4].w) == (5, 3)


def test_url_domain(spark):
    df = one_col(spark, ["http://a.b:80/x", "a.b/x", None])
    assert [r[0] for r in df.select(X.url_domain("v")).collect()] == ["a.b:80", "N/A", "N/A"]


def test_normalize_name(spark):
    df = one_col(spark, ["  The Hobbit!! (Paperback) ", "THE hobbit paperback", None, "Ça va"])
    got = [r[0] for r in df.select(X.normalize_name("v")).collect()]
    assert got[0] == got[1] == "the hobbit paperback"
    assert got[2] is None and got[3] == "ça va"


def test_smart_round(spark):
    df = one_col(spark, [7.05, 7.15, 7.95, 7.1, 1.1, 7.9, 1.9, -0.95, None], "double")
    got = [r[0] for r in df.select(N.smart_round("v")).collect()]
    assert got[:3] == [7.0, 7.15, 8.0]
    assert got[3:7] == [7.0, 1.1, 8.0, 1.9]
    assert got[7] == -1.0 and got[8] is None


def test_quartiles_and_iqr(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "age double")
    d = P.describe_numeric([("t", "age", df)]).first()
    assert (d.p25, d.p50, d.p75) == (1.75, 2.5, 4.75)
    o = P.iqr_outliers(df).first()
    assert (o.lower_fence, o.upper_fence) == (-2.75, 9.25)
    assert o.n_outliers == 1 and o.outlier_pct == 20.0


def test_histogram_last_bin_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = P.histogram([("x", df, "x")], bins=2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = P.histogram([("x", const, "x")], bins=4).orderBy("bin").collect()
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5 and sum(r["count"] for r in rows) == 2


def test_vocab_orders_text_and_numbers(spark):
    df = spark.createDataFrame([("z", 10.0), (None, 2.0), ("a", None)],
                               "isbn string, age_range double")
    vocab = E.build_vocab(df, ["isbn", "age_range"])
    got = {(r.field, r.label): r.idx for r in vocab.collect()}
    assert got[("isbn", "a")] == 0 and got[("isbn", "unknown")] == 1 and got[("isbn", "z")] == 2
    assert got[("age_range", "2")] == 0 and got[("age_range", "10")] == 1
    assert got[("age_range", "unknown")] == 2


def test_field_offsets(spark):
    vocab = spark.createDataFrame(
        [("a", str(i), i) for i in range(3)] + [("b", str(i), i) for i in range(4)]
        + [("c", str(i), i) for i in range(2)], "field string, label string, idx long")
    rows = E.field_offsets(vocab, ["a", "b", "c"]).orderBy("position").collect()
    assert [(r.cardinality, r.offset) for r in rows] == [(3, 0), (4, 3), (2, 7)]


def test_sparse_vectors_sum_and_scale(spark):
    cells = spark.createDataFrame([(0, 5, 3), (0, 5, 4), (0, 2, 1)],
                                  "user_idx long, item_idx long, rating int")
    vocab = spark.createDataFrame([("user_id", "u0", 0), ("user_id", "u1", 1)],
                                  "field string, label string, idx long")
    rows = {r.user_idx: r for r in E.sparse_user_vectors(cells, vocab).collect()}
    assert rows[0].items == [2, 5] and rows[0]["values"] == [1.0, 7.0]
    assert rows[1].items == [] and rows[1]["values"] == []
    scaled = {r.user_idx: r for r in E.sparse_user_vectors(cells, vocab, l2=True).collect()}
    assert math.isclose(sum(v * v for v in scaled[0]["values"]), 1.0)
    masked = {r.user_idx: r for r in E.sparse_user_vectors(cells, vocab, mask=True).collect()}
    assert masked[0]["values"] == [1.0, 1.0]


def test_fm_score_identity(spark):
    active = spark.createDataFrame([(1, "x"), (1, "y")], "row_id long, feature string")
    weights = spark.createDataFrame([("x", 0.0, [1.0, 2.0]), ("y", 0.0, [3.0, 4.0])],
                                    "feature string, weight double, factors array<float>")
    assert SC.score_fm(active, weights, 0.0).first().predict == 11.0


def test_top_k_per_user_ties_go_to_smaller_isbn(spark):
    train = spark.createDataFrame(
        [(1, 1, "b", 5), (2, 1, "a", 5), (3, 2, "a", 5), (4, 2, "b", 5), (5, 1, "zz", 5)],
        "row_id long, user_id long, isbn string, rating int")
    books = spark.createDataFrame([("a",), ("b",)], "isbn string")
    rows = P.top_k_per_user(train, books, 1).orderBy("user_id").collect()
    assert [(r.user_id, r.isbn) for r in rows] == [(1, "a"), (2, "a")]


def test_cumulative_coverage_ranks_whole_table(spark):
    rows = [(i, i % 7, f"{i % 11:02d}", 5) for i in range(200)]
    train = spark.createDataFrame(rows, "row_id long, user_id long, isbn string, rating int")
    out = P.cumulative_coverage(train).where("kind = 'book'").orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 12))
    counts = [r["count"] for r in out]
    assert counts == sorted(counts, reverse=True)
    assert math.isclose(out[-1].cum_pct, 100.0)


def test_user_history_keeps_order_and_repeats(spark):
    readers = spark.createDataFrame([(1,), (2,)], "user_id long")
    train = spark.createDataFrame([(9, 1, "b", 5), (3, 1, "a", 5), (5, 1, "b", 5), (7, 3, "q", 5)],
                                  "row_id long, user_id long, isbn string, rating int")
    got = {r.user_id: r.books_read for r in P.user_history(readers, train).collect()}
    assert got == {1: ["a", "b", "b"], 2: None}


def test_word_boundaries_count_unicode_space(spark):
    df = one_col(spark, ["one two three"])
    assert df.select(X.word_count("v")).first()[0] == 3


def test_context_join_keeps_unmatched_rows(spark):
    rows = spark.createDataFrame([(1, "train", 10, "x", 5), (2, "test", 99, "y", None)],
                                 "row_id long, split string, user_id long, isbn string, rating int")
    users = spark.createDataFrame([(10, 30.0, 30.0, "c", "s", "t")],
                                  "user_id long, age double, age_range double, "
                                  "location_country string, location_state string, "
                                  "location_city string")
    books = spark.createDataFrame([("x", "T", "A", "P", "en", "F", 1990.0)],
                                  "isbn string, book_title string, book_author string, "
                                  "publisher string, language string, category string, "
                                  "publication_range double")
    out = {r.row_id: r for r in E.context_join(rows, users, books).collect()}
    assert out[1].age == 30.0 and out[1].book_title == "T"
    assert out[2].age is None and out[2].book_title is None


def test_weighted_dot_ignores_missing_factors(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0]), (None, [1.0, 1.0])],
                               "p array<float>, q array<float>")
    head = F.array(F.lit(1.0), F.lit(0.5))
    got = [r[0] for r in df.select(SC.weighted_dot(head, F.col("p"), F.col("q"), 2)).collect()]
    assert got == [7.0, 0.0]
