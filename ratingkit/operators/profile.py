"""Profiling of readers, books and ratings.

Each profile is an aggregate over whole tables.  Top-k reports use
``row_number`` filters that Spark turns into a partial ``WindowGroupLimit``
before the shuffle, and one-row summaries combine scalar subqueries so each
indicator is a distributed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import numeric as N
from ..functions import text as X
from .aggregates import describe_aggs, global_rank, mode_table


def _n(c=None):
    return F.count(F.lit(1) if c is None else F.col(c))


# ---------------------------------------------------------------- overview

def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: name, position, type, and the table's sizes."""
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(table_name, f.name, i + 1, f.dataType.simpleString().lower())
         for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, data_type string")
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    return meta.select("*", n_rows.alias("n_rows"),
                       F.lit(len(fields)).cast("int").alias("n_columns"))


def _is_missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count and share per column, worst first (ties by position)."""
    fields = df.schema.fields
    counts = df.agg(_n().alias("_rows"),
                    *[F.count_if(_is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                     F.lit(i + 1).alias("position"),
                                     F.col(f"m{i}").alias("missing"))
                            for i, f in enumerate(fields)])).alias("s"))
    pct = F.try_divide(F.col("s.missing") * 100.0, F.col("_rows").cast("double"))
    w = Window.orderBy(F.desc("s.missing"), F.col("s.position"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.missing").alias("missing"),
        pct.alias("missing_pct"), (F.lit(100.0) - pct).alias("completeness_pct"),
        F.row_number().over(w).cast("int").alias("rank"))


def co_missing(books: DataFrame, cols=("summary", "language", "category")) -> DataFrame:
    cols = list(cols)
    all_missing = F.count_if(F.expr(" AND ".join(f"`{c}` IS NULL" for c in cols)))
    agg = books.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
                    all_missing.alias("*all*"))
    names = cols + ["*all*"]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing"))
        for c in names])).alias("s")).select("s.*")


def missing_mask_sample(books: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Null mask of the n books with the smallest seeded hash of isbn."""
    picked = (books.withColumn("_h", F.xxhash64(F.lit(seed), F.col("isbn")))
              .orderBy("_h", "isbn").limit(n))
    others = [c for c in books.columns if c != "isbn"]
    return picked.select("isbn", *[F.col(c).isNull().alias(c) for c in others])


def describe_numeric(parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max per (table, column)."""
    out = None
    for table, col, df in parts:
        one = df.agg(*describe_aggs(col)).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def distinct_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in tables:
        cols = df.columns
        agg = df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)])
        one = agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"d{i}").alias("n_distinct"))
            for i, c in enumerate(cols)])).alias("s")).select("s.*")
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_keys(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Keys occurring more than once, with their surplus rows.

    The feed is grouped by row_id once.  That aggregate yields each row_id's
    number of lines and one line per row_id; the repeated row_ids and every
    line's (reader, book) pair are then counted together in one more
    aggregate, so the feed itself is shuffled once for both of its checks.
    """
    def surplus(counts):
        return (counts.where("occurrences > 1")
                .select("check_name", "key_value", "occurrences",
                        (F.col("occurrences") - 1).alias("surplus")))

    isbns = (catalog.groupBy(F.lit("catalog_isbn").alias("check_name"),
                             F.col("isbn").alias("key_value"))
             .agg(_n().alias("occurrences")))
    # Lines sharing a row_id are copies, so any one of them stands for the row.
    per_row = feed.groupBy("row_id").agg(
        _n().alias("occurrences"), F.first("user_id").alias("user_id"),
        F.first("isbn").alias("isbn"))
    row_key = F.struct(F.lit("feed_row_id").alias("check_name"),
                       F.col("row_id").cast("string").alias("key_value"),
                       F.col("occurrences").alias("n"))
    pair_key = F.struct(F.lit("feed_pair").alias("check_name"),
                        F.concat_ws("|", F.col("user_id").cast("string"), F.col("isbn"))
                        .alias("key_value"),
                        F.lit(1).cast("long").alias("n"))
    keys = per_row.select(F.explode(
        F.when(F.col("occurrences") > 1, F.array(row_key, pair_key))
        .otherwise(F.array(pair_key))).alias("k")).select("k.*")
    feed_counts = keys.groupBy("check_name", "key_value").agg(F.sum("n").alias("occurrences"))
    return surplus(isbns).unionByName(surplus(feed_counts))


def value_distribution(parts: list[tuple[str, DataFrame, object]]) -> DataFrame:
    """Count and share of each non-null value per variable."""
    out = None
    for var, df, expr in parts:
        counts = (df.select(expr.cast("string").alias("value")).where("value IS NOT NULL")
                  .groupBy("value").agg(_n().alias("count"))
                  .select(F.lit(var).alias("variable"), "value", "count"))
        out = counts if out is None else out.unionByName(counts)
    total = F.sum("count").over(Window.partitionBy("variable"))
    return out.select("variable", "value", "count",
                      (F.col("count") / total).alias("share"))


def _bin_index(x, lo, width, bins):
    i = F.floor((x - lo) / width).cast("int")
    i = F.when(x < lo + i * width, i - 1).when(x >= lo + (i + 1) * width, i + 1).otherwise(i)
    return F.least(F.greatest(i, F.lit(0)), F.lit(bins - 1))


def histogram(parts: list[tuple[str, DataFrame, str]], bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin holds max; empty bins kept."""
    out = None
    for var, df, col in parts:
        vals = df.select(F.col(col).cast("double").alias("x")).where("x IS NOT NULL")
        stats = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
        stats = stats.select(
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"))
        stats = stats.select("lo0", "hi0", ((F.col("hi0") - F.col("lo0")) / bins).alias("width"))
        s = stats.select(F.struct("lo0", "width").alias("s")).scalar()
        counts = (vals.groupBy(_bin_index(F.col("x"), s["lo0"], s["width"], bins).alias("bin"))
                  .agg(_n().alias("count")))
        edges = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
                             "lo0", "width")
        one = (edges.join(counts, "bin", "left")
               .select(F.lit(var).alias("variable"), F.col("bin").cast("int"),
                       (F.col("lo0") + F.col("bin") * F.col("width")).alias("lo"),
                       (F.col("lo0") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
                       F.coalesce("count", F.lit(0)).alias("count")))
        out = one if out is None else out.unionByName(one)
    return out


def iqr_outliers(df: DataFrame, col: str = "age", k: float = 1.5) -> DataFrame:
    x = F.col(col)
    q = df.agg(F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.75).alias("q3"))
    q = q.select("q1", "q3",
                 (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                 (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    s = q.select(F.struct("*").alias("s")).scalar()
    inside = (x >= s["lower_fence"]) & (x <= s["upper_fence"])
    outside = (x < s["lower_fence"]) | (x > s["upper_fence"])
    agg = df.agg(F.min(F.when(inside, x)).alias("lower_whisker"),
                 F.max(F.when(inside, x)).alias("upper_whisker"),
                 F.count_if(outside).alias("n_outliers"),
                 _n().alias("_all"))
    return agg.select(s["q1"].alias("q1"), s["q3"].alias("q3"),
                      s["lower_fence"].alias("lower_fence"),
                      s["upper_fence"].alias("upper_fence"),
                      "lower_whisker", "upper_whisker", "n_outliers",
                      F.try_divide(F.col("n_outliers") * 100.0, F.col("_all")).alias("outlier_pct"))


# ------------------------------------------------------------ rating stats

def entity_rating_stats(train: DataFrame) -> DataFrame:
    users = train.groupBy(F.col("user_id").cast("string").alias("entity")).agg(
        _n().alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    books = train.groupBy(F.col("isbn").alias("entity")).agg(
        _n().alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return (users.select(F.lit("user").alias("kind"), "*")
            .unionByName(books.select(F.lit("book").alias("kind"), "*")))


def group_size_stats(train: DataFrame, books: DataFrame) -> DataFrame:
    sizes = [
        ("ratings_per_user", train.groupBy("user_id").agg(_n().alias("size"))),
        ("ratings_per_book", train.groupBy("isbn").agg(_n().alias("size"))),
        ("books_per_author", books.where(F.col("book_author").isNotNull())
         .groupBy("book_author").agg(_n().alias("size"))),
    ]
    out = None
    for name, df in sizes:
        one = df.agg(*describe_aggs("size")).select(F.lit(name).alias("measure"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def _sparsity_cols(n, users, books):
    density = F.lit(100.0) * n.cast("double") / (users.cast("double") * books.cast("double"))
    return density, F.lit(100.0) - density


def matrix_sparsity(train: DataFrame) -> DataFrame:
    agg = train.agg(_n().alias("n_ratings"),
                    F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("isbn").alias("n_books"))
    d, s = _sparsity_cols(F.col("n_ratings"), F.col("n_users"), F.col("n_books"))
    return agg.select("*", d.alias("density_pct"), s.alias("sparsity_pct"))


def cold_start_share(train: DataFrame) -> DataFrame:
    def one(kind, key):
        per = train.groupBy(key).agg(_n().alias("c"))
        return per.agg(_n().alias("n_entities"),
                       F.count_if(F.col("c") == 1).alias("n_single")).select(
            F.lit(kind).alias("kind"), "n_entities", "n_single",
            (F.col("n_single") * 100.0 / F.col("n_entities")).alias("share_pct"))
    return one("user", "user_id").unionByName(one("book", "isbn"))


def _band(r):
    return F.when(r <= 5, "low").when(r >= 8, "high").otherwise("mid")


def rating_bands(train: DataFrame) -> DataFrame:
    spark = train.sparkSession
    bands = spark.createDataFrame([("low",), ("mid",), ("high",)], "band string")
    counts = train.groupBy(_band(F.col("rating")).alias("band")).agg(_n().alias("count"))
    # Three band rows: the total is a window over them, not a second pass over the ratings.
    everything = Window.partitionBy()
    return (bands.join(counts, "band", "left")
            .select("band", F.coalesce("count", F.lit(0)).alias("count"))
            .select("band", "count",
                    (F.col("count") * 100.0 / F.sum("count").over(everything)).alias("share_pct")))


def user_history(readers: DataFrame, train: DataFrame) -> DataFrame:
    """Books each reader rated, in row_id order; null for none."""
    lists = train.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("row_id", "isbn"))).alias("_l"))
    return (readers.select("user_id").join(lists, "user_id", "left")
            .select("user_id", F.transform("_l", lambda s: s["isbn"]).alias("books_read")))


def user_history_long(train: DataFrame) -> DataFrame:
    """The same history in long form: (user_id, position, isbn), position from 1.

    Positions come from one distributed rank over (user_id, row_id) minus the
    rank where each reader starts, so a reader with a huge history is spread
    over many tasks instead of being gathered into one array.
    """
    ranked = global_rank(train.select("user_id", "row_id", "isbn"),
                         [F.asc("user_id"), F.asc("row_id")])
    starts = ranked.groupBy("user_id").agg(F.min("rank").alias("_start"))
    return ranked.join(starts, "user_id").select(
        "user_id", (F.col("rank") - F.col("_start") + 1).alias("position"), "isbn")


def country_age_stats(readers: DataFrame, k: int = 10) -> DataFrame:
    parsed = readers.select(X.parse_location_cols("location")[0].alias("country"), "age")
    stats = (parsed.where(F.col("country").isNotNull()).groupBy("country")
             .agg(_n().alias("n_users"), F.count("age").alias("n_with_age"),
                  F.avg("age").alias("mean_age"), F.median("age").alias("median_age")))
    w = Window.orderBy(F.desc("n_users"), F.asc("country"))
    top = stats.orderBy(F.desc("n_users"), F.asc("country")).limit(k)
    return top.select("country", F.row_number().over(w).cast("int").alias("rank"),
                      "n_users", "n_with_age", "mean_age", "median_age")


def yearly_trend(books: DataFrame, lo: float = 1950, hi: float = 2025) -> DataFrame:
    return (books.where(F.col("year_of_publication").between(lo, hi))
            .groupBy(F.col("year_of_publication").alias("year"))
            .agg(_n().alias("n_books")))


def top_publisher_trend(books: DataFrame, k: int = 5) -> DataFrame:
    top = (books.where(F.col("publisher").isNotNull()).groupBy("publisher")
           .agg(_n().alias("c")).orderBy(F.desc("c"), F.asc("publisher")).limit(k)
           .select("publisher"))
    # k rows: a proven size bound for the broadcast.
    return (books.where(F.col("year_of_publication").isNotNull())
            .join(F.broadcast(top), "publisher", "left_semi")
            .groupBy("publisher", F.col("year_of_publication").alias("year"))
            .agg(_n().alias("n_books")))


def _flat_categories(books: DataFrame) -> DataFrame:
    return books.select("isbn", "year_of_publication",
                        F.explode(X.category_list("category")).alias("category"))


def category_frequency(books: DataFrame, k: int = 30) -> DataFrame:
    counts = _flat_categories(books).groupBy("category").agg(_n().alias("count"))
    totals = counts.agg(F.sum("count").alias("t"), _n().alias("d"))
    tot = totals.select(F.struct("t", "d").alias("s")).scalar()
    w = Window.orderBy(F.desc("count"), F.asc("category"))
    top = counts.orderBy(F.desc("count"), F.asc("category")).limit(k)
    return top.select("category", "count", F.row_number().over(w).cast("int").alias("rank"),
                      tot["t"].cast("long").alias("total_entries"),
                      tot["d"].alias("distinct_entries"))


def category_mean_year(books: DataFrame, k: int = 20) -> DataFrame:
    top = category_frequency(books, k).select("category")
    per_book = books.select("isbn", "year_of_publication",
                            F.explode(F.array_distinct(X.category_list("category")))
                            .alias("category"))
    return (per_book.join(F.broadcast(top), "category", "left_semi")
            .groupBy("category").agg(_n().alias("n_books"),
                                     F.avg("year_of_publication").alias("mean_year")))


def top_keys(train: DataFrame, key: str, n: int) -> DataFrame:
    return (train.groupBy(key).agg(_n().alias("c"))
            .orderBy(F.desc("c"), F.asc(key)).limit(n).select(key))


def top_key_semi_join(train: DataFrame, n: int = 50) -> DataFrame:
    """Ratings whose reader and book are both among the n most frequent.

    The two top-n key lists have n rows each, a proven bound for the broadcast.
    """
    users = top_keys(train, "user_id", n)
    books = top_keys(train, "isbn", n)
    return (train.join(F.broadcast(users), "user_id", "left_semi")
            .join(F.broadcast(books), "isbn", "left_semi"))


def rating_pivot(train: DataFrame, n: int = 50) -> DataFrame:
    """Mean rating of each (top reader, top book) pair, in long form."""
    return (top_key_semi_join(train, n)
            .groupBy("user_id", "isbn").agg(F.avg("rating").alias("mean_rating")))


def rating_pivot_wide(train: DataFrame, n: int = 50) -> DataFrame:
    """The same table with one column per top book (for display)."""
    long = rating_pivot(train, n)
    return long.groupBy("user_id").pivot("isbn").agg(F.first("mean_rating"))


def top_k_values(parts: list[tuple[str, DataFrame, object]], k: int = 10) -> DataFrame:
    out = None
    for var, df, expr in parts:
        c = (df.select(expr.cast("string").alias("value")).where("value IS NOT NULL")
             .groupBy("value").agg(_n().alias("count"))
             .select(F.lit(var).alias("variable"), "value", "count"))
        out = c if out is None else out.unionByName(c)
    w = Window.partitionBy("variable").orderBy(F.desc("count"), F.asc("value"))
    return (out.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_k_per_user(train: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """Each reader's k most-reviewed catalog books among the ones they rated."""
    counts = train.groupBy("isbn").agg(_n().alias("review_count"))
    rated = (train.select("user_id", "isbn").distinct()
             .join(books.select("isbn"), "isbn", "left_semi")
             .join(counts, "isbn"))
    w = Window.partitionBy("user_id").orderBy(F.desc("review_count"), F.asc("isbn"))
    return (rated.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "isbn", "review_count"))


def ecdf(parts: list[tuple[str, DataFrame, str]]) -> DataFrame:
    out = None
    for var, df, col in parts:
        c = (df.select(F.col(col).cast("double").alias("value")).where("value IS NOT NULL")
             .groupBy("value").agg(_n().alias("count"))
             .select(F.lit(var).alias("variable"), "value", "count"))
        out = c if out is None else out.unionByName(c)
    run = F.sum("count").over(Window.partitionBy("variable").orderBy("value")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("count").over(Window.partitionBy("variable"))
    return out.select("variable", "value", "count", (run * 100.0 / total).alias("cum_pct"))


def cumulative_coverage(train: DataFrame) -> DataFrame:
    """Share of all ratings held by the top r readers or books, for every r."""
    out = None
    for kind, key in [("user", F.col("user_id").cast("string")), ("book", F.col("isbn"))]:
        counts = train.groupBy(key.alias("entity")).agg(_n().alias("count"))
        ranked = global_rank(counts, [F.desc("count"), F.asc("entity")], weight="count")
        # The running sum of the last rank is the number of ratings.
        total = ranked.agg(F.max("cum")).scalar()
        one = ranked.select(F.lit(kind).alias("kind"), F.col("rank").cast("long"),
                            "entity", "count", (F.col("cum") * 100.0 / total).alias("cum_pct"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- summaries

def ratings_summary(train: DataFrame) -> DataFrame:
    """One row of sizes, moments, mode, sparsity, singletons and bands.

    The reader and book counts come from one grouped count per key (combined
    on the map side), which also gives the singletons, instead of distinct
    counts that would copy every rating once per distinct column.
    """
    base = train.agg(
        _n().alias("n_ratings"), F.avg("rating").alias("mean"),
        F.median("rating").alias("median"), F.stddev_samp("rating").alias("std"),
        F.min("rating").alias("min"), F.max("rating").alias("max"),
        F.count_if(F.col("rating") <= 5).alias("_low"),
        F.count_if(F.col("rating") >= 8).alias("_high"))
    mode = mode_table(train, "rating").select("rating").scalar()
    entities, singles = {}, {}
    for key in ["user_id", "isbn"]:
        per = (train.groupBy(key).agg(_n().alias("c"))
               .agg(_n().alias("n"), F.count_if(F.col("c") == 1).alias("single")))
        one = per.select(F.struct("n", "single").alias("s")).scalar()
        entities[key], singles[key] = one["n"], one["single"]
    base = base.select("*", entities["user_id"].alias("n_users"),
                       entities["isbn"].alias("n_books"))
    d, s = _sparsity_cols(F.col("n_ratings"), F.col("n_users"), F.col("n_books"))
    n = F.col("n_ratings")
    return base.select(
        "n_ratings", "n_users", "n_books", "mean", "median", "std",
        F.col("min").cast("int"), F.col("max").cast("int"), mode.cast("int").alias("mode"),
        d.alias("density_pct"), s.alias("sparsity_pct"),
        singles["user_id"].alias("single_users"), singles["isbn"].alias("single_books"),
        (F.col("_low") * 100.0 / n).alias("low_pct"),
        ((n - F.col("_low") - F.col("_high")) * 100.0 / n).alias("mid_pct"),
        (F.col("_high") * 100.0 / n).alias("high_pct"))


def _nonnull_mode(counts: DataFrame, value: str) -> DataFrame:
    """One struct column: the most frequent non-null ``value`` of a (value, _n) table
    and its count (ties to the smallest; both null when every value is null).

    Nulls rank last instead of being filtered out, so every use of ``counts``
    stays the same plan and Spark runs it once.
    """
    best = F.min_by(F.struct(F.col(value).alias(value), F.col("_n").alias(f"{value}_count")),
                    F.struct(F.col(value).isNull().alias("missing"),
                             (-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    top = counts.agg(best.alias("t"))
    return top.select(F.when(F.col(f"t.{value}").isNotNull(), F.col("t")).alias("s"))


def users_summary(readers: DataFrame) -> DataFrame:
    age = F.col("age")
    base = readers.agg(
        _n().alias("n_users"), F.count(age).alias("n_with_age"),
        F.min(age).alias("min_age"), F.max(age).alias("max_age"),
        F.avg(age).alias("mean_age"), F.median(age).alias("median_age"),
        F.count_if(F.lower(F.col("location")).contains("n/a")).alias("na_locations"))
    # Both modes come from one count per distinct location: a reader's country
    # is a function of the location, so it is parsed once per distinct value.
    per_location = readers.groupBy("location").agg(_n().alias("_n"))
    top_l = _nonnull_mode(per_location, "location").scalar()
    per_country = per_location.groupBy(
        X.parse_location_cols("location")[0].alias("country")).agg(F.sum("_n").alias("_n"))
    top_c = _nonnull_mode(per_country, "country").scalar()
    return base.select(
        "n_users", "n_with_age",
        (F.col("n_with_age") * 100.0 / F.col("n_users")).alias("age_coverage_pct"),
        "min_age", "max_age", "mean_age", "median_age",
        top_c["country"].alias("top_country"), top_c["country_count"].alias("top_country_count"),
        top_l["location"].alias("top_location"),
        top_l["location_count"].alias("top_location_count"),
        "na_locations")


# (catalog column, distinct-count output, most-frequent-value output) of the catalog summary.
SUMMARY_FIELDS = [("book_title", "n_titles", None),
                  ("book_author", "n_authors", "top_author"),
                  ("publisher", "n_publishers", "top_publisher"),
                  ("language", "n_languages", "top_language")]


def books_summary(books: DataFrame, covers: DataFrame) -> DataFrame:
    """One row describing the catalog.

    The distinct counts and the most frequent values of the text columns all
    come from one count per (column, value) pair, combined on the map side
    and folded into one row, rather than one pass over the books per column.
    """
    with_img = books.join(covers.select("img_path").distinct(), "img_path", "left_semi")
    base = books.agg(
        _n().alias("n_books"),
        F.min("year_of_publication").alias("min_year"),
        F.max("year_of_publication").alias("max_year"),
        F.count("summary").alias("_s"), F.count("category").alias("_c"))
    pairs = books.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
        for c, _, _ in SUMMARY_FIELDS])).alias("p")).select("p.*").where("value IS NOT NULL")
    per_value = pairs.groupBy("field", "value").agg(_n().alias("c"))
    best = F.min_by(F.struct(F.col("value").alias("v"), F.col("c").alias("n")),
                    F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))
    per_field = per_value.groupBy("field").agg(_n().alias("d"), best.alias("top"))
    wide = per_field.agg(
        *[F.max(F.when(F.col("field") == c, F.col("d"))).alias(d) for c, d, _ in SUMMARY_FIELDS],
        *[F.max(F.when(F.col("field") == c, F.col("top"))).alias(t)
          for c, _, t in SUMMARY_FIELDS if t])
    w = wide.select(F.struct("*").alias("s")).scalar()
    n_img = with_img.agg(_n()).scalar()
    n = F.col("n_books")
    tops = []
    for _, _, t in SUMMARY_FIELDS:
        if t:
            tops += [w[t]["v"].alias(t), w[t]["n"].alias(f"{t}_count")]
    return base.select(
        "n_books",
        *[F.coalesce(w[d], F.lit(0)).cast("long").alias(d) for _, d, _ in SUMMARY_FIELDS],
        *tops,
        "min_year", "max_year",
        (F.col("_s") * 100.0 / n).alias("summary_pct"),
        (F.col("_c") * 100.0 / n).alias("category_pct"),
        (n_img * 100.0 / n).alias("image_pct"))


def age_groups(readers: DataFrame) -> DataFrame:
    return readers.select("user_id", N.cut_bins("age").alias("age_group"))
