"""Cleaning, parsing and imputation of readers and books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import text as X
from ..session import checkpoint_root
from ..sources.tables import distinct_books
from .aggregates import mode_value

LOCATION_COLS = ["location_country", "location_state", "location_city"]


def parse_location(readers: DataFrame) -> DataFrame:
    """Normalized country, state and city of each reader's location."""
    return readers.select("user_id", *X.parse_location_cols("location"))


def split_location_raw(readers: DataFrame, mode: str = "rest") -> DataFrame:
    """City, state and country by comma position, trimmed but otherwise raw."""
    return readers.select("user_id", *X.split_location_raw_cols("location", mode))


def _mode_of_counts(counts: DataFrame, value: str, by: list[str], out: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``by`` group of a weighted count table.

    ``counts`` holds a count ``_n`` per distinct row.  Nulls are ranked after
    every non-null value instead of being filtered out, so all the mode
    tables built on one count table share its plan (and its shuffle); a
    group with only null values gets a null mode.
    """
    per_value = counts.groupBy(*by, value).agg(F.sum("_n").alias("_w"))
    best = F.min_by(F.col(value), F.struct(F.col(value).isNull().alias("missing"),
                                           (-F.col("_w")).alias("neg"),
                                           F.col(value).alias("v")))
    return per_value.groupBy(*by).agg(best.alias(out))


def impute_location(parsed: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Fill a missing country or state from readers sharing the known parts.

    All modes come from the parsed table before any fill, so the result does
    not depend on row order.  Three exclusive cases:
    state known, country missing -> modal country of that state;
    city and country known, state missing -> modal state of that pair;
    only the city known -> modal state and modal country of that city.

    The readers are first reduced to one count per distinct (country, state,
    city) triple, combined on the map side and checkpointed; the four mode
    tables are small aggregates of that one table, so the raw locations are
    parsed for it once instead of once per mode table.  Join keys that are
    null never match, so a group keyed on a missing part is never used.
    ``carry`` columns of ``parsed`` are passed through unchanged.
    """
    c, s, t = LOCATION_COLS[0], LOCATION_COLS[1], LOCATION_COLS[2]
    checkpoint_root(parsed.sparkSession)
    triples = parsed.groupBy(c, s, t).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    country_by_state = _mode_of_counts(triples, c, [s], "_c_by_s")
    state_by_pair = _mode_of_counts(triples, s, [t, c], "_s_by_tc")
    state_by_city = _mode_of_counts(triples, s, [t], "_s_by_t")
    country_by_city = _mode_of_counts(triples, c, [t], "_c_by_t")

    case1 = F.col(s).isNotNull() & F.col(c).isNull()
    case2 = F.col(t).isNotNull() & F.col(c).isNotNull() & F.col(s).isNull()
    case3 = F.col(t).isNotNull() & F.col(s).isNull() & F.col(c).isNull()

    joined = (parsed
              .join(country_by_state, [s], "left")
              .join(state_by_pair, [t, c], "left")
              .join(state_by_city, [t], "left")
              .join(country_by_city, [t], "left"))
    country = (F.when(case1, F.col("_c_by_s"))
               .when(case3, F.col("_c_by_t"))
               .otherwise(F.col(c)))
    state = (F.when(case2, F.col("_s_by_tc"))
             .when(case3, F.col("_s_by_t"))
             .otherwise(F.col(s)))
    return joined.select("user_id", *carry, country.alias(c), state.alias(s), F.col(t))


def fill_mode(df: DataFrame, cols: list[str], source: DataFrame | None = None) -> DataFrame:
    """Replace nulls with the table-wide most frequent value (ties: smallest)."""
    source = source if source is not None else df
    out = df
    for col in cols:
        out = out.withColumn(col, F.coalesce(F.col(col), mode_value(source, col)))
    return out


def prepare_users(readers: DataFrame, age_lo: float = 19, age_hi: float = 57) -> DataFrame:
    """Reader features: imputed and clamped age, its decade, imputed places.

    The age rides along through the location imputation, so the readers are
    not joined back to their own places.
    """
    age = N.clip(F.coalesce(F.col("age"), mode_value(readers, "age")), age_lo, age_hi)
    parsed = readers.select("user_id", "age", *X.parse_location_cols("location"))
    places = impute_location(parsed, carry=["age"]).withColumn("age", age)
    return places.select("user_id", "age", N.decade("age").alias("age_range"), *LOCATION_COLS)


def first_category(catalog: DataFrame) -> DataFrame:
    return distinct_books(catalog).select(
        "isbn", X.first_category("category").alias("category"))


def parse_category_list(catalog: DataFrame) -> DataFrame:
    return distinct_books(catalog).select(
        "isbn", X.category_list("category").alias("categories"))


def book_feature_cols(books: DataFrame) -> dict:
    """The cleaned book columns other than isbn, by name, over distinct books."""
    return {
        "book_title": F.col("book_title"),
        "book_author": F.col("book_author"),
        "publisher": F.col("publisher"),
        "language": F.coalesce(F.col("language"), mode_value(books, "language")),
        "category": X.first_category("category"),
        "year_of_publication": F.col("year_of_publication"),
        "publication_range": N.decade("year_of_publication"),
    }


def prepare_books(catalog: DataFrame) -> DataFrame:
    """Book features: first category, imputed language, publication decade."""
    books = distinct_books(catalog)
    cols = book_feature_cols(books)
    return books.select("isbn", *[e.alias(n) for n, e in cols.items()])


def clean_summaries(catalog: DataFrame) -> DataFrame:
    return distinct_books(catalog).select(
        "isbn", X.clean_text("summary").alias("summary_clean"))


def text_lengths(catalog: DataFrame) -> DataFrame:
    return distinct_books(catalog).select(
        "isbn", X.char_count("summary").alias("summary_chars"),
        X.word_count("summary").alias("summary_words"))


def url_domain_counts(catalog: DataFrame) -> DataFrame:
    return (distinct_books(catalog)
            .groupBy(X.url_domain("img_url").alias("domain"))
            .agg(F.count(F.lit(1)).alias("n_books")))


def age_bins(readers: DataFrame) -> DataFrame:
    return readers.select("user_id", N.cut_bins("age").alias("age_group"))


def null_sentinels(df: DataFrame, cols: list[str], tokens=("n/a", "")) -> DataFrame:
    """Turn placeholder strings into nulls."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(~F.col(c).isin(*tokens), F.col(c)))
    return out


def fill_constant(df: DataFrame, cols: list[str], value: str = "unknown") -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit(value)))
    return out


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    return df.where(F.col(col).isNull() if missing else F.col(col).isNotNull())


def filter_range(df: DataFrame, col: str, lo, hi, outside: bool = False) -> DataFrame:
    inside = F.col(col).between(lo, hi)
    return df.where(~inside if outside else inside)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    return df.where(F.coalesce(F.lower(F.col(col)).contains(text.lower()), F.lit(False)))
