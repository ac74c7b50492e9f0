"""Model inputs: the joined context rows, vocabularies, codes and sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .aggregates import global_rank

USER_COLS = ["age", "age_range", "location_country", "location_state", "location_city"]
BOOK_COLS = ["book_title", "book_author", "publisher", "language", "category",
             "publication_range"]
CONTEXT_COLS = (["row_id", "split", "user_id", "isbn", "rating"] + USER_COLS + BOOK_COLS)

# Categorical fields of the context profile, in the declared embedding order.
FIELDS = ["user_id", "isbn", "location_country", "location_state", "location_city",
          "age_range", "publication_range", "book_title", "book_author", "publisher",
          "language", "category"]
NUMERIC_FIELDS = {"user_id", "age_range", "publication_range"}
UNKNOWN = "unknown"


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training rows (split 'train') over request rows (split 'test', no rating)."""
    tr = train.select("row_id", F.lit("train").alias("split"), "user_id", "isbn",
                      F.col("rating").cast("int"))
    te = test.select("row_id", F.lit("test").alias("split"), "user_id", "isbn",
                     F.lit(None).cast("int").alias("rating"))
    return tr.unionByName(te)


def context_join(rows: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Left-join reader and book features; unmatched rows keep null features.

    Both dimension joins are plain equi-joins: AQE broadcasts a side whose
    measured size is under the threshold and splits skewed keys (the hot
    reader) of a sort-merge join otherwise.
    """
    return (rows.join(users.select("user_id", *USER_COLS), "user_id", "left")
            .join(books.select("isbn", *BOOK_COLS), "isbn", "left")
            .select(*CONTEXT_COLS))


# Columns of each feature profile: the core categorical fields plus extras.
CORE_FIELDS = ["user_id", "isbn", "location_country", "location_state", "location_city",
               "book_title", "book_author", "publisher", "language", "category_cluster",
               "summary_cluster", "title_cluster", "category_missing_flag"]
PROFILES = {
    "basic": ["user_id", "isbn"],
    "sparse": ["user_id", "isbn"],
    "context": CORE_FIELDS + ["age_range", "publication_range", "title_norm", "author_norm",
                              "canonical_id"],
    "boosted": CORE_FIELDS + ["age", "age_of_book", "year_of_publication_clipped",
                              "publisher_book_count", "publisher_review_count",
                              "author_book_count", "author_review_count", "title_count"],
    "image": CORE_FIELDS + ["age_range", "publication_range", "img_vector"],
    "text": CORE_FIELDS + ["age_range", "publication_range", "title_norm", "author_norm",
                           "canonical_id", "user_summary_merge_vector", "book_summary_vector"],
}


def select_features(df: DataFrame, profile: str, with_target: bool = True,
                    key: str = "row_id", target: str = "rating") -> DataFrame:
    """Project one feature profile (and the key and target) out of a feature table."""
    cols = [key] + PROFILES[profile] + ([target] if with_target else [])
    return df.select(*[c for c in cols if c in df.columns])


def vector_join(df: DataFrame, vectors: DataFrame, key: str, name: str) -> DataFrame:
    """Attach the vector stored for each row's key (null when none is stored)."""
    own = vectors.select(F.col("key").cast(df.schema[key].dataType).alias(key), F.col("vector").alias(name))
    return df.join(own, key, "left")


def label_text(field: str) -> Column:
    """The value of a field as the vocabulary writes it."""
    c = F.col(field)
    if field in NUMERIC_FIELDS:
        return F.coalesce(c.cast("long").cast("string"), F.lit(UNKNOWN))
    return F.coalesce(c.cast("string"), F.lit(UNKNOWN))


def _num(field: str):
    return F.col(field).cast("long") if field in NUMERIC_FIELDS else F.lit(None).cast("long")


def _stacked(rows: DataFrame, fields: list[str]) -> DataFrame:
    return rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), label_text(f).alias("label"),
                 _num(f).alias("num"))
        for f in fields])).alias("s")).select("s.*")


def vocab_from_parts(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Vocabulary over several (table, fields) parts, ranked in one distributed pass."""
    stacked = None
    for df, fields in parts:
        one = _stacked(df, fields)
        stacked = one if stacked is None else stacked.unionByName(one)
    stacked = stacked.distinct()
    ranked = global_rank(stacked, [F.asc("field"), F.asc_nulls_last("num"), F.asc("label")])
    starts = ranked.groupBy("field").agg(F.min("rank").alias("_start"))
    # One row per field: a fixed, tiny broadcast.
    return (ranked.join(F.broadcast(starts), "field")
            .select("field", "label", (F.col("rank") - F.col("_start")).alias("idx")))


def build_vocab(rows: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Dense 0-based codes per field over the sorted distinct values.

    Text fields sort labels ('unknown' included) by code point; numeric
    fields sort by number with 'unknown' last.  The sort is one distributed
    range-partitioned rank over all fields, not one task per field.
    """
    return vocab_from_parts([(rows, fields)])


# A field's vocabulary is broadcast to the joins that use it only when both
# its label count and its label bytes are known to be under these bounds.
BROADCAST_LABELS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


def field_sizes(vocab: DataFrame) -> dict[str, tuple[int, int]]:
    """Labels and label bytes (UTF-8 plus a code) per field; one row per field reaches the driver."""
    rows = vocab.groupBy("field").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("label") + F.lit(8)).alias("b")).collect()
    return {r["field"]: (r["n"], r["b"] or 0) for r in rows}


def _broadcastable(size) -> bool:
    if size is None:
        return False
    labels, nbytes = size
    return labels <= BROADCAST_LABELS and nbytes <= BROADCAST_BYTES


def label_encode(rows: DataFrame, vocab: DataFrame, fields: list[str] = FIELDS,
                 keep: list[str] = ("row_id", "split", "rating"),
                 sizes: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Replace each field by its code; a null value takes the code of 'unknown'.

    A value that the vocabulary lacks gets the first code after the field's own.

    A field's vocabulary is broadcast when its measured label count and bytes
    are under ``BROADCAST_LABELS`` and ``BROADCAST_BYTES``; larger ones go
    through a shuffle join.
    """
    sizes = sizes if sizes is not None else field_sizes(vocab)
    out = rows.select(*keep, *[label_text(f).alias(f) for f in fields])
    for f in fields:
        codes = vocab.where(F.col("field") == f).select(
            F.col("label").alias(f), F.col("idx").alias(f"_{f}"))
        if _broadcastable(sizes.get(f)):
            codes = F.broadcast(codes)
        unseen = F.lit(sizes.get(f, (0, 0))[0]).cast("long")
        out = out.join(codes, f, "left").drop(f).withColumn(f, F.coalesce(f"_{f}", unseen)).drop(f"_{f}")
    return out.select(*keep, *fields)


def dimension_rows(facts: DataFrame, users: DataFrame, books: DataFrame,
                   user_cols: list[str], book_cols: list[str]):
    """The readers and books the facts use, with their columns (null when unmatched)."""
    used_u = facts.select("user_id").distinct()
    used_b = facts.select("isbn").distinct()
    us = used_u.join(users.select("user_id", *user_cols), "user_id", "left")
    bs = used_b.join(books.select("isbn", *book_cols), "isbn", "left")
    return us, bs


def dimension_vocab(us: DataFrame, bs: DataFrame, user_fields: list[str],
                    book_fields: list[str]) -> DataFrame:
    """Vocabulary of the fact rows, computed on the readers and books they use.

    Every field is an attribute of the reader or of the book, so the distinct
    values over the fact rows are the distinct values over those dimension
    rows (an unmatched key gives 'unknown' in both).
    """
    return vocab_from_parts([(us, ["user_id", *user_fields]), (bs, ["isbn", *book_fields])])


def encode_by_dimension(facts: DataFrame, users: DataFrame, books: DataFrame,
                        user_fields: list[str], book_fields: list[str], keep: list[str],
                        user_carry: list[str] = (), book_carry: list[str] = (),
                        vocab: DataFrame | None = None):
    """Codes of reader and book fields for fact rows, with two fact-sized joins.

    Codes are computed on the dimension rows the facts use and joined to
    the facts once per side, instead of once per field; ``*_carry`` columns
    of the dimensions ride along.  A vocabulary is built unless one is given.
    Returns (coded facts, vocabulary).
    """
    us, bs = dimension_rows(facts, users, books, [*user_fields, *user_carry],
                            [*book_fields, *book_carry])
    us, bs = us.checkpoint(), bs.checkpoint()
    vocab = vocab if vocab is not None else dimension_vocab(us, bs, user_fields, book_fields).checkpoint()
    sizes = field_sizes(vocab)
    uc = label_encode(us.withColumn("_uk", F.col("user_id")), vocab, ["user_id", *user_fields],
                      keep=["_uk", *user_carry], sizes=sizes)
    bc = label_encode(bs.withColumn("_bk", F.col("isbn")), vocab, ["isbn", *book_fields],
                      keep=["_bk", *book_carry], sizes=sizes)
    coded = (facts.select(*keep, F.col("user_id").alias("_uk"), F.col("isbn").alias("_bk"))
             .join(uc, "_uk", "left").join(bc, "_bk", "left").drop("_uk", "_bk"))
    return coded, vocab


def label_decode(codes: DataFrame, vocab: DataFrame, fields: list[str] = FIELDS,
                 keep: list[str] = ("row_id", "split", "rating")) -> DataFrame:
    """Replace codes by their labels."""
    out = codes
    for f in fields:
        labels = vocab.where(F.col("field") == f).select(
            F.col("idx").alias(f), F.col("label").alias(f"_{f}"))
        out = out.join(labels, f, "left").drop(f).withColumnRenamed(f"_{f}", f)
    return out.select(*keep, *fields)


def field_offsets(vocab: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Cardinality per field and its exclusive prefix sum in declared order."""
    spark = vocab.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(fields)],
                                  "field string, position int")
    sizes = vocab.groupBy("field").agg(F.count(F.lit(1)).alias("cardinality"))
    # One row per field: the window runs over a table of a dozen rows.
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (order.join(sizes, "field", "left")
            .select("field", "position",
                    F.coalesce("cardinality", F.lit(0)).alias("cardinality"))
            .withColumn("offset", F.coalesce(F.sum("cardinality").over(w), F.lit(0)).cast("long")))


def sparse_user_vectors(train_codes: DataFrame, vocab: DataFrame, mask: bool = False,
                        l2: bool = False) -> DataFrame:
    """One sparse row per reader code: item codes ascending and summed ratings.

    ``train_codes`` holds (user_idx, item_idx, rating) of training rows.
    Readers of the vocabulary without training rows get empty arrays.
    """
    cells = train_codes.groupBy("user_idx", "item_idx").agg(
        F.sum("rating").cast("double").alias("value"))
    if mask:
        cells = cells.withColumn("value", F.lit(1.0))
    rows = cells.groupBy("user_idx").agg(
        F.array_sort(F.collect_list(F.struct("item_idx", "value"))).alias("_cells"))
    users = vocab.where(F.col("field") == "user_id").select(F.col("idx").alias("user_idx"))
    empty = F.array().cast("array<struct<item_idx:bigint,value:double>>")
    out = users.join(rows, "user_idx", "left").select(
        "user_idx", F.coalesce("_cells", empty).alias("_cells"))
    items = F.transform("_cells", lambda s: s["item_idx"])
    values = F.transform("_cells", lambda s: s["value"])
    if l2:
        norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v * v))
        values = F.transform(values, lambda v: v / norm)
    return out.select("user_idx", items.alias("items"), values.alias("values"))


def split_drift(facts: DataFrame, users: DataFrame, books: DataFrame, user_cols: list[str],
                book_cols: list[str]) -> DataFrame:
    """Per field, how far the labels of the 'test' rows differ from those of the 'train' rows.

    Rows are counted per reader and per book before the features are joined, so
    the joins see each of them once. ``distance`` is half the sum of the absolute
    differences between the labels' shares; a split without rows has no shares.
    """
    parts = []
    for key, table, cols in (("user_id", users, user_cols), ("isbn", books, book_cols)):
        counts = facts.groupBy(key).agg(*[F.count_if(F.col("split") == s).alias(s) for s in ("train", "test")])
        rows = counts.join(table.select(key, *cols), key, "left")
        parts.append(rows.select("train", "test", F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), label_text(f).alias("label")) for f in [key, *cols]])).alias("s"))
            .groupBy("s.field", "s.label").agg(F.sum("train").alias("train"), F.sum("test").alias("test")))
    labels = parts[0].unionByName(parts[1])
    rows = {s: facts.agg(F.count_if(F.col("split") == s)).scalar() for s in ("train", "test")}
    share = lambda s: F.try_divide(F.col(s).cast("double"), rows[s])
    unseen = (F.col("train") == 0) & (F.col("test") > 0)
    return labels.groupBy("field").agg(
        F.count_if(F.col("train") > 0).alias("train_labels"), F.count_if(F.col("test") > 0).alias("test_labels"),
        F.count_if(unseen).alias("unseen_labels"),
        F.sum(F.when(unseen, share("test")).otherwise(0.0)).alias("unseen_share"),
        (F.sum(F.abs(share("train") - share("test"))) / 2).alias("distance"))
