"""Text features: prompts, fixed-width text vectors, clusters and genre imputation.

The default text encoder is MLlib's hashed term frequencies weighted by IDF
and L2-normalized, fitted and applied as a distributed pipeline.  A caller
can plug in any batch encoder (for example an ONNX sentence model); it runs
in an Arrow-batched pandas UDF, one batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer,
                                StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as X
from .profile import top_k_per_user

SUMMARY_CUT = 100


def book_prompts(books: DataFrame) -> DataFrame:
    """'Book Title: {title}\\n Summary: {clean summary}\\n' per book."""
    return books.select("isbn", X.book_prompt_text("book_title", X.clean_text("summary"))
                        .alias("prompt"))


def user_prompts(readers: DataFrame, train: DataFrame, books: DataFrame,
                 k: int = 5) -> DataFrame:
    """Prompt of up to k most-reviewed catalog books each reader rated."""
    top = top_k_per_user(train, books, k)
    s = X.clean_text("summary")
    cut = F.when(F.char_length(s) >= SUMMARY_CUT,
                 F.concat(F.substring(s, 1, SUMMARY_CUT), F.lit(" ..."))).otherwise(s)
    lines = (top.join(books.select("isbn", "book_title", "summary"), "isbn")
             .select("user_id", "rank",
                     F.concat(F.col("rank").cast("string"), F.lit(". "),
                              X.book_prompt_text("book_title", cut)).alias("line")))
    per_user = lines.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_l"))
    raters = readers.select("user_id").join(train.select("user_id").distinct(), "user_id",
                                            "left_semi")
    words = F.array(*[F.lit(w) for w in X.NUMBER_WORDS])
    n = F.coalesce(F.size("_l"), F.lit(0))
    body = F.coalesce(F.array_join(F.transform("_l", lambda x: x["line"]), ""), F.lit(""))
    return (raters.join(per_user, "user_id", "left")
            .select("user_id", F.concat(F.element_at(words, n + 1), F.lit(" Books That You Read\n"),
                                        body).alias("prompt")))


def tfidf_model(texts: DataFrame, width: int, input_col: str = "text"):
    """Fit hashed TF-IDF (L2-normalized) on the distinct texts.

    Fitting on distinct texts keeps repeated texts from skewing the document
    frequencies; the fitted pipeline is deterministic, so applying it to any
    rows gives equal vectors for equal texts.
    """
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol=input_col, outputCol="_tok", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=width),
        IDF(inputCol="_tf", outputCol="_idf"),
        Normalizer(inputCol="_idf", outputCol="features", p=2.0),
    ])
    return pipe.fit(texts.select(input_col).where(F.col(input_col).isNotNull()).distinct())


def hashed_tfidf(texts: DataFrame, width: int, input_col: str = "text") -> DataFrame:
    """(text, features) for the given rows."""
    return tfidf_model(texts, width, input_col).transform(texts).select(input_col, "features")


def encoder_udf(encoder: Callable[[pd.Series], np.ndarray], width: int):
    """Wrap a batch encoder (texts -> n x width array) as an Arrow pandas UDF."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        mat = np.asarray(encoder(texts), dtype=np.float32).reshape(len(texts), width)
        return pd.Series(list(mat))
    return encode


def embed_texts(texts: DataFrame, width: int, encoder=None) -> DataFrame:
    """The rows of ``texts`` with a ``vector`` column; equal texts get equal vectors."""
    if encoder is None:
        model = tfidf_model(texts, width)
        out = model.transform(texts)
        return out.select(*texts.columns, vector_to_array("features", "float32").alias("vector"))
    return texts.select("*", encoder_udf(encoder, width)(F.col("text")).alias("vector"))


def embed_prompts(readers: DataFrame, train: DataFrame, books: DataFrame, width: int = 768,
                  encoder=None) -> DataFrame:
    """One vector per book prompt and per reader prompt; readers with no rating get zeros."""
    bp = book_prompts(books).select(F.lit("book").alias("kind"), F.col("isbn").alias("key"),
                                    F.col("prompt").alias("text"))
    up = user_prompts(readers, train, books).select(
        F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"),
        F.col("prompt").alias("text"))
    prompts = bp.unionByName(up).checkpoint()
    encoded = embed_texts(prompts, width, encoder).select("kind", "key", "vector")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    no_history = (readers.select(F.col("user_id").cast("string").alias("key"))
                  .join(prompts.where("kind = 'user'").select("key"), "key", "left_anti")
                  .select(F.lit("user").alias("kind"), "key", zeros.alias("vector")))
    return encoded.unionByName(no_history)


def text_clusters(books: DataFrame, k: int = 20, seed: int = 0, width: int = 1 << 12,
                  max_iter: int = 10) -> DataFrame:
    """Cluster ids in [0, k) of category, summary and normalized title; null text gets k.

    Each field's TF-IDF and KMeans models are fitted on its distinct texts,
    in a fixed partitioning and order so a rerun with the same seed fits the
    same centres, and then applied to every book; equal texts therefore land
    in the same cluster without joining results back on the text.
    """
    fields = {"category_cluster": F.col("category"),
              "summary_cluster": F.col("summary"),
              "title_cluster": X.normalize_name("book_title")}
    out = books.select("isbn", *[e.alias(n) for n, e in fields.items()]).checkpoint()
    spark = books.sparkSession
    nparts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    for name in fields:
        # Checkpointed: the bag count, the IDF fit and KMeans all read these
        # texts, in this fixed partitioning and order.
        texts = (out.select(F.col(name).alias("text")).where("text IS NOT NULL").distinct()
                 .repartition(nparts, "text").sortWithinPartitions("text").checkpoint())
        # Texts with the same bag of words share a vector; with fewer distinct
        # bags than k, each bag can have its own cluster.
        bag = F.array_join(F.array_sort(F.filter(F.split(F.lower("text"), r"\W+"),
                                                 lambda t: t != "")), " ")
        n_bags = texts.agg(F.count_distinct(bag)).first()[0]
        k_fit = min(k, n_bags)
        if k_fit < 2:
            scored = out.withColumn("_cluster", F.lit(0))
        else:
            tfidf = tfidf_model(texts, width)
            km = KMeans(k=k_fit, seed=seed, maxIter=max_iter, featuresCol="features",
                        predictionCol="_cluster").fit(tfidf.transform(texts))
            # Null texts are scored as empty text and then given the reserved id k.
            scored = km.transform(tfidf.transform(
                out.withColumn("text", F.coalesce(F.col(name), F.lit("")))))
        out = scored.select(
            *[c for c in out.columns if c != name],
            F.when(F.col(name).isNull(), F.lit(k)).otherwise(F.col("_cluster"))
            .cast("int").alias(name))
    return out.select("isbn", *fields)


def impute_category(books: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """Predict a genre from the title where category is missing.

    A multinomial naive Bayes model over hashed title words is fitted on the
    books that have a category (label: their first category); the value
    written is the last space-separated word of the top predicted label.
    """
    labelled = books.where(F.col("category").isNotNull()).select(
        "book_title", X.first_category("category").alias("label"))
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="skip")
    pipe = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="book_title", outputCol="_tok", pattern=r"\W+"),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features),
        NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_pred", modelType="multinomial"),
    ])
    model = pipe.fit(labelled)
    labels = model.stages[0].labelsArray[0]
    missing = books.where(F.col("category").isNull())
    scored = model.stages[1].transform(missing)
    scored = model.stages[2].transform(scored)
    scored = model.stages[3].transform(scored)
    scored = IndexToString(inputCol="_pred", outputCol="_label", labels=list(labels)).transform(scored)
    predicted = scored.select("isbn", F.element_at(F.split(F.col("_label"), " "), -1)
                              .alias("category"), F.lit(True).alias("imputed"))
    known = books.where(F.col("category").isNotNull()).select(
        "isbn", "category", F.lit(False).alias("imputed"))
    return known.unionByName(predicted)
