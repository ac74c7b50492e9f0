"""Scores of networks whose layers and embeddings are stored in tables.

Embeddings are joined to readers and books, then once to the pairs on either
side. Layers have a fixed, small size and travel with the function that applies
them to a batch of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .encode import UNKNOWN, label_text
from .scoring import collect_small

Layer = tuple[np.ndarray, np.ndarray]


def stored_layers(layers: DataFrame, model: str) -> dict[str, Layer]:
    """Weights (units x inputs) and biases of each layer of a model."""
    rows = sorted(collect_small(layers.where(F.col("model") == model)), key=lambda r: r["unit"])
    names = {r["layer"] for r in rows}
    return {name: (np.array([r["weights"] for r in rows if r["layer"] == name], float),
                   np.array([r["bias"] for r in rows if r["layer"] == name])) for name in names}


def through(x: np.ndarray, layer: Layer) -> np.ndarray:
    return x @ layer[0].T + layer[1]


def rows_of(lists: pa.Array, width: int) -> np.ndarray:
    """A column of lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _literal(row) -> Column:
    return F.struct(F.lit(float(row["bias"])).alias("bias"),
                    F.array(*[F.lit(float(x)).cast("float") for x in row["factors"]]).alias("factors"))


def with_embeddings(rows: DataFrame, key: str, fields: list[str], embeddings: DataFrame) -> DataFrame:
    """``key`` and, per field, the bias and factors of its label, or of ``unknown``."""
    out = rows.select(key, *[label_text(f).alias(f) for f in fields])
    for f in fields:
        own = embeddings.where(F.col("field") == f).select(
            F.col("label").alias(f), F.struct("bias", "factors").alias(f"_{f}"))
        out = out.join(own, f, "left").drop(f).withColumnRenamed(f"_{f}", f)
    return out


def field_vectors(pairs: DataFrame, users: DataFrame, books: DataFrame, user_fields: list[str],
                  book_fields: list[str], order: list[str], embeddings: DataFrame, user_factors: DataFrame,
                  book_factors: DataFrame, width: int) -> DataFrame:
    """Each pair's field vectors in ``order``, joined to one list, and the biases found with them."""
    unknown = {r["field"]: _literal(r) for r in collect_small(embeddings.where(F.col("label") == UNKNOWN))}
    out = pairs.select("row_id", "user_id", "isbn")
    for key, rows, fields, factors in (("user_id", users, user_fields, user_factors),
                                       ("isbn", books, book_fields, book_factors)):
        own = factors.select(F.col(key), F.struct("bias", "factors").alias(f"own_{key}"))
        out = out.join(with_embeddings(rows, key, fields, embeddings), key, "left").join(own, key, "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    found = [F.col(f"own_{f}") if f in ("user_id", "isbn") else F.coalesce(F.col(f), unknown[f]) for f in order]
    biases = [F.coalesce(e["bias"], F.lit(0.0)) for e in found]
    return out.select("row_id", F.col("isbn"), F.concat(*[F.coalesce(e["factors"], zeros) for e in found]).alias("x"),
                      (biases[0] + biases[1]).alias("pair_bias"), sum(biases[1:], biases[0]).alias("linear"))


def ncf_score(layers: dict[str, Layer], width: int, fields: int) -> Column:
    """Neural collaborative filtering over ``x``, whose first two vectors are the reader's and the book's."""
    @F.arrow_udf(T.DoubleType())
    def score(x: pa.Array, bias: pa.Array) -> pa.Array:
        x = rows_of(x, width * fields)
        h = np.maximum(through(np.maximum(through(x, layers["hidden1"]), 0), layers["hidden2"]), 0)
        joined = np.hstack([x[:, :width] * x[:, width:2 * width], h])
        return pa.array(through(joined, layers["output"])[:, 0] + bias.to_numpy(zero_copy_only=False))
    return score("x", "pair_bias")


def deepfm_score(layers: dict[str, Layer], width: int, fields: int) -> Column:
    """DeepFM over ``x`` and the cover's vector, which also becomes one more field."""
    covers = layers["cover"][0].shape[1]

    @F.arrow_udf(T.DoubleType())
    def score(x: pa.Array, cover: pa.Array, linear: pa.Array) -> pa.Array:
        x, c = rows_of(x, width * fields), rows_of(cover, covers)
        vectors = np.hstack([x, through(c, layers["cover"])]).reshape(len(x), fields + 1, width)
        pairs = (vectors.sum(1) ** 2 - (vectors ** 2).sum(1)).sum(1) / 2
        h = np.maximum(through(np.maximum(through(np.hstack([x, c]), layers["hidden1"]), 0), layers["hidden2"]), 0)
        both = np.column_stack([linear.to_numpy(zero_copy_only=False) + pairs, through(h, layers["deep"])[:, 0]])
        return pa.array(through(both, layers["output"])[:, 0])
    return score("x", F.coalesce("vector", F.array_repeat(F.lit(0.0).cast("float"), covers)), "linear")


def autoencoder_scores(pairs: DataFrame, ratings: DataFrame, books: DataFrame, layers: dict[str, Layer]) -> DataFrame:
    """``predict`` for every pair from the reader's rating history; null for a book without weights.

    The first layer is a sum of the rated books' weights, which Spark adds up per
    reader before the shuffle, one column per unit.
    """
    units = len(layers["encoder"][1])

    def decoded(h: np.ndarray) -> np.ndarray:
        return np.maximum(through(through(np.maximum(h + layers["encoder"][1], 0), layers["mean"]), layers["decoder"]), 0)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def decode(h: pa.Array) -> pa.Array:
        out = decoded(rows_of(h, units))
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    value = F.col("value")
    cells = ratings.join(pairs.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id", "isbn").agg(
        F.sum("rating").cast("double").alias("value")).join(books.select("isbn", "encoder"), "isbn", "left")
    sums = cells.groupBy("user_id").agg(F.sqrt(F.sum(value * value)).alias("norm"), *[
        F.coalesce(F.sum(value * F.col("encoder")[i]), F.lit(0.0)).alias(f"h{i}") for i in range(units)])
    readers = sums.select("user_id", decode(F.array(*[F.col(f"h{i}") / F.col("norm") for i in range(units)])).alias("g"))
    without = F.array(*[F.lit(float(x)) for x in decoded(np.zeros((1, units)))[0]])
    dot = F.aggregate(F.zip_with("decoder", F.coalesce("g", without), lambda w, g: w * g), F.lit(0.0), lambda s, x: s + x)
    return pairs.select("row_id", "user_id", "isbn").join(readers, "user_id", "left").join(
        books.select("isbn", "bias", "decoder"), "isbn", "left").select("row_id", (F.col("bias") + dot).alias("predict"))
