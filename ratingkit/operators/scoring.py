"""Batch scoring of stored factor models and networks over request pairs.

Factor tables are joined to the pairs like any dimension; the arithmetic is
done with native array functions (``aggregate`` over ``sequence``), so the
dot products stay inside generated code.  Only the model heads (a handful of
rows, size checked) are brought to the driver and inlined as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HEADS = 10_000


def collect_small(df: DataFrame, limit: int = MAX_HEADS) -> list:
    """Collect a table that must be tiny, failing instead of exhausting the driver."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows, found more")
    return rows


def weighted_dot(head: Column, p: Column, q: Column, width: int) -> Column:
    """sum_d head[d] * p[d] * q[d]; 0 when p or q is missing."""
    term = F.aggregate(
        F.sequence(F.lit(0), F.lit(width - 1)), F.lit(0.0),
        lambda acc, i: acc + F.get(head, i).cast("double")
        * F.get(p, i).cast("double") * F.get(q, i).cast("double"))
    return F.when(p.isNotNull() & q.isNotNull(), term).otherwise(F.lit(0.0))


def attach_factors(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join reader and book factor rows onto the pairs."""
    u = users.select("user_id", F.col("bias").alias("b_u"), F.col("factors").alias("p"))
    i = items.select("isbn", F.col("bias").alias("b_i"), F.col("factors").alias("q"))
    return pairs.join(u, "user_id", "left").join(i, "isbn", "left")


def score_gmf(pairs: DataFrame, users: DataFrame, items: DataFrame,
              heads: DataFrame) -> DataFrame:
    """global_bias + sum head*p*q (+ b_u + b_i if the model uses biases), per model."""
    joined = attach_factors(pairs.select("row_id", "user_id", "isbn"), users, items)
    specs = []
    for h in collect_small(heads):
        head = F.array(*[F.lit(float(x)) for x in h["head"]])
        bias = (F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
                if h["use_bias"] else F.lit(0.0))
        pred = F.lit(float(h["global_bias"])) + weighted_dot(head, F.col("p"), F.col("q"),
                                                              len(h["head"])) + bias
        specs.append(F.struct(F.lit(h["model"]).alias("model"), pred.alias("predict")))
    return joined.select("row_id", F.explode(F.array(*specs)).alias("s")).select(
        "row_id", "s.model", "s.predict")


def score_fm(active: DataFrame, weights: DataFrame, bias: float) -> DataFrame:
    """Factorization machine over each row's active features.

    ``active`` holds (row_id, feature) pairs, ``weights`` (feature, weight,
    factors).  Score = bias + sum w + 1/2 sum_d ((sum_j v_jd)^2 - sum_j v_jd^2),
    never pairwise.  A row's group holds only its active features (a few
    per row), so the factor vectors are gathered per row in one shuffle and
    summed element-wise inside the JVM; a missing factor value counts as 0,
    and a shorter vector contributes nothing beyond its length.
    """
    j = active.join(weights, "feature", "left")
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    per_row = j.groupBy("row_id").agg(F.sum(w).alias("_lin"),
                                      F.collect_list("factors").alias("_f"))
    width = F.aggregate("_f", F.lit(0), lambda acc, v: F.greatest(acc, F.size(v)))
    zeros = F.array_repeat(F.lit(0.0), width)

    def summed(square: bool):
        def add(acc, v):
            vals = F.transform(
                F.sequence(F.lit(0), width - 1),
                lambda i: F.coalesce(F.get(v, i).cast("double"), F.lit(0.0)))
            if square:
                vals = F.transform(vals, lambda x: x * x)
            return F.zip_with(acc, vals, lambda a, b: a + b)
        return F.aggregate("_f", zeros, add)

    pair = F.aggregate(F.zip_with(summed(False), summed(True), lambda a, b: a * a - b),
                       F.lit(0.0), lambda acc, x: acc + x)
    return per_row.select(
        "row_id", (F.lit(float(bias)) + F.col("_lin")
                   + 0.5 * F.when(F.col("_f").isNull() | (width == 0), F.lit(0.0))
                   .otherwise(pair)).alias("predict"))
