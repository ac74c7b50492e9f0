"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import write_parquet


def _stars(pairs: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest of them and ``a``."""
    centre = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return pairs.join(centre, F.col("a") == F.col("of")).select(
        "a", "b", F.least("a", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each turn links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour. The links settle as stars around the smallest node
    of each component after a logarithmic number of turns. Every turn is
    written to the shared folder, so lineage stays short. Edges from a node to
    itself are ignored.
    """
    edges = write_parquet(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None, "edges")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, edges.select(state).first()
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _stars(large.where("a != b").distinct())
        edges = write_parquet(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a != b").distinct(), None, "edges")
        before, now = now, edges.select(state).first()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
