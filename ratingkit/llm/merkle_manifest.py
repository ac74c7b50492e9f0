"""A Merkle manifest of a data set: one digest for all of it, and a proof for every row.

Rows are leaves of a tree per group, and the roots of the groups are leaves of
the tree above. A level is built by joining nodes to their siblings by computed
positions; only the digests of a level are shuffled, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import global_rank
from ..plans.common import write_parquet
from .corpus import read_corpus

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def run_positions(first: Column, arity: int) -> Column:
    """Positions of the node in slot zero and of its siblings."""
    if arity == 2:
        return F.array(first, first.bitwiseXOR(F.lit(1).cast("long")))
    return F.transform(F.sequence(F.lit(0), F.lit(arity - 1)), lambda slot: first + slot)


def parent_nodes(nodes: DataFrame, arity: int) -> DataFrame:
    """The next level: a node for each run of ``arity`` siblings, with their digests as ``members``."""
    first = nodes.where((F.col("size") > 1) & (F.col("at") % arity == 0)).select(
        "tree", F.floor(F.col("at") / arity).alias("run"), "size", F.explode(run_positions(F.col("at"), arity)).alias("at"))
    siblings = first.where("at < size").join(nodes.select("tree", "at", "digest"), ["tree", "at"])
    runs = siblings.groupBy("tree", F.col("run").alias("at")).agg(
        F.ceil(F.min("size") / arity).alias("size"),
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("slot"), "digest")))["digest"].alias("members"))
    return runs.select("tree", "at", "size", F.sha2(F.array_join("members", ""), 256).alias("digest"), "members")


def tree_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (``tree``, ``at`` from 0, ``size`` of the tree, ``digest``)."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(write_parquet(parent_nodes(levels[-1], arity), None, "merkle_level"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the last node left of each tree."""
    roots = [level.where("size = 1").select("tree", "digest") for level in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out


def with_paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``subroot`` and ``path``: what stands before and after each node on the way up.

    ``above`` holds the path that goes on from each tree's root.
    """
    slot = (F.col("at") % arity).cast("int")
    step = F.struct(
        F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("siblings", slot + 2, F.lit(arity)), "").alias("after"))
    upper = None
    for depth, level in reversed(list(enumerate(levels))):
        found = level.where("size = 1").join(
            above.select("tree", F.col("digest").alias("subroot"), "path"), "tree")
        if upper is not None:
            found = found.unionByName(
                level.where("size > 1").withColumn("run", F.floor(F.col("at") / arity)).join(upper, ["tree", "run"])
                .withColumn("path", F.concat(F.array(step), "upper_path")).select(*found.columns))
        if depth:
            upper = found.select("tree", F.col("at").alias("run"), F.col("members").alias("siblings"), "subroot",
                                 F.col("path").alias("upper_path"))
            upper = write_parquet(upper, None, "merkle_paths") if depth == 1 else upper
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def verified_manifest(docs: DataFrame, received: dict[str, str] | None = None, id_col: str = "doc_id",
                      group_col: str = "source", fields: tuple[str, ...] = FIELDS, arity: int = 16) -> DataFrame:
    """Each row's digest and proof, and whether the row as it arrived still leads to the root.

    In a group, leaves ascend by id (nulls first, ties by digest); ``arity`` nodes in
    a row become one until one is left, the ``subroot``. Those of all groups, in order of
    the group's name (null first), become ``root`` the same way. ``received`` names, for
    fields that were copied, the column with the copy; without it the rows themselves are
    checked. Every field may be null, repeated rows are leaves of their own, and an empty
    table gives an empty result.

    Returns the id column, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the
    siblings on the way to the root, level by level), ``folded_root`` (from the received
    row and these siblings) and ``verified``.
    """
    copies = received or {}
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                       leaf_digest([F.col(f) for f in fields]).alias("digest"),
                       leaf_digest([F.col(copies.get(f, f)) for f in fields]).alias("received"))
    rows = global_rank(rows, [F.asc("group"), F.asc("id"), F.asc("digest")])
    groups = rows.groupBy("group").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = write_parquet(global_rank(groups, [F.asc("start")]).select(
        F.col("group").alias("of"), (F.col("rank") - 1).alias("tree"), "start", "size"), None, "merkle_groups")
    leaves = write_parquet(rows.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("rank") - F.col("start")).alias("at"), "size", "digest", "id", "received"), None, "merkle_leaves")

    levels = tree_levels(leaves, arity)
    subroots = write_parquet(tree_roots(levels).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).alias("size"), "digest"),
        None, "merkle_subroots")
    top = tree_levels(subroots, arity)
    end = tree_roots(top).withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    above = with_paths(top, end, arity).select(F.col("at").alias("tree"), "digest", "path", F.col("subroot").alias("root"))
    above = write_parquet(above, None, "merkle_group_paths")
    root = above.select("root").first()

    proof = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return with_paths(levels, above, arity).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(root[0] if root else None).cast("string").alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
        fold(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, checked against the table as it is."""
    return verified_manifest(read_corpus(spark, data_dir))
