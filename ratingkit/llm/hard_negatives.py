"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors and candidates are cut into tiles, and a task multiplies one tile of
each. It keeps a small heap of the best candidates per anchor; the heaps of all
tiles of an anchor are then merged into one.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import write_parquet
from .corpus import read_corpus
from .strassen import multiply

#: Rows of a tile, and anchors whose scores are held at a time.
TILE, STRIP = 8192, 512
#: Vectors from this squared length on take no part: their scores may not fit 64 bits.
TOO_LONG = 2.0 ** 38


def codes(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, as rows of ``width``; shorter vectors end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(width) < lengths[:, None]] = np.floor(256 * values)
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0))
               for t in tables)


def _heap(scores: np.ndarray, ids: np.ndarray, size: int) -> list[tuple[int, object]]:
    """The ``size`` best of the candidates as (-score, id), ties to the smaller id."""
    if len(scores) > size:
        near = scores >= np.partition(scores, -size)[-size]
        scores, ids = scores[near], ids[near]
    return heapq.nsmallest(size, zip((-scores).tolist(), ids.tolist()))


def _best_positives(anchors: pa.Table, rows: pa.Table, size: int) -> pa.Table:
    """For each anchor of one tile, the best rows with its label in the other."""
    width, out = _width(anchors, rows), []
    ids, own = (t["id"].to_numpy() for t in (rows, anchors))
    labels, own_labels = (t["label"].to_numpy() for t in (rows, anchors))
    left, right = codes(anchors["vector"], width), codes(rows["vector"], width).T
    for label in np.unique(own_labels):
        same, mine = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)
        for at in range(0, len(mine), STRIP):
            strip = mine[at:at + STRIP]
            for anchor, scores in zip(own[strip], multiply(left[strip], right[:, same])):
                others = ids[same] != anchor
                out += [(anchor, i, -s) for s, i in _heap(scores[others], ids[same][others], size)]
    return pa.table({name: pa.array([r[k] for r in out], kind) for k, (name, kind) in enumerate(
        {"anchor_id": anchors.schema.field("id").type, "id": rows.schema.field("id").type,
         "score": pa.int64()}.items())})


def _best_negatives(anchors: pa.Table, rows: pa.Table, size: int, least: int, most: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels within the window."""
    width, out = _width(anchors, rows), []
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    left, right = codes(anchors["vector"], width), codes(rows["vector"], width).T
    for at in range(0, len(own), STRIP):
        part = slice(at, at + STRIP)
        positives = anchors["positives"].slice(at, STRIP).to_pylist()
        for anchor, label, known, scores in zip(own[part], own_labels[part], positives, multiply(left[part], right)):
            other = labels != label
            scores, candidates = scores[other], ids[other]
            for positive in known:
                fits = (least * positive["score"] <= 100 * scores) & (100 * scores <= most * positive["score"])
                out += [(anchor, positive["id"], positive["score"], i, -s)
                        for s, i in _heap(scores[fits], candidates[fits], size)]
    kind = rows.schema.field("id").type
    return pa.table({name: pa.array([r[k] for r in out], kind) for k, (name, kind) in enumerate(
        {"anchor_id": kind, "positive_id": kind, "positive_score": pa.int64(), "id": kind,
         "score": pa.int64()}.items())})


def _over_tiles(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """``find`` for each tile of anchors with each tile of rows."""
    across, down = (max(1, -(-t.count() // TILE)) for t in (rows, anchors))

    def tiled(table: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_tiles))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_tiles - 1).cast("long"))))
    return (tiled(anchors, "down", down, "across", across).groupBy("down", "across")
            .cogroup(tiled(rows, "across", across, "down", down).groupBy("down", "across"))
            .applyInArrow(lambda a, b: find(a, b), schema))


def _merged(heaps: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The best of all heaps with the same keys, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, least: int = 80,
                        most: int = 100) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    A score is the inner product of two vectors, each component ``x`` taken as
    ``floor(256 * x)``. An anchor's positives are the best other rows of its label. Its
    negatives for a positive are the best rows of other labels that score from ``least``
    to ``most`` percent of the positive. Ties go to the smaller id.

    Rows with a null id, label, vector or component, with a component that is not
    finite, or with a vector of squared length ``TOO_LONG`` or more take no part. Of
    rows that share an id, the one with the smallest label, then the smallest vector,
    counts. Shorter vectors are filled up with zeros. An anchor without positives or
    negatives, and an empty table, give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    vector = F.col(vector_col)
    # Null components make the sum null; NaN counts as larger than any number.
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (length < TOO_LONG)).select(
        F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), vector.alias("vector")).alias("row"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    table = write_parquet(usable.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                          .select("id", "row.label", "row.vector", "is_anchor"), None, "mining_vectors")
    candidates, anchors = table.drop("is_anchor"), table.where("is_anchor").drop("is_anchor")
    kind = table.schema["id"].dataType.simpleString()

    best = _over_tiles(anchors, candidates, partial(_best_positives, size=positives),
                       f"anchor_id {kind}, id {kind}, score bigint")
    best = _merged(best, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = write_parquet(anchors.join(best, "id"), None, "mining_anchors")
    found = _over_tiles(anchors, candidates, partial(_best_negatives, size=negatives, least=least, most=most),
                        f"anchor_id {kind}, positive_id {kind}, positive_score bigint, id {kind}, score bigint")
    return _merged(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings``, with every hundredth row as an anchor."""
    return mine_hard_negatives(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
