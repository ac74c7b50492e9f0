"""Near-duplicate documents from an LSH forest of word shingles.

Every distinct shingle set gets one MinHash sequence per tree. In a tree, the
sets that share the longest prefixes of their sequences are neighbours. Regions
are cut at a shallow depth where the tree is sparse and at a deeper one where
it is crowded; a region that stays large is compared in blocks. All pairs of a
region are then checked on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from ..plans.common import write_parquet
from .bloom import mark_possible
from .components import connected_components
from .corpus import any_column_names, document_key, read_corpus, sliced
from .shingles import mix, shingle_set

#: Trees of the forest and the two depths at which regions are cut. Sets with a
#: similarity of 0.8 miss each other in all trees in 3 of a million cases at the
#: shallow depth and in 7 of 10,000 at the deep one; at 0.85, 1 of 100,000.
TREES, SHALLOW, DEEP = 24, 4, 6
SKETCH = (StructType().add("n_shingles", LongType()).add("digest", BinaryType())
          .add("shallow", ArrayType(LongType())).add("deep", ArrayType(LongType())))
#: Shingles hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 16_384

_FACTORS = np.random.default_rng(20).integers(0, 2**63, TREES * DEEP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``TREES * DEEP`` minima per non-empty set."""
    out, first = np.empty((len(sets), len(_FACTORS)), np.uint64), 0
    while first < len(sets):
        last, total = first + 1, len(sets[first])
        while last < len(sets) and total + len(sets[last]) <= BLOCK:
            total += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for k, factor in enumerate(_FACTORS):
            out[first:last, k] = np.minimum.reduceat(values * factor, starts)
        first = last
    return out


def _prefixes(minhashes: np.ndarray, depth: int) -> pa.Array:
    """Per set, one number for each tree that stands for the tree's first ``depth`` values."""
    values = minhashes.reshape(-1, TREES, DEEP)
    key = np.broadcast_to(np.arange(TREES, dtype=np.uint64) + np.uint64(depth << 32), values.shape[:2])
    for k in range(depth):
        key = mix(key + mix(values[:, :, k]))
    return pa.array(key.astype(np.int64).ravel())


@F.arrow_udf(SKETCH)
@sliced
def _sketch(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(t) for t in texts.to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    minhashes = _minhashes([s for s in sets if len(s)])
    ends = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, TREES, 0))]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, _prefixes(minhashes, d)) for d in (SHALLOW, DEEP)]
    digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
    return pa.StructArray.from_arrays([pa.array(sizes), digests, *lists],
                                      ["n_shingles", "digest", "shallow", "deep"])


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the sets whose Jaccard similarity is at least ``percent`` / 100.

    The intersections are counted by multiplying slices of the sets' incidence
    matrix; shingles of a single set cannot add to them and are left out.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(shared.sum())
    width = min(max(64, 4_000_000 // len(sets)), max(1, columns))
    for start in range(0, columns, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to keep together what is linked: one per set at most."""
    open_, links = np.ones(len(similar), bool), []
    for root in range(len(similar)):
        if not open_[root]:
            continue
        open_[root], front = False, [root]
        while front:
            found = np.flatnonzero(similar[front].any(axis=0) & open_)
            open_[found] = False
            links += [(root, int(x)) for x in found]
            front = list(found)
    return links


def _region_links(percent: int):
    def check(region: pa.Table) -> pa.Table:
        digests = region["digest"].to_pylist()
        found = _spanning_links(similar_pairs([shingle_set(t) for t in region["text"].to_pylist()], percent))
        return pa.table({"a": pa.array([digests[a] for a, _ in found], pa.binary()),
                         "b": pa.array([digests[b] for _, b in found], pa.binary())})
    return check


def _regions(members: DataFrame, prefix: str) -> DataFrame:
    """Per prefix with several sets: their number, their shingles, and which sets they are."""
    return members.groupBy(F.col(prefix).alias("region")).agg(
        F.count(F.lit(1)).alias("n_sets"), F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("digest")).alias("mark")).where("n_sets > 1")


def _once(regions: DataFrame) -> DataFrame:
    """One of the regions that hold the same sets."""
    return regions.groupBy("n_sets", "mark").agg(F.min("region").alias("region"), F.max("shingles").alias("shingles"))


def candidate_groups(sets: DataFrame, max_sets: int, max_shingles: int) -> DataFrame:
    """``digest`` and ``group``: the sets to compare with each other.

    Regions found by several trees are compared once. A region above the limits
    even at the deep cut is dealt into blocks, with a group for each pair of
    blocks, so that all its pairs meet while no task holds more than two blocks.
    """
    members = sets.select("digest", "n_shingles", F.explode(F.arrays_zip("shallow", "deep")).alias("at")
                          ).select("digest", "n_shingles", "at.*")
    fits = (F.col("n_sets") <= max_sets) & (F.col("shingles") <= max_shingles)
    shallow = write_parquet(_regions(members, "shallow"), None, "forest_regions")
    members = mark_possible(members, F.col("shallow"), shallow).where("possible").drop("possible")
    sparse = _once(shallow.where(fits)).select("region")
    found = members.join(sparse, F.col("shallow") == F.col("region")).select(
        "digest", F.struct("region", F.lit(0).alias("i"), F.lit(0).alias("j")).alias("group"))

    crowded = members.join(shallow.where(~fits).select("region"), F.col("shallow") == F.col("region")
                           ).drop("region")
    blocks = F.greatest(F.ceil(F.col("n_sets") / max_sets), F.ceil(F.col("shingles") / max_shingles))
    deep = write_parquet(_once(_regions(crowded, "deep")).select("region", blocks.cast("int").alias("blocks")),
                         None, "forest_regions")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    dealt = (crowded.select("digest", "deep").distinct().join(deep, F.col("deep") == F.col("region"))
             .select("digest", "region", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    return found.unionByName(dealt.select("digest", F.struct(
        "region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("group")))


def _classes(docs: DataFrame, id_col: str, text_col: str, percent: int,
             max_sets: int, max_shingles: int) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``."""
    key = document_key(id_col, text_col)
    rows = write_parquet(docs.select(key.alias("key"), _sketch(F.col(text_col)).alias("sketch"))
                         .select("key", "sketch.*"), None, "shingle_sketches")
    worded = rows.where("n_shingles > 0")
    sets = write_parquet(worded.groupBy("digest").agg(
        F.min("key").alias("key"), F.min("key.id").alias("id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("shallow").alias("shallow"), F.any_value("deep").alias("deep")), None, "shingle_sets")

    groups = (candidate_groups(sets, max_sets, max_shingles)
              .groupBy("digest").agg(F.collect_set("group").alias("groups"))
              .join(sets.select("digest", "key"), "digest"))
    groups = write_parquet(groups, None, "forest_groups")
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    texts = (mark_possible(texts, F.col("key"), groups.select("key")).where("possible").join(groups, "key")
             .select("digest", "text", F.explode("groups").alias("group")))
    links = texts.groupBy("group").applyInArrow(_region_links(percent), "a binary, b binary")

    linked = connected_components(links).join(sets.select("digest", "id"), F.col("node") == F.col("digest"))
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = linked.join(least, "component").select("digest", "component_id")
    classes = write_parquet(
        sets.select("digest", "id").join(linked, "digest", "left")
        .select("digest", F.coalesce("component_id", "id").alias("component_id")), None, "text_classes")
    return worded.select("key", "n_shingles", "digest").join(classes, "digest").drop("digest").unionByName(
        rows.where("n_shingles = 0").select("key", "n_shingles", F.col("key.id").alias("component_id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    max_sets: int = 1000, max_shingles: int = 1_000_000) -> DataFrame:
    """The class of near-duplicates of every document.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100. Returns one row per input row: the id column,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the row's own id). Texts that are null or without
    words are linked with nothing. Rows without id take part, but give a class
    no id unless all of its rows lack one. An empty table gives an empty result.

    ``max_sets`` and ``max_shingles`` bound what one task compares at a time,
    not what is compared. The comparisons within a crowd of alike but different
    texts grow with the square of its size, spread over many tasks.
    """
    return _classes(docs, id_col, text_col, percent, max_sets, max_shingles).select(
        F.col("key.id").alias(id_col), "n_shingles", "component_id",
        F.col("key.id").eqNullSafe(F.col("component_id")).alias("kept"))


@any_column_names
def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller id.

    Null and empty texts stay. Rows that repeat both id and text stay or go
    together. An empty table gives an empty result.
    """
    classes = _classes(docs, id_col, text_col, percent, 1000, 1_000_000)
    dropped = write_parquet(classes.where(~F.col("key.id").eqNullSafe(F.col("component_id")))
                            .select("key").distinct(), None, "near_duplicates")
    return docs.join(dropped, document_key(id_col, text_col) == F.col("key"), "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents with a similarity of at least 0.85."""
    return near_duplicates(read_corpus(spark, data_dir), percent=85)
