"""Removal of passages that repeat across documents, wherever they begin and end.

A passage repeats if every stretch of ``min_words`` words in it stands earlier
in the corpus. Comparing all stretches would take a row per word, so each one is
first represented by its anchor: the few words in it with the least hash. Equal
stretches have equal anchors, and neighbours mostly share one. Anchors that
occur once are done with. Where an anchor has the same stretches around it
wherever it occurs, these are compared as one; elsewhere one by one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from ..plans.common import write_parquet
from .bloom import mark_possible
from .corpus import any_column_names, document_key, read_corpus, sliced
from .passages import occurs_again, repeated_digests, with_marks
from .shingles import mix

WORDS = re.compile(r"\w+")
#: What goes with a passage's last word: the marks behind it and white space.
TAIL = re.compile(r"\S*\s*")
#: Words of an anchor.
ANCHOR_WORDS = 6
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, whatever its case and the punctuation around it."""
    words = WORDS.findall(text or "")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, " ".join(words).lower().split(" ")), np.uint64, len(words))


def stretch_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbours on the last axis, put together from halves."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix(hashes[..., :-step] * FACTOR + hashes[..., step:])
        width += step
    return hashes


def anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors in text order, and the first stretch of each; at most ``min_words`` stretches share one."""
    if len(hashes) < min_words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = min(ANCHOR_WORDS, min_words)
    least, width = stretch_hashes(hashes, size), 1
    while width < min_words - size + 1:
        step = min(width, min_words - size + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.arange(len(least))
    new = np.concatenate([[True], least[1:] != least[:-1]])
    starts = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % min_words == 0)
    return least[starts], starts


def anchor_groups(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors in text order, and a hash of all stretches that share each."""
    hashes = word_hashes(text)
    found, starts = anchors(hashes, min_words)
    return found, np.add.reduceat(stretch_hashes(hashes, min_words), starts) if len(starts) else found


def stretches(text: str | None, marks: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and 128-bit digest of what to compare around the marked anchors.

    A mark is twice the anchor's place among the text's anchors, plus one if its
    stretches are to be compared one by one. A number is ``min_words`` times the
    first word, plus the stretches that follow the first. One word said over and
    over is no passage.
    """
    hashes = word_hashes(text)
    _, starts = anchors(hashes, min_words)
    digests = stretch_hashes(np.stack([hashes, mix(hashes + FACTOR)]), min_words)
    lengths = np.diff(np.append(starts, digests.shape[1]))
    changes = np.concatenate([[0], np.cumsum(hashes[1:] != hashes[:-1])])
    varied = changes[min_words - 1:] != changes[:len(changes) - min_words + 1]
    kind = np.zeros(len(starts), np.int8)
    kind[np.array(marks) // 2] = np.array(marks) % 2 + 1
    kind[(kind == 1) & ~np.logical_and.reduceat(varied, starts)] = 2
    whole, single = np.flatnonzero(kind == 1), np.flatnonzero(np.repeat(kind == 2, lengths) & varied)
    numbers = np.concatenate([starts[whole] * min_words + lengths[whole] - 1, single * min_words])
    found = np.concatenate([np.add.reduceat(digests, starts, axis=1)[:, whole], digests[:, single]], axis=1)
    return numbers.astype(np.int32), np.ascontiguousarray(found.T)


def repeated_passages(text: str, marks: list[int], min_words: int) -> list[tuple[int, int]]:
    """Start and end of the passages to remove, given the numbers of repeated stretches."""
    words, runs = [m.span() for m in WORDS.finditer(text)], []
    for first, more in (divmod(mark, min_words) for mark in marks):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], first + more + min_words)
        else:
            runs.append([first, first + more + min_words])
    return [(words[a][0] if a else 0,
             min(TAIL.match(text, words[b - 1][1]).end(), words[b][0]) if b < len(words) else len(text))
            for a, b in runs]


GROUP = StructType().add("anchor", LongType()).add("around", LongType())


def _anchor_groups(min_words: int):
    @F.arrow_udf(ArrayType(GROUP))
    @sliced
    def find(texts: pa.Array) -> pa.Array:
        found = [anchor_groups(t, min_words) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(own) for own, _ in found)]).astype(np.int32)
        columns = [pa.array(np.concatenate([np.empty(0, np.uint64), *(f[k] for f in found)]).view(np.int64))
                   for k in (0, 1)]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["anchor", "around"]))
    return find


STRETCH = StructType().add("number", IntegerType()).add("digest", BinaryType())


def _stretches(min_words: int):
    @F.arrow_udf(ArrayType(STRETCH))
    @sliced
    def find(texts: pa.Array, marks: pa.Array) -> pa.Array:
        found = [stretches(t, m, min_words) for t, m in zip(texts.to_pylist(), marks.to_pylist())]
        ends = np.cumsum([0, *(len(starts) for starts, _ in found)]).astype(np.int32)
        numbers = np.concatenate([np.empty(0, np.int32), *(starts for starts, _ in found)])
        digests = np.concatenate([np.empty((0, 2), np.uint64), *(d for _, d in found)])
        places = np.arange(len(digests) + 1, dtype=np.int32) * 16
        binary = pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(places), pa.py_buffer(digests)])
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(numbers), binary],
                                                                         ["number", "digest"]))
    return find


SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())


def _cut(min_words: int):
    @F.arrow_udf(StructType().add("text", StringType()).add("removed", ArrayType(SPAN)))
    @sliced
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, marked in zip(texts.to_pylist(), marks.to_pylist()):
            spans = repeated_passages(text, marked, min_words) if marked else []
            for start, end in reversed(spans):
                text = text[:start] + text[end:]
            out.append({"text": text, "removed": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(out, pa.struct({"text": pa.string(), "removed": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()}))}))
    return cut


def _compared_stretches(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``key``, ``number`` and ``digest`` of the stretches that may occur several times."""
    key = document_key(id_col, text_col)
    found = write_parquet(docs.select(key.alias("key"), _anchor_groups(min_words)(F.col(text_col)).alias("anchors"))
                          .where(F.size("anchors") > 0), None, "passage_anchors")
    several = write_parquet(
        found.select(F.inline("anchors")).groupBy("anchor").agg(
            F.count(F.lit(1)).alias("times"), F.min("around").alias("least"), F.max("around").alias("most"))
        .where("times > 1").select(F.col("anchor").alias("known"), (F.col("least") != F.col("most")).alias("differs")),
        None, "repeated_anchors")
    places = found.select("key", F.posexplode("anchors.anchor").alias("at", "anchor"))
    marked = (mark_possible(places, F.col("anchor"), several).where("possible")
              .join(several, F.col("anchor") == F.col("known"))
              .select("key", (2 * F.col("at") + F.col("differs").cast("int")).alias("number")))
    texts = with_marks(docs.select(id_col, text_col), key, marked).where("marks IS NOT NULL")
    return write_parquet(texts.select(key.alias("key"), _stretches(min_words)(F.col(text_col), F.col("marks"))
                                      .alias("stretches")), None, "passage_stretches").select(
        "key", F.inline("stretches"))


@any_column_names
def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 20) -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that stand earlier in the corpus.

    Case, punctuation and spacing do not matter, nor where sentences begin and
    end: a passage is found from its first to its last word. The earliest
    occurrence, by id and place, stays. Adds ``removed_spans``: start and end of
    each removed passage, in characters of the original text; a column of that
    name is replaced. All rows stay: a text that is removed whole becomes empty,
    a null text stays null. Rows that repeat both id and text are one document
    and are cut alike. An empty table gives an empty result.
    """
    key = document_key(id_col, text_col)
    pieces = _compared_stretches(docs, id_col, text_col, min_words)
    repeated = repeated_digests(pieces)
    marked = (mark_possible(pieces, F.col("digest"), repeated).where("possible")
              .join(repeated, F.col("digest") == F.col("repeated")).where(occurs_again(min_words * min_words)))
    cut = with_marks(docs.drop("removed_spans"), key, marked.select("key", "number")).withColumn(
        "cut", _cut(min_words)(F.col(text_col), F.col("marks")))
    return cut.select(*[F.col("cut.text").alias(c) if c == text_col else F.col(c)
                        for c in docs.columns if c != "removed_spans"],
                      F.col("cut.removed").alias("removed_spans"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and where they stood."""
    return drop_repeated_passages(read_corpus(spark, data_dir)).select("doc_id", "text", "removed_spans")
