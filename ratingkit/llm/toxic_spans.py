"""Toxic words and documents, tagged by a conditional random field.

The labels say which documents are toxic, not which words. Words, and word
beginnings, that stand almost only in toxic documents give the tags that the
model learns from. Each word of a text then gets its probability to be toxic in
its context; the highest one is the document's score.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from .corpus import read_corpus
from .crf import CHAIN, chains, fit, marginals, word_features

WORD = re.compile(r"\w+")
#: Words whose scores a task remembers.
REMEMBERED = 1_000_000
SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())


def toxic_words(docs: list[np.ndarray], labels: list[int], vocabulary: list[str],
                evidence: float = 30.0) -> np.ndarray:
    """Which words stand in toxic documents in nine of ten cases, and not by chance.

    A word counts once for every different word before it, since copies of a
    document repeat its words in the same place. ``evidence`` is the least
    log-likelihood ratio against an even spread over all documents. Words too
    rare to tell are judged by their beginnings, without the words that have
    already been found: ``loser`` says nothing about ``loses``.
    """
    seen = []
    if not vocabulary:
        return np.zeros(0, bool)
    for label in (1, 0):
        pairs = [d[:-1] * np.int64(len(vocabulary)) + d[1:] for d, y in zip(docs, labels) if y == label and len(d) > 1]
        words = np.unique(np.concatenate([np.empty(0, np.int64), *pairs])) % len(vocabulary)
        seen.append(np.bincount(words, minlength=len(vocabulary)).astype(float))
    expected = seen[0].sum() / max(1, seen[0].sum() + seen[1].sum())
    toxic = np.zeros(len(vocabulary), bool)
    for letters in (None, 7, 6, 5, 4):
        starts: dict[str, int] = {}
        start = np.array([starts.setdefault(w.lower()[:letters], len(starts)) for w in vocabulary], np.int64)
        t, c = (np.bincount(start[~toxic], count[~toxic], len(starts)) for count in seen)
        share = t / np.maximum(1, t + c)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = t * np.log(share / expected) + np.where(c > 0, c * np.log((1 - share) / (1 - expected)), 0)
        toxic |= ((share > 0.9) & (ratio > evidence))[start]
    return toxic


def learn(texts: list[str], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The model's weights and step scores from labelled texts."""
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in WORD.findall(text)], np.int32) for text in texts]
    features = np.array([word_features(w) for w in known] + [[-1] * 4], np.int32)
    tags = np.append(toxic_words(docs, labels, list(known)), False)
    rows = [np.empty((0, CHAIN), np.int32)]
    for words in docs:
        padded = np.full(-(-len(words) // CHAIN) * CHAIN, len(known), np.int32)
        padded[:len(words)] = words
        rows.append(padded.reshape(-1, CHAIN))
    return fit(features, tags, np.concatenate(rows))


def tag_toxicity(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]):
    """A function of a text column: ``score`` and the offsets of ``toxic_spans``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(StructType().add("score", DoubleType()).add("toxic_spans", ArrayType(SPAN)))
    def tag(texts: pa.Array) -> pa.Array:
        (weights, steps), known, out = shared.value, {}, []

        def score(word: str) -> float:
            if len(known) > REMEMBERED:
                known.clear()
            known[word] = out = float(weights[word_features(word)].sum() + weights[-1])
            return out

        for first in range(0, len(texts), 64):
            part = [t or "" for t in texts[first:first + 64].to_pylist()]
            rows = []
            for text in part:
                words = WORD.findall(text)
                found = [x if x is not None else score(w) for w, x in zip(words, map(known.get, words))]
                rows.append(chains(np.array(found or [float(weights[-1])], np.float32)))
            chances, _ = marginals(np.concatenate(rows), steps)
            ends = np.cumsum([len(r) for r in rows])
            for text, own in zip(part, np.split(chances, ends[:-1])):
                own, spans = own.ravel(), []
                if own.max() >= 0.5:
                    spans = [{"start": m.start(), "end": m.end()}
                             for m, p in zip(WORD.finditer(text), own) if p >= 0.5]
                out.append({"score": float(own.max()), "toxic_spans": spans})
        return pa.array(out, pa.struct({"score": pa.float64(), "toxic_spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()}))}))
    return tag


def held_out(id_col: str) -> Column:
    """Every fifth document by the checksum of its id; labels of these are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   max_toxic: int, max_clean: int) -> tuple[list[str], list[int]]:
    """Texts and labels of a fixed choice of documents that are not held out."""
    usable = labels.where(~held_out(id_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
                          ).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = None
    for label, most in ((1, max_toxic), (0, max_clean)):
        part = usable.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).where(
        "text IS NOT NULL").select(F.xxhash64(id_col, "text").alias("rank"), "text", "label").collect()
    rows.sort()
    return [r["text"] for r in rows], [r["label"] for r in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_toxic: int = 2000, max_clean: int = 4000) -> DataFrame:
    """The id column, ``held_out``, ``score``, ``predicted`` and ``toxic_spans`` for every row of ``docs``.

    ``score`` is the highest probability of any word to be toxic, and
    ``predicted`` is 1 from 0.5 on. Spans are character offsets in the text. The
    model is fitted on at most ``max_toxic`` and ``max_clean`` labelled
    documents; all texts are scored whole. A text without words, or any text if
    no label is usable, gets a low score. Of repeated labels the highest counts.
    """
    spark = docs.sparkSession
    model = learn(*training_texts(docs, labels, id_col, text_col, label_col, max_toxic, max_clean))
    return docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                       tag_toxicity(spark, model)(F.col(text_col)).alias("tagged")).select(
        id_col, "held_out", "tagged.score", (F.col("tagged.score") >= 0.5).cast("int").alias("predicted"),
        "tagged.toxic_spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels``."""
    return score_toxicity(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
