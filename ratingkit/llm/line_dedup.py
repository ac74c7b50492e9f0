"""Removal of runs of lines that repeat across documents.

Every line is looked up together with the line after it, so a run of two lines
or more is found from its first to its last line, wherever it stands. Pairs that
occurred earlier in the corpus are removed once their text has been compared.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from .bloom import mark_possible
from .corpus import any_column_names, document_key, read_corpus, sliced
from .passages import occurs_again, place, repeated_digests, with_marks

HAS_WORD = re.compile(r"\w")


def line_chunks(text: str | None) -> list[str]:
    """Every line with the blank lines after it; joined by line feeds they give the text back."""
    lines = (text or "").split("\n")
    starts = [i for i, line in enumerate(lines) if not i or line.strip()]
    return ["\n".join(lines[a:b]) for a, b in zip(starts, [*starts[1:], len(lines)])]


def line_pairs(text: str | None) -> list[str | None]:
    """Each chunk with the line after it, or null if one is blank or neither has a word."""
    chunks = line_chunks(text)
    pairs = [a + "\n" + b.split("\n", 1)[0] if a.strip() else None for a, b in zip(chunks, chunks[1:])]
    return [p if p and HAS_WORD.search(p) else None for p in pairs]


def without_pairs(text: str, marks: list[int]) -> tuple[str, list[str]]:
    """The text without the marked pairs, and the runs of lines that they form."""
    chunks, gone, runs = line_chunks(text), {i + k for i in marks for k in (0, 1)}, []
    for i in sorted(gone):
        if i - 1 in gone:
            runs[-1].append(chunks[i])
        else:
            runs.append([chunks[i]])
    left = "\n".join(c for i, c in enumerate(chunks) if i not in gone)
    return left, ["\n".join(run) for run in runs]


@F.arrow_udf(ArrayType(BinaryType()))
@sliced
def _pair_digests(texts: pa.Array) -> pa.Array:
    return pa.array([[p and xxhash.xxh3_128_digest(p) for p in line_pairs(t)] for t in texts.to_pylist()],
                    pa.list_(pa.binary()))


@F.arrow_udf(ArrayType(StringType()))
@sliced
def _pair_texts(texts: pa.Array) -> pa.Array:
    return pa.array([line_pairs(t) for t in texts.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(StructType().add("text", StringType()).add("removed", ArrayType(StringType())))
@sliced
def _cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
    out = []
    for text, marked in zip(texts.to_pylist(), marks.to_pylist()):
        text, removed = without_pairs(text, marked) if marked else (text, [])
        out.append({"text": text, "removed": removed})
    return pa.array(out, pa.struct({"text": pa.string(), "removed": pa.list_(pa.string())}))


@any_column_names
def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the runs of two lines or more that stand earlier in the corpus.

    The earliest occurrence, by id and place, stays. Adds ``removed_chunks``,
    the removed runs in order; a column of that name is replaced. Blank lines
    don't count as lines of a run, and those after it go with it. A single line
    never counts as a repeat, nor do neighbours without a word. All rows stay: a
    text that is removed whole becomes empty, a null text stays null. Rows that
    repeat both id and text are one document and are cut alike. An empty table
    gives an empty result.
    """
    key = document_key(id_col, text_col)
    pieces = docs.select(key.alias("key"), F.posexplode(_pair_digests(F.col(text_col))).alias("number", "digest"))
    repeated = repeated_digests(pieces.where("digest IS NOT NULL"))

    texts = docs.select(key.alias("key"), F.posexplode(F.arrays_zip(
        _pair_digests(F.col(text_col)).alias("digest"), _pair_texts(F.col(text_col)).alias("chunk"))
    ).alias("number", "piece")).select("key", "number", "piece.*")
    texts = mark_possible(texts.where("digest IS NOT NULL"), F.col("digest"), repeated).where("possible")
    found = texts.join(repeated, F.col("digest") == F.col("repeated"))
    firsts = found.where(place() == F.col("first")).groupBy(F.col("digest").alias("of")).agg(
        F.any_value("chunk").alias("first_chunk"))
    marked = found.join(firsts, F.col("digest") == F.col("of")).where(
        occurs_again(2) & (F.col("chunk") == F.col("first_chunk")))

    cut = with_marks(docs.drop("removed_chunks"), key, marked.select("key", "number")).withColumn(
        "cut", _cut(F.col(text_col), F.col("marks")))
    return cut.select(*[F.col("cut.text").alias(c) if c == text_col else F.col(c)
                        for c in docs.columns if c != "removed_chunks"],
                      F.col("cut.removed").alias("removed_chunks"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and what was removed."""
    return drop_repeated_lines(read_corpus(spark, data_dir)).select("doc_id", "text", "removed_chunks")
