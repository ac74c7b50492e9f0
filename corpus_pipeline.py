"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents its predecessor kept, and its result is written
as a table before the next one reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.corpus import WORD, read_corpus
from ratingkit.llm.line_dedup import drop_repeated_lines
from ratingkit.llm.near_dedup import drop_near_duplicates
from ratingkit.llm.packing import pack_documents
from ratingkit.llm.passage_dedup import drop_repeated_passages
from ratingkit.llm.quality_rules import judge_documents
from ratingkit.plans.common import write_parquet


def _shortened(docs: DataFrame, cut: DataFrame, removed: str) -> DataFrame:
    """The cut documents with their new lengths, without those that were removed whole."""
    left = cut.where((F.size(removed) == 0) | F.col("text").rlike(WORD))
    length = F.when(F.size(removed) == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a sound source."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line chunks that stand earlier in the corpus."""
    return _shortened(docs, drop_repeated_lines(docs), "removed_chunks")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class with a similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus."""
    return _shortened(docs, drop_repeated_passages(docs), "removed_spans")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), None, name.replace(" ", "_"))
    return docs
