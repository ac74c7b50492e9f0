"""Language-model scores from Brown word classes.

The probability of a word is that of its class after the class of the word
before, times its share of the class. Texts are split into words once: each
chunk of documents numbers its own words.

Classes are found in two steps. Frequent words are exchanged between the classes
one by one, rarer ones at first together with all others of the same ending.
Every rarer word then moves by itself to the class that fits best between the
words around it. For that, what stands around a word is gathered over all chunks,
and its class comes back to the chunks that hold it. No task or driver ever holds
the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..plans.common import write_parquet
from .corpus import SLICE, read_corpus
from .word_classes import ADDED, class_steps, exchange_classes, move_words

#: The token after the last word of a text. No word is empty.
END = b""
#: A word is frequent from this share of all tokens on, so there are at most 4096 such words.
FREQUENT = 1 / 4096
#: Groups that share out the endings of all other words.
ENDINGS = 1024
#: Text bytes after which a chunk of documents is complete.
CHUNK = 4_000_000
#: Words of all chunks that are placed at a time, and the fewest such parts.
PART, PARTS = 250_000, 64
#: Of the table of numbered texts, one row a chunk.
TEXTS = ["chunk", "ids", "held_out", "lengths", "numbers", "words", "counts", "top_words", "top_counts",
         "n_learnt", "n_words"]


def held_out(id_col: str, folds: int = 10) -> Column:
    """Every tenth document by the checksum of its id; the model never learns from these."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents as word numbers, with the words, their training counts and the most frequent ones."""
    chunk = TaskContext.get().partitionId() << 32

    def complete() -> pa.RecordBatch:
        out = pa.concat_arrays(outs)
        learnt = np.repeat(~out.to_numpy(zero_copy_only=False), lengths)
        every = np.concatenate(numbers)
        counts = np.bincount(every[learnt], minlength=len(words))
        names = pa.array(list(words), pa.binary()).cast(pa.string())
        top = np.flatnonzero((counts > 0) & (counts >= FREQUENT * counts.sum()))
        return pa.RecordBatch.from_arrays([
            pa.array([chunk]), _one_list(pa.concat_arrays(ids)), _one_list(out),
            pa.array([np.array(lengths, np.int64).tobytes()]), pa.array([every.tobytes()]),
            _one_list(names), pa.array([counts.tobytes()]),
            _one_list(names.take(pa.array(top))), _one_list(pa.array(counts[top])),
            pa.array([counts.sum()]), pa.array([len(words)])], TEXTS)

    size, words = 0, None
    for batch in batches:
        for part in (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE)):
            if words is None:
                words, ids, outs, lengths, numbers = defaultdict(), [], [], [], []
                words.default_factory = words.__len__
            ids.append(part.column(0))
            outs.append(part.column(1))
            for text in part.column(2).to_pylist():
                text = (text or "").encode().lower()
                tokens = text.split() + [END]
                numbers.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                lengths.append(len(tokens))
                size += len(text)
            if size >= CHUNK:
                yield complete()
                chunk, size, words = chunk + 1, 0, None
    if words:
        yield complete()


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _numbers(rows: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """The numbers of all rows of a binary column one after the other."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column with the numbers up to each end."""
    data, size = values.tobytes(), values.itemsize
    return pa.array([data[a * size:b * size] for a, b in zip([0, *ends], ends)], pa.binary())


class _Units:
    """The unit of each word: a frequent word's own one, or that of its ending."""

    def __init__(self, frequent: dict[str, int]):
        self.own, self.first_ending = frequent, len(frequent)
        self.size = self.first_ending + ENDINGS

    def __call__(self, words: list[str]) -> np.ndarray:
        endings = {end: self.first_ending + zlib.crc32(end.encode()) % ENDINGS for end in {w[-2:] for w in words}}
        return np.fromiter((self.own.get(w) if w in self.own else endings[w[-2:]] for w in words), np.int64, len(words))


def _training_numbers(row: dict) -> np.ndarray:
    """The word numbers of a chunk's training texts. Each text closes with the end token."""
    learnt = np.repeat(~np.array(row["held_out"], bool), np.frombuffer(row["lengths"], np.int64))
    return np.frombuffer(row["numbers"], np.int32)[learnt]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _unit_pairs(units: _Units):
    """A function that counts which unit stands before which in the training texts of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units.size ** 2, np.int64)
        for row in _rows(batches):
            here = units(row["words"])[_training_numbers(row)]
            # The end token is also what the next text begins after.
            total += np.bincount(np.append(0, here[:-1])[:len(here)] * units.size + here, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])
    return count


#: Of a part of a chunk's words: how many different classes stand around each word, which and how often.
AROUND = ["part", "chunk", "numbers", "words", "counts", "start", "sizes", "slots", "times"]


def _surroundings(units: _Units, own: np.ndarray, classes: int, parts: int):
    """A function that deals a chunk's words over ``parts``, with the classes around all but the frequent ones.

    Slot ``c`` of a word is class ``c`` after it, slot ``classes + c`` that class before it.
    """
    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            part = np.fromiter((zlib.crc32(w.encode()) % parts for w in row["words"]), np.int64, len(row["words"]))
            order = np.argsort(part, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            unit, here = units(row["words"]), _training_numbers(row)
            start = own[unit]
            kind, at = start[here], place[here] * 2 * classes
            slots = np.concatenate([at[:-1] + kind[1:], at + classes + np.append(own[0], kind[:-1])[:len(at)]])
            rare = unit[here] >= units.first_ending
            slots, times = np.unique(slots[np.concatenate([rare[:-1], rare])], return_counts=True)
            sizes = np.bincount(slots // (2 * classes), minlength=len(order))

            found, ends = np.unique(part[order], return_index=True)
            ends = np.append(ends[1:], len(order))
            slot_ends = np.cumsum(sizes)[ends - 1]
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array(np.full(len(found), row["chunk"])), _cut(order.astype(np.int32), ends),
                pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(row["words"], pa.string()).take(pa.array(order))),
                _cut(np.frombuffer(row["counts"], np.int64)[order], ends), _cut(start[order].astype(np.uint16), ends),
                _cut(sizes.astype(np.int32), ends), _cut((slots % (2 * classes)).astype(np.uint16), slot_ends),
                _cut(times.astype(np.int32), slot_ends)], AROUND)
    return around


#: Of the table of placed words. The sums over the classes of a part stand in its first row.
PLACED = ["chunk", "numbers", "counts", "classes", "class_tokens", "class_words"]


def _place(steps: np.ndarray):
    """A function that finds the class and the count of every word in a part."""
    classes = len(steps)

    def place(part: pa.Table) -> pa.Table:
        words = pa.concat_arrays([c.flatten() for c in part["words"].chunks]).dictionary_encode()
        word = words.indices.to_numpy().astype(np.int64)
        count = np.zeros(len(words.dictionary), np.int64)
        np.add.at(count, word, _numbers(part["counts"], "int64"))
        own = np.empty(len(count), np.int64)
        own[word] = _numbers(part["start"], "uint16")
        around = np.repeat(word, _numbers(part["sizes"], "int32")) * 2 * classes + _numbers(part["slots"], "uint16")
        slots, same = np.unique(around, return_inverse=True)
        times = np.bincount(same, _numbers(part["times"], "int32"), len(slots)).astype(np.int64)
        own = move_words(*np.divmod(slots, 2 * classes), times, own, steps)

        ends = np.cumsum([len(x) // 4 for x in part["numbers"].to_pylist()])
        sums = [np.bincount(own, x, classes).astype(np.int64).tolist() for x in (count, count > 0)]
        return pa.table([part["chunk"], part["numbers"], _cut(count[word], ends), _cut(own[word].astype(np.uint16), ends),
                         *[pa.array([x] + [None] * (len(ends) - 1), pa.list_(pa.int64())) for x in sums]], PLACED)
    return place


def _with_classes(docs: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a chunk with the classes and counts of their words."""
    order = _numbers(words["numbers"], "int32")
    kind, count = np.empty(len(order), np.uint16), np.empty(len(order), np.int64)
    kind[order], count[order] = _numbers(words["classes"], "uint16"), _numbers(words["counts"], "int64")
    numbers, lengths = _numbers(docs["numbers"], "int32"), _numbers(docs["lengths"], "int64")
    ends = np.cumsum(lengths)
    starts = ends - lengths
    return pa.table({
        "id": docs["ids"].combine_chunks().flatten(), "held_out": docs["held_out"].combine_chunks().flatten(),
        "n_tokens": lengths, "n_known": np.add.reduceat((count > 0)[numbers].astype(np.int64), starts),
        "log_counts": np.add.reduceat(np.log10(count + ADDED)[numbers], starts), "classes": _cut(kind[numbers], ends)})


def _class_pairs(classes: int, end: int):
    """A function that counts which class stands before which in the rows of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            here = _numbers(batch.column(0), "uint16").astype(np.int64)
            total += np.bincount(np.append(end, here[:-1])[:len(here)] * classes + here, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])
    return count


def _summed(pairs: DataFrame, size: int) -> np.ndarray:
    """The counts of all tasks as a square table."""
    total = np.zeros(size * size)
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total[found["pair"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(size, size)


def _class_score(steps: np.ndarray, end: int) -> Column:
    @F.arrow_udf(DoubleType())
    def score(classes: pa.Array) -> pa.Array:
        if not len(classes):
            return pa.array([], pa.float64())
        here = _numbers(classes, "uint16")
        starts = np.cumsum([0, *(len(x) // 2 for x in classes.to_pylist())])[:-1]
        return pa.array(np.add.reduceat(steps[np.append(end, here[:-1]), here], starts))
    return score("classes")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", classes: int = 64) -> DataFrame:
    """The log10 probability of every text under a class bigram model, one row per input row.

    Words are separated by ASCII white space, A-Z count as lower case, and an end token
    closes each text; a null or empty text is that token alone. The model learns from
    all documents but those ``held_out``. Returns the id column, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens whose word was learnt), ``train_tokens``,
    ``base_score`` (words on their own, with 0.1 added to every count), ``score`` (the
    class model) and ``perplexity`` (per token, of ``score``). Documents with a null id
    are learnt from, repeated rows count each, and an empty table gives an empty result.

    At most 4096 frequent words and 1024 groups of endings are sorted into classes on
    the driver, which gets the counts of neighbours among these. All other words are
    then placed one by one in tasks, by the classes of the words around them. A word
    that was never learnt has the class of its ending.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = write_parquet(
        docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
        .mapInArrow(_numbered, f"chunk bigint, ids array<{id_type}>, held_out array<boolean>, lengths binary, "
                               "numbers binary, words array<string>, counts binary, top_words array<string>, "
                               "top_counts array<bigint>, n_learnt bigint, n_words bigint"), None, "numbered_texts", group_rows=1)

    tokens, n_words = texts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_learnt", "n_words")]).first()
    top = texts.select(F.explode(F.arrays_zip("top_words", "top_counts")).alias("top")).groupBy(
        F.col("top.top_words").alias("word")).agg(F.sum("top.top_counts").alias("n"))
    frequent = top.where((F.col("n") >= FREQUENT * tokens) & (F.col("word") != END.decode())).orderBy("word").collect()
    units = _Units({END.decode(): 0} | {r["word"]: unit for unit, r in enumerate(frequent, 1)})

    learnt = texts.select("held_out", "lengths", "numbers", "words")
    pairs = _summed(learnt.mapInArrow(_unit_pairs(units), "pair bigint, n bigint"), units.size)
    own = exchange_classes(pairs, classes)
    member = np.eye(classes)[own]
    parts = max(PARTS, n_words // PART)
    around = texts.select("chunk", "held_out", "lengths", "numbers", "words", "counts").mapInArrow(
        _surroundings(units, own, classes, parts),
        "part bigint, chunk bigint, numbers binary, words array<string>, counts binary, start binary, sizes binary, "
        "slots binary, times binary")
    words = write_parquet(around.groupBy("part").applyInArrow(
        _place(member.T @ pairs @ member), "chunk bigint, numbers binary, counts binary, classes binary, "
                                           "class_tokens array<bigint>, class_words array<bigint>"), None, "placed_words")
    sizes = np.zeros((2, classes))
    for r in words.select(F.posexplode(F.arrays_zip("class_tokens", "class_words")).alias("kind", "n")).groupBy(
            "kind").agg(F.sum("n.class_tokens").alias("tokens"), F.sum("n.class_words").alias("words")).collect():
        sizes[:, r["kind"]] = r["tokens"], r["words"]

    coded = write_parquet(
        texts.select("chunk", "ids", "held_out", "lengths", "numbers").groupBy("chunk").cogroup(
            words.select("chunk", "numbers", "counts", "classes").groupBy("chunk")).applyInArrow(
            _with_classes, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
                           "classes binary"), None, "coded_texts")
    end = int(own[0])
    pairs = _summed(coded.where("NOT held_out").select("classes").mapInArrow(
        _class_pairs(classes, end), "pair bigint, n bigint"), classes)
    steps = class_steps(pairs, np.arange(classes), *sizes)

    total = float(np.log10(tokens + ADDED * (sizes[1].sum() + 1)))
    score = F.col("log_counts") + _class_score(steps, end)
    return coded.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * total).alias("base_score"), score.alias("score")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_texts(read_corpus(spark, data_dir))
