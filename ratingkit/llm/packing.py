"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once and cut only where they exceed a sequence. How
pieces fit together depends on their lengths alone, so the packing is solved on
the number of pieces of each length. Every piece then finds its sequence by its
rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.common import write_parquet
from .bins import pack_lengths
from .corpus import SLICE, read_corpus

#: Stands between words that are tokenised together, and is itself one token.
MARK = b"\x01"
#: Words of a generation whose ids a Python worker remembers, and the longest such word.
REMEMBERED, LONGEST = 60_000, 64
#: How a common kind of tokenizer reads text: composed, in lower case, and cut by this pattern before its merges.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of printable ASCII and Latin-1 letters, for which Python's lower case and this pattern do the same.
PLAIN = re.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PARTS = re.compile(PATTERN.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))
PIECE = ["id", "piece", "start", "length", "ids_crc32", "ids"]


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins text across white space.

    Most words of a corpus are repeats, so each word is tokenised once and its
    ids are remembered as bytes (little-endian, four a token). When enough words
    are known, they become the older generation; of that, only words that are
    met again before the next change stay.

    If the tokenizer cuts words by ``PATTERN``, new plain words are cut here and only
    their new parts go through its merges, which costs a tenth of tokenising the word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}
        self.mark, = self._encode([MARK.decode()])[0]
        self.merges, self.parts, self.letters = self.tokenizer.model, {}, self._byte_letters()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _byte_letters(self) -> dict[int, str] | None:
        """How the merges spell each Latin-1 letter, or None if this tokenizer cuts words in another way."""
        from tokenizers.pre_tokenizers import ByteLevel

        kind = json.loads(self.tokenizer.to_str())
        before = (kind["normalizer"] or {}).get("normalizers", [])
        cuts = (kind["pre_tokenizer"] or {}).get("pretokenizers", [])
        if ([x["type"] for x in before] != NORMALIZERS or before[1]["pattern"] != {"Regex": r"\s+"}
                or [x["type"] for x in cuts] != ["Split", "ByteLevel"] or cuts[0]["pattern"] != {"Regex": PATTERN}
                or (cuts[0]["behavior"], cuts[0]["invert"]) != ("Removed", True)
                or cuts[1]["add_prefix_space"] or cuts[1]["use_regex"] or kind["post_processor"]
                or any("<|" not in x["content"] for x in kind["added_tokens"])):
            return None
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        return {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def _plain(self, word: str) -> bytes:
        """The ids of a plain word from those of its parts."""
        found = []
        for part in PLAIN_PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                spelt = part if part.isascii() else part.translate(self.letters)
                ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.merges.tokenize(spelt)])
            found.append(ids)
        return b"".join(found)

    def _learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), 500):
            part = words[start:start + 500]
            ids, = self._encode([(b" " + MARK + b" ").join(part).decode()])
            ends = np.flatnonzero(ids == self.mark)
            self.known.update(zip(part, (x.tobytes() for x in np.split(ids, ends))))
            self.known.update((w, self.known[w][4:]) for w in part[1:])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        if len(self.parts) > REMEMBERED:
            self.parts = {}
        split = [t.encode().split() for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        missing = {w for words, ids in zip(split, found) if None in ids for w, x in zip(words, ids) if x is None}
        again = missing.intersection(self.older)
        self.known.update(zip(again, map(self.older.get, again)))
        missing -= again
        if self.letters:
            plain = [w for w in missing if len(w) <= LONGEST and PLAIN.fullmatch(w.decode())]
            self.known.update((w, self._plain(w.decode())) for w in plain)
            missing.difference_update(plain)
        odd = [w for w in missing if len(w) > LONGEST or MARK in w]
        own = dict(zip(odd, (x.tobytes() for x in self._encode([w.decode() for w in odd]))))
        self._learn(list(missing.difference(odd)))
        return [b"".join(ids if None not in ids else
                         [x if x is not None else own[w] if w in own else self.known[w] for w, x in zip(words, ids)])
                for words, ids in zip(split, found)]


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words it has learnt."""
    return WordTokenizer(path)


def _pieces(path: str, capacity: int, with_ids: bool):
    """A function from batches of ids and texts to batches of their pieces.

    Each slice of a batch is handed on by itself, since token ids take more room than text.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE)):
                rows, data = [], []
                for row, ids in enumerate(tokenizer_at(path).encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                        data += [own] * with_ids
                row, *numbers = (np.array(column) for column in zip(*rows))
                columns = [part.column(0).take(pa.array(row)), pa.array(numbers[0], pa.int32()),
                           *[pa.array(n, pa.int64()) for n in numbers[1:]]]
                if with_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in data)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(data), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, PIECE[:len(columns)])
    return pieces


def sequence_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: length, first and last rank, first sequence, offset."""
    ranks, slots, sequence = dict.fromkeys(counts, 0), [], 0
    for filling, times in pack_lengths(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, ranks[length], ranks[length] + times - 1, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its token ids and a closing 0; a null or empty text is the 0
    alone. Only documents longer than ``capacity`` are cut, into pieces of that
    length and a last one. Returns the id column, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``ids`` if asked for,
    ``sequence_id`` and ``offset``. The pieces of a sequence follow each other
    without gaps from offset 0. Repeated rows are packed like any others; an
    empty table gives an empty result.

    Only the count of each length, at most ``capacity`` numbers, goes to the
    driver, and only the slots derived from them are broadcast.
    """
    spark = docs.sparkSession
    kind = (f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
            + ", ids array<int>" * with_ids)
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(tokenizer, capacity, with_ids), kind)
    pieces = write_parquet(pieces.withColumn("row", F.monotonically_increasing_id()), None, "token_pieces")
    # The upper bits of a row number are those of the task that wrote the row.
    pieces = pieces.withColumn("part", F.shiftright("row", 33))
    parts = write_parquet(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), None, "piece_counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        sequence_slots(counts, capacity),
        "slot_length long, first_rank long, last_rank long, first_sequence long, offset long")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = pieces.select("row", "length", "part", own.alias("own")).join(before, ["length", "part"]).select(
        "row", "length", (F.col("before") + F.col("own")).alias("rank"))
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                         & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        "row", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "sequence_id", "offset"]
    return pieces.join(placed, "row").select(F.col("id").alias(id_col), *columns)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizers' folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus(spark, data_dir), path, with_ids=False)
