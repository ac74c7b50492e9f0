"""SentencePiece encoding with the N best segmentations, and decoding.

Texts are cut along the pieces of a model's vocabulary. A BPE model stores the
order in which pieces are merged, and the best segmentation is the one that the
merges lead to. For other models it is the one with the highest sum of scores,
which ranks the runners-up of both. No piece reaches over the start of a word, so the
segmentations of a text are combinations of those of its words: the best one
takes every word's best, and the runners-up differ in the few words where that
costs least.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from .corpus import read_corpus, sliced
from .lattice import PieceScores, best_cut, best_cuts, edges_into, merged_cut

#: Spaces belong to the word after them.
WORD = re.compile(r" +[^ ]*|[^ ]+")
#: Words of a generation that a Python worker remembers, the longest such word, and how many are cut at a time.
REMEMBERED, LONGEST, TOGETHER = 120_000, 64, 2048
Cut = tuple[bytes, float, float]
EDIT = StructType().add("at", IntegerType()).add("length", IntegerType()).add("ids", ArrayType(IntegerType()))
OTHER = StructType().add("score", DoubleType()).add("edits", ArrayType(EDIT))
ENCODED = (StructType().add("ids", ArrayType(IntegerType())).add("score", DoubleType())
           .add("alternatives", ArrayType(OTHER)))


class PieceModel:
    """The vocabulary of a SentencePiece model, for texts with plain spaces.

    A character without a piece of its own becomes its UTF-8 bytes, at a lower
    score than any piece. The sign that models use for a space is such a
    character where it stands in a text, so that decoding gives it back.

    The scores of a BPE model are whole numbers, the negative ranks of its
    merges, and sums of them mean nothing. Its pieces are scored by the logarithm
    of their rank instead, as frequencies fall with it. The ranks are shifted so
    that a piece always scores above the two pieces it can be cut into.

    Most words of a corpus are repeats. When enough are known, they become the
    older generation, of which only words that are met again stay.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.pieces, self.bytes, self.text = {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.text.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                self.pieces[piece.replace("▁", " ")] = (model.get_score(i), (i,))
                self.text.append(piece.replace("▁", " ").encode())
        self.ranks: dict[str, float] = {}
        if all(score.is_integer() for score, _ in self.pieces.values()):
            self.ranks = {piece: -score for piece, (score, _) in self.pieces.items()}
            shift = math.sqrt(max(self.ranks.values())) + 1
            self.pieces = {p: (-math.log(self.ranks[p] + shift), ids) for p, (_, ids) in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.least = min(score for score, _ in self.pieces.values()) - 10
        self.scores = PieceScores(self.pieces, self.longest, self.least)
        # What an id adds to the score of a cut; of a character's bytes only the first counts.
        self.worth = np.zeros(len(self.text))
        for score, (i,) in self.pieces.values():
            self.worth[i] = score
        for byte, i in self.bytes.items():
            self.worth[i] = 0.0 if 0x80 <= byte < 0xC0 else self.least
        self.known: dict[str, Cut] = {}
        self.older: dict[str, Cut] = {}

    def unknown(self, char: str) -> tuple[float, tuple[int, ...]]:
        return self.least, tuple(self.bytes[b] for b in char.encode())

    def word(self, word: str) -> Cut:
        """The ids and score of a word's best cut, and what the second best costs.

        Where other cuts score above the merged one, all others are lowered
        alike until none does.
        """
        ids, best, second = best_cut(word, self.pieces, self.longest, self.unknown)
        cost = best - second
        if self.ranks:
            parts = [self.pieces.get(p) or self.unknown(p) for p in merged_cut(word, self.ranks)]
            merged = [i for _, own in parts for i in own]
            if merged != ids:
                ids, best, cost = merged, sum(score for score, _ in parts), 0.0
        return array("i", ids).tobytes(), best, cost

    def learn(self, words: list[str]) -> None:
        """Cut many words at once, each a space and what follows it, as ``word`` does one by one."""
        words.sort(key=len)
        for part in (words[at:at + TOGETHER] for at in range(0, len(words), TOGETHER)):
            best, second = self.scores.best_two(part)
            ids = self.model.encode([w[1:] for w in part], num_threads=1)
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.fromiter((i for own in ids for i in own), "<i4", ends[-1])
            score = np.add.reduceat(self.worth[flat], ends[:-1])
            cost = np.where(score < best - 1e-9, 0.0, best - second)
            data = flat.tobytes()
            self.known.update(zip(part, zip([data[4 * a:4 * b] for a, b in zip(ends, ends[1:])],
                                            score.tolist(), cost.tolist())))

    def _cuts(self, texts: list[list[str]]) -> list[list[Cut]]:
        """The cuts of all words of some texts."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = {w for words in texts for w in words if w not in self.known}
        again = missing.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        missing -= again
        # The library takes the sign for a space as one, and gives a lone space no id.
        odd = {w for w in missing if len(w) > LONGEST or "▁" in w or w == " "}
        self.learn(list(missing - odd))
        own = {w: self.word(w) for w in odd}
        return [[self.known.get(w) or own[w] for w in words] for words in texts]

    def encode_all(self, texts: list[str], n: int) -> list[dict]:
        """Ids and score of each text's best cut, and the ``n`` - 1 next best as edits of it."""
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        return [self._encoded(words, cuts, n) for words, cuts in zip(split, self._cuts(split))]

    def encode(self, text: str, n: int) -> dict:
        return self.encode_all([text], n)[0]

    def _encoded(self, words: list[str], cuts: list[Cut], n: int) -> dict:
        score, others = sum(c[1] for c in cuts), [(0.0, ())]
        if n > 1 and cuts:
            ends = np.cumsum([len(c[0]) // 4 for c in cuts])
            for i in heapq.nsmallest(n - 1, range(len(cuts)), key=lambda i: cuts[i][2]):
                at, length = int(ends[i]) - len(cuts[i][0]) // 4, len(cuts[i][0]) // 4
                found = best_cuts(edges_into(words[i], self.pieces, self.longest, self.unknown), n)
                ways = [(0.0, ())] + [(found[0][0] - s, ((at, length, ids),)) for s, ids in found
                                      if ids != tuple(array("i", cuts[i][0]))]
                others = heapq.nsmallest(n, ((a + b, x + y) for a, x in others for b, y in ways), key=lambda o: o[0])
        return {"ids": b"".join(c[0] for c in cuts), "score": float(score), "alternatives": [
            {"score": float(score - lost), "edits": [{"at": a, "length": k, "ids": ids} for a, k, ids in sorted(edits)]}
            for lost, edits in others[1:]]}

    def decode(self, ids) -> str:
        return b"".join([self.text[i] for i in ids]).decode(errors="replace")[1:]


@cache
def model_at(path: str) -> PieceModel:
    """The model of this Python process, with the words it has cut."""
    return PieceModel(path)


def encode_pieces(text: Column, model: str, n_best: int = 4) -> Column:
    """``ids``, ``score`` and ``alternatives`` of a text.

    Each alternative has its score and its ``edits``: at ``at`` in the best
    ids, ``length`` ids are replaced by others. A null or empty text has no ids
    and no alternatives; short texts may have fewer than ``n_best`` - 1.
    """
    @F.arrow_udf(ENCODED)
    @sliced
    def encode(texts: pa.Array) -> pa.Array:
        own = model_at(model)
        out = own.encode_all([t or "" for t in texts.to_pylist()], n_best)
        ends = np.cumsum([0, *(len(x["ids"]) // 4 for x in out)]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(x["ids"] for x in out), "<i4"))
        edit = pa.struct({"at": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())})
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(ends, ids), pa.array([x["score"] for x in out], pa.float64()),
            pa.array([x["alternatives"] for x in out],
                     pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(edit)})))],
            ["ids", "score", "alternatives"])
    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of a list of ids; null ids give an empty text."""
    @F.arrow_udf(StringType())
    @sliced
    def decode(lists: pa.Array) -> pa.Array:
        own = model_at(model)
        return pa.array([own.decode(x or []) for x in lists.to_pylist()], pa.string())
    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's best ids and next best cuts, and whether decoding gives the text back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_corpus(spark, data_dir).select("doc_id", "text", encode_pieces(F.col("text"), path).alias("e"))
    return encoded.select("doc_id", "e.*", (decode_pieces(F.col("e.ids"), path) == F.coalesce("text", F.lit("")))
                          .alias("round_trip"))
