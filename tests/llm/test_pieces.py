"""Segmentations against all cuts of short texts, and exact round trips."""

import os
import random
from array import array

import pytest
from pyspark.sql import functions as F

from ratingkit.llm.lattice import best_cut, best_cuts, edges_into
from ratingkit.llm.pieces import PieceModel, decode_pieces, encode_pieces


def all_cuts(word, pieces):
    if not word:
        return [(0.0, ())]
    return [(pieces[word[:k]][0] + s, pieces[word[:k]][1] + ids) for k in range(1, len(word) + 1)
            if word[:k] in pieces for s, ids in all_cuts(word[k:], pieces)]


def test_best_cuts_match_all_cuts():
    rng = random.Random(9)
    for _ in range(100):
        names = {"a", "b", *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(8))}
        pieces = {p: (-rng.random() * 5, (i,)) for i, p in enumerate(sorted(names))}
        word = "".join(rng.choices("ab", k=rng.randint(1, 10)))
        edges, want = edges_into(word, pieces, 4, None), sorted(all_cuts(word, pieces), reverse=True)
        got = best_cuts(edges, 6)
        assert [round(s, 9) for s, _ in got] == [round(s, 9) for s, _ in want[:6]]
        assert len({ids for _, ids in got}) == len(got) and {ids for _, ids in got} <= {ids for _, ids in want}
        ids, best, second = best_cut(word, pieces, 4, None)
        assert abs(best - want[0][0]) < 1e-9 and tuple(ids) in [i for s, i in want if abs(s - best) < 1e-9]
        assert len(want) == 1 or abs(second - want[1][0]) < 1e-9


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_match_all_cuts_of_the_whole_text(path):
    model = PieceModel(path)
    for text in ("to be", "on it", "a a a", "cat"):
        want = sorted(all_cuts(" " + text, model.pieces), key=lambda c: -c[0])[:5]
        got = model.encode(text, 5)
        assert [round(x["score"], 6) for x in (got, *got["alternatives"])] == [round(s, 6) for s, _ in want]


def test_ids_are_those_of_sentencepiece(path):
    from sentencepiece import SentencePieceProcessor

    model, original = PieceModel(path), SentencePieceProcessor(model_file=path)
    for text in ("the government", "The quick brown fox jumps over the lazy dog, unbelievably often.",
                 "Internationalisierung der Straßenverkehrsordnung", "x = compute_values(data[0], 1234567)",
                 "l'été dernier, nous étions à Besançon", "漢字 \U0001F600", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"):
        assert list(array("i", model.encode(text, 4)["ids"])) == original.encode(text)


TEXTS = [None, "", " ", "Hello  world", " two\n\tlines\r\n ", "▁ under", "漢字 \U0001F600 é é", "x" * 5000, "word " * 20_000,
         "　  nul\x00"]


def test_round_trips(spark, path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string").select(
        "doc_id", encode_pieces(F.col("text"), path).alias("e"))
    model = PieceModel(path)
    got = docs.select("doc_id", "e.*", decode_pieces(F.col("e.ids"), path).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.back == (TEXTS[r.doc_id] or "")
        scores = [r.score, *(a.score for a in r.alternatives)]
        assert scores == sorted(scores, reverse=True) and len(scores) <= 4
        for a in r.alternatives:
            ids = list(r.ids)
            for e in reversed(a.edits):
                ids[e["at"]:e["at"] + e["length"]] = e["ids"]
            assert model.decode(ids) == r.back and ids != list(r.ids)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(encode_pieces(F.col("text"), path)).count() == 0


def test_words_cut_together_are_cut_as_one_by_one(path):
    model, rng = PieceModel(path), random.Random(4)
    words = {" " * rng.choice((1, 1, 1, 2, 5)) + "".join(rng.choices("theandgoé漢\tZ9", k=rng.randint(1, 30)))
             for _ in range(500)} | {" government", "  "}
    model.learn(list(words))
    for word in words:
        ids, score, cost = model.known[word]
        alone = model.word(word)
        assert ids == alone[0] and abs(score - alone[1]) < 1e-6
        assert cost == alone[2] or abs(cost - alone[2]) < 1e-6
