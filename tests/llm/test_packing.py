"""Packing: small cases against the true minimum, and whole tokens of made-up texts."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from ratingkit.llm.bins import pack_lengths
from ratingkit.llm.packing import WordTokenizer, pack_documents


def fewest_bins(items, capacity):
    """Exact minimum over all subsets."""
    @cache
    def best(mask):
        if not mask:
            return 0
        first = mask & -mask
        rest, sub, out = mask ^ first, mask ^ first, 99
        while True:
            chosen = sub | first
            if sum(items[i] for i in range(len(items)) if chosen >> i & 1) <= capacity:
                out = min(out, 1 + best(mask ^ chosen))
            if not sub:
                return out
            sub = (sub - 1) & rest
    return best((1 << len(items)) - 1)


def check(counts, capacity):
    plan = pack_lengths(counts, capacity)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= capacity and times > 0
        for n in filling:
            used[n] += times
    assert used == Counter(counts)
    return sum(t for _, t in plan)


def test_small_cases_reach_the_minimum():
    rng = random.Random(2)
    for _ in range(60):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 10))]
        assert check(Counter(items), 20) == fewest_bins(tuple(items), 20), items


def test_large_counts_waste_almost_nothing():
    rng = random.Random(4)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(30_000))
    total = sum(n * c for n, c in counts.items())
    assert check(counts, 2048) == -(-total // 2048)
    many = {n: c * 1_000_000 for n, c in counts.items()}
    assert check(many, 2048) <= 1.0001 * total * 1_000_000 / 2048
    assert pack_lengths({}, 2048) == []


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [None, "", " \n ", "Hello, world! it's", "a\x01b \x01 c", "é ́x  y　z \x1c q \x85",
         "<|endoftext|> x<|startoftext|>y", "ΑΣ ς İstanbul", "word " * 5000, "x" * 9000, "don't 'll ' s 123 \U0001F600‍",
         "IT'S \"'Tis' Naïve,Été× ÀÖØÞßÿ a÷b 1ª2 <|x ça'll-(42)Straße..."]


def test_words_give_the_tokenizers_own_ids(tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    texts = [t or "" for t in TEXTS]
    own = WordTokenizer(tokenizer)
    for _ in range(2):
        for text, ids in zip(texts, own.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:50]


def test_known_parts_of_new_words_are_not_tokenised_again(tokenizer, monkeypatch):
    own = WordTokenizer(tokenizer)
    ids = own.encode(["Été was (word), 42"])[0]
    monkeypatch.setattr(own, "merges", None)
    assert own.encode(["été WAS (WORD), 42"])[0] == ids


def test_pieces_fill_sequences_and_join_to_documents(spark, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, TEXTS[3])]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tokenizer,
                         capacity=64).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for i, t in enumerate(TEXTS):
        parts = sorted(docs[i], key=lambda r: r.piece)[::2 if i == 3 else 1]
        want = plain.encode(t or "", add_special_tokens=False).ids + [0]
        assert [x for r in parts for x in r.ids] == want
        assert [r.start for r in parts] == list(range(0, len(want), 64))
    assert len(sequences) == -(-sum(r.length for r in got) // 64)


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer).count() == 0
