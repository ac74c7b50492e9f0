"""Repeated lines and passages in small made-up corpora."""

import random

import numpy as np

from ratingkit.llm.line_dedup import drop_repeated_lines, line_chunks
from ratingkit.llm.passage_dedup import anchors, drop_repeated_passages, repeated_passages, stretches, word_hashes

rng = random.Random(11)


def sentence(n=9):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)).capitalize() + "."


def test_chunks_join_to_the_text_and_resist_shifts():
    shared = [sentence() for _ in range(40)]
    a, b = "\n".join(shared), "\n".join(["new first line", "another", *shared, ""])
    assert "\n".join(line_chunks(a)) == a and "\n".join(line_chunks(b)) == b
    assert len(set(line_chunks(a)) - set(line_chunks(b))) <= 2
    assert line_chunks(None) == [""]


def test_repeated_line_chunks_go_and_the_first_stays(spark):
    shared = [sentence() for _ in range(40)]
    rows = [(i, "\n".join([f"{sentence()}", *shared, f"{sentence()}"]), "x") for i in (4, 2, 9)]
    rows += [(5, "\n".join(sentence() for _ in range(30)), "x"), (6, None, "x"), (7, "", "x"), (8, "\n\n\n\n", "x"),
             (10, "\n\n\n\n", "x"), (None, rows[0][1], "x"), (5, "one line", "x"), (11, "one line", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_chunks string").repartition(3)
    got = drop_repeated_lines(docs).collect()
    assert len(got) == len(rows)
    texts = {(i, t) for i, t, _ in rows}
    untouched = {(r.doc_id, r.text) for r in got if not r.removed_chunks}
    assert untouched == {(i, t) for i, t in texts if i not in (4, 9, None)}
    for r in got:
        if r.removed_chunks:
            original = next(t for i, t in texts if i == r.doc_id)
            assert sum(map(len, r.removed_chunks)) > 0.6 * len(original)
            kept = set(r.text.split("\n")) if r.text else set()
            gone = {x for c in r.removed_chunks for x in c.split("\n")}
            assert kept | gone == set(original.split("\n"))
            assert gone <= set(shared) | ({original.split("\n")[0], original.split("\n")[-1]} if r.doc_id is None else set())


def test_short_runs_of_lines_go_whole(spark):
    runs = [[sentence() for _ in range(n)] for n in (2, 3, 5, 20)]
    rows = [(10 * k + i, "\n".join([sentence(), *run, sentence()])) for k, run in enumerate(runs) for i in (1, 2)]
    twice = "\n".join([sentence()] * 2)
    rows += [(50, f"{twice}\n{twice}"), (51, f"{sentence()}\n\n}}\n}}"), (52, f"{sentence()}\n\n}}\n}}")]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:8]:
        lines, run = text.split("\n"), "\n".join(runs[i // 10])
        assert got[i].text == (text if i % 10 == 1 else f"{lines[0]}\n{lines[-1]}")
        assert got[i].removed_chunks == ([] if i % 10 == 1 else [run])
    assert got[50].text == twice and got[51].removed_chunks == got[52].removed_chunks == []


def test_words_and_spans():
    text = 'He said: "No." v1.2 is out!! Yes\nnext... line'
    assert len(word_hashes(text)) == 10 and len(word_hashes(None)) == len(word_hashes("")) == 0
    assert (word_hashes("İs THIS, it?") == word_hashes("İs this it")).all()
    cut = [text[a:b] for a, b in repeated_passages(text, [2, 4, 14], 2)]
    assert cut == ['said: "No." v1.', "Yes\nnext... "]
    assert repeated_passages(text, [0, 5, 8, 12, 16], 2) == [(0, len(text))]


def test_equal_stretches_have_equal_anchors():
    words = sentence(200).split()
    a, b = " ".join(words), " ".join(["before", *words[50:70], "after", *words[:15]])
    (found, starts), (others, _) = anchors(word_hashes(a), 20), anchors(word_hashes(b), 20)
    own = np.searchsorted(starts, 50, "right") - 1
    assert found[own] in others and len(found) < 50
    numbers, digests = stretches(a, [2 * own + 1], 20)
    _, same = stretches(b, [2 * k + 1 for k in range(len(others))], 20)
    assert (digests[list(numbers).index(50 * 20)] == same).all(axis=1).any()
    together, _ = stretches(a, [2 * own], 20)
    assert list(together) == [numbers[0] + len(numbers) - 1]
    assert len(anchors(word_hashes("too short"), 20)[0]) == 0


def test_passages_within_long_sentences_go_to_the_word(spark):
    shared = [sentence(n)[:-1].lower() for n in (20, 61, 19)]
    rows = [(10 * k + i, f"{sentence(5)[:-1]} {p} {sentence(30)}") for k, p in enumerate(shared) for i in (1, 2)]
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        want = text.replace(shared[i // 10] + " ", "") if i in (2, 12) else text
        assert got[i].text == want and len(got[i].removed_spans) == (i in (2, 12))


def test_repeated_passages_go_with_their_offsets(spark):
    passage = " ".join(sentence() for _ in range(7))
    boilerplate = sentence(8)
    rows = []
    for i in (3, 1, 8, 6):
        copy = passage.upper().replace(" ", "  ") if i == 8 else passage
        rows.append((i, f"{sentence()} {sentence()}\n{boilerplate}\n{sentence(4)[:-1]} {copy} {sentence()}"))
    rows += [(20, None), (21, ""), (22, " ".join(sentence() for _ in range(20))), (23, "word " * 30_000),
             (24, boilerplate), (None, rows[0][1]), (22, "other text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = drop_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        original = next(t for i, t in rows if i == r.doc_id and (i != 22 or (t in (r.text, None))))
        left = original
        for span in reversed(r.removed_spans):
            left = left[:span.start] + left[span.end:]
        assert left == r.text
        tail = passage.split(". ")[-1].lower()
        if r.doc_id in (3, 6, 8):
            assert len(r.removed_spans) == 1 and boilerplate in r.text
            assert tail not in r.text.lower().replace("  ", " ") and original.endswith(r.text[-40:])
        elif r.doc_id is not None:
            assert r.removed_spans == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(docs).count() == 0 and drop_repeated_passages(docs).count() == 0
