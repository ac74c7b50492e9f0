"""Document metrics against a plain Python count; host verdicts on made-up hosts."""

import random
import re

from pyspark.sql import functions as F

from ratingkit.llm.quality_rules import host_failure_rates, judge_documents, text_metrics


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    inside = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_metrics_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a " * 9, "# <b> & | \u00a0x\U0001F600"]
    texts += ["".join(rng.choice("ab") + rng.choice(" \n ") for _ in range(rng.randint(1, 60)))
              for _ in range(150)]
    texts.append(" ".join(rng.choice(["one", "two", "three"]) for _ in range(5000)))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", text_metrics(F.col("text")).alias("m")).select("i", "m.*").collect()
    for r in got:
        assert tuple(r)[1:] == counts(texts[r.i]), texts[r.i]


def test_host_rule_rejects_only_bad_hosts(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good, "good", "x") for i in range(40)] + [(100 + i, "short", "bad", "x") for i in range(38)]
    rows += [(200, good, "bad", "x"), (201, good, None, "x"), (202, None, None, "x"), (203, "short", "good", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert len(got) == len(rows)
    assert got[0].kept and got[201].kept
    assert not got[200].kept and not got[200].base_failed
    assert not got[202].kept and got[202].n_words == 0
    assert not got[203].kept


def test_small_hosts_are_pulled_to_the_corpus(spark):
    rows = [("big", i < 100) for i in range(1000)] + [("other", i < 140) for i in range(1000)]
    rows += [("tiny", True)]
    judged = spark.createDataFrame(rows, "source string, base_failed boolean")
    rates = {r.source: r.host_failure_rate for r in host_failure_rates(judged, "source").collect()}
    assert abs(rates["big"] - 0.1) < 0.02 and rates["tiny"] < 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(docs).count() == 0
