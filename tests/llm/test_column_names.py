"""Extra columns of any name go through the text operators unchanged."""

import pytest

from ratingkit.llm.line_dedup import drop_repeated_lines
from ratingkit.llm.near_dedup import drop_near_duplicates
from ratingkit.llm.passage_dedup import drop_repeated_passages
from ratingkit.llm.quality_rules import judge_documents
from ratingkit.llm.url_filter import filter_urls, rule_table

NAMES = ["best", "rated_host", "marks", "marked_key", "possible", "key", "cut", "text_metrics", "number", "digest",
         "id", "hash", "suffix", "base", "a.b", "known", "repeated"]
LINES = "\n".join(f"line {i} of a made-up text with some more words {i * i}" for i in range(12))


@pytest.mark.parametrize("operator, added", [
    (drop_repeated_lines, ["removed_chunks"]), (drop_repeated_passages, ["removed_spans"]), (drop_near_duplicates, []),
    (judge_documents, ["kept", "n_words"]),
    (lambda docs: filter_urls(docs, rule_table(docs.sparkSession, [("block", "net/")]), "source"), ["host", "verdict"])])
def test_extra_columns_stay_as_they_are(spark, operator, added):
    rows = [(i, text, "http://x.net/", *[f"{name} {i}" for name in NAMES])
            for i, text in enumerate([LINES, "before\n" + LINES, "short", None])]
    schema = ", ".join(f"`{c}` string" for c in ["text", "source", *NAMES])
    got = operator(spark.createDataFrame(rows, f"doc_id long, {schema}"))
    assert set(got.columns) >= {"doc_id", "text", "source", *NAMES, *added}
    found = {r["doc_id"]: r for r in got.collect()}
    assert set(found) == ({0, 2, 3} if operator is drop_near_duplicates else {0, 1, 2, 3})
    assert all(r[name] == f"{name} {i}" for i, r in found.items() for name in NAMES)
