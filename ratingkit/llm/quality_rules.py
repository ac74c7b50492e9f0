"""Quality rules for documents and for the hosts they come from.

Every document is judged by rules on its own text. The failures are summed per
host, each host's failure rate is shrunk towards the corpus with a beta prior
estimated from all hosts, and a host whose rate stays high takes all of its
documents along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import write_parquet
from .corpus import SPACES, WORD, any_column_names, let, read_corpus

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column, window: int = 8) -> Column:
    """Number of words in ``window``-word runs that occur at least twice, the first included.

    Runs are compared by 64-bit hashes. The hashes are sorted with their
    positions, so equal runs become neighbours; the words they cover are then
    counted once, however the runs overlap.
    """
    def positions(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: F.array_sort(F.transform(
            F.filter(F.transform(r, lambda x, i: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(r, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(r, i + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                       lambda i: F.xxhash64(F.slice(words, i, window)))
    count = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(let(positions(h), covered)))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(count)


def text_metrics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")))
        .cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def fails_rules(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many words in repeated runs."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def host_failure_rates(judged: DataFrame, host_col: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate under the beta prior.

    The prior's mean is the failure rate of the corpus. Its strength follows
    from how much the hosts' rates differ beyond what chance explains: alike
    hosts are pulled together, different ones keep their own rate.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = write_parquet(hosts, None, "host_failures")  # read three times below
    rate = F.col("n_failed") / F.col("n_docs")
    noise = F.col("mean") * (1 - F.col("mean"))
    prior = (hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                       F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n_docs")).alias("inverse"))
             .select("mean", F.greatest(F.lit(1.0), noise / F.greatest(
                 F.col("spread") - noise * F.col("inverse"), F.lit(1e-6)) - 1).alias("strength")))
    mean, strength = prior.select("mean").scalar(), prior.select("strength").scalar()
    return hosts.withColumn("host_failure_rate", (F.col("n_failed") + mean * strength)
                            / (F.col("n_docs") + strength))


@any_column_names
def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                    max_host_failure_rate: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with their metrics and verdict.

    Adds the columns of ``text_metrics``, ``base_failed`` (the document's own
    rules), ``host_failure_rate`` and ``kept``. A document stays if it passes
    its own rules and its host's rate is at most the limit. Documents without a
    host are judged by their own rules alone. Input columns of the same names
    are replaced. An empty table gives an empty result.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "host_failure_rate", "kept"]
    judged = (docs.withColumn("text_metrics", text_metrics(F.col(text_col)))
              .select(*[c for c in docs.columns if c not in added], "text_metrics.*")
              .withColumn("base_failed", fails_rules()))
    rates = host_failure_rates(judged, host_col).select(
        F.col(host_col).alias("rated_host"), "host_failure_rate")
    return (judged.join(rates, F.col(host_col) == F.col("rated_host"), "left").drop("rated_host")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(
                F.col("host_failure_rate") <= max_host_failure_rate, F.lit(True))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict of every document, with ``source`` as its host."""
    return judge_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_failure_rate")
