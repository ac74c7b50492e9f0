"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path, such as ``example.net/en/``. Each
URL is expanded into its host suffixes and leading path folders; these
expressions meet the rules in an equi-join on a short hash prefix. Full digests
and the rest of the rule's path are then compared, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import any_column_names, read_corpus

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of the hash prefix that the join compares (32 bits).
PREFIX_DIGITS = 8

#: The rules of the page crawl: verdict and rule.
PAGE_RULES = (("block", "net/"), ("allow", "example.net/en/"),
              ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """Rules given as (verdict, rule) pairs, as a table."""
    pairs = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])
    return spark.range(1).select(F.inline(pairs))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, most)))),
                       lambda i: F.array_join(F.slice(labels, -i, i), "."))


def _folders(path: Column, most: int) -> Column:
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most))),
                       lambda i: F.when(i == 0, F.lit("")).otherwise(
                           F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


@any_column_names
def filter_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns ``verdict`` and ``rule`` (host, then path). A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule decides; of equally long ones the longer host,
    then ``block``. URLs that no rule fits get ``default`` and a null rule. A
    null URL or one without ``://`` has an empty host and path. Input columns
    of the added names are replaced. Repeated URLs are looked up once. An empty
    table gives an empty result.

    URLs are expanded only as deep as the deepest rule, so long URLs cost no
    more than short ones and no rule is missed.
    """
    parsed = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
                              ).drop("rule", "verdict")
    rules = rules.select(
        "verdict", "rule", F.regexp_extract("rule", r"(?s)^[^/]*", 0).alias("rule_host"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("rule_path"))
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256))
    labels, folders = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()

    expressions = (parsed.select("host", "path").where("host != ''").distinct()
                   .withColumn("suffix", F.explode(_suffixes(F.col("host"), labels or 0)))
                   .withColumn("folder", F.explode(_folders(F.col("path"), folders or 0)))
                   .withColumn("url_digest", F.sha2(F.concat("suffix", "folder"), 256)))
    short = lambda c: F.substring(F.col(c), 1, PREFIX_DIGITS)
    fits = expressions.join(rules, (short("url_digest") == short("digest"))
                            & (F.col("url_digest") == F.col("digest"))
                            & F.col("path").startswith(F.col("rule_path")))
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", F.col("rule"))
    best = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        *[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl rules on every page's URL."""
    return filter_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url"),
                       rule_table(spark, PAGE_RULES)).drop("url")
