"""URL verdicts against a plain loop over all rules."""

import itertools

from ratingkit.llm.url_filter import PAGE_RULES, filter_urls, rule_table

URLS = [None, "", "no scheme", "http://net/", "http://net", "https://A.Example.NET/en/1?x=/de/",
        "https://a.example.net/EN/1", "http://example.com/de", "http://example.com/de/x#f",
        "http://myexample.com/de/x", "ftp://x.org/fr/a://b/c", "http://x.org/fr", "http://x.org:80/fr/",
        "http://a.net?q", "http:///path", "http://deep.org/" + "a/" * 3000, "http://net/",
        "http://a.b.c.shop.io/items/12", "http://shop.io/it"]
RULES = [*PAGE_RULES, ("block", "shop.io/it"), ("allow", "c.shop.io/items/"), ("block", "b.c.shop.io/items/1")]


def judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])
        host, _, path = rest[:end].partition("/")
        path = "/" + path if "/" in rest[:end] else ""
        host = host.lower()
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule), len(rule_host), verdict == "block", rule, verdict))
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_verdicts_match_a_plain_loop(spark):
    urls = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    for rules in (PAGE_RULES, RULES):
        got = filter_urls(urls, rule_table(spark, rules)).collect()
        assert len(got) == len(URLS)
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == judge(URLS[r.page_id], rules), r.url


def test_no_urls_and_no_rules(spark):
    urls = spark.createDataFrame([("http://a.b/c",)], "url string")
    none = rule_table(spark, PAGE_RULES).limit(0)
    assert [r.verdict for r in filter_urls(urls, none).collect()] == ["allow"]
    assert filter_urls(urls.limit(0), rule_table(spark, PAGE_RULES)).count() == 0
