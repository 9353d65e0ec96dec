"""Rules against a plain search for the longest one, and the model on addresses it has not seen."""

from __future__ import annotations

from farpoint.llm import url_filter
from farpoint.llm.url_filter import ALLOW, BLOCK, RULES

# Addresses made up for the tests.
ADDRESSES = {
    "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/"),
    "https://A.Example.ORG/en/12?x=/es/": ("a.example.org", "/en/12", "example.org/en/1"),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?q=/": ("example.org", "", None),
    "x://shop.com/de/a#b": ("shop.com", "/de/a", "com/de/"),
    "http://shop.com/fr/http://example.org/es/": ("shop.com", "/fr/http://example.org/es/", "com/fr/"),
    "http://shop.com/de": ("shop.com", "/de", None),
    "http://\nhost.com/de/\n1": ("\nhost.com", "/de/\n1", "com/de/"),
    "example.org/es/": ("", "", None),
    "://": ("", "", None),
    "": ("", "", None),
}


def test_hosts_paths_and_the_longest_rule(spark):
    rows = [(i, url) for i, url in enumerate(ADDRESSES)] + [(99, None), (99, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS host", "'x' AS rule", "2 AS blocked")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    urls = dict(rows)
    for r in found:
        assert (r.host, r.path, r.rule) == ADDRESSES.get(urls[r.id], ("", "", None))
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in (ALLOW, BLOCK)


def test_the_model_judges_addresses_it_has_not_seen(spark):
    def addresses(first: int):
        return [(f"{name}{i}.net", f"/{name}/{i}", float(name == "casino"))
                for i in range(first, first + 60) for name in ("casino", "library")]

    schema = "host string, path string, label double"
    model = url_filter.train(spark.createDataFrame(addresses(0), schema))
    unseen = model.blocked(spark.createDataFrame(addresses(1000), schema)).collect()
    assert all((r.blocked > 0.5) == (r.label == 1.0) for r in unseen)


def test_tables_without_anything_to_learn_from(spark):
    schema = "page_id long, url string"
    assert url_filter.judge_urls(spark.createDataFrame([], schema), RULES).collect() == []
    (row,) = url_filter.judge_urls(spark.createDataFrame([(1, "http://a.net/x")], schema), RULES).collect()
    assert (row.rule, row.verdict) == (None, ALLOW)


def test_labels_given_by_the_caller_are_learnt(spark):
    labelled = spark.createDataFrame([("a.net", "/x", 1.0)], "host string, path string, label double")
    pages = spark.createDataFrame([(1, "http://b.net/y"), (2, "http://a.org/y")], "page_id long, url string")
    found = {r.id: r.verdict for r in url_filter.judge_urls(pages, RULES, labelled).collect()}
    assert found == {1: BLOCK, 2: ALLOW}
