import pytest
from pyspark.sql import functions as F

from reviewflow.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def judged(spark, urls, listed=()):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    keys = spark.createDataFrame([(key,) for key in listed], "key string")
    return {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(rows, keys, RULES).collect()}


def test_parts_rules_and_list(spark):
    expected = {
        "http://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.net/es/1://y": ("x.net", "/es/1://y", "net/es/", "block"),
        "http://spam.org?/a": ("spam.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, expected, ["spam.org", "absent.org", None]) == expected


@pytest.mark.parametrize("share", [0, 3, 50, 97, 100])
def test_cascade_is_exact_for_all_keys(spark, share):
    keys = spark.range(4_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 100 < share).alias("listed"))
    levels = url_filter.build_cascade(keys)
    wrong = keys.where(url_filter.is_listed(F.col("key"), levels) != F.col("listed"))
    assert wrong.count() == 0


def test_lists_too_large_to_send_give_the_same_verdicts(spark, monkeypatch):
    urls = [f"http://h{i}.org/" for i in range(200)]
    listed = [f"h{i}.org" for i in range(0, 200, 3)]
    by_filters = judged(spark, urls, listed)
    monkeypatch.setattr(url_filter, "MAX_FILTER_BITS", 64)
    assert judged(spark, urls, listed) == by_filters
    assert sum(found[3] == "block" for found in by_filters.values()) == len(listed)
