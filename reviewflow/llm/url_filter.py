"""Exact URL filtering without joins, by a cascade of Bloom filters.

The first filter holds the listed keys. Unlisted keys of the corpus that it
lets through by mistake go into a second filter, listed keys that the second
one holds by mistake into a third, and so on until a filter makes no mistake.
Since all keys of the corpus took part, the answer is exact for each of them:
a key is listed if the first filter that rejects it is one of mistakes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
HASHES = 4
# A filter goes to every task with the plan. Lists whose filter would exceed this are joined instead.
MAX_FILTER_BITS = 2**27


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is a host and a path prefix (``example.com/en/``); it fits the host and all its subdomains.
    """
    rule = verdict = None
    for text in sorted(rules, key=len):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(F.lit(None) if verdict is None else verdict)
    return rule.cast("string"), verdict.cast("string")


def filter_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def build_filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row: the Bloom filter of ``key`` as an array of 64-bit words."""
    places = keys.select(F.explode(F.array(*filter_places(F.col("key"), level, bits))).alias("place"))
    word = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    set_words = places.select(F.floor(F.col("place") / 64).alias("at"), word.alias("word"))
    all_words = keys.sparkSession.range(bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("bigint").alias("word"))
    words = set_words.union(all_words).groupBy("at").agg(F.bit_or("word").alias("word"))
    return words.agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"))


def in_filter(key: Column, level: int, bits: int, words: Column) -> Column:
    tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in filter_places(key, level, bits)]
    return reduce(lambda a, b: a & b, tests)


def build_cascade(keys: DataFrame) -> list[tuple[int, DataFrame]] | None:
    """The filters, as (bits, one-row table), for distinct ``key`` values with ``listed`` true or false.

    None if a filter would be too large to send to every task.
    """
    levels: list[tuple[int, DataFrame]] = []
    open_keys = keys.checkpoint()
    while True:
        inside = len(levels) % 2 == 0  # listed keys on even levels, mistaken unlisted ones on odd levels
        held, others = open_keys.agg(F.count_if(F.col("listed") == inside), F.count_if(F.col("listed") != inside)).first()
        if not held:
            return levels
        bits = 64 * (held * BITS_PER_KEY // 64 + 1)
        if bits > MAX_FILTER_BITS:
            return None
        words = build_filter(open_keys.where(F.col("listed") == inside), len(levels), bits).checkpoint()
        levels.append((bits, words))
        if not others:
            return levels
        open_keys = open_keys.where(in_filter(F.col("key"), len(levels) - 1, bits, words.scalar())).checkpoint()


def is_listed(key: Column, levels: list[tuple[int, DataFrame]]) -> Column:
    """Whether a key of the corpus is listed: the level of the first filter without it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level, (bits, words) in reversed(list(enumerate(levels))):
        answer = F.when(in_filter(key, level, bits, words.scalar()), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(urls: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``urls`` (``page_id``, ``url``).

    The longest fitting rule gives the verdict. Without one, hosts among
    ``listed`` (column ``key``) are blocked, all others allowed. A null url or
    one without ``://`` has an empty host and path.
    """
    parts = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    universe = parts.select(F.col("host").alias("key")).distinct()
    marks = listed.select("key").where("key is not null").withColumn("listed", F.lit(True))
    keys = universe.withColumn("listed", F.lit(False)).unionByName(marks).groupBy("key").agg(F.bool_or("listed").alias("listed"))
    levels = build_cascade(keys)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    if levels is None:
        named = marks.distinct().withColumnsRenamed({"key": "_key", "listed": "_listed"})
        judged = parts.join(named, F.col("host") == F.col("_key"), "left").withColumn("_listed", F.coalesce("_listed", F.lit(False)))
    else:
        judged = parts.withColumn("_listed", is_listed(F.col("host"), levels))
    by_list = F.when(F.col("_listed"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "url", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"))
