"""Secrets in texts: fixed patterns, and strings that look random.

The patterns find assigned passwords, access keys and long hex strings. For
everything else, two character Markov models, one of random strings and one of
ordinary identifiers, are compared by the log of their likelihood ratio. They
also find a key between the ordinary words of a path or a name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.running import hash_position

# In the order in which kinds are listed at one start.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_RANDOM = 6, 20, 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST_RANDOM},}}")
LETTER = re.compile(r"[A-Za-z]")
SEPARATOR = re.compile(r"[/_-]")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
PLACE = {char: i for i, char in enumerate(ALPHABET)}
# Bounds of the training sample.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_RANDOM = 4_000
# The mean log ratio per character pair from which a whole string counts as random.
THRESHOLD = 1.2
# A stretch counts as random if its log ratios, each less DRIFT, add up to EVIDENCE. Held-out names stay below 9, and
# 99 of 100 held-out keys of 16 letters and digits pass 30.
DRIFT = 0.6
EVIDENCE = 15.0
# A key with separators of its own can lose the part before the first or after the last one.
SHORTEST_PART = 12
# Strings without letters are dates, card or phone numbers unless they are this long.
LONG_NUMBER = 20


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, random_strings: int = SAMPLE_RANDOM) -> DataFrame:
    """``(sample, random)``: identifiers made of the words of some documents, and digests, which are random by nature.

    A hash of ``doc_id`` chooses about ``documents`` of them. Words next to a digit are left out, since they may be what is looked for.
    Both kinds come in all usual writings: snake, kebab and camel case, constants,
    paths and dated names; base 16, 36 in either case, and 64 with either pair of signs.
    """
    chosen = docs.where(hash_position("doc_id") * docs.count() < documents)
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])([A-Za-z]{2,})(?![A-Za-z0-9])"), F.lit(1))
    names = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(3)), lambda i: F.slice("words", i, 3))
    name = F.lower(F.array_join("name", "_"))
    camel = F.array_join(F.transform("name", F.initcap), "")
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.hash("name"), F.lit(10_000))).cast("string")
    written = F.array(name, F.upper(name), F.translate(name, "_", "-"), F.translate(name, "_", "/"), camel, F.concat_ws("/", day, name))
    ordinary = (
        chosen.select(words.alias("words"))
        .select(F.explode(names).alias("name"))
        .select(F.explode(written).alias("sample"), F.lit(False).alias("random"))
    )
    digests = docs.sparkSession.range(random_strings).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    base_36 = F.concat(*[F.conv(F.substring("digest", start, 16), 16, 36) for start in (1, 17, 33)])
    base_64 = F.rtrim(F.base64(F.unhex("digest")), F.lit("="))
    writings = F.array("digest", base_64, F.translate(base_64, "+/", "-_"), base_36, F.lower(base_36))
    return ordinary.union(digests.select(F.explode(writings), F.lit(True)))


def train_ratio(samples: DataFrame) -> np.ndarray:
    """For each pair of characters, the log of how much likelier the second follows the first in random strings.

    Pairs that were seen too little lean on how common the second character is by itself.
    Only counts of character pairs come to the driver, at most one per pair and label.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring("sample", i, F.lit(2))))
    counts = samples.where(F.length("sample") > 1).select("random", pair.alias("pair")).groupBy("random", "pair").count()
    table = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in counts.collect():
        if all(char in PLACE for char in row["pair"]):
            table[int(row["random"]), PLACE[row["pair"][0]], PLACE[row["pair"][1]]] += row["count"]
    single = table.sum(axis=1, keepdims=True) + 1
    leaning = len(ALPHABET) * single / single.sum(axis=2, keepdims=True)
    ordinary, random = np.log((table + leaning) / (table + leaning).sum(axis=2, keepdims=True))
    return random - ordinary


def log_ratios(text: str, ratio: np.ndarray) -> np.ndarray:
    """Log likelihood ratio of each character pair; a repeated character tells nothing, as in drawn lines."""
    codes = np.array([PLACE[char] for char in text])
    left, right = codes[:-1], codes[1:]
    return np.where(left != right, ratio[left, right], 0.0)


def rising_stretches(gains: list[float], least: float) -> list[tuple[int, int]]:
    """``(start, end)`` of stretches that add up to ``least`` or more, end exclusive.

    A stretch starts at a low of the running sum, and ends at its peak once the sum has fallen by ``least`` or to where it started.
    """
    found = []
    start = end = 0
    total = peak = 0.0
    for at, gain in enumerate([*gains, float("-inf")], 1):
        total += gain
        if total > peak:
            peak, end = total, at
        elif total <= max(0.0, peak - least):
            if peak >= least:
                found.append((start, end))
            start, total, peak = at, 0.0, 0.0
    return found


def random_parts(run: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of what looks random in a run of key characters: all of it, or stretches among ordinary words.

    A stretch grows to the separators around it, since the ends of a key may look ordinary. Plain numbers are never random.
    """
    if run.isdigit():
        return []
    ratios = log_ratios(run, ratio)
    if ratios.mean() > THRESHOLD and (len(run) >= LONG_NUMBER or LETTER.search(run)):
        return [(0, len(run))]
    cuts = [-1, *(m.start() for m in SEPARATOR.finditer(run)), len(run)]
    parts: list[tuple[int, int]] = []
    for first, last in rising_stretches((ratios - DRIFT).tolist(), EVIDENCE):
        # A pair ends one character after it starts; separators at the ends belong to the words beside the key.
        start = cuts[bisect_right(cuts, first) - 1] + 1
        end = cuts[bisect_left(cuts, last)]
        if parts and start < parts[-1][1]:
            start = parts.pop()[0]
        parts.append((start, end))
    return [(start, end) for start, end in parts if end - start >= SHORTEST_PART and LETTER.search(run, start, end)]


def blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with blanks in place of the spans, which may overlap."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        parts += [text[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(text: str, ratio: np.ndarray) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, end exclusive, by start and then kind.

    What a pattern has caught is not judged again, and plain numbers never.
    """
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(blanked(text, spans)):
        spans += [(m.start() + start, m.start() + end, "random") for start, end in random_parts(m[0], ratio)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``start, end, kind``, for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; null and empty texts have no secrets.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text or "", ratio)] for text in texts], dtype=object
        )

    return docs.select("doc_id", find("text").alias("secrets"))
