"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch with a smallest period: words that far apart are equal, and no
neighbouring word extends it. Runs are found on a grammar of the text, built as in
Re-Pair: passes replace pairs of neighbouring symbols by new ones, more frequent
pairs first, until every text is one symbol. Any run lies across the border of the
pair that first covers it, so each distinct pair is searched once, around its border,
and its runs are copied to all places where the pair was replaced. Runs cut short by
the end of a pair lie within the whole run, which a longer pair gives, and are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Texts are searched together up to this many bytes, and candidates this many at a time: both bound a task's memory.
BYTES_AT_ONCE = 4_000_000
CANDIDATES_AT_ONCE = 2_000_000
PRIME = 2**31 - 1


@dataclass
class Pass:
    """Replaced pairs: symbol ``name`` now covers words ``start`` to ``end``, and its halves meet at ``middle``."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def pair_ranks(symbols: np.ndarray, open_pairs: np.ndarray, repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """A name for each pair of neighbours, and its rank: frequent pairs first, then by a hash; 0 is not to be replaced."""
    if repeated:
        names = pd.factorize(symbols[:-1] * (symbols.max() + 1) + symbols[1:])[0]
        often = np.bincount(names, weights=open_pairs).astype(np.int64)[names]
        open_pairs = open_pairs & (often > 1)
    else:
        names, often = np.arange(len(symbols) - 1), 0
    mixed = (names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(34)).astype(np.int64)
    return names, np.where(open_pairs, (often << 30) + mixed + 1, 0)


def replacement_passes(words: np.ndarray, sizes: np.ndarray) -> Iterator[Pass]:
    """Replace pairs inside each text (``sizes`` words each) until one symbol is left, repeated pairs before all others.

    A pass replaces every pair that outranks the pairs it overlaps, so passes grow
    with the logarithm of the longest text. In a row of one word, every other pair is taken.
    """
    symbols, borders = words, np.arange(len(words) + 1)
    closing = np.zeros(len(words), bool)
    closing[np.cumsum(sizes[sizes > 0]) - 1] = True
    for repeated in (True, False):
        while len(symbols) > 1:
            names, ranks = pair_ranks(symbols, ~closing[:-1], repeated)
            first = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
            level = np.concatenate([[0], ranks[first], [0]])
            peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
            plateau = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ranks))))
            taken = np.flatnonzero(peak[plateau] & ((np.arange(len(ranks)) - first[plateau]) % 2 == 0))
            if not taken.size:
                break
            yield Pass(names[taken], borders[taken], borders[taken + 1], borders[taken + 2])
            symbols, closing = symbols.copy(), closing.copy()
            symbols[taken] = symbols.max() + 1 + pd.factorize(names[taken])[0]
            closing[taken] = closing[taken + 1]
            symbols, closing = np.delete(symbols, taken + 1), np.delete(closing, taken + 1)
            borders = np.delete(borders, taken + 1)


class Stretches:
    """Compares stretches of words by sums of ``word * base ** place`` modulo a prime."""

    def __init__(self, words: np.ndarray, base: int):
        self.powers = np.ones(len(words) + 1, np.int64)
        done, step = 1, base
        while done < len(self.powers):
            part = self.powers[done : 2 * done]
            part[:] = self.powers[: len(part)] * step % PRIME
            done, step = 2 * done, step * step % PRIME
        self.sums = np.concatenate([[0], np.cumsum((words + 1) * self.powers[:-1] % PRIME)])

    def same(self, start: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` equal those ``shift`` words later."""
        here = (self.sums[start + length] - self.sums[start]) % PRIME
        there = (self.sums[start + shift + length] - self.sums[start + shift]) % PRIME
        return here * self.powers[shift] % PRIME == there

    def reach(self, start: np.ndarray, shift: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words, ``most`` at most, are equal ``shift`` apart, from ``start`` on (way 1) or just before it (-1)."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            equal = self.same(start if way > 0 else start - half, shift, half)
            low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
        return low


def border_runs(words: np.ndarray, stretches: Stretches, pairs: Pass) -> Iterator[tuple[np.ndarray, ...]]:
    """``(pair, start, end, period)`` of the runs across the border of each pair, as far as the pair reaches.

    A run of four periods has two of them on one side of the border, so the words next
    to the border and at the far end of those two must repeat; few candidates pass that.
    """
    whole = (pairs.end - pairs.start) // LEAST_REPEATS
    for left, room in ((True, pairs.middle - pairs.start), (False, pairs.end - pairs.middle)):
        periods = np.minimum(whole, room // 2)
        upto = np.cumsum(periods)
        for begin in range(0, int(upto[-1]), CANDIDATES_AT_ONCE):
            flat = np.arange(begin, min(begin + CANDIDATES_AT_ONCE, int(upto[-1])))
            pair = np.searchsorted(upto, flat, side="right")
            period = flat - upto[pair] + periods[pair] + 1
            middle = pairs.middle[pair]
            # Three places that must equal those one period earlier.
            places = (middle, middle - 1, middle - period) if left else (middle + period - 1, middle + period, middle + 2 * period - 1)
            for i in range(3):
                hit = words[places[i]] == words[places[i] - period]
                pair, period, places = pair[hit], period[hit], tuple(p[hit] for p in places)
            earlier = places[0] - period
            ahead = stretches.reach(earlier, period, pairs.end[pair] - places[0], 1)
            back = stretches.reach(earlier, period, earlier - pairs.start[pair], -1)
            start, end = earlier - back, places[0] + ahead
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            yield pair[long], start[long], end[long], period[long]


def runs_of_passes(words: np.ndarray, sizes: np.ndarray, stretches: Stretches) -> Iterator[np.ndarray]:
    """Rows ``start, end, period`` of the runs of every replaced pair, at each place where it was replaced."""
    for replaced in replacement_passes(words, sizes):
        names, first = np.unique(replaced.name, return_index=True)
        distinct = Pass(names, replaced.start[first], replaced.middle[first], replaced.end[first])
        order = np.argsort(replaced.name, kind="stable")
        places, begin = replaced.start[order], np.searchsorted(replaced.name[order], names)
        copies = np.diff(np.append(begin, len(places)))
        for pair, start, end, period in border_runs(words, stretches, distinct):
            each = np.repeat(np.arange(len(pair)), copies[pair])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(copies[pair]) - copies[pair], copies[pair])
            moved = places[begin[pair[each]] + nth] - distinct.start[pair[each]]
            yield np.stack([start[each] + moved, end[each] + moved, period[each]])


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs as rows ``start, end, period``, sorted, of texts whose word numbers follow one another in ``words``.

    Of one stretch the smallest period counts; of one period the longest stretch.
    Every run is compared word by word, and a clash of hashes starts anew with another base.
    """
    for base in count(1_000_003, 2):
        found = np.concatenate([np.empty((3, 0), np.int64), *runs_of_passes(words, sizes, Stretches(words, base))], axis=1)
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        found = found[:, np.append(True, (np.diff(found[:2]) != 0).any(axis=0))[: found.shape[1]]]
        found = found[:, np.lexsort((-found[1], found[0], found[2]))]
        reached = found[1] + found[2] * (len(words) + 1)
        found = found[:, reached > np.append(-1, np.maximum.accumulate(reached))[:-1]]
        if all(np.array_equal(words[s + p : e], words[s : e - p]) for s, e, p in found.T):
            return found[:, np.lexsort((found[2], found[0]))]


def mark_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Per text the number of runs; all runs as ``start, length, period`` within their text; the texts without repeats."""
    split = [text.split() for text in texts]  # at ASCII blanks alone
    sizes = np.array([len(words) for words in split], np.int64)  # whole numbers without any text too
    starts = np.cumsum(sizes) - sizes
    flat = np.fromiter(chain.from_iterable(split), object, int(sizes.sum()))
    start, end, period = find_runs(pd.factorize(flat)[0].astype(np.int64), sizes)
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    short = [b" ".join(compress(words, kept[s : s + len(words)])) for words, s in zip(split, starts)]
    text = np.searchsorted(starts + sizes, start, side="right")
    return np.bincount(text, minlength=len(texts)), np.stack([start - starts[text], end - start, period]), short


def grouped(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in groups of bounded size; a longer text is a group of its own."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py())
        held += len(group[-1])
        if held >= BYTES_AT_ONCE:
            yield group
            group, held = [], 0
    yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    ``runs`` holds ``start`` (word number), ``length`` and ``period`` of each run of 6
    words and 4 periods at least, by start, then period. ``collapsed`` is the text's words
    without those that a run repeats, joined by blanks. A null text counts as empty and
    has no runs; texts of any length are searched whole. Repeated rows stay, other columns go.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def marked(texts: pa.Array) -> pa.Array:
        counts, runs, short = zip(*map(mark_runs, grouped(texts)))
        fields = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs, axis=1)], ["start", "length", "period"])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), fields)
        return pa.StructArray.from_arrays([lists, pa.array(list(chain.from_iterable(short)), pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", marked(text).alias("marked")).select("doc_id", "marked.*")
