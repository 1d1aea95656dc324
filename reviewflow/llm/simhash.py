"""Near-duplicate documents by SimHash, linked with Burkhard-Keller trees.

Two documents are linked when their 64-bit fingerprints differ in at most
``distance`` bits. Fingerprints within that distance agree on all but
``distance`` of eight 8-bit blocks, whichever those are. So every distinct
fingerprint goes into one shard for each choice of blocks left out, keyed by
its remaining bits. A shard can't outgrow ``2 ** (8 * distance)`` fingerprints
(65,536 for 2 bits), however many documents there are, and no link is lost.
Each shard becomes one tree, whose children hang on edges named by their
Hamming distance to the parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewflow.operators.components import connected_components

HASH_SEED = 42
BLOCKS = 8
# Hashes whose bits are counted together, and pairs of a search held at once: both bound a task's memory.
HASHES_AT_ONCE = 100_000
PAIRS_AT_ONCE = 4_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """The majority bits of the hashes of all word shingles, repeats included; 0 without words.

    ``bytes.lower`` changes A-Z alone and ``bytes.split`` cuts at ASCII blanks alone.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", fingerprint(text).alias("fingerprint"))


def grow_trees(points: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert every point into the tree of its shard, all trees one level at a time.

    ``root[i]`` is the index of the first point of point i's shard. Returns the
    edges, sorted, as ``parent * 65 + distance``, and the child at each.
    """
    edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    waiting = np.flatnonzero(root != np.arange(len(points)))
    at = root[waiting]
    while waiting.size:
        edge = at * 65 + np.bitwise_count(points[waiting] ^ points[at])
        taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(taken)
        children.append(waiting[first])
        at = waiting[first][which]
        waiting, at = waiting[waiting != at], at[waiting != at]
    order = np.argsort(np.concatenate(edges))
    return np.concatenate(edges)[order], np.concatenate(children)[order]


def search_trees(points: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indices of points in one shard that lie within ``radius``, each pair once."""
    edges, children = grow_trees(points, root)
    if not edges.size:
        return
    largest = int(np.bincount(root).max())
    step = max(1, PAIRS_AT_ONCE // largest)
    for start in range(0, len(points), step):
        query = np.arange(start, min(start + step, len(points)))
        node = root[query]
        query, node = query[node < query], node[node < query]
        while query.size:
            distance = np.bitwise_count(points[query] ^ points[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            found = []
            for edge in (distance + shift for shift in range(-radius, radius + 1)):
                wanted = node * 65 + edge
                place = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
                # A child was inserted after its parent, so nothing below it comes before it.
                hit = (edges[place] == wanted) & (edge > 0) & (edge < 65) & (children[place] < query)
                found.append((query[hit], children[place[hit]]))
            query, node = (np.concatenate(side) for side in zip(*found))


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked points a common label, the smallest index that they reach; labels of labels are final."""
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each shard (a list of distinct fingerprints) the links from its members to one member of their group.

    Groups are joined up inside the shard, so it gives fewer links than it has members.
    """
    for batch in batches:
        lists = batch.column(0)
        points = lists.flatten().to_numpy(zero_copy_only=False)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        root = np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int64)
        label = np.arange(len(points))
        for left, right in search_trees(points.view(np.uint64), root, radius):
            label = merge_labels(label, left, right)
        linked = label != np.arange(len(points))
        yield pa.RecordBatch.from_arrays([pa.array(points[linked]), pa.array(points[label[linked]])], ["left", "right"])


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links that join up all ``fingerprint`` values within ``distance`` bits of each other."""
    masks = []
    for left_out in combinations(range(BLOCKS), distance):
        mask = reduce(lambda kept, block: kept & ~(0xFF << (8 * block)), left_out, 2**64 - 1)
        masks.append(mask - 2**64 if mask >= 2**63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks)])
    shards = (
        distinct.select("fingerprint", F.explode(keys).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    links = shards.select("members").mapInArrow(lambda batches: link_shards(batches, distance), "left bigint, right bigint")
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of documents joined by links of near fingerprints.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row, repeated rows included. ``component_id`` is the smallest
    doc_id of the group. Null and empty texts have fingerprint 0 and are linked
    like any other. A null doc_id never names a group unless all of its ids are null.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay: of each group, the document with the smallest doc_id.

    An id stays if any of its rows does. Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    dropped = groups.groupBy("doc_id").agg(first.alias("first")).where("not first").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
