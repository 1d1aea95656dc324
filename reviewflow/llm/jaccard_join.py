"""Documents linked by the Jaccard similarity of their word shingles, exactly and without comparing all pairs.

Jaccard distance is a metric, so distances to a few pivots tell which documents can't
be near each other. In a corpus nearly all distances are 1, where that says nothing. So the
texts are first parted into neighbourhoods that no link leaves: two sets that differ in few
shingles agree on whole segments, if shingles are dealt to more segments than can differ.

A neighbourhood too large for one task is split by pivots into Voronoi cells and these
by their distance to the pivot. By the triangle inequality a part meets only those
parts that lie within the greatest distance of a link as seen from every pivot.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from reviewflow.operators.components import connected_components
from reviewflow.llm.simhash import merge_labels
from reviewflow.session import new_run_folder

PIVOTS = 4
# A part holds documents up to this many shingles; each document counts for some more, which bounds their number too.
PART_SHINGLES = 2_000_000
DOCUMENT_COST = 500
# Regions of more documents than that are cut again.
REGION_DOCUMENTS = 1_000
COLUMNS_AT_ONCE = 2_048
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F))


def scramble(numbers: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly, each seed in another way."""
    numbers = (numbers ^ np.uint64(seed)) * ODD[0]
    numbers = (numbers ^ (numbers >> np.uint64(32))) * ODD[1]
    return numbers ^ (numbers >> np.uint64(29))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is one shingle, one without words none."""
    words = text.lower().split()  # A-Z alone, at ASCII blanks alone
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    size = len(words) - width + 1
    joined = np.zeros(size, np.uint64)
    for i in range(width):
        joined = joined * ODD[2] + hashes[i : i + size]
    return np.unique(scramble(joined))


def size_classes(percent: int) -> np.ndarray:
    """First set size of each class; the larger of two linked sets lies in the class of the smaller one or in the next."""
    ratio, firsts = max(2, -(-100 // percent)), [1]
    while firsts[-1] < 2**31:
        firsts.append(firsts[-1] * ratio)
    return np.array(firsts)


def segment_keys(shingles: np.ndarray, classes: np.ndarray, percent: int, seed: int) -> np.ndarray:
    """Keys for some segments of a set; linked sets have one in common unless they are equal.

    All sets of a class are dealt to equally many segments. If two differ in ``differing`` of these at most, and
    each keeps the first ``differing + 1`` in an order that depends on the segments alone, then the first one they
    agree on is kept by both. Segments of many shingles come first, since those of few are often shared by chance.
    """
    keys = [np.empty(0, np.uint64)]
    own = int(np.searchsorted(classes, len(shingles), side="right")) - 1
    mixed = scramble(shingles, seed + 1)
    # The next class only matters to sets that a larger one in it may be linked with.
    reaches_next = len(shingles) * 100 >= int(classes[own + 1]) * percent
    for chosen in (own, own + 1) if reaches_next else (own,):
        largest = int(classes[chosen + 1]) - 1
        partner = min(largest, len(shingles) * 100 // percent)
        differing = (100 - percent) * (len(shingles) + partner) // (100 + percent)
        if not differing:
            continue
        most = 2 * (100 - percent) * largest // (100 + percent)
        segments = most + 5 + most // 5
        place = (mixed % np.uint64(segments)).astype(np.int64)
        order = np.argsort(place)
        filled, first, sizes = np.unique(place[order], return_index=True, return_counts=True)
        sums, rank = np.zeros(segments, np.uint64), np.full(segments, 63, np.uint64)
        sums[filled] = np.add.reduceat(scramble(mixed[order], 7), first)
        rank[filled] -= np.minimum(sizes, 63).astype(np.uint64)
        named = scramble(sums + scramble(np.arange(segments, dtype=np.uint64), chosen + 1))
        keys.append(np.sort((rank << np.uint64(58)) | (named >> np.uint64(6)))[: differing + 1])
    return np.concatenate(keys)


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def lists_of(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column of hashes as unsigned arrays."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), ends)[:-1]


def key_links(keyed: DataFrame) -> DataFrame:
    """``(node, low)``: links that join up all nodes with common keys. ``keyed`` has ``region``, ``node`` and ``keys``; a region is never left."""
    rows = keyed.select("region", "node", F.explode("keys").alias("key"))
    lowest = F.min("node").over(Window.partitionBy("region", "key")).alias("low")
    return rows.select("node", lowest).where("node != low").distinct()


def neighbourhoods(links: DataFrame) -> DataFrame:
    """``(node, region)``: nodes joined up by links."""
    return connected_components(links).withColumnRenamed("root", "region")


def links_of_sets(marked: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links by common keys between the nodes that stand for a set each.

    The keys are most of what is moved here, so they go straight to their own kind, under a short hash of their set.
    Only the links found are given the nodes' names. Two sets of one hash would share a neighbourhood, no more.
    """
    short = F.shiftrightunsigned(F.xxhash64("same"), 16)
    links = key_links(marked.select(F.lit(0).alias("region"), short.alias("node"), "keys")).toDF("a", "b")
    names = distinct.where("node is not null").select(short.alias("name"), "node")
    for side in ("a", "b"):
        links = links.join(names.toDF(side, f"node_{side}"), side)
    return links.select("node_a", "node_b")


def distances(shingles: np.ndarray, others: list[np.ndarray]) -> list[float]:
    shared = [np.isin(other, shingles, assume_unique=True).sum() for other in others]
    return [1 - both / (len(shingles) + len(other) - both) for both, other in zip(shared, others)]


def parts_of_regions(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Cut large regions into parts that fit a task: ``members`` with ``part``, and the pairs of parts that must meet.

    Documents near a pivot are linked through it, so parts that lie wholly near one pivot need not meet.
    """
    radius = 1 - percent / 100
    first = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
    chosen = members.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= PIVOTS)
    pivots = chosen.groupBy("region").agg(F.collect_list(F.struct("node", "shingles")).alias("pivots"))

    @F.arrow_udf("array<double>")
    def to_pivots(shingles: pa.Array, regions: pa.Array) -> pa.Array:
        rows = zip(lists_of(shingles), regions)
        return pa.array([distances(own, lists_of(near.values)) for own, near in rows], pa.list_(pa.float64()))

    measured = members.join(pivots, "region").withColumn("far", to_pivots("shingles", "pivots.shingles"))
    near = F.array_position("far", F.array_min("far"))
    ring = F.floor(F.array_min("far") / F.lit(radius))
    cells = measured.select("region", "node", "shingles", "cost", "far", "pivots.node", near.alias("cell"), ring.alias("ring"))
    cells = cells.toDF("region", "node", "shingles", "cost", "far", "pivots", "cell", "ring").checkpoint()
    sizes = cells.groupBy("region", "cell", "ring").agg(F.ceil(F.sum("cost") / PART_SHINGLES).alias("pieces"))
    piece = F.pmod(F.xxhash64("node", F.lit(1)), F.col("pieces"))
    placed = cells.join(sizes, ["region", "cell", "ring"]).withColumn("part", F.concat_ws("-", "cell", "ring", piece))
    spans = placed.groupBy("region", "part").agg(
        F.array(*[F.min(F.get("far", F.lit(i))) for i in range(PIVOTS)]).alias("least"),
        F.array(*[F.max(F.get("far", F.lit(i))) for i in range(PIVOTS)]).alias("most"),
    )
    left, right = (spans.select("region", *[F.col(c).alias(f"{c}_{side}") for c in ("part", "least", "most")]) for side in "ab")
    slack = radius + 1e-9
    gaps = F.zip_with(F.zip_with("least_a", "most_b", lambda x, y: x - y), F.zip_with("least_b", "most_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y))
    apart = F.exists(gaps, lambda gap: gap > slack)
    joined = F.exists(F.zip_with("most_a", "most_b", lambda x, y: F.greatest(x, y)), lambda far: far <= radius - 1e-9)
    never, always = F.coalesce(apart, F.lit(False)), F.coalesce(joined, F.lit(False))
    meetings = left.join(right, "region").where("part_a <= part_b").where(~never & ~always).select("region", "part_a", "part_b")
    return placed.select("region", "node", "shingles", "part", "far", "pivots"), meetings


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), COLUMNS_AT_ONCE):
        some = common[start : start + COLUMNS_AT_ONCE]
        sides = [np.array([np.isin(some, own, assume_unique=True) for own in side], np.float32) for side in (left, right)]
        counts += sides[0] @ sides[1].T
    return counts


def link_meeting(docs: pa.Table, percent: int) -> pa.Table:
    """Links that join up all linked documents of two parts (``side`` 1 and 2) or of one (0)."""
    nodes, side = (docs[name].to_numpy() for name in ("node", "side"))
    sets = lists_of(docs["shingles"].combine_chunks())
    sizes = np.array([len(own) for own in sets], np.int32)
    left, right = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)
    shared = shared_counts([sets[i] for i in left], [sets[i] for i in right]).astype(np.int32)
    whole = sizes[left][:, None] + sizes[right][None, :] - shared
    a, b = np.nonzero(100 * shared >= percent * whole)
    label = merge_labels(np.arange(len(nodes)), left[a], right[b])
    linked = label != np.arange(len(nodes))
    return pa.table({"node": nodes[linked], "low": nodes[label[linked]]})


def region_links(sets: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Links between ``sets`` (``node``, ``shingles``, ``cost``) that join up all linked ones of a region (``region``, ``node``).

    A region that fits a task is compared there at once; only larger ones are cut into parts.
    """
    costs = sets.select("node", "cost").join(regions, "node").groupBy("region").agg((F.sum("cost") > PART_SHINGLES).alias("large"))
    sized = regions.join(costs, "region").checkpoint()
    whole = sets.join(sized.where("not large"), "node").select("region", "node", "shingles", F.lit(0).alias("side"))
    links = whole.groupBy("region").applyInArrow(lambda docs: link_meeting(docs, percent), "node bigint, low bigint")
    large = sized.where("large").select("region", "node")
    return links if large.isEmpty() else links.union(links_of_parts(sets.join(large, "node"), percent))


def links_of_parts(members: DataFrame, percent: int) -> DataFrame:
    """Links that join up all linked documents of each large region."""
    placed, meetings = parts_of_regions(members, percent)
    pivot = F.explode(F.filter(F.arrays_zip("far", "pivots"), lambda p: p["far"] <= 1 - percent / 100 - 1e-9)).alias("p")
    to_pivots = placed.select("node", pivot).select("node", F.col("p.pivots").alias("low"))
    # A part meets itself once and each near part once; a document goes to every meeting of its part.
    sides = F.when(F.col("part_a") == F.col("part_b"), F.array(F.struct(F.col("part_a").alias("part"), F.lit(0).alias("side"))))
    sides = sides.otherwise(F.array(F.struct(F.col("part_a").alias("part"), F.lit(1).alias("side")), F.struct(F.col("part_b").alias("part"), F.lit(2).alias("side"))))
    calls = meetings.select("region", "part_a", "part_b", F.explode(sides).alias("call")).select("region", "part_a", "part_b", "call.*")
    met = placed.join(calls, ["region", "part"]).select("region", "part_a", "part_b", "node", "side", "shingles")
    found = met.groupBy("region", "part_a", "part_b").applyInArrow(lambda docs: link_meeting(docs, percent), "node bigint, low bigint")
    return found.union(to_pivots).where("node != low")


def regions_of(links: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``(node, shingles, cost)`` of all documents that may be linked with another one, and their ``(region, node)``.

    ``links`` join up all documents with a common segment.

    Unrelated documents may share a segment by chance, when a common passage alone fills it. They do so anew each time
    that shingles are dealt to other segments; linked documents always share one. So large regions are cut
    anew until they are small or that no longer halves the pairs inside them.
    """

    @F.arrow_udf("array<bigint>")
    def shingled(texts: pa.Array) -> pa.Array:
        return list_array([shingle_set(text.as_py(), shingle_words) for text in texts])

    def dealt(seed: int) -> Callable[[str], Column]:
        classes = size_classes(percent)
        return F.arrow_udf(lambda sets: list_array([segment_keys(own, classes, percent, seed) for own in lists_of(sets)]), "array<bigint>")

    # Read back from files, so that Spark knows its size: mostly small enough to leave the texts where they are.
    folder = new_run_folder(docs.sparkSession, "neighbourhoods")
    neighbourhoods(links).write.parquet(folder)
    regions = docs.sparkSession.read.parquet(folder)
    sets = docs.join(regions, "node").select("node", shingled("body").alias("shingles"))
    sets = sets.withColumn("cost", F.size("shingles") + DOCUMENT_COST).checkpoint()
    before = math.inf
    for seed in count(1):
        sizes = regions.groupBy("region").agg(F.count(F.lit(1)).cast("double").alias("size")).where(F.col("size") > REGION_DOCUMENTS)
        pairs = sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0
        if not pairs or 2 * pairs >= before:
            return sets, regions
        before, large = pairs, sizes.select("region")
        # Keys take less room than the sets, so they are what is moved.
        keys = sets.select("node", dealt(seed)("shingles").alias("keys"))
        keyed = keys.join(regions.join(large, "region", "left_semi"), "node").select("region", "node", "keys")
        regions = regions.join(large, "region", "left_anti").unionByName(neighbourhoods(key_links(keyed))).checkpoint()


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: groups of documents joined by links of similar shingle sets.

    Two documents are linked if ``percent`` of the distinct shingles that either has are in both. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored, and texts of any length are read whole.
    One row per input row, repeated rows included. ``component_id`` is the smallest doc_id of the group.
    Null texts and those without words have no shingles and are linked with nothing. A row without
    doc_id is in the group of the texts equal to its own, and in none if they have no doc_id either.
    """
    classes = size_classes(percent)

    @F.arrow_udf("struct<n_shingles: bigint, same: binary, keys: array<bigint>>")
    def described(texts: pa.Array, named: pa.Array) -> pa.Array:
        sets = [shingle_set(text.as_py(), shingle_words) for text in texts]
        same = [xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets]
        # Keys once for all copies that come together, so that a large group of copies has few rows for each key.
        chosen = {digest: i for i, (digest, has_id) in enumerate(zip(same, named.to_pylist())) if digest and has_id}
        keys = [segment_keys(own, classes, percent, 0) if chosen.get(same[i]) == i else own[:0] for i, own in enumerate(sets)]
        columns = [pa.array([len(own) for own in sets], pa.int64()), pa.array(same, pa.binary()), list_array(keys)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "same", "keys"])

    texts = docs.select(F.col("doc_id").alias("node"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))
    marked = texts.select("node", described("body", F.col("node").isNotNull()).alias("set")).select("node", "set.*").checkpoint()
    # Equal sets are one node, named by the smallest doc_id.
    distinct = marked.where("same is not null").groupBy("same").agg(F.min("node").alias("node")).checkpoint()
    links = region_links(*regions_of(links_of_sets(marked, distinct), texts, shingle_words, percent), percent)
    roots = connected_components(links)
    named = distinct.join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("component_id"))
    # A text without words is a group of its own.
    grouped = marked.drop("keys").join(named, "same", "left")
    alone = F.when(F.col("same").isNull(), F.col("node"))
    return grouped.select(F.col("node").alias("doc_id"), "n_shingles", F.coalesce("component_id", alone).alias("component_id"))
