"""The prefix trie of conversations: which opening turns they share, and what sharing them saves.

A node stands for one sequence of opening turns. Its number is a sum of hashes of
its turns and their places, so prefixes of one conversation are running totals.

Totals over a node's subtree are found by centroid decomposition of the forest of
parent edges: each component is split at its centroid, the node whose removal leaves
parts of half the size at most; the total of the centroid's side goes to it and to
every node on its way to the top. A node's amount is held by one conversation that
passes through it, and all nodes above it lie on that conversation's path. So any set of
paths can be summed up by itself, and the sums of all sets of a node add up to its total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longer paths are cut into pieces of this many turns; a task sums up paths with about this many turns at a time.
TURNS_PER_PIECE = 5_000
TURNS_AT_ONCE = 50_000
ROOT = "0-0"


def running_sums(rows: DataFrame, **values: Column) -> DataFrame:
    """Add running totals of ``values`` inside each conversation, by rising ``place``.

    Rows lie in blocks of consecutive places. A block is summed by itself and starts from
    the totals of earlier blocks. Only conversations that cross from one block
    into the next have such totals: no more than there are blocks, so every task gets them.
    """
    rows = rows.withColumns(values)
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(name).alias(name) for name in values])
    before = blocks.select("conv_id", "block", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in values])
    crossing = before.where(F.col(f"{next(iter(values))}_before").isNotNull())
    joined = rows.join(F.broadcast(crossing), ["conv_id", "block"], "left")
    sums = {name: F.sum(name).over(inside) + F.coalesce(f"{name}_before", F.lit(0)) for name in values}
    return joined.withColumns(sums).drop(*[f"{name}_before" for name in values])


def part_of_hash(text: Column, part: int) -> Column:
    """60 bits of a text's SHA-256 as a number."""
    return F.conv(F.substring(text, 1 + 15 * part, 15), 16, 10).cast("decimal(20,0)")


def paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, size)``: the node that each turn leads to, and the code points of its text.

    Turns are sorted in ranges that may end inside a conversation, so one of any length is shared out.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    placed = said.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id",
        F.monotonically_increasing_id().alias("place"),
        F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256).alias("said"),
        F.char_length("text").alias("size"),
    )
    blocks = placed.withColumn("block", F.shiftright("place", 33)).checkpoint()
    deep = running_sums(blocks, depth=F.lit(1).cast("bigint"))
    here = F.sha2(F.concat_ws(":", "depth", "said"), 256)
    summed = running_sums(deep.withColumn("here", here), a=part_of_hash(F.col("here"), 0), b=part_of_hash(F.col("here"), 1))
    above = [F.col(name) - part_of_hash(F.col("here"), i) for i, name in enumerate("ab")]
    number = [F.concat_ws("-", *[part.cast("decimal(38,0)").cast("string") for part in parts]) for parts in ([F.col("a"), F.col("b")], above)]
    return summed.select("conv_id", "depth", number[0].alias("node"), number[1].alias("parent"), "size")


def subtree_sums(parents: list[int], amounts: np.ndarray) -> np.ndarray:
    """The sum of ``amounts`` (one row per node) over each node's subtree, by centroid decomposition.

    Parents come before their children; -1 is none.
    """
    sums = np.zeros_like(amounts)
    tops: dict[int, list[int]] = {}
    component = list(range(len(parents)))
    for node, parent in enumerate(parents):
        component[node] = component[parent] if parent >= 0 else node
        tops.setdefault(component[node], []).append(node)
    waiting = list(tops.values())
    while waiting:
        nodes = waiting.pop()
        top, size = nodes[0], dict.fromkeys(nodes, 1)
        for node in reversed(nodes):
            if 2 * size[node] >= len(nodes):
                centroid = node
                break
            size[parents[node]] += size[node]
        # Every node below the centroid joins the part of the centroid's child above it; the rest stays together.
        side, parts, rest = {centroid: centroid}, {}, []
        for node in nodes:
            if node == centroid:
                continue
            above = side.get(parents[node]) if node != top else None
            if above is None:
                rest.append(node)
            else:
                side[node] = node if above == centroid else above
                parts.setdefault(side[node], []).append(node)
        total = amounts[list(side)].sum(axis=0)
        node = centroid
        while node != top:
            sums[node] += total
            node = parents[node]
        sums[top] += total
        waiting += [part for part in (rest, *parts.values()) if part]
    return sums


def sum_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees that paths form; a path is a list of ``depth, node, leaves, saved``, sorted by depth."""
    numbers, parents, amounts, held = {}, [], [], 0

    def summed() -> pa.RecordBatch:
        sums = subtree_sums(parents, np.array(amounts, np.int64).reshape(-1, 2))
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.string()), *map(pa.array, sums.T)], ["node", "leaves", "saved"])

    for batch in batches:
        for path in batch.column(0):
            above = -1
            for step in path:
                _, node, leaves, saved = step.as_py().values()
                number = numbers.setdefault(node, len(numbers))
                if number == len(parents):
                    parents.append(above)
                    amounts.append([0, 0])
                amounts[number][0] += leaves
                amounts[number][1] += saved
                above = number
            held += len(path)
            if held >= TURNS_AT_ONCE:
                yield summed()
                numbers, parents, amounts, held = {}, [], [], 0
    yield summed()


def roll_up(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, leaves, saved)``: the amounts of ``nodes`` summed over each node's subtree.

    ``steps`` are the nodes of every conversation's path. What lies in later pieces of a long path is added
    to the last node of each earlier piece.
    """
    piece = F.floor(F.col("depth") / TURNS_PER_PIECE).alias("piece")
    held = nodes.select("conv_id", piece, "depth", "node", "leaves", "saved")
    later = Window.partitionBy("conv_id").orderBy(F.col("piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    long = steps.where((F.col("depth") + 1) % TURNS_PER_PIECE == 0).select("conv_id", piece, "depth", "node")
    pieces = held.join(long.select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id", "piece")
    pieces = pieces.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    # A piece without amounts of its own still passes on those of later ones.
    pieces = long.select("conv_id", "piece", F.lit(0).alias("leaves"), F.lit(0).alias("saved")).union(pieces)
    pieces = pieces.groupBy("conv_id", "piece").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = pieces.select("conv_id", "piece", F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved"))
    passed = long.join(below.where("leaves is not null"), ["conv_id", "piece"]).select(held.columns)
    plain = steps.select("conv_id", piece, "depth", "node", F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    # Adding up by step first leaves one entry for each.
    entries = plain.unionByName(held).unionByName(passed).groupBy("conv_id", "piece", "depth", "node")
    entries = entries.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    step = F.struct("depth", "node", "leaves", "saved")
    cut = entries.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list(step)).alias("path")).select("path")
    parts = cut.mapInArrow(sum_paths, "node string, leaves bigint, saved bigint")
    return parts.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends: ``(conv_id, node)``.

    ``turns`` needs ``conv_id``, ``turn`` (of any type that sorts, null first), ``role`` and ``text``,
    both empty where null; turns with equal numbers go by role, then text, and repeated rows are
    turns of their own. ``conversations`` lists every ``conv_id`` once, also those without turns.
    Other columns are ignored, and texts and conversations may have any length.

    A node has its ``node`` number, ``depth``, smallest ``conv_id``, ``parent`` and ``parent_conv_id``
    (null for the root), ``n_convs`` that pass it, ``n_children``, and for its subtree
    ``n_leaves`` and ``saved``: the code points of all repeats of its turns' texts. Without conversations there are no nodes.
    """
    starts = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
                                  F.lit(None).cast("string").alias("parent"), F.lit(0).alias("size"))
    steps = paths(turns).unionByName(starts).checkpoint()
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("size").alias("size"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))
    nodes = nodes.withColumns({
        "leaves": (F.col("n_children") == 0).cast("bigint"),
        "saved": (F.col("n_convs") - 1) * F.col("size"),
    }).checkpoint()
    sums = roll_up(steps.select("conv_id", "depth", "node"), nodes).select("node", F.col("leaves").alias("n_leaves"), "saved")
    # A child's parent may have any number of children, so parents are looked up by Spark's own choice of join.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.drop("leaves", "saved", "size").join(sums, "node").join(parents, "parent", "left")
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return trie, ends
