"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors again and again at the middle of a random projection. Vectors near a cut go to both sides.
In its leaves, vectors are compared all with all, by cosine in double precision. Similar vectors rarely part in
every tree: trees are added until a trial on made-up pairs, which are just similar enough, finds nearly all.

Cuts are fitted on a bounded sample (SAMPLE); further levels, which large tables need, cut at the sample's middle. Vectors too
close together to be parted stay in a large leaf, whose parts are compared by several tasks. A pair that shares several leaves counts in
one of them, so links are counted without listing pairs; a leaf only lists which group each vector belongs to.

Equal vectors are one in all this and link with each other.

Edge cases: vectors that are null, zero, or hold a null or non-finite component link with nothing; vectors
link only with others of their own length; rows with a null or repeated key are rows like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwright.llm.components import components
from shipwright.llm.vector_search import usable
from shipwright.session import stored

SIMILAR = 0.9
#: Vectors that cuts are fitted on, at most; vectors that a leaf should hold; and those that one task compares, at most.
SAMPLE, LEAF, TOGETHER = 16_384, 1024, 4096
#: Distance from a cut within which vectors go to both sides, as a share of what two barely similar vectors differ by in a projection.
SPILL = 0.35
#: Share of barely similar pairs that the trees must find in the trial, and the most trees and levels.
FOUND, TREES, LEVELS = 0.995, 64, 48


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1 in double precision, however large or small."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Tree:
    """A direction per level, the fitted cuts of the upper levels (one per node), and the common cut of each level."""

    directions: np.ndarray
    cuts: list[np.ndarray]
    middles: np.ndarray
    margin: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a unit vector is in."""
        rows, nodes, sides = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), vectors @ self.directions
        for level in range(self.directions.shape[1]):
            cut = self.cuts[level][nodes] if level < len(self.cuts) else self.middles[level]
            off = sides[rows, level] - cut
            left, right = off <= self.margin, off > -self.margin
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([nodes[left] * 2, nodes[right] * 2 + 1])
        return rows, nodes


def grow(sample: np.ndarray, total: int, seed: int) -> Tree:
    """A tree for ``total`` vectors of which the unit vectors ``sample`` are some."""
    rng = np.random.default_rng(seed)
    width, scale = sample.shape[1], total / len(sample)
    margin = SPILL * np.sqrt((2 - 2 * SIMILAR) / width)
    directions, cuts, middles = [], [], []
    rows, nodes = np.arange(len(sample)), np.zeros(len(sample), np.int64)
    size, shrink = float(total), 0.6
    while size > LEAF and len(directions) < LEVELS:
        direction = rng.normal(size=width)
        direction /= np.linalg.norm(direction)
        sides = sample @ direction
        directions.append(direction)
        middles.append(np.median(sides))
        if size / scale < 32:  # too few of the sample are left in a node to tell its middle
            size *= shrink
            continue
        order = np.lexsort((sides[rows], nodes))
        rows, nodes = rows[order], nodes[order]
        some, first, count = np.unique(nodes, return_index=True, return_counts=True)
        cut = np.full(1 << len(cuts), middles[-1])
        cut[some] = sides[rows[first + count // 2]]
        cuts.append(cut)
        off = sides[rows] - cut[nodes]
        left, right = off <= margin, off > -margin
        rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([nodes[left] * 2, nodes[right] * 2 + 1])
        size = scale * float(np.median(np.unique(nodes, return_counts=True)[1]))
    return Tree(np.array(directions).reshape(-1, width).T, cuts, np.array(middles), margin)


def forest(sample: np.ndarray, total: int) -> list[Tree]:
    """Trees enough to find FOUND of the pairs with the least similarity."""
    rng = np.random.default_rng(len(sample))
    one = sample[rng.integers(0, len(sample), 2000)]
    other = rng.normal(size=one.shape)
    other -= (other * one).sum(1, keepdims=True) * one
    norm = np.linalg.norm(other, axis=1, keepdims=True)
    other = SIMILAR * one + np.sqrt(1 - SIMILAR ** 2) * other / np.where(norm > 0, norm, 1)
    trees, met = [], np.zeros(len(one), bool)
    while len(trees) < TREES and met.mean() < FOUND:
        trees.append(grow(sample, total, len(trees)))
        (rows, nodes), (others, places) = trees[-1].leaves(one), trees[-1].leaves(other)
        both = np.intersect1d(rows * (1 << LEVELS) + nodes, others * (1 << LEVELS) + places) >> LEVELS
        met[both] = True
    return trees


def compare(leaf: int, vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, links, group) of vectors in a leaf that link with others; if they are of two parts, only across.

    Links are counted unless the pair shares another leaf of a smaller number. A group is named by its first row.
    """
    vectors, across = unit(vectors), parts.min() != parts.max()
    linked = np.empty((len(vectors), len(vectors)), bool)
    for at in range(0, len(vectors), 512):
        linked[at:at + 512] = vectors[at:at + 512] @ vectors.T >= SIMILAR
    np.fill_diagonal(linked, False)
    if across:
        linked &= parts[:, None] != parts
    some = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(some, some)]
    if not len(some):
        return some, some, some
    row = np.repeat(np.arange(len(some)), [len(leaves[i]) for i in some])
    held = np.concatenate([leaves[i] for i in some])
    row, held = row[held < leaf], held[held < leaf]
    _, column, count = np.unique(held, return_inverse=True, return_counts=True)
    shared = np.zeros(linked.shape, bool)
    for at in range(0, len(count), 2048):
        mine = (column >= at) & (column < at + 2048)
        inside = np.zeros((len(some), min(2048, len(count) - at)), np.float32)
        inside[row[mine], column[mine] - at] = 1
        shared |= inside @ inside.T > 0
    links = (linked & ~shared) @ copies[some]
    group = np.full(len(some), -1)
    for i in range(len(some)):
        new = np.array([i]) if group[i] < 0 else np.array([], int)
        while len(new):
            group[new] = i
            new = np.flatnonzero(linked[new].any(0) & (group < 0))
    return some, links, some[group]


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept): how many other rows each links with, and the least key that links lead to."""
    held = rows.select(F.col(key).alias("id"), F.when(usable(F.col(vector)), F.col(vector)).alias("v"))
    distinct = held.filter("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")

    totals = {r["width"]: r["n"] for r in nodes.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n")).limit(1000).collect()}  # vectors of rarer lengths are compared without trees
    sample = nodes.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE).toArrow()["v"].to_pylist()
    trees = {w: forest(unit(np.array([v for v in sample if len(v) == w])), n) for w, n in totals.items() if n > LEAF and any(len(v) == w for v in sample)}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["v"].to_pylist()
            widths = np.array([len(v) for v in vectors], int)
            leaves = [[] for _ in vectors]
            for width in np.unique(widths):
                mine = np.flatnonzero(widths == width)
                points = unit(np.array([vectors[i] for i in mine]))
                for number, tree in enumerate(trees.get(width, [])):
                    for row, leaf in zip(*(x.tolist() for x in tree.leaves(points))):
                        leaves[mine[row]].append((number << LEVELS) + leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x or [0] for x in leaves], pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    kind = nodes.schema["v"].dataType.simpleString()
    nodes = stored(nodes.mapInArrow(placed, f"v {kind}, copies long, least {nodes.schema['least'].dataType.simpleString()}, node long, leaves array<long>"), "placed")
    inside = nodes.select(F.size("v").alias("width"), F.explode("leaves").alias("leaf"), "node", "v", "copies", "leaves")
    sizes = inside.groupBy("width", "leaf").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.when(F.col("size") > TOGETHER, F.ceil(F.col("size") * 2 / TOGETHER)).otherwise(1)
    inside = inside.join(sizes, ["width", "leaf"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", "leaf"), F.col("parts")))
    inside = inside.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")

    def links(keys: tuple, table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        found, n, group = compare(
            keys[1].as_py(), np.array(table["v"].to_pylist()), table["copies"].to_numpy(), [np.array(x) for x in table["leaves"].to_pylist()],
            table["part"].to_numpy())
        return pa.table({"node": node[found], "links": pa.array(n, pa.int64()), "group": node[group]})

    found = stored(inside.select("width", "leaf", low, high, "part", "node", "v", "copies", "leaves").groupBy(
        "width", "leaf", "low", "high").applyInArrow(links, "node long, links long, group long"), "links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.filter("node != `group`").select(F.col("group").alias("a"), F.col("node").alias("b")).distinct())
    named = nodes.select("node", "v", "copies", "least").join(linked, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = held.join(named, "v", "left")
    component = F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
