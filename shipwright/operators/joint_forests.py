"""Cross-validation of random forests that all grow together.

Tuning needs a forest for every candidate and fold: hundreds of fits, each over nearly the same rows. Here the
rows are binned once, and rows equal in all bins and in the label become one with a count per fold. Then the trees of all forests
grow level by level: a Spark job per level sums up, for each open node, how label and weight spread over the bins, and
the best cut of each node comes back. A last job scores every forest on the fold that it has not seen.

Trees differ from separately fitted forests in their random draws only: each tree weighs rows by Poisson draws, which all candidates share,
and each node tries as many random features as its candidate says. Labels of 0 and 1 are classes: the least
squared error picks the same cuts as Gini impurity does.

Rows travel in blocks, a few to a partition. A partition is read by several tasks, each growing some of the trees: a task holds one block's
working arrays at a time, and adds up the sums of its trees over its blocks. Only what is left to add, between partitions, is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from sys import float_info

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwright.operators.forest import stable_layout
from shipwright.operators.metrics import scores_from_counts
from shipwright.session import checkpointed, stored

#: Distinct rows of a block, at most about.
BLOCK_ROWS = 100_000
#: Blocks of a partition, at most.
TASK_BLOCKS = 8
#: Rows that bins are fitted on, at most. Every row is binned.
SAMPLE = 20_000


@dataclass(frozen=True)
class Growth:
    """What all forests have in common."""
    folds: int
    num_trees: int
    max_depth: int
    seed: int
    min_node_rows: int = 1
    bins: int = 32
    row_share: float = 1.0


class Rows:
    """A block of binned rows, packed by ``in_blocks``. Most bins of a row are the column's commonest; only the others are listed."""

    def __init__(self, block: dict, widths: list[int]):
        codes, label, counts = (np.frombuffer(zlib.decompress(block[c]), t) for c, t in (("codes", np.uint8), ("labels", np.float64), ("counts", np.int64)))
        order = np.argsort(label != 0, kind="stable")  # rows whose label adds nothing to a sum come first
        self.label, self.start = label[order], np.cumsum([0, *widths])
        self.codes = codes.reshape(len(label), -1)[order]
        self.counts = counts.reshape(len(label), -1)[order]
        self.common = np.array([np.bincount(c).argmax() for c in self.codes.T])
        self.row, column = np.nonzero(self.codes != self.common)
        self.bin = self.start[column] + self.codes[self.row, column]

    def draw(self, growth: Growth, tree: int, block: int) -> np.ndarray:
        """How often each row is drawn for a tree, by fold."""
        weight = np.zeros(self.counts.shape)
        held = self.counts > 0
        weight[held] = np.random.default_rng([growth.seed, tree, block]).poisson(self.counts[held] * growth.row_share)
        return weight


class Sample:
    """The rows that a tree has drawn."""

    def __init__(self, rows: Rows, weight: np.ndarray):
        drawn = weight > 0
        listed = drawn[rows.row]
        self.codes, self.start, self.common = rows.codes[drawn], rows.start, rows.common
        self.row, self.bin = (np.cumsum(drawn) - 1)[rows.row[listed]], rows.bin[listed]
        self.weight, self.first = weight[drawn], int((rows.label[drawn] == 0).sum())
        self.sum = (self.weight * rows.label[drawn])[self.first:]
        self.listed_first = int(np.searchsorted(self.row, self.first))
        self.listed_weight = self.weight[self.row]
        self.listed_sum = self.sum[self.row[self.listed_first:] - self.first]

    def spread(self, place: np.ndarray, nodes: int) -> np.ndarray:
        """(2, nodes, bins): weight, and weight times label, of the rows at each node; rows at no node have the place ``nodes``."""
        size, out = self.start[-1], []
        at = (place * size)[self.row] + self.bin
        for at, w, place, total in ((at, self.listed_weight, place, self.weight), (at[self.listed_first:], self.listed_sum, place[self.first:], self.sum)):
            found = np.bincount(at, w, (nodes + 1) * size)[:nodes * size].reshape(nodes, size)
            found[:, self.start[:-1] + self.common] = np.bincount(place, total, nodes + 1)[:nodes, None] - np.add.reduceat(found, self.start[:-1], 1)
            out.append(found)
        return np.array(out)


class Tree:
    """Nodes in the order of growth: the column and last left bin of a cut (-1: none), the left child, and the mean label."""

    def __init__(self, mean: float):
        self.column, self.cut, self.left, self.mean = np.array([-1]), np.array([0]), np.array([0]), np.array([mean])
        self.open = np.array([0])

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The node where each row ends."""
        node, at = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        going, first, flat = np.arange(len(codes)), np.arange(len(codes)) * codes.shape[1], codes.ravel()
        while self.column[0] >= 0 and len(going):
            at = self.left[at] + (flat[first + self.column[at]] > self.cut[at])
            on = self.column[at] >= 0
            if not on.all():
                node[going[~on]] = at[~on]
                going, first, at = going[on], first[on], at[on]
        return node

    def grow(self, cuts: dict[str, np.ndarray]) -> None:
        """Cut open nodes; ``cuts`` are columns as ``best_cuts`` gives them."""
        node, n = self.open[cuts["node"]], len(cuts["node"])
        left = len(self.column) + 2 * np.arange(n)
        self.column[node], self.cut[node], self.left[node] = cuts["column"], cuts["cut"], left
        self.column, self.cut, self.left = (np.append(x, np.full(2 * n, to)) for x, to in ((self.column, -1), (self.cut, 0), (self.left, 0)))
        self.mean = np.append(self.mean, np.column_stack([cuts["left"], cuts["right"]]).ravel())
        self.open = np.sort(np.append(left[cuts["left_open"]], left[cuts["right_open"]] + 1))


def best_cuts(spread: np.ndarray, widths: list[int], tried: int, growth: Growth, draw: list[int]) -> dict[str, np.ndarray]:
    """The cut of each node that lowers the squared error most, among ``tried`` random columns; none for nodes that no cut improves."""
    weight, label = spread
    start = np.cumsum([0, *widths])
    column = np.repeat(np.arange(len(widths)), widths)
    total, sum_ = weight[:, :widths[0]].sum(1)[:, None], label[:, :widths[0]].sum(1)[:, None]

    def left_of(x: np.ndarray) -> np.ndarray:
        run = np.cumsum(x, 1)
        return run - np.append(np.zeros((len(x), 1)), run[:, start[1:-1] - 1], 1)[:, column]

    w, s = left_of(weight), left_of(label)
    order = np.random.default_rng(draw).random((len(weight), len(widths))).argsort(1)
    allowed = np.zeros((len(weight), len(widths)), bool)
    np.put_along_axis(allowed, order[:, :tried], True, 1)
    least = max(growth.min_node_rows, 1) - 1e-6
    ok = allowed[:, column] & (w >= least) & (total - w >= least)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, s ** 2 / w + (sum_ - s) ** 2 / (total - w) - sum_ ** 2 / total, 0)
    best, node = gain.argmax(1), np.arange(len(weight))
    node = node[gain[node, best] > 1e-9 * np.maximum(total[:, 0], 1)]
    b = best[node]
    wl, sl = w[node, b], s[node, b]
    wr, sr = total[node, 0] - wl, sum_[node, 0] - sl
    return {"node": node, "column": column[b], "cut": b - start[column[b]], "left": sl / wl, "right": sr / wr, "left_open": wl > 1, "right_open": wr > 1}


def bin_starts(data: DataFrame, features: list[str], key: str, bins: int) -> list[list[float]]:
    """Where each column's bins after the first start: at its values if they are few, else at quantiles of a bounded sample."""
    total, order = data.count(), F.xxhash64(key)
    low = data.filter(order <= min(2 * SAMPLE * 2 ** 64 // max(total, 1), 2 ** 64 - 1) - 2 ** 63)  # has the sample, and features are worked out for few other rows
    sample = low.orderBy(order, key).limit(SAMPLE).select(*features).toArrow()
    if sample.num_rows < min(SAMPLE, total):  # a few keys hold most rows
        sample = data.orderBy(order, key).limit(SAMPLE).select(*features).toArrow()
    starts = []
    for f in features:
        values = np.sort(sample[f].to_numpy())
        few = np.unique(values)
        if len(few) > bins:
            few = np.unique(values[np.arange(bins) * len(values) // bins])
        starts.append(few[1:].tolist())
    return starts


def binning(data: DataFrame, features: list[str], key: str, bins: int) -> tuple[Bucketizer, list[int]]:
    """A stage that puts the bin of each feature, from 0, in ``__bin_<feature>``; and the number of bins of each feature."""
    starts = bin_starts(data, features, key, bins)
    splits = [[-float("inf"), *(s or [float_info.max]), float("inf")] for s in starts]  # a column of one value has no cut
    return Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"__bin_{f}" for f in features]), [len(s) + 1 for s in starts]


def coded(data: DataFrame, bins: Bucketizer, *columns: str) -> DataFrame:
    """``columns`` of the rows, and their bins as ``codes``."""
    return bins.transform(data).select(*columns, F.array(*[F.col(c).cast("tinyint") for c in bins.getOutputCols()]).alias("codes"))


def counted(rows: DataFrame, label: str, fold: str, folds: int) -> DataFrame:
    """(codes, label, counts): rows equal in codes and label are one, with their number in each fold."""
    return stored(rows.groupBy("codes", F.col(label).cast("double").alias("label")).agg(
        F.array(*[F.count_if(F.col(fold) == k) for k in range(1, folds + 1)]).alias("counts")), "counted")


def weighted(rows: DataFrame) -> DataFrame:
    """``counted`` rows for ``ForestSettings.fit``: codes, __label and __weight, in the same places each time.

    The equal rows of each fold stay apart, so a tree draws some of them and not all or none.
    """
    parts = rows.select("codes", "label", F.posexplode("counts").alias("part", "count")).filter("count > 0").select(
        F.xxhash64("codes", "label", "part").alias("__order"), "codes",
        F.col("label").alias("__label"), F.col("count").cast("double").alias("__weight"))
    return stable_layout(parts, "__order")


def binned(data: DataFrame, features: list[str], label: str, key: str, fold: str, growth: Growth) -> tuple[DataFrame, list[int]]:
    """Blocks of binned rows, and the number of bins of each column."""
    bins, widths = binning(data, features, key, growth.bins)
    return in_blocks(counted(coded(data, bins, label, fold), label, fold, growth.folds)), widths


def in_blocks(rows: DataFrame) -> DataFrame:
    """``counted`` rows packed in blocks, a few to a partition, and compressed: most counts are 0, and each tree level reads them again."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1

    def packed(keys: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending")]).combine_chunks()  # the same order each time, for the same draws
        small = lambda values: zlib.compress(values.tobytes(), 1)
        flat = lambda c, t: small(table[c].combine_chunks().flatten().to_numpy().astype(t))
        return pa.table({"block": [keys[0].as_py()], "codes": [flat("codes", np.uint8)], "labels": [small(table["label"].to_numpy())],
                         "counts": [flat("counts", np.int64)]}, schema=pa.schema([("block", pa.int64())] + [(c, pa.binary()) for c in ("codes", "labels", "counts")]))

    rows = rows.withColumn("order", F.xxhash64("codes", "label")).withColumn("block", F.pmod("order", F.lit(blocks)))
    packed_rows = rows.groupBy("block").applyInArrow(packed, "block long, codes binary, labels binary, counts binary")
    parts = -(-blocks // TASK_BLOCKS)
    return checkpointed(packed_rows.repartitionById(parts, F.pmod("block", F.lit(parts)).cast("int")))


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The blocks of a task, each made when its turn comes."""
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


def _spread_out(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The blocks, each once for every ``share`` of the work that keeps all cores busy; and the number of shares."""
    shares = max(4, -(-2 * blocks.sparkSession.sparkContext.defaultParallelism // blocks.rdd.getNumPartitions()))
    return reduce(DataFrame.union, [blocks.withColumn("share", F.lit(i)) for i in range(shares)]), shares


def grow_forests(blocks: DataFrame, widths: list[int], candidates: list[int], growth: Growth) -> dict[tuple[int, int, int], Tree]:
    """The trees by (candidate, fold, number), each grown without its fold."""
    alone = blocks.rdd.getNumPartitions() == 1
    work, shares = _spread_out(blocks)
    trees = {(c, f, t): Tree(0.0) for t in range(growth.num_trees) for f in range(growth.folds) for c in candidates}
    names = list(trees)
    kinds = {"tree": "int", "node": "int", "column": "int", "cut": "int", "left": "double", "right": "double", "left_open": "boolean", "right_open": "boolean"}
    types = {"int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    cut_type = ", ".join(f"{c} {t}" for c, t in kinds.items())

    def rows_of(found: list[tuple[int, dict]]) -> pa.RecordBatch:
        """The cuts of some trees as rows."""
        columns = {"tree": np.repeat([t for t, _ in found], [len(c["node"]) for _, c in found])}
        columns |= {k: np.concatenate([c[k] for _, c in found]) for k in kinds if k != "tree"}
        return pa.RecordBatch.from_arrays([pa.array(columns[k], types[t]) for k, t in kinds.items()], list(kinds))

    for level in range(growth.max_depth):
        growing = {k: t for k, t in trees.items() if len(t.open)}
        if not growing:
            break

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for block in one_by_one(batches):
                rows, last, held = Rows(block, widths), (None, None), None
                for number, name in enumerate(names):
                    c, fold, t = name
                    if name not in growing or (t * growth.folds + fold) * shares // (growth.num_trees * growth.folds) != block["share"]:
                        continue
                    if last != (t, fold):
                        drawn = rows.draw(growth, t, block["block"]) if t != last[0] else drawn
                        sample, last, held = Sample(rows, drawn.sum(1) - drawn[:, fold]), (t, fold), None
                    tree = growing[name]
                    number_of = np.full(len(tree.column), len(tree.open))
                    number_of[tree.open] = np.arange(len(tree.open))
                    if level or held is None:  # whole trees hold the same for all candidates
                        held = sample.spread(number_of[tree.places(sample.codes)], len(tree.open))
                    sums[number] = sums[number] + held if number in sums else held
            if alone and sums:
                yield rows_of([(n, best_cuts(held, widths, names[n][0], growth, [growth.seed, level, *names[n]])) for n, held in sums.items()])
            elif not alone:
                for number, held in sums.items():
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([held.tobytes()])], ["tree", "spread"])

        def merged(keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for spread in batch["spread"].to_pylist():
                    total = total + np.frombuffer(spread).reshape(2, -1, sum(widths))
            number = keys[0].as_py()
            yield rows_of([(number, best_cuts(total, widths, names[number][0], growth, [growth.seed, level, *names[number]]))])

        if alone:
            cuts = work.mapInArrow(summed, cut_type)
        else:
            cuts = work.mapInArrow(summed, "tree int, spread binary").groupBy("tree").applyInArrow(merged, cut_type)
        found = cuts.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
        found = {c: found[c].to_numpy() for c in kinds}
        ends = np.searchsorted(found["tree"], np.arange(len(names) + 1))
        for number, name in enumerate(names):
            trees[name].grow({c: found[c][ends[number]:ends[number + 1]] for c in kinds})
    return trees


def cross_validate_forests(data: DataFrame, features: list[str], label: str, key: str, candidates: list[int], growth: Growth,
                           classify: bool, fold: str = "fold") -> list[dict]:
    """Metrics of each candidate (columns tried per node) on each fold, by forests grown on the other folds.

    Accuracy and kappa for labels of 0 and 1 (``classify``), else rmse, mae and r2. ``fold`` counts from 1.
    No feature may be null; ``key`` names each row once.
    """
    blocks, widths = binned(data, features, label, key, fold, growth)
    return cross_validate_blocks(blocks, widths, candidates, growth, classify, data.agg(F.avg(label)).first()[0] or 0.0)


def cross_validate_blocks(blocks: DataFrame, widths: list[int], candidates: list[int], growth: Growth, classify: bool, middle: float) -> list[dict]:
    """``cross_validate_forests`` for rows in blocks; ``middle`` is a label near the mean."""
    trees = grow_forests(blocks, widths, candidates, growth)
    work, shares = _spread_out(blocks)
    sums = ["n", "ok", "y1", "y0", "p1", "p0"] if classify else ["n", "e", "ee", "y", "p", "yy", "pp", "yp"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in one_by_one(batches):
            rows, out = Rows(block, widths), []
            for number, (c, f) in enumerate((c, f) for c in candidates for f in range(growth.folds)):
                held = np.flatnonzero(rows.counts[:, f])
                if number % shares != block["share"] or not len(held):
                    continue
                n, y, p = rows.counts[held, f], rows.label[held], np.zeros(len(held))
                for t in range(growth.num_trees):
                    tree = trees[c, f, t]
                    p += tree.mean[tree.places(rows.codes[held])] / growth.num_trees
                if classify:
                    p = p > 0.5
                    values = [n, n * (p == y), n * (y == 1), n * (y == 0), n * p, n * ~p]
                else:
                    e, y, p = p - y, y - middle, p - middle
                    values = [n, n * abs(e), n * e * e, n * y, n * p, n * y * y, n * p * p, n * y * p]
                out.append({"candidate": c, "fold": f + 1, **{s: float(v.sum()) for s, v in zip(sums, values)}})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("candidate", pa.int32()), ("fold", pa.int32())] + [(s, pa.float64()) for s in sums]))

    found = work.mapInArrow(scored, "candidate int, fold int, " + ", ".join(f"{s} double" for s in sums)).groupBy("candidate", "fold").agg(
        *[F.sum(s).alias(s) for s in sums])
    if classify:
        found = scores_from_counts(found, ["candidate", "fold"]).drop("n")
    else:
        mean = {s: F.col(s) / F.col("n") for s in sums}
        spread_y, spread_p = mean["yy"] - mean["y"] ** 2, mean["pp"] - mean["p"] ** 2
        r2 = F.when((spread_y > 1e-12) & (spread_p > 1e-12), F.least(F.lit(1.0), (mean["yp"] - mean["y"] * mean["p"]) ** 2 / (spread_y * spread_p)))
        found = found.select("candidate", "fold", F.sqrt(mean["ee"]).alias("rmse"), mean["e"].alias("mae"), r2.alias("r2"))
    return [r.asDict() for r in found.orderBy("candidate", "fold").collect()]
