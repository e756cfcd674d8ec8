"""Nearest neighbours by a pruned directed graph in each shard.

Distinct vectors are dealt into shards. In a shard, vectors join the graph in batches: a beam search from the middle
proposes neighbours; of these, one is dropped if a nearer one that is kept lies much closer to it than the new
vector does. What stays are edges in different directions, long ones among them, so a search gets anywhere in few
steps. Vectors that no path leads to get an edge from their nearest neighbour with a path. Queries search every shard,
and the best of all shards are ranked by exact distance.

Equal vectors are one node with the least ids, so many copies cost no more than one.

Edge cases: vectors that are null, zero, or hold a null or non-finite component take no part, nor do rows without a key; repeated
rows are one; vectors meet only those of their own length; a query that has fewer candidates gets all of them; if more
vectors are equally near than a search keeps in view, the whole shard is read for that query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from shipwright.session import stored


#: Vectors per shard, edges per vector, and vectors that a search keeps in view when building and when answering.
SHARD_ROWS, DEGREE, BEAM, WIDE_BEAM = 8192, 32, 64, 160
#: How many times closer a kept neighbour must be for another to be dropped.
RELAXED = 1.1
#: Queries that search a shard together.
BLOCK_ROWS = 1024


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row's vectors (n, k, d) from its own (n, d)."""
    off = a - b[:, None]
    return np.einsum("nkd,nkd->nk", off, off)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The nodes nearest to each query, nearest first, -1 where there are fewer. All queries take their steps together."""
    n = len(queries)
    near, dist = np.full((n, beam), -1), np.full((n, beam), np.inf, vectors.dtype)
    near[:, 0], dist[:, 0] = start, squares(np.broadcast_to(vectors[start], (n, 1, vectors.shape[1])), queries)[:, 0]
    done, live = np.zeros((n, beam), bool), np.arange(n)
    while len(live):
        open_ = np.where(done[live] | (near[live] < 0), np.inf, dist[live])
        at = open_.argmin(1)
        going = np.isfinite(open_[np.arange(len(live)), at])
        live, at = live[going], at[going]
        if not len(live):
            break
        done[live, at] = True
        new = edges[near[live, at]]
        known = (new[:, :, None] == near[live][:, None, :]).any(2) | (new < 0)
        far = np.where(known, np.inf, squares(vectors[new], queries[live])).astype(vectors.dtype)
        new = np.where(known, -1, new)
        all_dist = np.concatenate([dist[live], far], 1)
        best = np.argsort(all_dist, 1, kind="stable")[:, :beam]
        take = lambda old, add: np.take_along_axis(np.concatenate([old[live], add], 1), best, 1)
        near[live], done[live], dist[live] = take(near, new), take(done, np.zeros_like(known)), np.take_along_axis(all_dist, best, 1)
    return near


def prune(vectors: np.ndarray, nodes: np.ndarray, found: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` of the nodes found for each node, near ones first, without those that a nearer one stands for."""
    dist = np.where((found < 0) | (found == nodes[:, None]), np.inf, squares(vectors[found], vectors[nodes]))
    order = np.argsort(dist, 1, kind="stable")
    found, dist = np.take_along_axis(found, order, 1), np.take_along_axis(dist, order, 1)
    rows, points, out = np.arange(len(nodes)), vectors[found], np.full((len(nodes), degree), -1)
    for k in range(degree):
        at = dist.argmin(1)
        some = np.isfinite(dist[rows, at])
        if not some.any():
            break
        out[some, k] = found[rows, at][some]
        stood_for = RELAXED ** 2 * squares(points, points[rows, at]) <= dist
        dist[stood_for & some[:, None]] = np.inf
        dist[rows, at] = np.inf
    return out


def connected(vectors: np.ndarray, edges: np.ndarray, start: int) -> np.ndarray:
    """The edges, with more of them where needed, so that paths lead from the start to every node.

    A node without a path gets an edge from the nearest node that has one. Each node gives one such edge at a time, as
    the next node may be nearer to the one just reached.
    """
    n, exact = len(vectors), vectors.astype(np.float64) - vectors.mean(0)
    reached, near, dist, new = np.zeros(n, bool), np.full(n, start), np.full(n, np.inf), np.array([start])
    while True:
        fresh = []
        while len(new):
            reached[new] = True
            fresh.append(new)
            new = np.unique(edges[new])
            new = new[new >= 0]
            new = new[~reached[new]]
        left, fresh = np.flatnonzero(~reached), np.concatenate(fresh)
        if not len(left):
            return edges
        for at in range(0, len(left), 512):
            some = left[at:at + 512]
            far = np.square(exact[fresh]).sum(1) - 2 * exact[some] @ exact[fresh].T + np.square(exact[some]).sum(1)[:, None]
            best = far.argmin(1)
            far = far[np.arange(len(some)), best]
            nearer = far < dist[some]
            near[some[nearer]], dist[some[nearer]] = fresh[best[nearer]], far[nearer]
        left = left[np.argsort(dist[left], kind="stable")]
        source, first = np.unique(near[left], return_index=True)
        new = left[first]
        if (edges[source] >= 0).all(1).any():
            edges = np.append(edges, np.full((n, 1), -1), 1)
        edges[source, (edges[source] < 0).argmax(1)] = new


def build(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The edges (n, DEGREE or more; -1: none) and the node where searches start."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    start = int(squares(vectors[None], vectors.mean(0, keepdims=True))[0].argmin())
    order = np.random.default_rng(n).permutation(n)
    order = np.append(start, order[order != start])
    at = 1
    while at < n:
        new = order[at:at + min(max(at, 16), 1024)]  # never more than are there, so that each finds good neighbours
        edges[new] = prune(vectors, new, beam_search(vectors, edges, start, vectors[new]))
        source, target = np.repeat(new, DEGREE), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        while len(target):  # edges back, up to DEGREE for each target at a time
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            to, first, count = np.unique(target, return_index=True, return_counts=True)
            nth = np.arange(len(target)) - np.repeat(first, count)
            back = np.full((len(to), DEGREE), -1)
            now = nth < DEGREE
            back[np.repeat(np.arange(len(to)), count)[now], nth[now]] = source[now]
            edges[to] = prune(vectors, to, np.concatenate([edges[to], back], 1))
            source, target = source[~now], target[~now]
        at += len(new)
    return connected(vectors, edges, start), start


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def working(vectors: np.ndarray) -> np.ndarray:
    """The vectors in single precision if their squares neither overflow nor vanish in it, else in double precision."""
    largest = np.abs(vectors).max(1)
    return vectors.astype(np.float32 if largest.max() < 1e15 and largest.min() > 1e-15 else np.float64)


def nearest(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, node, distance): the ``k`` nearest nodes found for each query and all that are as near as the last of them."""
    fast = working(np.concatenate([vectors, queries]))
    found = beam_search(fast[:len(vectors)], edges, start, fast[len(vectors):], WIDE_BEAM)
    wide = queries.astype(np.float64)
    dist = np.concatenate([np.sqrt(squares(vectors[found[at:at + 128]].astype(np.float64), wide[at:at + 128])) for at in range(0, len(wide), 128)])
    dist[found < 0] = np.inf
    order = np.argsort(dist, 1, kind="stable")
    found, dist = np.take_along_axis(found, order, 1), np.take_along_axis(dist, order, 1)
    last = dist[:, min(k, dist.shape[1]) - 1]
    near = np.isfinite(dist) & (dist <= last[:, None])
    tied = np.isfinite(dist[:, -1]) & (dist[:, -1] == last)  # more vectors than are in view may be just as near
    near[tied] = False
    parts = [(*np.nonzero(near), found[near], dist[near])]
    for q in np.flatnonzero(tied).tolist():
        every = np.sqrt(np.square(vectors.astype(np.float64) - wide[q]).sum(1))
        nodes = np.flatnonzero(every <= np.partition(every, k - 1)[k - 1])
        parts.append((np.full(len(nodes), q), nodes, nodes, every[nodes]))
    return tuple(np.concatenate([p[i] for p in parts]) for i in (0, 2, 3))


def build_index(rows: DataFrame, key: str, vector: str, copies: int = 11, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: vectors, edges and ids as numpy bytes. Of equal vectors the ``copies`` least ids are held."""
    rows = rows.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("v")).distinct()
    least = Window.partitionBy("v").orderBy("id")
    nodes = rows.withColumn("nth", F.row_number().over(least)).filter(F.col("nth") <= copies).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = stored(nodes.withColumn("width", F.size("v")), "vectors")
    shards = nodes.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = nodes.join(F.broadcast(shards), "width").withColumn("shard", F.pmod(F.xxhash64("v"), F.col("shards")))

    def graph(keys: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("first", "ascending")])
        vectors = np.array(table["v"].to_pylist(), np.float32)
        edges, start = build(working(vectors))
        ids = np.array([x + [-1] * (copies - len(x)) for x in table["ids"].to_pylist()], np.int64)
        held = np.array([len(x) for x in table["ids"].to_pylist()], np.int32)
        return pa.table({"width": [keys[0].as_py()], "shard": [keys[1].as_py()], "start": [start], "vectors": [vectors.tobytes()],
                         "edges": [edges.astype(np.int32).tobytes()], "ids": [ids.tobytes()], "held": [held.tobytes()]},
                        schema=pa.schema([("width", pa.int32()), ("shard", pa.int64()), ("start", pa.int32())] + [(c, pa.binary()) for c in ("vectors", "edges", "ids", "held")]))

    return stored(dealt.select("width", "shard", "v", "ids", F.col("ids")[0].alias("first")).groupBy("width", "shard").applyInArrow(
        graph, "width int, shard long, start int, vectors binary, edges binary, ids binary, held binary"), "graphs")


def search(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, copies: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query but itself, ties to the smaller id.

    A shard stays in its task and the queries stream past it, block by block.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids, vectors, widths = (c.to_pylist() for c in batch.slice(at, BLOCK_ROWS).columns)
                for width in sorted(set(widths)):
                    mine = [i for i, w in enumerate(widths) if w == width]
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()), "ids": [np.array([ids[i] for i in mine], np.int64).tobytes()],
                        "vectors": [np.array([vectors[i] for i in mine], np.float32).tobytes()]})

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                vectors, ids = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["width"]), np.frombuffer(row["ids"], np.int64)
                if row["edges"] is not None:  # the shard comes before its queries
                    shard = vectors, np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1), row["start"]
                    named, held = ids.reshape(-1, copies), np.frombuffer(row["held"], np.int32)
                    continue
                q, node, score = nearest(*shard, vectors, k + 1)
                each = np.repeat(np.arange(len(q)), held[node])
                copy = np.arange(len(each)) - np.repeat(np.cumsum(held[node]) - held[node], held[node])
                query, found, score = ids[q[each]], named[node[each], copy], score[each]
                order = np.lexsort((found, score, query))
                order = order[query[order] != found[order]]
                _, first, count = np.unique(query[order], return_index=True, return_counts=True)
                order = order[np.arange(len(order)) - np.repeat(first, count) < k]
                yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (query, found, score)], ["query_id", "vec_id", "score"])

    asked = queries.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v")).distinct().withColumn("width", F.size("v"))
    asked = stored(asked.mapInArrow(blocks, "width int, ids binary, vectors binary"), "queries")
    asked = index.select("width", "shard").join(asked, "width")
    stream = index.unionByName(asked, allowMissingColumns=True).repartition(max(index.count(), 1), "width", "shard").sortWithinPartitions(
        "width", "shard", F.col("edges").isNull())
    hits = stream.mapInArrow(answered, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
