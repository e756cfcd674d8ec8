"""Ranked text search by upper bounds from hashed sketches.

A term counts by its weight (the rarer, the more) times its impact in a document (the more often and the shorter the document,
the more). The index holds each document's terms and a sketch: an array into which terms are hashed, each place holding the
largest of its terms' counts. The impact grows with the count, so the sketch gives an upper bound of any query's score
with one look-up per term, for all queries and many documents at once. Documents are then scored exactly, highest bound first, until
no bound reaches the k-th best score so far. So results are exact, and most documents' terms are never looked up.

Terms are runs of letters and digits, and of all characters beyond ASCII; only A-Z are lower-cased.

Edge cases: null texts have no terms; documents without terms are never found; queries that share an id are one query with the
terms of all; queries without a known term give no rows; of equal scores the smaller key comes first, a null key last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from shipwright.session import stored


#: Places of a sketch per distinct term, at least. More places make bounds tighter.
PLACES = 8
#: Queries that are answered in one pass over the index, documents that are looked up together, and documents scored between two looks at the bounds.
QUERIES, BLOCK, STEP = 256, 1024, 16
#: The impact that no term exceeds, which stands for counts too large for a sketch.
MOST, CAP = 1_000_000, 255

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class _Hashes(dict):
    """64-bit hashes of terms, remembered for the common ones."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[term] = value = xxhash.xxh64_intdigest(term)
        return value


def terms_of(text: str | None, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct terms as sorted hashes, and how often each occurs."""
    counts = Counter((text or "").encode().translate(_FOLD).split())
    terms = np.fromiter(map(hashes.__getitem__, counts), np.uint64, len(counts)).view(np.int64)
    order = np.argsort(terms)
    return terms[order], np.fromiter(counts.values(), np.int32, len(counts))[order]


def sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The largest count of the terms hashed to each place, up to CAP; the number of places is a power of two."""
    places = np.zeros(1 << (PLACES * max(len(terms), 1) - 1).bit_length(), np.uint8)
    order = np.argsort(counts, kind="stable")  # where terms meet, the last and largest stays
    places[terms[order] & (len(places) - 1)] = np.minimum(counts[order], CAP)
    return places


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, length, terms, counts, sketch) of every document with a term."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                found = [terms_of(t, hashes) for t in part["text"].to_pylist()]
                some = [i for i, (terms, _) in enumerate(found) if len(terms)]
                if not some:
                    continue
                offsets = np.cumsum([0] + [len(found[i][0]) for i in some]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["key"].take(pa.array(some)), pa.array([int(found[i][1].sum()) for i in some]),
                    pa.ListArray.from_arrays(offsets, np.concatenate([found[i][0] for i in some])),
                    pa.ListArray.from_arrays(offsets, np.concatenate([found[i][1] for i in some])),
                    pa.array([sketch(*found[i]).tobytes() for i in some], pa.binary())], ["key", "length", "terms", "counts", "sketch"])

    return stored(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        indexed, "key long, length long, terms array<long>, counts array<int>, sketch binary"), "index")


def _flat(column: pa.ListArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list or binary column in a row, and where each row's begin and end."""
    if pa.types.is_binary(column.type):
        rows = [np.frombuffer(x, np.uint8) for x in column.to_pylist()]
        return np.concatenate(rows), np.cumsum([0] + [len(x) for x in rows])
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))


def _documents_with(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the sorted ``terms``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            held, _ = _flat(batch["terms"])
            at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            total += np.bincount(at[terms[at] == held], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(total)], ["term", "n"])

    found = index.select("terms").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def _answered(index: DataFrame, queries: list[tuple[int | None, np.ndarray]], k: int, documents: int, all_terms: int) -> DataFrame:
    """(query, key, score): for each query by number, its best documents in each part of the index."""
    known = np.unique(np.concatenate([terms for _, terms in queries]))
    holding = _documents_with(index, known)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    known, weight = known[holding > 0], weight[holding > 0]
    asked = [np.flatnonzero(np.isin(known, terms)) for _, terms in queries]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(known), len(asked)), np.float32)
        for q, terms in enumerate(asked):
            weights[terms, q] = weight[terms]
        top = [[] for _ in asked]  # of each query, up to k of (-score, key)
        least = np.ones(len(asked))  # the score that a document must reach
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                keys = [2 ** 63 - 1 if x is None else x for x in part["key"].to_pylist()]
                places, start = _flat(part["sketch"])
                damp = 8 * (10 + 90 * part["length"].to_numpy() * documents // all_terms)
                count = np.arange(CAP + 1)
                impact = (MOST * 1000 * count // (1000 * count + damp[:, None]))
                impact[:, CAP] = MOST
                at_place = places[start[:-1, None] + (known & (np.diff(start) - 1)[:, None])]
                bounds = np.take_along_axis(impact.astype(np.float32), at_place.astype(np.intp), 1) @ weights
                bounds = bounds * 1.0001  # more than single precision can lose
                (held, first), (times, _) = _flat(part["terms"]), _flat(part["counts"])
                for q in np.flatnonzero((bounds >= least).any(0)):
                    docs = np.flatnonzero(bounds[:, q] >= least[q])
                    docs = docs[np.argsort(-bounds[docs, q])]
                    terms, worth = known[asked[q]], weight[asked[q]]
                    for step in range(0, len(docs), STEP):
                        if bounds[docs[step], q] < least[q]:
                            break
                        for d in docs[step:step + STEP].tolist():
                            mine = held[first[d]:first[d + 1]]
                            place = np.minimum(np.searchsorted(mine, terms), len(mine) - 1)
                            n = times[first[d] + place].astype(np.int64) * (mine[place] == terms)
                            score = int((worth * (MOST * 1000 * n // (1000 * n + damp[d]))).sum())
                            if score > 0:
                                top[q].append((-score, keys[d]))
                        top[q] = sorted(top[q])[:k]
                        if len(top[q]) == k:
                            least[q] = -top[q][-1][0]
        rows = [(q, None if key == 2 ** 63 - 1 else key, -score) for q, found in enumerate(top) for score, key in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "key", "score"])

    return index.mapInArrow(best, "query long, key long, score long")


def search(index: DataFrame, queries: DataFrame, query_key: str = "item_id", text: str = "text", key: str = "doc_id", k: int = 10) -> DataFrame:
    """(query_key, rank, key, score): the ``k`` best documents of each query, best first."""
    spark = index.sparkSession
    out = f"{query_key} {queries.schema[query_key].dataType.simpleString()}, rank int, {key} long, score long"
    documents, all_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    texts = queries.groupBy(query_key).agg(F.concat_ws(" ", F.collect_list(text)).alias("text")).orderBy(query_key)
    hashes, found, block = _Hashes(), None, []

    def answer() -> DataFrame:
        ids = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(block)], f"query long, {out.split(',')[0]}")
        hits = _answered(index, block, k, documents, all_terms)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key")))
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(ids), "query").select(
            query_key, "rank", F.col("key").alias(key), "score")

    for row in texts.toLocalIterator() if documents else []:  # one block of queries at a time is on the driver
        terms, _ = terms_of(row["text"], hashes)
        if len(terms):
            block.append((row[query_key], terms))
        if len(block) == QUERIES:
            found, block = answer() if found is None else found.union(answer()), []
    if block:
        found = answer() if found is None else found.union(answer())
    return spark.createDataFrame([], out) if found is None else found
