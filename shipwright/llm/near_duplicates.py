"""Near-duplicate documents by order MinHash and alignment.

Every text gets a few sketches: samples of its five-word shingles in the order of the text, so
that texts which say the same in another order differ. Texts that agree in a sketch meet in a bucket, and
an alignment decides whether two of them are similar. Exact copies count as one text.

A bucket isn't compared all against all. The texts that meet most others lead: original texts
rather than their altered copies. Leaders are compared with the texts of their bucket that aren't in
their class yet: first one, then LEADERS more, by which small buckets are compared in full.

Large buckets that still hold several classes are then compared in full: a matrix product counts the shingles that two texts
share, and those that share enough are aligned unless they are linked already. The work is dealt out in pairs of blocks, so that
a bucket of any size fits in memory; it grows with the square of a bucket that holds many classes.

Edge cases: null texts and texts without a word are copies of nothing, each a class of its own; texts of
under five words match only equal words; repeated rows are copies, of which one is kept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from shipwright.llm.components import components
from shipwright.llm.shingles import SIMILAR, labelled_shingles, shared, similarity, sketches
from shipwright.session import stored

#: Texts of a mixed bucket that are compared with the others after the first one.
LEADERS = 8
#: Texts of a block, and their shingles, at about most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 18


@arrow_udf(StructType().add("sketches", ArrayType(LongType())).add("length", LongType()))
def _sketched(texts: pa.Array) -> pa.Array:
    """Sketches and number of shingles; null for texts without a word."""
    keys, lengths = [], []
    for text in texts.to_pylist():
        shingles = labelled_shingles(text) if text and text.encode().split() else None
        keys.append(None if shingles is None else sketches(shingles).view(np.int64))
        lengths.append(None if shingles is None else len(shingles))
    return pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(lengths, pa.int64())], ["sketches", "length"])


@arrow_udf(DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    shingles = lru_cache(64)(labelled_shingles)  # leaders come again and again
    return pa.array([similarity(shingles(a), shingles(b)) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of similar texts."""
    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"{x}_text"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_similarity("a_text", "b_text") >= SIMILAR).select("a", "b")


def _links(keys: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
    """The links (a, b) that join all similar texts of two blocks, or of one, into classes."""
    low, high = keys[1].as_py(), keys[2].as_py()
    node, component, block = (texts[c].to_numpy().copy() for c in ("node", "component", "block"))
    shingles = [labelled_shingles(t) for t in texts["text"].to_pylist()]
    length, left, right = np.array([len(x) for x in shingles]), np.flatnonzero(block == low), np.flatnonzero(block == high)
    near = (shared(shingles, left, right) >= SIMILAR / (1 + SIMILAR) * (length[left][:, None] + length[right]) - 1e-6) & (component[left][:, None] != component[right])
    links = []
    for a, b in zip(*(side[at].tolist() for side, at in zip((left, right), np.nonzero(np.triu(near) if low == high else near)))):
        if component[a] != component[b] and similarity(shingles[a], shingles[b]) >= SIMILAR:
            links.append((min(node[a], node[b]), max(node[a], node[b])))
            component[component == component[b]] = component[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _apart(texts: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The links (a, b) that join all similar texts of each bucket, where they are in different classes.

    ``members`` has the texts (node) of each bucket; without it, all texts are in one.
    """
    if members is None:
        members = texts.select(F.lit(0).alias("bucket"), "node")
    placed = members.select("bucket", "node").join(texts.select("node", "component", "length"), "node")
    blocks = placed.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("length") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = placed.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = placed.select("bucket", "node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return met.join(texts.select("node", "text"), "node").groupBy(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(_links, "a long, b long").distinct()


def _classes(members: DataFrame, texts: DataFrame) -> DataFrame | None:
    """(node, component) of the texts that are similar to another; None if there are none.

    ``members`` has the texts (node) of each bucket, and how many others they meet (density).
    """
    found, classes = None, None
    for done, lead in ((0, 1), (1, LEADERS)):
        now = members.withColumn("component", F.col("node"))
        if classes is not None:
            now = stored(members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
        mixed = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
            "low < high").select("bucket")
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("density"), "node"))
        leaders = now.join(mixed, "bucket", "left_semi").withColumn("rank", rank).filter(
            F.col("rank") <= done + lead).filter(F.col("rank") > done).groupBy("bucket").agg(
            F.collect_list(F.struct("node", "component", "length")).alias("leaders"))
        # Texts of too different lengths can't be similar. Two texts may meet in many buckets; they are compared once.
        worth = F.filter("leaders", lambda x: (x["component"] != F.col("component")) & (
            F.least(x["length"], "length") >= F.greatest(x["length"], "length") * SIMILAR))
        met = now.join(leaders, "bucket").select("node", F.transform(worth, lambda x: x["node"]).alias("met")).filter("size(met) > 0")
        met = met.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")).select("node", F.explode("met").alias("leader"))
        pairs = met.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
        links = stored(_linked(pairs, texts), "links")
        if not links.isEmpty():
            found = links if found is None else found.union(links)
            classes = components(found)
    now = members.withColumn("component", F.col("node"))
    if classes is not None:
        now = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # With one text more than have led, all pairs are compared.
    large = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size")).filter(
        "low < high").filter(F.col("size") > LEADERS + 2)
    left = stored(now.join(large.select("bucket"), "bucket", "left_semi").select("bucket", "node", "component", "length"), "left")
    if left.isEmpty():
        return classes
    apart = stored(left.select("node", "component", "length").distinct().join(texts, "node"), "left")
    links = stored(_apart(apart, left), "links")
    if links.isEmpty():
        return classes
    return components(links if found is None else found.union(links))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``class_id``, ``class_size`` and ``kept``.

    A class is named by its least key; of its rows, one with that key is kept. Columns of these names are replaced.
    """
    made = ["class_id", "class_size", "kept"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    others = [F.col(c).alias(f"__keep_{c}") for c in keep if c != text]
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("__row"), F.col(key).alias("__key"), F.unhex(F.sha2(F.col(text), 256)).alias("__hash"),
        _sketched(F.col(text)).alias("__sketched"), F.col(text).alias("__text"), *others), "documents")

    # Of equal texts, the first row stands for all.
    texts = stored(rows.filter("__sketched.sketches is not null").groupBy("__hash").agg(F.min("__row").alias("node")), "texts")
    sketched = rows.select(F.col("__row").alias("node"), "__sketched.sketches", "__sketched.length", F.col("__text").alias("text"))
    met = texts.select("node").join(sketched.drop("text"), "node").select(
        "node", "length", F.posexplode("sketches").alias("band", "sketch")).select(
        "node", "length", F.xxhash64("band", "sketch").alias("bucket"))
    met = stored(met, "buckets")
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = stored(met.join(sizes, "bucket"), "buckets")
    dense = stored(met.groupBy("node").agg(F.sum("size").alias("density")), "density")
    members = stored(met.drop("size").join(dense, "node"), "members")
    bodies = stored(sketched.select("node", "text").join(dense.select("node"), "node", "left_semi"), "bodies")
    classes = _classes(members, bodies)

    placed = rows.select("__row", "__key", "__hash").join(texts, "__hash", "left")
    if classes is not None:
        placed = placed.join(classes, "node", "left")
    else:
        placed = placed.withColumn("component", F.col("node"))
    placed = stored(placed.select("__row", "__key", F.coalesce("component", "node", "__row").alias("component")), "placed")
    first = F.min(F.struct(F.col("__key").isNull().alias("none"), "__key", "__row"))
    groups = placed.groupBy("component").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size"))
    verdicts = placed.select("__row", "component").join(groups, "component").select(
        "__row", F.col("first.__key").alias("class_id"), "class_size", (F.col("__row") == F.col("first.__row")).alias("kept"))
    columns = [F.col("__text" if c == text else f"__keep_{c}").alias(c) for c in keep]
    return rows.join(verdicts, "__row").select(*columns, *made)
