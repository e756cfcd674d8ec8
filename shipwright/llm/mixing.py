"""Mixing sources to target weights by a low-discrepancy schedule.

Each source gets a target, its weight's share of all words, but at most
``max_repeats`` times what it has. Its documents are shuffled by a hash of their
id and cut into blocks of equally many words. The schedule is a row of slots:
slot i draws the i-th golden-ratio point of [0, 1), which falls into the stretch of one
source in the row of cumulative targets. The points of that sequence spread so
evenly that every stretch of the schedule, long or short, holds the sources near
their targets. The n-th slot of a source takes the n-th block of its documents,
starting over after the last.

Everything is DataFrame operations. Ranks and running sums within a source are split
into buckets whose totals are added up first, so a source that holds most rows
is worked on by many tasks.

Edge cases: a null text has no words and takes part in nothing; documents without a source
form one source, which comes last; an empty table gives an empty result; repeated rows count
each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwright.llm.tables import null_safe, words_of
from shipwright.session import stored

GOLDEN = 0.6180339887498949
#: Words in a block: no more than this, and few enough that a source's target has at least MIN_SLOTS blocks.
BLOCK_WORDS, MIN_SLOTS = 4096, 1024
#: Rows that one task ranks or sums up at a time.
BUCKET_ROWS = 50_000
#: Stretches into which [0, 1) is cut to find a point's source by an equality join.
CELLS = 4096


def source_targets(docs: DataFrame, source: str, size: str, weights: list[int], max_repeats: int) -> DataFrame:
    """One row per source: ``source_size``, and ``target`` in words.

    ``weights`` go to the sources by code point, null last, and repeat. What a source
    can't take is shared out among the others by weight until none is above its limit.
    """
    sizes = docs.groupBy(source).agg(F.sum(size).alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    # Positions of sources: sorted over partitions, then counted within each.
    ranged = stored(sizes.withColumn("__null", F.col(source).isNull())
                    .sort("__null", source).withColumn("__part", F.spark_partition_id()), "mix-sources")
    before = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__before", F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).drop("__n")
    at = F.row_number().over(Window.partitionBy("__part").orderBy("__null", source)) - 1 + F.col("__before")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (at % len(weights) + 1).cast("int"))
    placed = stored(ranged.join(before, "__part").withColumn("weight", weight)
                    .drop("__part", "__before", "__null"), "mix-weights")

    limit = F.col("source_size") * float(max_repeats)
    total, level, full = None, 0.0, -1
    while True:  # a source that is full stays so, and each pass fills one at least
        above = limit <= F.col("weight") * level
        s = placed.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))),
                       F.count_if(above)).first()
        total = float(s[0] or 0)
        if s[3] == full or not s[2]:
            break
        full, level = s[3], (total - (s[1] or 0.0)) / s[2]
    return placed.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def running(df: DataFrame, keys: list[str], bucket: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same keys.

    ``bucket`` must not fall along ``order``. Only bucket totals meet in one task per key.
    """
    df = df.withColumn("__bucket", bucket).withColumn("__amount", amount)
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, "__bucket").agg(F.sum("__amount").alias("__total")).select(
        *keys, "__bucket", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__within", F.coalesce(F.sum("__amount").over(within), F.lit(0)))
    return null_safe(df, totals, [*keys, "__bucket"]).withColumn(
        name, F.col("__within") + F.col("__offset")).drop("__within", "__offset", "__bucket", "__amount")


def schedule(targets: DataFrame) -> DataFrame:
    """The row of slots: (slot, source_no, nth), nth counting each source's slots from 0.

    ``targets`` has source_no, target and block_words.
    """
    spark = targets.sparkSession
    share = targets.withColumn("slots", F.col("target") / F.col("block_words"))
    total, sources = share.agg(F.sum("slots"), F.count(F.lit(1))).first()
    slots = round(total or 0)
    if not slots:
        return spark.createDataFrame([], "slot long, source_no long, nth long")
    cells = max(CELLS, sources)
    ends = running(share, [], F.floor(F.col("source_no") / BUCKET_ROWS), ["source_no"], F.col("slots"), "low")
    # Neighbours must meet exactly, so each stretch ends where the next begins.
    begin = F.col("low") / total
    end = F.least((F.col("low") + F.col("slots")) / total, F.lit(1.0))
    stretches = ends.select("source_no", begin.alias("low"), end.alias("high")).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    point = (F.col("slot") * GOLDEN) % 1.0
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn(
        "cell", F.floor(F.col("point") * cells))
    hits = points.join(stretches, "cell").filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    # A point that rounding leaves between two stretches belongs to none, one on both belongs to the first.
    hits = hits.groupBy("slot").agg(F.min("source_no").alias("source_no"))
    return running(hits, ["source_no"], F.floor(F.col("slot") / BUCKET_ROWS), ["slot"], F.lit(1), "nth")


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Every document with ``size`` (words), ``source_size``, ``target`` (its source's) and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included:
    no more than ``max_repeats`` times its size. Columns of these names are replaced; the
    text isn't returned.
    """
    made = ["size", "source_size", "target", "taken"]
    keep = [c for c in docs.columns if c not in {*made, text}]
    held = {c: c if c in (source, key) else f"__keep_{c}" for c in keep}
    sized = stored(docs.select(*[F.col(c).alias(to) for c, to in held.items()], words_of(F.col(text)).alias("size")), "mix-sizes")
    targets = source_targets(sized, source, "size", list(weights), max_repeats)
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("target") / MIN_SLOTS))).cast("long")
    # Sources are told apart by a number from here on, so null is a source like any other.
    targets = stored(targets.withColumn("block_words", block).withColumn(
        "source_no", F.monotonically_increasing_id()), "mix-targets")
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    taken = schedule(targets.select("source_no", "target", "block_words")).join(
        targets.select("source_no", blocks.alias("blocks")), "source_no").filter(
        F.col("nth") < F.col("blocks") * max_repeats).groupBy(
        "source_no", (F.col("nth") % F.col("blocks")).alias("block")).agg(F.count(F.lit(1)).alias("times"))

    shuffled = null_safe(sized, targets, [source]).withColumn("__mixed", F.xxhash64(F.lit("mix"), key))
    most = targets.agg(F.max("source_rows")).first()[0] or 0
    bits = max(0, (most // BUCKET_ROWS).bit_length())
    shuffled = stored(running(
        shuffled, ["source_no"], F.shiftright(F.col("__mixed"), 63 - bits), ["__mixed", key, "size"], F.col("size"),
        "__from").withColumn("__row", F.monotonically_increasing_id()), "mix-order")
    first, last = (F.floor(F.col(c) / F.col("block_words")) for c in ("__from", "__to"))
    spans = shuffled.filter("size > 0").withColumn("__to", F.col("__from") + F.col("size") - 1).select(
        "__row", "source_no", "block_words", "__from", "__to", F.explode(F.sequence(first, last)).alias("block"))
    shared = F.least(F.col("__to") + 1, (F.col("block") + 1) * F.col("block_words")) - F.greatest(
        "__from", F.col("block") * F.col("block_words"))
    words = spans.join(taken, ["source_no", "block"]).groupBy("__row").agg(F.sum(shared * F.col("times")).alias("taken"))
    return shuffled.join(words, "__row", "left").select(
        *[F.col(to).alias(c) for c, to in held.items()], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
              weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with the columns of ``docs``.

    A document of which a part is left over after its whole turns comes once more with the chance of that
    part, drawn from a hash of its id.
    """
    shares = mix(docs.select(key, source, text), text, source, key, weights, max_repeats)
    chance = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance).cast("int")
    # Rows with one id share one number of turns, so the join makes no more rows than there are.
    shares = shares.groupBy(key).agg(F.max(times).alias("__times")).filter("__times > 0")
    repeated = null_safe(docs, shares, [key], "inner")
    return repeated.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns)
