"""Streaming jobs: arriving passengers, manifest lines and prediction submissions.

Every job reads its source as a file stream, keeps progress in a checkpoint
folder and writes into stored tables, so a stop and restart neither loses nor
doubles anything. Merges into keyed tables run in ``foreachBatch`` and write one
table version per micro-batch id, which makes a replayed batch harmless. Counts
of passengers keep the ids seen so far in such a table too: executors needn't
hold them in memory, however many there are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.functions.missing import is_missing
from shipwright.operators.merge import CommittedFolders, SnapshotTable, latest_per_key
from shipwright.operators.metrics import confusion_counts, scores_from_counts
from shipwright.plans.common import passengers
from shipwright.plans.manifests import COLUMNS, OUTPUT, parse_lines
from shipwright.plans.submissions import KEYS, ORDER, outcome_labels
from shipwright.session import work_dir
from shipwright.sources.manifests import headers
from shipwright.sources.tables import TRAIN, read_stream, read_table


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its stored tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_available(stream: DataFrame, paths: StreamPaths, batch_fn) -> None:
    """Process everything currently available, then stop (restartable)."""
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint)
    q = writer.foreachBatch(batch_fn).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- submissions

def latest_predictions_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Merge a stream of submissions into the current-predictions table."""
    table = SnapshotTable(stream.sparkSession, paths.table("current"), KEYS, ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("run_id", "PassengerId", "Survived", "submitted_at"), version=batch_id + 1)

    run_available(stream, paths, merge)
    return table


def stream_latest_predictions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current predictions from the submission stream."""
    paths = StreamPaths(root or work_dir(spark, "stream-latest-predictions"))
    table = latest_predictions_stream(read_stream(spark, data_dir, "submission_runs"), paths)
    return table.read()


COUNT_COLUMNS = ["n", "ok", "y1", "y0", "p1", "p0"]


def submission_scores_stream(stream: DataFrame, outcomes: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Keep current predictions and each run's confusion counts up to date per
    micro-batch; returns the per-run counts table.

    A batch changes only the (run, passenger) pairs it names. Their rows in the
    table version before the batch are taken out of the counts and their merged
    rows put in, so only the batch's pairs meet the outcomes; an exact repeat or
    a row older than the stored one adds and removes the same row. The counts of
    a version are always derived from the counts of the version below it, so a
    replayed batch rebuilds exactly what it wrote before.
    """
    spark = stream.sparkSession
    current = SnapshotTable(spark, paths.table("current"), KEYS, ORDER)
    counts = SnapshotTable(spark, paths.table("counts"), ["run_id"], [])
    labels = outcome_labels(outcomes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = batch.select("run_id", "PassengerId", "Survived", "submitted_at")
        below = [v for v in current.versions() if v < version]
        old = current.read(below[-1], only=rows) if below else None
        base_counts = counts.read(below[-1]) if below else None
        if below and base_counts is None:
            raise RuntimeError(f"counts of version {below[-1]} are missing")
        current.merge(rows, version=version)
        fresh = latest_per_key(rows, KEYS, ORDER)
        signed = None
        if old is not None:
            fresh = latest_per_key(old.unionByName(fresh), KEYS, ORDER)
            signed = old.withColumn("__sign", F.lit(-1))
        added = fresh.withColumn("__sign", F.lit(1))
        signed = added if signed is None else signed.unionByName(added)
        delta = confusion_counts(signed.join(labels, "PassengerId"), "__outcome", "Survived", ["run_id"],
                                 F.col("__sign"))
        runs = rows.select("run_id").distinct().select(
            "run_id", *[F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS])
        parts = delta.unionByName(runs)
        if base_counts is not None:
            parts = parts.unionByName(base_counts)
        counts.replace(parts.groupBy("run_id").agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]),
                       version)

    run_available(stream, paths, merge)
    return counts


def stream_submission_scores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each run's accuracy and kappa, kept current while submissions stream in."""
    paths = StreamPaths(root or work_dir(spark, "stream-submission-scores"))
    outcomes = read_table(spark, data_dir, "holdout_outcomes")
    counts = submission_scores_stream(read_stream(spark, data_dir, "submission_runs"), outcomes, paths)
    return scores_from_counts(counts.read(), ["run_id"])


# ---------------------------------------------------------------- passenger counts

def newcomers(batch: DataFrame, seen: SnapshotTable, version: int) -> DataFrame:
    """One row for each passenger that no earlier batch has brought; ``seen`` keeps their ids. The caller unpersists the rows."""
    rows, earlier = batch.dropDuplicates(["PassengerId"]), seen.base(version)
    if earlier is not None:
        rows = rows.join(earlier.toDF("__seen"), F.col("PassengerId").eqNullSafe(F.col("__seen")), "left_anti")
    rows = rows.persist()
    seen.merge(rows.select("PassengerId"), version)
    return rows


def counted_up(table: SnapshotTable, added: DataFrame, version: int) -> DataFrame:
    """Add the counts of ``added`` to the table's as of the version before; the table is ordered by its count, which only grows."""
    count, = table.order_cols
    before = table.base(version, only=added)
    rows = added if before is None else added.unionByName(before.select(*added.columns))
    return table.merge(rows.groupBy(*table.keys).agg(F.sum(count).alias(count)), version)


def passenger_counts_stream(stream: DataFrame, paths: StreamPaths, name: str, key: str, count: str) -> SnapshotTable:
    """Keep the table ``name`` of distinct passengers per value of ``key``, in the column ``count``."""
    seen = SnapshotTable(stream.sparkSession, paths.table("seen"), ["PassengerId"], [])
    table = SnapshotTable(stream.sparkSession, paths.table(name), [key], [count])

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = newcomers(batch, seen, batch_id + 1)
        counted_up(table, fresh.groupBy(key).agg(F.count(F.lit(1)).alias(count)), batch_id + 1)
        fresh.unpersist()

    run_available(stream.select("PassengerId", key), paths, merge)
    return table


def missing_counts_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Running distinct passengers and missing cells per column."""
    cols = stream.schema.fields
    missing = F.struct(*[is_missing(f.name, f.dataType).alias(f.name) for f in cols]).alias("missing")
    seen = SnapshotTable(stream.sparkSession, paths.table("seen"), ["PassengerId"], [])
    table = SnapshotTable(stream.sparkSession, paths.table("missing_counts"), ["column_name"], [])

    def count(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        fresh, before = newcomers(batch, seen, version), table.base(version)
        counts = fresh.agg(F.count(F.lit(1)).alias("passengers"), *[F.count_if(F.col("missing")[f.name]).alias(f.name) for f in cols])
        items = [F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in cols]
        rows = counts.select("passengers", F.explode(F.array(*items)).alias("m")).select("m.column_name", "passengers", "m.missing")
        if before is not None:
            rows = rows.unionByName(before).groupBy("column_name").agg(*[F.sum(c).alias(c) for c in ("passengers", "missing")])
        table.replace(rows, version)
        fresh.unpersist()

    run_available(stream.select("PassengerId", missing), paths, count)
    return table


def stream_missing_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Missing values per column of the labeled passengers, counted as they arrive."""
    paths = StreamPaths(root or work_dir(spark, "stream-missing-counts"))
    return missing_counts_stream(read_stream(spark, data_dir, TRAIN), paths).read()


def group_size_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Ticket group sizes from a passenger stream: distinct passengers per ticket
    (combined map-side, so a hot ticket is cheap)."""
    return passenger_counts_stream(stream, paths, "group_sizes", "Ticket", "GroupSize")


def stream_group_size(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ticket group sizes of the labeled passengers, maintained as they arrive."""
    paths = StreamPaths(root or work_dir(spark, "stream-group-size"))
    return group_size_stream(read_stream(spark, data_dir, TRAIN), paths).read()


def title_census_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Distinct passengers per extracted title while labeled passengers arrive."""
    from shipwright.functions.text import extract_title
    titles = stream.select("PassengerId", extract_title("Name").alias("Title"))
    return passenger_counts_stream(titles, paths, "title_counts", "Title", "n")


def stream_title_census(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Labeled passengers per unanchored title, maintained as they arrive."""
    paths = StreamPaths(root or work_dir(spark, "stream-title-census"))
    return title_census_stream(read_stream(spark, data_dir, TRAIN), paths).read()


# ---------------------------------------------------------------- scoring arrivals

def score_arrivals_stream(stream: DataFrame, age, survival, fare_fill: float, paths: StreamPaths) -> SnapshotTable:
    """Score each arriving passenger from its own row with fitted models; results
    merge into a table keyed by PassengerId, so a repeat never adds a row."""
    from shipwright.functions.numeric import log1p_fare
    from shipwright.plans.models import basic_rows
    table = SnapshotTable(stream.sparkSession, paths.table("predictions"), ["PassengerId"], [])

    def score(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["PassengerId"]).withColumn("Survived", F.lit(None).cast("int")) \
            .withColumn("Split", F.lit("test")) \
            .withColumn("Fare", log1p_fare(F.when(~F.isnan("Fare"), F.col("Fare"))))
        table.merge(survival.predict(basic_rows(rows, age, fare_fill)), version=batch_id + 1)

    run_available(stream, paths, score)
    return table


def stream_score_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Unlabeled passengers scored as they arrive by the basic recipe's models,
    fitted and saved before the stream starts."""
    paths = StreamPaths(root or work_dir(spark, "stream-score-arrivals"))
    return score_arrivals_stream(read_stream(spark, data_dir, "passengers_test"), *arrival_models(spark, data_dir, paths), paths).read()


def arrival_models(spark: SparkSession, data_dir: str, paths: StreamPaths) -> tuple:
    """The age and survival models and the fare for gaps: fitted and saved under the job's folder by its first start, and loaded by all."""
    from shipwright.functions.numeric import log1p_fare
    from shipwright.plans.fills import median_of
    from shipwright.plans.models import load_age_imputer, load_survival
    from shipwright.plans.recipes import fitted_basic
    kept = CommittedFolders(spark, paths.table("models"), "fit=")
    if not kept.committed():
        run, folder = fitted_basic(spark, data_dir), f"{paths.table('models')}/{uuid.uuid4().hex[:12]}"
        run.features.age.save(f"{folder}/age")
        run.survival.model.write().save(f"{folder}/survival")
        train = passengers(spark, data_dir, TRAIN).withColumn("Fare", log1p_fare(F.when(~F.isnan("Fare"), F.col("Fare"))))
        kept.write(spark.createDataFrame([(folder, median_of(train, "Fare"), run.survival.feature_names)], "folder string, fare double, names array<string>"), 0)
    saved = spark.read.parquet(kept.committed()[0]).first()
    return load_age_imputer(f"{saved['folder']}/age"), load_survival(f"{saved['folder']}/survival", saved["names"]), saved["fare"]


# ---------------------------------------------------------------- manifests

def ingest_manifests_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Manifest lines arriving in any order and batching.

    Per micro-batch: headers seen so far are kept in a table keyed by file; data
    lines whose header is known are parsed, bad ones quarantined (once, in the
    batch that parses them), good ones merged into the current passenger table;
    lines still waiting for their header are kept as pending for later batches.
    """
    spark = stream.sparkSession
    heads = SnapshotTable(spark, paths.table("headers"), ["file_name"], [])
    pending = SnapshotTable(spark, paths.table("pending"), ["file_name", "line_no"], [])
    current = SnapshotTable(spark, paths.table("passengers"), ["PassengerId"], ["received_at", "file_name", "line_no"])
    quarantine = CommittedFolders(spark, paths.table("quarantine"), "batch=")

    def step(batch: DataFrame, batch_id: int) -> None:
        v = batch_id + 1
        batch = batch.persist()
        known = heads.merge(headers(batch), version=v)
        waiting = pending.base(v)
        data = batch.filter(F.col("line_no") > 1)
        if waiting is not None:
            data = data.unionByName(waiting)
        data = data.persist()
        has_head = data.join(known.select("file_name"), "file_name", "left_semi")
        pending.replace(data.join(known.select("file_name"), "file_name", "left_anti"), v)
        parsed = parse_lines(has_head, known).persist()
        quarantine.write(parsed.filter(F.col("reason").isNotNull())
                         .select("file_name", "line_no", "line", "reason"), batch_id)
        good = parsed.filter(F.col("reason").isNull() & F.col("PassengerId").isNotNull()) \
            .select(*COLUMNS, "file_name", "received_at", "line_no")
        current.merge(good, version=v)
        for df in (parsed, data, batch):
            df.unpersist()

    run_available(stream, paths, step)
    return current


def quarantine_waiting(spark: SparkSession, paths: StreamPaths) -> None:
    """Quarantine the lines whose file never got a header. For the end of a delivery: call it when no more lines of these files will come."""
    pending = SnapshotTable(spark, paths.table("pending"), ["file_name", "line_no"], [])
    versions = pending.versions()
    if versions:
        waiting = parse_lines(pending.read().join(SnapshotTable(spark, paths.table("headers"), ["file_name"], []).read(), "file_name", "left_anti"))
        CommittedFolders(spark, paths.table("quarantine"), "last=").write(
            waiting.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"), versions[-1])


def stream_ingest_manifests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current passenger table from a stream of manifest lines."""
    paths = StreamPaths(root or work_dir(spark, "stream-ingest-manifests"))
    table = ingest_manifests_stream(read_stream(spark, data_dir, "manifest_lines"), paths)
    quarantine_waiting(spark, paths)
    return table.read().select(*OUTPUT)


def quarantine_of(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every quarantined line of a manifest stream, from the committed batches and the last look at lines without a header."""
    folders = [f for prefix in ("batch=", "last=") for f in CommittedFolders(spark, paths.table("quarantine"), prefix).committed().values()]
    return spark.read.parquet(*folders).dropDuplicates(["file_name", "line_no", "line"])
