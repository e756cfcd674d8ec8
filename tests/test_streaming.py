"""Streaming jobs: any batching and a stop and restart give the batch result."""

import math
import statistics
import tempfile

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from shipwright.operators.merge import SnapshotTable
from shipwright.operators.metrics import scores_from_counts
from shipwright.plans import categories, manifests, profiles, recipes, submissions
from shipwright.plans.models import basic_rows
from shipwright.sources.tables import SCHEMAS, read_table
from shipwright.streaming import jobs


def stage(spark, data_dir, name, parts, root):
    df = read_table(spark, data_dir, name).withColumn("__g", (F.crc32(F.concat_ws("|", *[
        F.col(c).cast("string") for c in read_table(spark, data_dir, name).columns])) % parts).cast("int"))
    for g in range(parts):
        df.filter(F.col("__g") == g).drop("__g").coalesce(1).write.parquet(f"{root}/stage/part{g}")


def source(spark, name, src):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)


def test_latest_predictions_survive_restart(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stage(spark, sf_odd, "submission_runs", 4, root)
    src = f"{root}/src"
    paths = jobs.StreamPaths(f"{root}/job")
    spark.read.parquet(f"{root}/stage/part0").write.parquet(f"{src}/a")
    spark.read.parquet(f"{root}/stage/part1").write.parquet(f"{src}/b")
    jobs.latest_predictions_stream(source(spark, "submission_runs", src), paths)
    for p in ("part2", "part3"):
        spark.read.parquet(f"{root}/stage/{p}").write.parquet(f"{src}/{p}")
    table = jobs.latest_predictions_stream(source(spark, "submission_runs", src), paths)
    want = submissions.current_predictions(read_table(spark, sf_odd, "submission_runs"))
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, want.collect()))


def test_manifest_stream_matches_batch(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stage(spark, sf_odd, "manifest_lines", 5, root)
    paths = jobs.StreamPaths(f"{root}/job")
    cur = jobs.ingest_manifests_stream(source(spark, "manifest_lines", f"{root}/stage"), paths)
    batch = manifests.ingest_manifests(spark, sf_odd, f"{root}/batch")
    got = sorted(map(tuple, cur.read().select(*manifests.OUTPUT).collect()), key=str)
    assert got == sorted(map(tuple, batch.collect()), key=str)
    q = jobs.quarantine_of(spark, paths)
    assert q.count() == q.select("file_name", "line_no").distinct().count() > 0


def test_title_census_stream_matches_batch(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stage(spark, sf_odd, "passengers_train", 3, root)
    table = jobs.title_census_stream(source(spark, "passengers_train", f"{root}/stage"), jobs.StreamPaths(f"{root}/job"))
    assert_same(table.read(), sf_odd, categories.STREAM_TITLE_CENSUS_SQL)


@pytest.mark.parametrize("job, name, table, oracle", [
    (jobs.stream_group_size, "passengers_train", "group_sizes",
     "SELECT Ticket, count(DISTINCT PassengerId) AS GroupSize FROM passengers_train GROUP BY Ticket"),
    (jobs.stream_title_census, "passengers_train", "title_counts", categories.STREAM_TITLE_CENSUS_SQL),
    (jobs.stream_missing_counts, "passengers_train", "missing_counts",
     f"SELECT column_name, rows AS passengers, missing FROM ({profiles.MISSING_COUNT_SQL}) WHERE source_table = 'passengers_train'"),
])
def test_many_small_files_make_one_batch(spark, sf_odd, job, name, table, oracle):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    read_table(spark, sf_odd, name).repartition(6).write.parquet(f"{root}/data/{name}.parquet")
    found = job(spark, f"{root}/data", f"{root}/job")
    assert SnapshotTable(spark, f"{root}/job/{table}", [], []).versions() == [1]
    assert_same(found, sf_odd, oracle)


def test_passengers_of_earlier_batches_count_once(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows, src = read_table(spark, sf_odd, "passengers_train"), f"{root}/src"
    streams = {f: jobs.StreamPaths(f"{root}/{f.__name__}") for f in (jobs.group_size_stream, jobs.missing_counts_stream)}
    found = []
    for part in ("PassengerId % 2 = 0", "true"):  # the second time, half of the passengers come again
        rows.filter(part).write.parquet(f"{src}/{len(found)}")
        found.append([f(source(spark, "passengers_train", src), paths).read() for f, paths in streams.items()])
    sizes, missing = found[-1]
    assert_same(sizes, sf_odd, "SELECT Ticket, count(DISTINCT PassengerId) AS GroupSize FROM passengers_train GROUP BY Ticket")
    assert {r.passengers for r in missing.collect()} == {rows.select("PassengerId").distinct().count()}


def test_submission_scores_stream_matches_batch(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stage(spark, sf_odd, "submission_runs", 4, root)
    src = f"{root}/src"
    paths = jobs.StreamPaths(f"{root}/job")
    outcomes = read_table(spark, sf_odd, "holdout_outcomes")
    for p in ("part0", "part1"):
        spark.read.parquet(f"{root}/stage/{p}").write.parquet(f"{src}/{p}")
    jobs.submission_scores_stream(source(spark, "submission_runs", src), outcomes, paths)
    for p in ("part2", "part3"):
        spark.read.parquet(f"{root}/stage/{p}").write.parquet(f"{src}/{p}")
    # A batch of exact repeats arriving after the restart changes nothing.
    spark.read.parquet(f"{root}/stage/part1").write.parquet(f"{src}/repeat")
    counts = jobs.submission_scores_stream(source(spark, "submission_runs", src), outcomes, paths)
    assert len(counts.versions()) == 5
    got = sorted(map(tuple, scores_from_counts(counts.read(), ["run_id"]).collect()))
    want = sorted(map(tuple, submissions.score_submissions(spark, sf_odd).collect()))
    assert got == want


def test_lines_without_a_header_end_in_quarantine(spark, sf_odd):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    lines = read_table(spark, sf_odd, "manifest_lines")
    name = lines.agg(F.min("file_name")).first()[0]
    lost = lines.filter((F.col("file_name") != name) | (F.col("line_no") > 1))
    lost.write.parquet(f"{root}/src/a")
    paths = jobs.StreamPaths(f"{root}/job")
    jobs.ingest_manifests_stream(source(spark, "manifest_lines", f"{root}/src"), paths)
    for _ in range(2):
        jobs.quarantine_waiting(spark, paths)
    batch = manifests.ingest(lost, f"{root}/passengers", f"{root}/quarantine")
    found = [(r.file_name, r.line_no, r.reason) for r in jobs.quarantine_of(spark, paths).collect()]
    assert sorted(found) == sorted((r.file_name, r.line_no, r.reason) for r in batch.quarantine.collect())
    assert any(f == name for f, _, _ in found)


def test_restarted_scoring_loads_its_models(spark, sf_small, monkeypatch):
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    first = {tuple(r) for r in jobs.stream_score_arrivals(spark, sf_small, paths.root).collect()}
    monkeypatch.setattr(recipes, "fitted_basic", None)  # a second fit would fail
    assert {tuple(r) for r in jobs.stream_score_arrivals(spark, sf_small, paths.root).collect()} == first
    age, survival, fare = jobs.arrival_models(spark, sf_small, paths)
    given = read_table(spark, sf_small, "passengers_test").dropDuplicates(["PassengerId"]).withColumn("Fare", F.log1p("Fare"))
    rows = given.withColumn("Survived", F.lit(None).cast("int")).withColumn("Split", F.lit("test"))
    assert {tuple(r) for r in survival.predict(basic_rows(rows, age, fare)).collect()} == first
