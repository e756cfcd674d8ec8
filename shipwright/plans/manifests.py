"""Manifest ingest: raw CSV lines to the current passenger table, and scoring of
the ingested passengers with saved models.

Lines are joined to their file's header (hot files broadcast, the rest
shuffled), parsed and validated on the JVM, bad lines quarantined with a reason,
and good lines merged into a table keyed by PassengerId holding each
passenger's line from the latest received file (ties: greater file name, then
greater line number).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.merge import SnapshotTable
from shipwright.operators.skew import hot_key_rows, lookup_join
from shipwright.session import checkpointed, work_dir
from shipwright.sources.manifests import COLUMNS, NUMBER, WHOLE, field_lists, headers, parse_data_lines
from shipwright.sources.tables import read_table

ORDER = ["received_at", "file_name", "line_no"]
OUTPUT = COLUMNS + ["file_name", "received_at"]


def with_headers(lines: DataFrame, file_headers: DataFrame | None = None, hot_share: float = 0.01) -> DataFrame:
    """Every data line beside its file's ``header``."""
    file_headers = file_headers if file_headers is not None else headers(lines)
    data = lines.filter(F.col("line_no") > F.lit(1))
    per_file = checkpointed(data.groupBy("file_name").agg(F.count(F.lit(1)).alias("__lines")))
    hot = hot_key_rows(per_file, "__lines", hot_share)
    return lookup_join(data, file_headers, ["file_name"], hot)


def parse_lines(lines: DataFrame, file_headers: DataFrame | None = None, hot_share: float = 0.01) -> DataFrame:
    """Every non-empty data line parsed against its file's header (with ``reason``)."""
    return parse_data_lines(with_headers(lines, file_headers, hot_share))


@dataclass
class IngestResult:
    current: DataFrame
    quarantine: DataFrame


def ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> IngestResult:
    """Parse, quarantine bad lines, merge good ones into the keyed table.

    Both tables are merged by key, so lines that come again change neither.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines).persist()
    quarantine = SnapshotTable(spark, quarantine_path, ["file_name", "line_no", "line"], ["reason"]).merge(
        parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))
    good = parsed.filter(F.col("reason").isNull() & F.col("PassengerId").isNotNull()) \
        .select(*COLUMNS, "file_name", "received_at", "line_no")
    table = SnapshotTable(spark, table_path, ["PassengerId"], ORDER)
    current = table.merge(good)
    parsed.unpersist()
    return IngestResult(current.select(*OUTPUT), quarantine)


def ingest_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current passenger rows from the manifest lines."""
    out = out_dir or work_dir(spark, "manifest-ingest")
    return ingest(read_table(spark, data_dir, "manifest_lines"), f"{out}/passengers", f"{out}/quarantine").current


def restored(parsed: DataFrame) -> DataFrame:
    """Each passenger's latest good line, its gaps filled from the latest good line that has the value.

    ``restored`` counts the columns filled. Lines may lack a value or their file the whole column.
    """
    order, rest = F.struct(*ORDER), [c for c in COLUMNS if c != "PassengerId"]
    good = parsed.filter(F.col("reason").isNull() & F.col("PassengerId").isNotNull())
    # Lines that lack the value have no place in its order and are passed over.
    filled = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in rest]
    latest = F.max(F.struct(*ORDER, *[F.col(c).isNull().alias(f"no_{c}") for c in rest])).alias("latest")
    rows = good.groupBy("PassengerId").agg(*filled, latest)
    gained = [(F.col(f"latest.no_{c}") & F.col(c).isNotNull()).cast("int") for c in rest]
    return rows.select(*COLUMNS, "latest.file_name", "latest.received_at", sum(gained[1:], gained[0]).alias("restored"))


def restore_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passengers of the manifests, so that a correction sent without labels keeps the label."""
    return restored(parse_lines(read_table(spark, data_dir, "manifest_lines")))


def column_types(lines: DataFrame) -> DataFrame:
    """The type that each column of each file has by its text: integer, double, text or empty.

    ``not_numbers`` counts the values that make a column text. Lines that don't fit the header are left out.
    """
    file_headers = checkpointed(headers(lines))
    values = field_lists(with_headers(lines, file_headers)).select("file_name", F.posexplode("fields").alias("at", "value"))
    known = F.col("value").isNotNull()
    counts = values.groupBy("file_name", "at").agg(
        F.count("value").alias("known"), F.count_if(~known).alias("missing"),
        F.count_if(known & ~F.col("value").rlike(WHOLE)).alias("not_whole"), F.count_if(known & ~F.col("value").rlike(NUMBER)).alias("not_numbers"))
    names = file_headers.select("file_name", F.posexplode("header").alias("at", "column_name"))
    rows = names.join(counts, ["file_name", "at"], "left").fillna(0, ["known", "missing", "not_whole", "not_numbers"])
    kind = F.when(F.col("known") == 0, "empty").when(F.col("not_whole") == 0, "integer").when(F.col("not_numbers") == 0, "double").otherwise("text")
    return rows.select("file_name", (F.col("at") + 1).alias("position"), "column_name", kind.alias("type"), "known", "missing", "not_numbers")


def manifest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of all manifest files, to find those where a broken value would turn numbers into text."""
    return column_types(read_table(spark, data_dir, "manifest_lines"))


def score_ingested_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested passengers scored by the extended recipe's models, saved and loaded back."""
    from shipwright.plans.models import extended_rows, load_age_imputer, load_survival, median_of, with_raw_fare
    from shipwright.plans.recipes import fitted_extended_models
    out = work_dir(spark, "score-manifests")
    models, names = fitted_extended_models(spark, data_dir)
    age, survival = load_age_imputer(f"{models}/age_model"), load_survival(f"{models}/survival_model", names)
    current = ingest(read_table(spark, data_dir, "manifest_lines"), f"{out}/passengers", f"{out}/quarantine").current
    given = current.select("PassengerId", F.col("Survived").alias("Survived_given"))
    rows = with_raw_fare(current.drop("file_name", "received_at"), "test")
    preds = survival.predict(extended_rows(rows, age, median_of(rows, "Fare"))).withColumnRenamed("Survived", "Survived_pred")
    scored = given.join(preds, "PassengerId").withColumn("scored_at", F.current_timestamp())
    return SnapshotTable(spark, f"{out}/predictions", ["PassengerId"], ["scored_at"]).merge(scored).select(
        "PassengerId", "Survived_given", "Survived_pred")
