"""The corpus jobs, each a function of a session and the folder that holds the tables.

Vocabulary files are looked for in the folder named by the environment variable TOKENIZER_DIR on the driver.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.llm import conversation_repair, lexical_search, mixing, near_duplicates, pii, projection_forest, quality, secret_scan, token_counts, trie_bpe, vector_search, warc
from shipwright.llm.tables import null_safe, table

#: Tokens that fit into a training sequence.
CONTEXT = 2048


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The key from spark.shipwright.surrogateKey, or a new one: then nobody can trace surrogates, nor make the same again."""
    return spark.conf.get("spark.shipwright.surrogateKey", None) or secrets.token_hex(32)


def documents_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a training sequence."""
    docs = table(spark, data_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_counts.token_count(
        spark, F.col("text"), vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    judged = quality.judged(table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = vocabulary("byte_bpe_50k.json")
    both = table(spark, data_dir, "documents").select("doc_id", trie_bpe.round_trip(spark, F.col("text"), path).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    found = secret_scan.scan(table(spark, data_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and the one of each class to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), keep=["doc_id"])


def documents_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.masked(docs, surrogate_key(spark))


def embeddings_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of each hundredth vector."""
    rows = table(spark, data_dir, "embeddings")
    index = vector_search.build_index(rows, "vec_id", "embedding")
    return vector_search.search(index, rows.filter("vec_id % 100 = 0"), "vec_id", "embedding")


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to archives, as read back from them."""
    pages = table(spark, data_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages, "page_id", "url", "html"), payloads=False)
    key = pages.schema["page_id"].dataType
    return records.select(F.col("key").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(key).alias("refers_to"))


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with sources at their target weights takes from every document."""
    return mixing.mix(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def conversations_repaired(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """What the cheapest repair of every conversation found and did; ``ids`` (conv_id) also names those without rows."""
    report = conversation_repair.report(conversation_repair.repaired(rows))
    counts = [c for c in report.columns if report.schema[c].dataType.simpleString() == "bigint" and c != "conv_id"]
    return null_safe(ids, report, ["conv_id"]).select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def embeddings_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each vector is nearly equal to, and the one of each group to keep."""
    return projection_forest.near_duplicates(table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    index = lexical_search.build_index(table(spark, data_dir, "documents"))
    return lexical_search.search(index, table(spark, data_dir, "benchmark"))
