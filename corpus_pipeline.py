"""A training corpus from raw documents: cleaned, de-duplicated, masked, mixed and encoded.

Each stage takes (spark, docs, data_dir) and returns the documents that go on; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.llm import mixing, near_duplicates, pii, quality, trie_bpe
from shipwright.llm.jobs import surrogate_key, vocabulary
from shipwright.llm.tables import table
from shipwright.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judged(docs).filter("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.near_duplicates(docs).filter("kept").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the text."""
    masked = pii.masked(docs, surrogate_key(spark))
    return masked.withColumn("n_chars", F.length("text").cast("int")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    ids = trie_bpe.encoded(spark, F.col("text"), vocabulary("byte_bpe_50k.json"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents table through all stages; each stage's result is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
