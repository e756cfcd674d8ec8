"""Input columns named like an operator's working columns come out unchanged."""

import pytest
from pyspark.sql import functions as F

from shipwright.llm import mixing, quality, secret_scan

CASES = {
    "quality": (quality.judged, ["mean", "inverse", "size", "n"]),
    "secrets": (secret_scan.scan, ["tokens", "base", "scores", "learned"]),
    "mix": (mixing.mix, ["source_rows", "block_words", "source_no", "weight", "block", "times"]),
}


@pytest.mark.parametrize("name", CASES)
def test_extra_columns_stay(spark, name):
    operator, extra = CASES[name]
    plain = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.format_string("s%d", F.col("id") % 2).alias("source"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.col("id") % 50 + 60), lambda i: F.concat(F.lit("w"), i * (F.col("id") + 3))), " ").alias("text"))
    more = plain.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra])
    found = operator(more)
    assert all(r[c] == f"{c}{r['doc_id']}" for r in found.select("doc_id", *extra).collect() for c in extra)
    made = [c for c in operator(plain).columns if c not in plain.columns and c not in extra]
    results = [sorted(map(str, rows.select("doc_id", *made).collect())) for rows in (found, operator(plain))]
    assert made and results[0] == results[1] and len(results[0]) == 300
