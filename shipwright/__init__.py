"""Passenger-manifest analytics on Spark.

Profiling, categorical encoding, imputation, derived features, cross-validated
random forests, batch and streaming scoring, manifest ingest and submission
bookkeeping, all expressed as DataFrame transformations and MLlib stages so the
same code runs on a laptop or a cluster.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
