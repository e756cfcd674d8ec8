"""DataFrame operators: relational helpers, skew-aware joins, ordered statistics,
profiling, approximate sketches, encoders, imputers, folds, metrics and tuning."""
