"""Row-set helpers: de-duplication, missing splits, masked updates, keyed attaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwright.functions.missing import is_missing


def distinct_by_key(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """One row per key. Meant for tables whose rows sharing a key are copies.

    Plans as a hash aggregate on the key with a map-side partial step, so a
    batch loaded twice costs one shuffle of the key space.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def split_missing(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``column`` is missing, rows where it is known)."""
    m = is_missing(column, df.schema[column].dataType)
    return df.filter(m), df.filter(~m)


def update_where(df: DataFrame, column: str, mask: Column, value: Column) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``mask`` is true; keep it elsewhere."""
    return df.withColumn(column, F.when(mask, value).otherwise(F.col(column)))


def one_per_key(other: DataFrame, key: list[str]) -> DataFrame:
    """``other`` without NULL keys, which match nothing. A repeated key fails the query, as it would repeat rows."""
    rest = [c for c in other.columns if c not in key]
    rows = other.dropna(subset=key).groupBy(*key).agg(F.any_value(F.struct(*rest)).alias("__row"), F.count(F.lit(1)).alias("__n"))
    repeated = F.raise_error(F.concat(F.lit("repeated key: "), F.to_json(F.struct(*key))))
    return rows.select(*key, F.when(F.col("__n") > 1, repeated).otherwise(F.col("__row")).alias("__row")).select(*key, "__row.*")


def attach_columns(df: DataFrame, other: DataFrame, key: list[str] | str) -> DataFrame:
    """Left-join columns computed elsewhere, one row per key in ``other``.

    Name clashes other than the key are rejected rather than silently renamed.
    """
    key = [key] if isinstance(key, str) else list(key)
    clash = (set(df.columns) & set(other.columns)) - set(key)
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")
    return df.join(one_per_key(other, key), key, "left").select(*df.columns, *[c for c in other.columns if c not in key])


def fill_from(df: DataFrame, other: DataFrame, key: list[str] | str, column: str) -> DataFrame:
    """Fill only the missing cells of ``column`` from ``other`` (keyed, one row per key)."""
    key = [key] if isinstance(key, str) else list(key)
    tmp = f"__fill_{column}"
    right = one_per_key(other.select(*key, F.col(column).alias(tmp)), key)
    dtype = df.schema[column].dataType
    filled = F.when(is_missing(column, dtype), F.col(tmp)).otherwise(F.col(column)).alias(column)
    return df.join(right, key, "left").select(*[filled if c == column else F.col(c) for c in df.columns])
