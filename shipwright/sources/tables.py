"""Declared schemas of the passenger tables and readers for them.

What is stored is compared with the declared schema, so a table with a missing or
retyped column fails at once instead of reading as NULL. Further columns are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

#: Labeled passengers: the training table.
TRAIN_SCHEMA = T.StructType(PASSENGER_FIELDS)
#: Unlabeled passengers: the training columns without ``Survived``.
TEST_SCHEMA = T.StructType([f for f in PASSENGER_FIELDS if f.name != "Survived"])

HOLDOUT_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
])

MANIFEST_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "passengers_train": TRAIN_SCHEMA,
    "passengers_test": TEST_SCHEMA,
    "holdout_outcomes": HOLDOUT_SCHEMA,
    "submission_runs": SUBMISSION_SCHEMA,
    "manifest_lines": MANIFEST_LINE_SCHEMA,
}

TRAIN = "passengers_train"
TEST = "passengers_test"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the columns that it is stored with."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared columns."""
    stored = stored_table(spark, data_dir, name)
    types = {f.name: f.dataType for f in stored.schema}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name] if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name} lacks {', '.join(wrong)}; it has {stored.schema.simpleString()}")
    return stored.select(*SCHEMAS[name].names)


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Read one of the known tables as a file stream under its declared schema.

    A table stored as a folder streams its Parquet files; a table stored as one
    file streams that file (its folder is watched, filtered to the file's name).
    A micro-batch takes the new files up to ``batch_bytes``, however many they are:
    what every batch costs besides its rows is then paid once for much input.
    """
    return stream_path(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


def stream_path(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = 1 << 30) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        return reader.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())
    return reader.parquet(path)
