"""Latest-row-per-key merging and a versioned keyed table.

``latest_per_key`` keeps, per key, the row with the greatest ordering columns: a
single grouped ``max(struct(...))``, combined map-side, so arrival order never
matters and repeats collapse. ``SnapshotTable`` stores the result as numbered
versions under one folder: small sets of changes, and now and then the whole table.

Nothing is ever overwritten or deleted: each write goes to a fresh attempt
folder, and a version counts once its attempt has committed
(``_SUCCESS``). Writing a version that already has a committed attempt is a
no-op, so a batch replayed after a failure leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_cols`` (then the other
    columns, which only matters between identical rows)."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    if not order_cols + rest:
        return df.distinct()
    best = F.max(F.struct(*[F.col(c) for c in order_cols + rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order_cols + rest]) \
        .select(*df.columns)


class CommittedFolders:
    """Write-once folders named ``<prefix><n>.<id>`` under ``path``; the committed
    attempt of each number is found by its ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.spark, self.path, self.prefix = spark, path.rstrip("/"), prefix

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm, root

    def committed(self) -> dict[int, str]:
        """Number -> folder of its committed attempt (the first found)."""
        fs, jvm, root = self._fs()
        if not fs.exists(root):
            return {}
        out = {}
        for st in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
            name = st.getPath().getName()
            if not name.startswith(self.prefix):
                continue
            num = name[len(self.prefix):].split(".", 1)[0]
            if num.isdigit() and int(num) not in out and \
                    fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out[int(num)] = f"{self.path}/{name}"
        return out

    def write(self, rows: DataFrame, number: int) -> str:
        """Write ``rows`` as ``number`` unless it is already committed; returns its folder."""
        done = self.committed().get(number)
        if done is not None:
            return done
        folder = f"{self.path}/{self.prefix}{number}.{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(folder)
        return folder


class SnapshotTable:
    """A table keyed by ``keys`` holding the latest row per key, stored as changes.

    A merge writes only the batch's own latest rows. Reading takes the last whole copy and the changes after it, and keeps
    each key's latest row; since that is the greatest of all its rows, the order of merges doesn't matter. After
    ``compact_after`` changes the table is written whole, so no read opens more than that many. The largest version is the newest.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order_cols: list[str], compact_after: int = 16):
        self.spark, self.path, self.keys, self.order_cols = spark, path.rstrip("/"), keys, order_cols
        self.compact_after = compact_after
        self._whole = CommittedFolders(spark, self.path, "v=")
        self._changes = CommittedFolders(spark, self.path, "d=")

    def _folders(self, version: int | None = None) -> tuple[dict[int, str], dict[int, str]]:
        """The last whole copy up to ``version`` and the changes after it."""
        whole, changes = ({n: f for n, f in x.committed().items() if version is None or n <= version} for x in (self._whole, self._changes))
        last = max(whole, default=-1)
        return {n: f for n, f in whole.items() if n == last}, {n: f for n, f in changes.items() if n > last}

    def versions(self) -> list[int]:
        return sorted({*self._whole.committed(), *self._changes.committed()})

    def read(self, version: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the newest), or None if there is no such version.

        ``only``, a table of keys, limits the result to those keys before their latest rows are found.
        """
        if version is not None and version not in self.versions():
            return None
        whole, changes = self._folders(version)
        if not whole and not changes:
            return None
        rows = self.spark.read.parquet(*whole.values(), *changes.values())
        if only is not None:
            wanted = only.select(*[F.col(k).alias(f"__{k}") for k in self.keys]).distinct()
            rows = rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in self.keys], "left_semi")
        return latest_per_key(rows, self.keys, self.order_cols) if changes else rows

    def base(self, version: int, only: DataFrame | None = None) -> DataFrame | None:
        """The newest version below ``version``."""
        below = [v for v in self.versions() if v < version]
        return self.read(below[-1], only) if below else None

    def merge(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``batch`` as the changes of ``version`` (default: one past the newest) and return the table as of it."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        self._changes.write(latest_per_key(batch, self.keys, self.order_cols), version)
        if len(self._folders(version)[1]) >= self.compact_after:
            self.compact(version)
        return self.read(version)

    def compact(self, version: int | None = None) -> None:
        """Write the table as of ``version`` (default: the newest) whole, so that reads start from there."""
        version = max(self.versions()) if version is None else version
        self._whole.write(self.read(version), version)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Write ``rows`` whole as ``version``, whatever was there before."""
        return self.spark.read.parquet(self._whole.write(rows, version))
