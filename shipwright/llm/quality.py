"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each text is described by a few counts. Their transformed shares form a vector,
and a document is rejected if its vector lies far from those of its own language
and source. Location and scatter come from minimum-covariance-determinant
estimates: the ellipsoid of least volume that holds three quarters of the vectors, so
up to a quarter of junk doesn't move them. Distances are Mahalanobis distances.

All documents take part. A group is dealt into chunks of bounded size; each gives an
estimate, and their mean is the group's. A language and source with few documents
is pooled with others of its language, and those of a small language with each other.

Edge cases: null and empty texts have no words and fail the fixed limits; null languages and
sources are values like any other; in a pool too small for an estimate every document
that passes the fixed limits is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shipwright.llm.tables import WORD_SPACE, null_safe
from shipwright.session import stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
#: Least words of a document, and the most percent of its words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Fewest documents for an estimate, and most per chunk.
MIN_GROUP, CHUNK_ROWS = 200, 4096
#: Share of the vectors that an estimate rests on.
CORE = 0.75
#: Least standard deviation of each measure, so that a measure which hardly varies in a group can't reject alone.
FLOORS = {"word_length": 0.10, "symbols": 0.08, "repeats": 0.15, "capitals": 0.08, "marks": 0.08}
#: Squared distance beyond which a document is rejected: one normal vector in 10,000 lies there (chi-square, five degrees of freedom).
MAX_DISTANCE = 25.74

_SPACES = str.maketrans("", "", WORD_SPACE)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text, the first included."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode().split()
    solid = text.translate(_SPACES)
    lines = [x for x in text.split("\n") if x.strip(WORD_SPACE)]
    letters = solid.encode("ascii", "ignore") if not solid.isascii() else solid.encode()
    upper = sum(map(str.isupper, solid)) if not solid.isascii() else len(letters) - len(letters.translate(None, _UPPER))
    return (len(words), len(solid), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            upper, len(letters) - len(letters.translate(None, _MARKS)))


_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def counts(text: Column) -> Column:
    """A struct of COUNTS (long) for each text."""
    @arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pa.Array) -> pa.Array:
        table = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], COUNTS)

    return measure(text)


def _vector() -> Column:
    """The transformed measures, in the order of FLOORS."""
    share = lambda n, of: F.sqrt(F.col(n) / F.greatest(F.col(of), F.lit(1)))
    return F.array(F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
                   share("n_symbols", "word_chars"), share("n_repeat_words", "n_words"), share("n_upper", "word_chars"),
                   share("n_marks", "word_chars"))


def least_determinant(x: np.ndarray, core: float = CORE, starts: int = 8, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Location and scatter of the ``core`` share of rows whose covariance has the least determinant found.

    Starts from the rows nearest to the median and from small random subsets; each step takes the rows
    nearest to the last estimate, which never raises the determinant.
    """
    n, d = x.shape
    h, floor = max(d + 1, int(np.ceil(core * n))), np.diag(np.square(list(FLOORS.values())))
    rng, best = np.random.default_rng(n), (np.inf, None, None)
    scale = np.maximum(1.4826 * np.median(abs(x - np.median(x, 0)), 0), np.sqrt(np.diag(floor)))
    for k in range(starts):
        if k:
            some = x[rng.choice(n, min(n, 4 * d), replace=False)]
            mean, cov = some.mean(0), np.cov(some.T) + floor
        else:
            mean, cov = np.median(x, 0), np.diag(scale ** 2)
        last = np.inf
        for _ in range(steps):
            off = x - mean
            near = x[np.argpartition(np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off), h - 1)[:h]]
            mean, cov = near.mean(0), np.cov(near.T) + floor
            size = np.linalg.slogdet(cov)[1]
            if size > last - 1e-9:
                break
            last = size
        if size < best[0]:
            best = size, mean, cov
    return best[1], best[2]


def _estimate(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    x = np.stack(rows["__vector"].to_numpy())
    mean, cov = least_determinant(x)
    return pd.DataFrame([[keys[0], mean.tolist(), cov.ravel().tolist()]], columns=["__pool", "mean", "cov"])


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
           keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with COUNTS, ``base_failed``, ``distance`` and ``kept``.

    Columns of these names are replaced. ``distance`` is the squared Mahalanobis distance, null where there is no
    estimate or the fixed limits have failed.
    """
    made = [*COUNTS, "base_failed", "distance", "kept"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    measured = docs.withColumn("__counts", counts(F.col(text))).select(
        *[F.col(c).alias(f"__keep_{c}") for c in keep], F.col(language).alias("__lang"), F.col(source).alias("__source"), "__counts.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)
    measured = stored(measured.withColumn("base_failed", failed).withColumn("__vector", _vector()), "quality")

    good = measured.filter("not base_failed").select("__lang", "__source", "__vector")
    groups = stored(good.groupBy("__lang", "__source").agg(F.count(F.lit(1)).alias("n")), "quality-groups")
    small = groups.filter(F.col("n") < MIN_GROUP).groupBy("__lang").agg(F.sum("n").alias("of_lang"))
    pool = F.when(F.col("n") >= MIN_GROUP, F.struct(F.lit(0).alias("level"), "__lang", "__source")).when(
        F.col("of_lang") >= MIN_GROUP, F.struct(F.lit(1).alias("level"), "__lang", F.lit(None).cast("string").alias("__source"))
    ).otherwise(F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("__lang"), F.lit(None).cast("string").alias("__source")))
    groups = null_safe(groups, small, ["__lang"]).withColumn("__pool", F.to_json(pool))
    pools = groups.groupBy("__pool").agg(F.sum("n").alias("size"))
    groups = stored(groups.join(pools, "__pool").select("__lang", "__source", "__pool", "size"), "quality-pools")

    chunks = null_safe(good.withColumn("__at", F.monotonically_increasing_id()), groups, ["__lang", "__source"], "inner").filter(
        F.col("size") >= MIN_GROUP).withColumn("__chunk", F.pmod("__at", F.ceil(F.col("size") / CHUNK_ROWS))).select(
        "__pool", "__chunk", "__vector")
    parts = chunks.groupBy("__pool", "__chunk").applyInPandas(_estimate, "__pool string, mean array<double>, cov array<double>")
    d = len(FLOORS)
    average = lambda c, n: F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c)
    shapes = parts.groupBy("__pool").agg(average("mean", d), average("cov", d * d))

    @arrow_udf("array<double>")
    def inverse(covs: pa.Array) -> pa.Array:
        return pa.array([np.linalg.inv(np.reshape(c, (d, d))).ravel().tolist() for c in covs.to_pylist()], pa.list_(pa.float64()))

    shapes = stored(groups.join(shapes, "__pool").select("__lang", "__source", "mean", inverse("cov").alias("inverse")), "quality-shapes")
    off = [F.col("__vector")[i] - F.col("mean")[i] for i in range(d)]
    distance = sum(off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d))
    return null_safe(measured, shapes, ["__lang", "__source"]).withColumn(
        "distance", F.when(~F.col("base_failed"), distance)).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).select(
        *[F.col(f"__keep_{c}").alias(c) for c in keep], *made)
