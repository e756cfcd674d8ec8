"""Secrets in texts: patterns, and a character network for what they miss.

Three patterns find assignments of passwords and keys, access keys, and long hexadecimal strings. Every
other long token with a digit in it is a candidate too. A small convolutional network reads the characters of each
candidate and of what stands around it. It learns from labelled findings: by default, those that the
patterns found against those that they passed over. Its output is calibrated on findings that it wasn't
fitted to. What has even odds or better is a secret; the threshold goes lower if the wanted share of all labelled
secrets in the corpus wouldn't be caught.

Edge cases: null and empty texts have no spans; a corpus without labelled secrets, or without other
candidates, trains no network and gets the patterns' spans only; repeated rows are scanned alike.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from shipwright.session import stored


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "learned"]
#: Least characters of an assigned value, of an access key, and of any other candidate.
ASSIGNED, ACCESS_KEY, CANDIDATE = 6, 20, 16
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")

#: Characters that the network sees: before the candidate, and from its start on.
BEFORE, AFTER = 24, 48
#: Characters are told apart as lower and upper case hexadecimal letters, other letters, digits, and each mark of ASCII.
CLASSES = 64
#: Findings of each label that the network is fitted to at most; the share of labelled secrets that it must catch.
FITTED, RECALL = 2000, 0.95
WIDTH, FILTERS, STEPS, BINS = 5, 24, 400, 1000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of what the patterns find, in order."""
    found = []
    if any(c in text for c in ":="):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, bool, bytes]]:
    """(start, end, whether a pattern found it, surroundings) of the long tokens with a digit."""
    out = []
    for m in TOKEN.finditer(text):
        a, b = m.span()
        if b - a >= CANDIDATE and re.search(r"[0-9]", m[0]):
            around = text[max(0, a - BEFORE):a].rjust(BEFORE) + text[a:a + AFTER].ljust(AFTER)
            out.append((a, b, any(x < b and a < y for x, _, y in base), around.encode("latin-1", "replace")))
    return out


def _class_table() -> np.ndarray:
    """Each byte's class."""
    table, marks = np.full(256, 5), iter(range(6, CLASSES))
    for b in range(33, 127):
        c = chr(b)
        table[b] = 0 if c.isdigit() else 1 if c in "abcdef" else 2 if c in "ABCDEF" else 3 if c.islower() else 4 if c.isupper() else next(marks)
    table[32] = CLASSES - 1
    return table


CLASS_OF = _class_table()


class CharacterNetwork:
    """Convolution over character classes, the strongest answer of each filter, and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, CLASSES, FILTERS))
        self.bias = np.zeros(FILTERS)
        # Candidate and surroundings are pooled apart, so that the network can tell one from the other.
        self.weights, self.offset = rng.normal(0, 0.3, 2 * FILTERS), np.zeros(1)
        self.slope, self.shift = 1.0, 0.0

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - WIDTH + 1
        out = sum(self.filters[k][x[:, k:k + steps]] for k in range(WIDTH)) + self.bias
        best = [out[:, :BEFORE].argmax(1), BEFORE + out[:, BEFORE:].argmax(1)]
        rows, cols = np.arange(len(x))[:, None], np.arange(FILTERS)[None]
        return np.concatenate([out[rows, b, cols] for b in best], 1), np.stack(best)

    def raw(self, around: list[bytes]) -> np.ndarray:
        x = CLASS_OF[np.frombuffer(b"".join(around), np.uint8).reshape(-1, BEFORE + AFTER)]
        return np.concatenate([np.empty(0), *(np.maximum(self._pooled(x[i:i + 1024])[0], 0) @ self.weights + self.offset
                                              for i in range(0, len(x), 1024))])

    def scores(self, around: list[bytes]) -> np.ndarray:
        """Calibrated chances of being a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(around) + self.shift, -30, 30)))

    def fit(self, around: list[bytes], secret: np.ndarray) -> CharacterNetwork:
        """Fit to four fifths of the findings by Adam, and calibrate on the rest.

        Half the findings of each batch are shown in the other case, since a secret stays one in capitals, and half
        without their surroundings, so that the network learns to know a secret by its own looks too.
        """
        rng = np.random.default_rng(2)
        classes = lambda texts: CLASS_OF[np.frombuffer(b"".join(texts), np.uint8).reshape(-1, BEFORE + AFTER)]
        alone = [b" " * BEFORE + TOKEN.match(a[BEFORE:].decode("latin-1"))[0].encode().ljust(AFTER) for a in around]
        x = classes(around)
        shown = np.stack([x, classes(a.swapcase() for a in around), classes(alone), classes(a.swapcase() for a in alone)])
        order = rng.permutation(len(x))
        held, fit = order[::5], np.delete(order, np.s_[::5])
        params = [self.filters, self.bias, self.weights, self.offset]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
        for step in range(1, STEPS + 1):
            some = rng.choice(fit, min(64, len(fit)), replace=False)
            seen = shown[rng.integers(0, len(shown), len(some)), some]
            pooled, best = self._pooled(seen)
            active = np.maximum(pooled, 0)
            off = (1 / (1 + np.exp(-np.clip(active @ self.weights + self.offset, -30, 30))) - secret[some]) / len(some)
            back = off[:, None] * self.weights * (pooled > 0)
            filters = np.zeros_like(self.filters)
            cols = np.broadcast_to(np.arange(FILTERS), best[0].shape)
            for part, at in enumerate(best):
                mine = back[:, part * FILTERS:(part + 1) * FILTERS]
                for k in range(WIDTH):
                    np.add.at(filters[k], (np.take_along_axis(seen, at + k, 1), cols), mine)
            slopes = [filters, back[:, :FILTERS].sum(0) + back[:, FILTERS:].sum(0), off @ active, off.sum(keepdims=True)]
            for p, g, m in zip(params, slopes, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                p -= 0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        out, truth = self.raw([around[i] for i in held]), secret[held]
        for _ in range(200):
            off = 1 / (1 + np.exp(-np.clip(self.slope * out + self.shift, -30, 30))) - truth
            self.slope = max(0.05, self.slope - 0.1 * ((off * out).mean() / (1 + np.square(out).mean()) + 0.001 * self.slope))
            self.shift -= 0.1 * off.mean()
        return self


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None, recall: float = RECALL) -> DataFrame:
    """The columns ``keep`` (default: all) with ``secrets``: an array of (kind, start, end), in code points and in order.

    A column of this name is replaced. The patterns' spans are always there; the network adds spans of kind
    "learned" that touch none of them.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    token = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("secret", pa.bool_()), ("around", pa.binary())])

    @arrow_udf("base array<struct<start:int,kind:int,end:int>>, tokens array<struct<start:int,end:int,secret:boolean,around:binary>>")
    def look(texts: pa.Array) -> pa.Array:
        base = [base_spans(t) if t else [] for t in texts.to_pylist()]
        tokens = [candidates(t, b) if t else [] for t, b in zip(texts.to_pylist(), base)]
        as_rows = lambda found, kind: pa.array([[dict(zip(kind.names, x)) for x in row] for row in found], pa.list_(kind))
        return pa.StructArray.from_arrays([as_rows(base, span), as_rows(tokens, token)], ["base", "tokens"])

    looked = stored(docs.withColumn("__look", look(text)).select(
        *[F.col(c).alias(f"__keep_{c}") for c in keep], "__look.*"), "findings")
    model = fitted(looked.select(F.explode("tokens").alias("t")).select("t.secret", "t.around"))
    if model is None:
        found = looked.withColumn("learned", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))
    else:
        network = looked.sparkSession.sparkContext.broadcast(model)

        @arrow_udf("array<double>")
        def scored(arounds: pa.Array) -> pa.Array:
            flat = arounds.flatten().to_pylist()
            ends = np.cumsum([0, *arounds.value_lengths().to_pylist()])
            return pa.ListArray.from_arrays(ends.astype(np.int32), network.value.scores(flat))

        found = stored(looked.withColumn("scores", scored(F.col("tokens.around"))), "scores")
        secrets = found.select(F.explode(F.arrays_zip("tokens", "scores")).alias("t")).filter("t.tokens.secret")
        bins = secrets.groupBy(F.floor(F.col("t.scores") * BINS).alias("bin")).count().orderBy("bin").collect()
        least = threshold({r["bin"]: r["count"] for r in bins}, recall)
        new = F.filter(F.arrays_zip("tokens", "scores"), lambda t: ~t["tokens"]["secret"] & (t["scores"] >= least))
        found = found.withColumn("learned", F.transform(new, lambda t: F.struct(
            t["tokens"]["start"].alias("start"), F.lit(3).alias("kind"), t["tokens"]["end"].alias("end"))))
    named = F.transform(F.array_sort(F.concat("base", "learned")), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(*[F.col(f"__keep_{c}").alias(c) for c in keep], named.alias("secrets"))


def threshold(counts: dict[int, int], recall: float) -> float:
    """Even odds, or the highest score below at which ``recall`` of the secrets are caught, given their number per score bin."""
    wanted, caught = recall * sum(counts.values()), 0
    for b in sorted(counts, reverse=True):
        caught += counts[b]
        if caught >= wanted:
            return min(0.5, b / BINS)
    return 0.5


def fitted(findings: DataFrame, most: int = FITTED) -> CharacterNetwork | None:
    """A network fitted to labelled findings (secret, around): ``most`` distinct ones of each label, picked by hash."""
    rows = []
    for label in (True, False):
        one = findings.filter(F.col("secret") == label).select("around").distinct()
        rows.append([bytes(r[0]) for r in one.orderBy(F.xxhash64("around"), "around").limit(most).collect()])
    # What a pattern would find in the other case is no example of a harmless token.
    rows[1] = [a for a in rows[1] if not base_spans(a.decode("latin-1").swapcase())]
    if min(map(len, rows)) < 10:
        return None
    return CharacterNetwork().fit(rows[0] + rows[1], np.repeat([1.0, 0.0], [len(r) for r in rows]))
