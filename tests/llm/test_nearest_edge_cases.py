"""Nearest neighbours of made-up vectors that are equally near, repeated, nameless, very large or very small."""

import numpy as np
import pytest

from shipwright.llm import vector_search


def search(spark, rows, asked=None, **sizes):
    df = spark.createDataFrame(rows, "id long, v array<float>, rank int")
    queries = df if asked is None else df.filter(df.id.isin(asked))
    found = {}
    for r in vector_search.search(vector_search.build_index(df, "id", "v", **sizes), queries, "id", "v").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_ties_go_to_the_smaller_ids(spark):
    axes = np.eye(300)
    rows = [(0, [1.0] * 300, 1)] + [(i + 1, (axes[(i * 7) % 300] * 2).tolist(), 1) for i in range(300)]
    assert [i for i, _ in search(spark, rows, [0])[0]] == list(range(1, 11))
    assert [i for i, _ in search(spark, rows, [0], shard_rows=50)[0]] == list(range(1, 11))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(0, [1.0, 2.0], 1)] * 12 + [(1, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (2, [5.0, 2.0], 1), (3, None, 1), (4, [0.0, 0.0], 1)]
    assert search(spark, rows) == {0: [(1, 0.0), (2, 4.0)], 1: [(0, 0.0), (2, 4.0)], 2: [(0, 4.0), (1, 4.0)]}


@pytest.mark.parametrize("scale", [1e20, 1e-25, 1.0])
def test_results_do_not_depend_on_scale(spark, scale):
    vectors = (np.random.default_rng(1).normal(size=(400, 8)) * scale).astype(np.float32)
    found = search(spark, [(i, v.tolist(), 1) for i, v in enumerate(vectors)])
    wide, hits = vectors.astype(float), 0
    for q, near in found.items():
        far = np.sqrt(np.square(wide - wide[q]).sum(1))
        far[q] = np.inf
        hits += len({i for i, _ in near} & set(np.argsort(far)[:10]))
    assert len(found) == 400 and hits >= .98 * 4000
