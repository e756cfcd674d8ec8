"""Vector near duplicates against all pairs compared, on made-up vectors."""

import numpy as np
import pytest

from shipwright.llm import projection_forest

ROWS = "vec_id long, embedding array<float>, node string, links int"


def plain(ids, vectors, similar=0.9):
    """(n_links, component_id) of every row, by comparing all."""
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    links, component = [0] * len(ids), list(ids)
    for width in {len(vectors[i]) for i in good}:
        mine = [i for i in good if len(vectors[i]) == width]
        points = projection_forest.unit(np.array([vectors[i] for i in mine], np.float32))
        near = points @ points.T >= similar
        np.fill_diagonal(near, False)
        seen = set()
        for start in range(len(mine)):
            if start in seen:
                continue
            group, new = {start}, [start]
            while new:
                new = [j for i in new for j in np.flatnonzero(near[i]) if j not in group and not group.add(j)]
            seen |= group
            known = [ids[mine[i]] for i in group if ids[mine[i]] is not None]
            for i in group:
                links[mine[i]] = int(near[i].sum())
                component[mine[i]] = min(known, default=None)
    return links, component


def compare(spark, ids, vectors, rows_a_task=None):
    rows = [(i, v, "x", 1) for i, v in zip(ids, vectors)]
    found = projection_forest.near_duplicates(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == len(rows)
    links, component = plain(ids, vectors)
    want = sorted(zip(ids, links, component), key=str)
    return sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in found), key=str), want


def test_links_without_trees_are_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 8))
    vectors = [(base[i % 6] + rng.normal(size=8) * .3).tolist() for i in range(200)] + [[1e30] * 8, [1e30] * 8, [1e-30] * 8, [1.0, 2.0], [2.0, 4.0], [3.0]]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), 1.0], [None, 1.0]]
    ids = [None if i == 7 else 5 if i == 9 else i for i in range(len(vectors))]
    got, want = compare(spark, ids, vectors)
    assert got == want


@pytest.mark.parametrize("together", [4096, 200])
def test_trees_find_nearly_all_links(spark, monkeypatch, together):
    monkeypatch.setattr(projection_forest, "TOGETHER", together)
    monkeypatch.setattr(projection_forest, "LEAF", 100)
    monkeypatch.setattr(projection_forest, "SAMPLE", 1000)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 32))
    pairs = points[:600] + rng.normal(size=(600, 32)) * np.linspace(.01, .48, 600)[:, None]  # cosines from 1 to about 0.9
    dense = points[0] + rng.normal(size=(500, 32)) * .25  # one crowd of different vectors
    vectors = np.concatenate([points, pairs, dense, points[5:6].repeat(40, 0)]).tolist()
    got, want = compare(spark, list(range(len(vectors))), vectors)
    total = sum(n for _, n, _ in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want))  # none is counted twice or below the limit
    assert sum(n for _, n, _ in got) >= .97 * total
    assert np.mean([g == w for g, w in zip(got, want) if 0 < w[1] < 100]) > .95
    assert np.mean([g[1] >= .9 * w[1] and g[2] == w[2] for g, w in zip(got, want) if w[1]]) > .97
    assert all(g == w for g, w in zip(got, want) if not w[1])


def test_empty_table(spark):
    assert projection_forest.near_duplicates(spark.createDataFrame([], ROWS)).collect() == []
