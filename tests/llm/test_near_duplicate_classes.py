"""Classes of near duplicates against all pairs compared, on made-up crowds of altered copies."""

from itertools import permutations

import numpy as np

from shipwright.llm import near_duplicates
from shipwright.llm.shingles import SIMILAR, labelled_shingles, similarity


def crowd(n, seed=0, words=200):
    """Copies of one text, altered so much that most pairs are just not similar; every fifth is followed by a similar one."""
    rng = np.random.default_rng(seed)

    def change(text, times):
        at = set(rng.choice(words, times, False).tolist())
        return [f"x{rng.integers(1 << 40)}" if i in at else w for i, w in enumerate(text)]

    base, texts = [f"w{i}" for i in range(words)], []
    while len(texts) < n:
        texts.append(change(base, 5))
        if len(texts) % 5 == 0:
            texts.append(change(texts[-1], 3))
    return [" ".join(t) for t in texts[:n]]


def linked(texts):
    """All pairs of similar texts."""
    held = [labelled_shingles(t) for t in texts]
    return [(i, j) for i in range(len(held)) for j in range(i) if similarity(held[i], held[j]) >= SIMILAR]


def test_pairs_grow_with_the_texts(spark):
    found = {}
    for n in (100, 200, 400):
        texts = crowd(n)
        rows = [(i, i, len(labelled_shingles(t)), t) for i, t in enumerate(texts)]
        pairs = near_duplicates._apart(spark.createDataFrame(rows, "node long, component long, length long, text string")).collect()
        found[n] = len(pairs)
        similar = set(linked(texts))
        assert len(similar & {(max(p), min(p)) for p in pairs}) >= .9 * len(similar)
    assert found[400] < 6 * found[100], found  # four times the texts, and a sixteenfold of possible pairs


def test_classes_are_those_of_all_pairs(spark):
    texts = crowd(300, 1) + crowd(40, 2, 60) + [f"only{i} " * 9 for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs, keep=["doc_id"]).collect()}
    links = linked(texts)
    assert np.mean([found[a] == found[b] for a, b in links]) >= .97
    classes = {}
    for i, c in found.items():
        classes.setdefault(c, set()).add(i)
    for members in classes.values():  # no class without links that hold it together
        reached, new = set(), {min(members)}
        while new:
            reached |= new
            new = {x for a, b in links for x in ((a,) if b in new else (b,) if a in new else ())} - reached
        assert members <= reached


def test_rearranged_texts_lose_no_link(spark, monkeypatch):
    """Texts of the same passages in another order share nearly all shingles, so only comparing them all finds the similar ones."""
    rng = np.random.default_rng(3)
    passages, texts = [" ".join(f"p{p}w{i}" for i in range(300)) for p in range(6)], []
    for i, order in enumerate(rng.permutation(list(permutations(range(6))))[:200]):
        text = " ".join(passages[p] for p in order)
        texts += [text, text.replace("p3w30", f"x{i}")]
    rows = [(i, i, len(labelled_shingles(t)), t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(rows, "node long, component long, length long, text string")
    wanted = {(i, i + 1) for i in range(0, 400, 2)}
    assert {(min(p), max(p)) for p in near_duplicates._linked(near_duplicates._apart(rows), rows).collect()} == wanted
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 90)
    assert {(min(p), max(p)) for p in near_duplicates._apart(rows).collect()} == wanted
