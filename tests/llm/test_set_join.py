"""The n-gram join against all pairs of small made-up texts."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from eventloom.llm.set_join import COUNTS, CountTree, _differing, _parities, similar_sets

DOCS = "doc_id long, text string, component string, bucket int"


def odd_texts():
    return [None, "", " \n\t", "one", "One", "two words", "x" * 50_000, "a b c d e " * 4000, "A b c d e " * 4000]


def families(rng):
    """Odd texts, copies that drift away from their first version, and unlike texts around one common passage."""
    texts, passage = odd_texts(), [f"p{i}" for i in range(60)]
    for size in (4, 9, 40, 64, 66, 130, 400):
        for _ in range(3):
            base = [f"w{rng.randrange(9000)}" for _ in range(size)]
            for _ in range(rng.randrange(1, 14)):
                texts.append(" ".join(base))
                base = [w if rng.random() > 0.012 else "new" + w for w in base]
    return texts + [" ".join([f"u{rng.randrange(9000)}" for _ in range(rng.randrange(25))] + passage) for _ in range(60)]


@pytest.mark.parametrize("block", [7, 2000])
def test_components_are_those_of_all_similar_pairs(spark, block):
    texts = families(random.Random(2))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "one", "x", 1), (None, "one", "x", 1)]
    found = similar_sets(spark.createDataFrame(rows, DOCS).repartition(3), block=block).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.n_shingles, r.component_id) for r in found if r.id is not None} == {i: (len(sets[i]), c) for i, c in enumerate(component)}


def test_no_texts(spark):
    assert similar_sets(spark.createDataFrame([], DOCS)).count() == 0


def test_tree_leaves_out_only_what_its_bound_excludes():
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.uniform(1, 30, (700, 1)), (700, COUNTS)).astype(np.int32)
    points[350:] = np.maximum(0, points[:350] + rng.integers(-1, 2, (350, COUNTS)))
    tree = CountTree(points, np.arange(700))
    for p in points[::9]:
        most = np.minimum(points, p).sum(1)
        assert set(tree.similar(p, 85)) == set(np.flatnonzero(100 * most >= 85 * (points.sum(1) + p.sum() - most)))


def test_parities_never_differ_in_more_groups_than_sets_in_tokens():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (0, 1, 63, 64, 65, 500, 1100, 9000)]
    sets += [np.unique(np.concatenate((s[len(s) // 20 :], rng.integers(0, 2**64, len(s) // 20, dtype=np.uint64)))) for s in sets]
    size = np.array([len(s) for s in sets])
    parities = np.array(_parities(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), size), object)
    for i, one in enumerate(sets):
        found = _differing(np.repeat(parities[i : i + 1], len(sets)), parities)
        different = np.array([len(np.setxor1d(one, other)) for other in sets])
        assert found[i] == 0 and (found <= different).all() and (found % 2 == different % 2).all()
