import math

import numpy as np
import pytest

from fleetscope.llm import hard_negatives
from fleetscope.llm.cover_tree import CoverTree, net
from fleetscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plainly_mined(rows, anchors, positives=5, negatives=10):
    """The same by scoring all pairs."""
    usable = {i: (v, lab) for i, v, lab in rows if lab is not None and v and all(
        x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in usable:
            continue
        vector, label = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab)
                        for i, (v, lab) in usable.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p]
            out += [(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fit[:negatives])]
    return sorted(out)


def clustered(rng, n, size=6, spread=3):
    centres = rng.integers(-9, 10, (12, size))
    vectors = centres[rng.integers(0, 12, n)] + rng.integers(-spread, spread + 1, (n, size))
    return vectors.astype(float)


@pytest.mark.parametrize("block_rows, anchor_rows", [(4096, 16384), (40, 7)])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, block_rows, anchor_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    vectors = clustered(np.random.default_rng(5), 400).tolist()
    rows = [(i, v, i * i % 4) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (510, [1.0] * 6, None), (520, [math.nan] * 6, 1), (530, [], 1),
             (540, [math.inf] + [1.0] * 5, 1), (550, [None] + [1.0] * 5, 1), (560, [0.0] * 6, 1),
             (570, [5.0, 5.0], 1), (580, [4.0, 4.0], 1), (590, [3.0, 4.0], 2)]
    anchors = [r[0] for r in rows if r[0] % 10 == 0]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id",
                             "positive_score", "negative_score"]
    expected = plainly_mined(rows, anchors)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_table_repeated_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
    rows = [(0, [2.0, 0.0], 1), (1, [2.0, 1.0], 1), (2, [1.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows + rows + [(None, [1.0, 0.0], 2)]],
                                  SCHEMA + ", id string, windows int")
    found = mine_hard_negatives(table, table.where("vec_id = 0 OR vec_id = 99"))
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 4.0, 2.0)]


def test_every_ball_covers_its_vectors():
    rng = np.random.default_rng(1)
    for vectors in (clustered(rng, 3000), rng.standard_normal((500, 40)), np.ones((100, 3)),
                    np.zeros((1, 2)), np.zeros((0, 4))):
        tree = CoverTree(vectors)
        assert sorted(tree.order) == list(range(len(vectors)))
        longest = (vectors ** 2).sum(axis=1).max(initial=0)

        def raised(x):
            return np.append(x, math.sqrt(max(0, longest - x @ x)))

        def covered(node):
            first, end, child, last = tree.nodes[node]
            rows = [*range(first, end), *(r for c in range(child, last) for r in covered(c))]
            centre = raised(tree.centres[node])
            assert all(np.linalg.norm(raised(tree.vectors[r]) - centre)
                       <= tree.radii[node] + 1e-6 for r in rows)
            return rows

        assert len(covered(0) if tree.nodes else []) == len(vectors)


def test_outside_balls_are_skipped():
    vectors = clustered(np.random.default_rng(2), 5000, size=4, spread=1) * 10
    tree, read = CoverTree(vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            read.append(rows.stop - rows.start)
            return np.asarray(self)[rows]

    tree.vectors = tree.vectors.view(Counted)
    everything = np.ones(len(vectors), bool)
    rows, scores = tree.greatest(vectors[0], np.array([-np.inf]), np.array([np.inf]), 5,
                                 tree.order, everything)[0]
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert sum(read) < len(vectors) / 2


def test_net_keeps_centres_apart():
    points = np.random.default_rng(3).standard_normal((700, 3))
    centres, of = net(points, 0.8)
    assert (np.linalg.norm(points - points[centres[of]], axis=1) <= 0.8 + 1e-9).all()
    apart = np.linalg.norm(points[centres][:, None] - points[centres], axis=2)
    assert (apart[~np.eye(len(centres), dtype=bool)] > 0.8).all()
