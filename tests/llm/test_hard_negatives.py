"""Hard negatives against a plain ranking of all rows, and the bounds against real scores."""

import numpy as np

from blotter.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    rows = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label, *_ in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    order = lambda found: sorted(found, key=lambda x: (-x[0], x[1] is None, x[1] or 0))
    out = []
    for k, (anchor, vector, label) in enumerate(rows):
        if anchor is None or anchor % every:
            continue
        scored = [(int(vector @ other), i, y) for j, (i, other, y) in enumerate(rows) if j != k and len(other) == len(vector)]
        for positive, positive_id, _ in order(x for x in scored if x[2] == label)[:5]:
            fits = order(x for x in scored if x[2] != label and 30 * positive <= 100 * x[0] <= 90 * positive)
            out += [(anchor, positive_id, rank + 1, i, positive, score) for rank, (score, i, _) in enumerate(fits[:10])]
    return sorted(out, key=repr)


def test_equals_plain_ranking(spark, monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[k % 6] + rng.normal(size=8) * 0.6) / 3 for k in range(300)]
    rows = [(k, v.tolist(), int(rng.integers(0, 3)), "x", 1) for k, v in enumerate(vectors)]
    rows += [(k + 300, rows[5][1], k % 3, "x", 1) for k in range(40)]
    rows += [(400, None, 1, None, None), (401, [], 1, None, None), (402, [None] * 8, 1, None, None), (403, [float("nan")] * 8, 1, None, None),
             (404, [0.0] * 8, 1, None, None), (405, rows[0][1], None, None, None), (410, [0.5, 0.5], 1, None, None), (411, [0.5, 0.4], 2, None, None),
             (412, [0.5, 0.6], 1, None, None), (420, [1.0] * 8, 77, None, None), (None, rows[7][1], 2, None, None), rows[3], (1 << 60, rows[10][1], 1, None, None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect()), key=repr) == plain_negatives(rows, 10)


def test_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    for spread in (0.01, 0.3, 3.0):
        anchors = np.floor(rng.normal(size=(50, 12)) * 100)
        run = np.floor((rng.normal(size=12) + rng.normal(size=(40, 12)) * spread) * 100)
        references = hard_negatives.directions([run[0].tolist(), anchors[0].tolist(), [1.0]], 12)
        norms, run_norms = np.linalg.norm(anchors, axis=1), np.linalg.norm(run, axis=1)
        angle = lambda x, n: np.arccos(np.clip(x @ references / n[:, None], -1, 1))
        angles, run_angles = angle(anchors, norms), angle(run, run_norms)
        least, most = hard_negatives.score_bounds(angles, norms, np.stack([run_angles.min(0), run_angles.max(0)]), np.array([run_norms.min(), run_norms.max()]))
        scores = anchors @ run.T
        assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()
        if spread < 0.1:
            assert (most - least < 0.2 * norms * run_norms.max()).all()
