"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from panelwright.llm import hard_negatives


def all_rows(rows: list[tuple], every: int) -> set[tuple]:
    """The same by comparing each anchor with every row, in whole Python numbers."""
    points = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (own, label) in points.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i, other) for i, (v, other) in points.items() if i != a)
        for score, p, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(-s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(a, p, k + 1, i, -score, s) for k, (s, i) in enumerate(fitting[:10])}
    return found


def test_curve_visits_neighbours():
    grid = np.array([(a, b, c) for a in range(4) for b in range(4) for c in range(4)])
    places = hard_negatives.curve_places(grid, np.zeros(3, int), np.full(3, 3))
    walk = grid[np.lexsort(places.T[::-1])]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_matches_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    monkeypatch.setattr(hard_negatives, "GROUP", 8)
    monkeypatch.setattr(hard_negatives, "ZONES", 4)
    random = np.random.default_rng(8)
    centres = random.normal(0, 1, (6, 5))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + random.normal(0, 0.3, 5))], int(i % 6 // 2)) for i in range(400)]
    rows += [(400, None, 1), (410, [1.0] * 5, None), (420, [1.0, None, 0.0, 0.0, 0.0], 1), (430, [float("nan")] * 5, 1), (440, [float("inf")] * 5, 1)]
    rows += [(450, [2.0, 1.0], 0), (460, [], 0), (470, [1e5] * 5, 1), (480, [1.0] * 5, 77), *[(500 + k, [0.5] * 5, k % 2) for k in range(30)]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    found = hard_negatives.hard_negatives(table, F.expr("vec_id % 10 = 0")).collect()
    assert {tuple(x) for x in found} == all_rows(rows, 10) and len(found) == len({tuple(x) for x in found})
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 32)
    random = np.random.default_rng(9)
    rows = [(i, [float(x) for x in random.normal((3 if i % 2 else -3), 0.2, 4)], i % 4) for i in range(1024)]
    cells = hard_negatives.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 256)
    zones = hard_negatives.zone_maps(hard_negatives.blocks_on_curve(cells))
    anchor = cells.where("vec_id = 1").selectExpr("*", "0L as group", "array(named_struct('id', 3L, 'score', 2700000L)) as positives")
    needed = hard_negatives.blocks_to_read(anchor, zones, 1, (30, 90)).count()
    assert 0 < needed < zones.count() / 2
