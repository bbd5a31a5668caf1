"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import mine_hard_negatives, threshold_search


def _expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    clean = {(i, label, tuple(int(np.floor(256 * c)) for c in v)) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()}
    found = set()
    for a, own, x in clean:
        if a not in anchors:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, label) for i, label, y in clean if i != a)
        for p, positive in [(-s, i) for s, i, label in scores if label == own][:5]:
            near = [(i, -s) for s, i, label in scores if label != own and 80 * p <= -100 * s <= 100 * p]
            found |= {(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block", [40, 16_384])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "LOT", 7)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    # A third of all rows has label 0; coarse components make many ties.
    labels = [0 if i % 3 == 0 else int(rng.integers(4)) for i in range(400)]
    rows = [(i, (np.round((centres[i % 4] + rng.normal(size=8)) * 4) / 64).tolist(), label) for i, label in enumerate(labels)]
    rows += [rows[7], rows[8], (1000, None, 1), (1001, [None] * 8, 1), (1002, [float("nan")] * 8, 2), (1003, rows[0][1], None), (None, rows[0][1], 1), (1010, [0.0] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'a' as node", "1 as block")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    wanted = _expected(rows, set(range(0, 2000, 10)))
    assert len(wanted) > 200
    assert {tuple(r) for r in found} == wanted
    assert len(found) == len(wanted)


def test_search_stops_before_it_has_met_all_rows():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.integers(-9, 10, size=(5000, 4)), [[900, 0, 0, 0], [800, 1, 1, 1]]])
    order = np.argsort(rows, axis=0, kind="stable")
    best, scores = threshold_search(rows, order, np.ones(len(rows), bool), np.array([3, 0, -1, 1]), [(1000, 10_000)], 2)
    assert best[0].tolist() == [5000, 5001]
    assert np.count_nonzero(scores) < len(rows) // 2


def test_empty_table_and_lone_rows(spark):
    kind = "vec_id long, embedding array<float>, label int"
    assert mine_hard_negatives(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], kind), F.lit(True)).count() == 0
