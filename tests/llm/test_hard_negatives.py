"""Hard negatives against plain inner products of all vectors."""

import math
import random

import pytest

from oncostage.llm import hard_negatives
from oncostage.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, planes string, row int"


def plain_negatives(rows, positives, negatives):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        own, label = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, (v, other) in usable.items() if i != anchor)
        for positive, positive_id in [(-s, i) for s, i, alike in scores if alike][:positives]:
            fitting = [(-s, i) for s, i, alike in scores if not alike and 30 * positive <= -100 * s <= 90 * positive]
            found += [(anchor, positive_id, rank, i, positive, s) for rank, (s, i) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_plain_products(spark, monkeypatch, block_rows):
    chosen = random.Random(5)
    # Values that single precision holds exactly, so that both sides round the same numbers.
    centres = [[chosen.randrange(-200, 200) / 512 for _ in range(20)] for _ in range(6)]
    rows = [(i, [c + chosen.randrange(-90, 90) / 512 for c in chosen.choice(centres)], i % 3) for i in range(300)]
    rows += [(i, rows[10][1], i % 3) for i in range(300, 340)]
    rows += [(350, None, 1), (360, rows[0][1], None), (None, rows[0][1], 1), (370, [0.0] * 20, 2), (380, [float("nan")] * 20, 2)]
    rows += [(390, [None] * 20, 0), (400, [float("inf")] + [0.5] * 19, 0), (410, [0.25, -3.5], 1), (420, [], 1), (430, [90.5, -700.0], 1)]
    rows += [rows[20], rows[20]]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    table = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA)
    got = mine_hard_negatives(table, "vec_id % 10 = 0", 5, 10).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, 5, 10)
    assert len(got) > 100


def test_no_vectors_have_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
