"""Hard negatives against scoring every pair of rows, and residue products against whole-number ones."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import hard_negatives as H


def mined(rows, positives=5, negatives=10):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            usable[i] = min(usable.get(i, row), row)
    for anchor, (own, vector) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, (label, v) in usable.items()
                        if i != anchor and len(v) == len(vector))
        for best, positive, _ in [s for s in scores if s[2] == own][:positives]:
            window = [s for s in scores if s[2] != own and -30 * best <= -100 * s[0] <= -90 * best]
            for rank, (score, i, _) in enumerate(window[:negatives], 1):
                yield anchor, positive, rank, i, -best, -score


@pytest.mark.parametrize("shard_rows, anchor_rows", [(H.SHARD_ROWS, H.ANCHOR_ROWS), (37, 4)])
def test_every_pair(spark, monkeypatch, shard_rows, anchor_rows):
    monkeypatch.setattr(H, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(H, "ANCHOR_ROWS", anchor_rows)
    dice = random.Random(3)
    # A third of the rows share one label, some share a vector, and some take no part.
    rows = [(i, [dice.uniform(-1, 1) + i % 3 for _ in range(5)], dice.choice([0, 0, 1, 2, 3])) for i in range(200)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5, 0.5], i % 2) for i in range(200, 230)]
    rows += [(230, None, 1), (240, [1.0] * 5, None), (None, [1.0] * 5, 1), (250, [1.0, None, 1.0, 1.0, 1.0], 1),
             (260, [math.nan] * 5, 1), (270, [math.inf] * 5, 1), (280, [], 1), (290, [2.0, 1.0], 1), (291, [2.0, 1.5], 1),
             (292, [1.0, 1.0], 2), (10, [9.0] * 5, 3)]
    table = spark.createDataFrame([(*row, 1.0) for row in rows], "vec_id long, embedding array<double>, label int, score double")
    found = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(mined(rows))


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest, width", [(1, 1), (300, 64), (10**6, 3000), (10**8, 5)])
def test_residue_products_are_exact(largest, width):
    dice = np.random.default_rng(1)
    a, b = (dice.integers(-largest, largest + 1, (n, width)) for n in (20, 30))
    a[0] = -largest
    b[0] = largest
    assert (H.ResidueMatrix(a).products(H.ResidueMatrix(b), 2, 30) == b[2:] @ a.T).all()
    assert (H.ResidueMatrix(a).products(H.ResidueMatrix(b), 0, 1) == b[:1] @ a.T).all()


def test_products_beyond_64_bits_are_refused():
    huge = H.ResidueMatrix(np.full((1, 4), 2**62))
    with pytest.raises(OverflowError):
        huge.products(huge, 0, 1)
