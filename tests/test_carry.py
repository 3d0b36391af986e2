"""Handing values on within a key, against a plain loop, with keys that span many ranges."""

import random

import pytest
from pyspark.sql import functions as F

from logflow.operators.carry import with_previous


@pytest.mark.parametrize("ranges", [1, 3, 16, None])
def test_nearest_earlier_value(spark, ranges):
    dice = random.Random(ranges)
    # One key holds most rows; values are rare, so some ranges have none to hand on.
    rows = [(dice.choice(["hot"] * 8 + ["a", "zz", None]), t, dice.randrange(100) if dice.random() < 0.03 else None)
            for t in range(600)]
    table = spark.createDataFrame(rows, "key string, t int, v int").repartition(4)
    expected, last = [], {}
    for key, t, v in rows:
        expected.append((key, t, v, last.get(key)))
        if v is not None:
            last[key] = v
    found = with_previous(table, ["key"], ["t"], F.col("v"), "before", ranges=ranges).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_no_rows(spark):
    table = spark.createDataFrame([], "key string, t int")
    assert with_previous(table, ["key"], ["t"], F.col("t"), "before").columns == ["key", "t", "before"]
    assert with_previous(table, ["key"], ["t"], F.col("t"), "before").count() == 0
