"""Ordering by UTF-8 bytes, global positions, and single-file sorting."""

from pyspark.sql import functions as F

from logflow.operators.ordering import sort_by_key, with_positions

KEYS = ["m-2", "m-10", None, "Z", "a", "é", "z", "😀", "m-1", "", "A b"]


def _expected():
    named = sorted((k for k in KEYS if k is not None), key=lambda k: k.encode("utf-8"))
    return [None] + named


def test_positions_follow_byte_order(spark):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "k string, v int") \
        .repartition(4)
    rows = with_positions(df, [F.col("k").asc_nulls_first()]).collect()
    rows.sort(key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(KEYS) + 1))
    assert [r.k for r in rows] == _expected()


def test_single_file_sort(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string").repartition(3)
    ordered = sort_by_key(df, ["k"], single_file=True)
    assert ordered.rdd.getNumPartitions() == 1
    assert [r.k for r in ordered.collect()] == _expected()
    assert [r.k for r in sort_by_key(df, ["k"]).collect()] == _expected()
