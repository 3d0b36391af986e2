"""The message index against sets of texts."""

import os
import random

import pytest

from logflow.plans.digest_index import index_new_messages, maybe_known


@pytest.mark.parametrize("filter_bits", [1 << 17, 64])
def test_new_messages_of_each_batch(spark, scratch, filter_bits):
    dice, seen, expected = random.Random(3), set(), {}
    for batch in ("2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05"):
        ids = [] if batch.endswith("4") else [dice.randrange(90) for _ in range(40)]
        lines = [(f'in {{"payload":{{"id":{i},"params":{{}}}}}}',) for i in ids] + [("no message",)]
        spark.createDataFrame(lines, "line string").coalesce(2).write.parquet(f"{scratch}/in/batch={batch}")
        expected[batch] = len(set(ids)), len(set(ids) - seen)
        seen |= set(ids)
    found = index_new_messages(spark, f"{scratch}/in", f"{scratch}/state", buckets=8, filter_bits=filter_bits)
    assert {r.batch: (r.messages, r.new_messages) for r in found.collect()} == expected
    # A run that stopped before its row was written is done again and changes nothing.
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/in/batch=2026-03-06")
    index_new_messages(spark, f"{scratch}/in", f"{scratch}/state", buckets=8, filter_bits=filter_bits)
    again = index_new_messages(spark, f"{scratch}/in", f"{scratch}/state", buckets=8, filter_bits=filter_bits)
    assert {r.batch: (r.messages, r.new_messages) for r in again.collect()} == {**expected, "2026-03-06": (expected[batch][0], 0)}


def test_filters_rule_out_most_buckets(spark, scratch):
    def batch(key, numbers):
        rows = [(f'in {{"payload":{{"id":{i},"params":{{}}}}}}',) for i in numbers]
        spark.createDataFrame(rows, "line string").coalesce(1).write.parquet(f"{scratch}/in/batch={key}")

    batch("1", range(2_000))
    index_new_messages(spark, f"{scratch}/in", f"{scratch}/state")
    filters = spark.read.parquet(f"{scratch}/state/filters/after=1")
    old = spark.read.parquet(f"{scratch}/state/digests").select("digest", "bucket")
    assert maybe_known(old, filters).count() == 2_000
    unknown = old.selectExpr("unhex(sha2(digest, 256)) digest", "bucket")
    assert maybe_known(unknown, filters).count() < 5
    assert len([d for d in os.listdir(f"{scratch}/state/digests") if d.startswith("bucket=")]) == 64
