"""Streaming jobs on small folders the tests build: lateness, restarts, exactly-once output."""

import datetime
from logflow.streaming.changelog import append_batch, latest
from logflow.tables import LOG_LINES_SCHEMA


def _request(stamp: str, call: str, number: str = "1") -> str:
    # A made-up gateway request line with a log timestamp.
    return (f'{stamp},000 INFO [w] gw - in {{"payload":{{"id":"{call}","params":'
            f'{{"session":{{"id":{{"type":"msisdn","value":"{number}"}}}}}}}}}}')


def _deliver(spark, folder, rows):
    received = datetime.datetime(2026, 3, 2)
    data = [(i, "h", "f.log", i, received, line) for i, line in rows]
    spark.createDataFrame(data, LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_changelog_reads_from_its_last_snapshot(spark, tmp_path):
    table, schema = str(tmp_path / "log"), "k string, n int"
    write = append_batch(table, ["k"], snapshot_every=2)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("b", 1)], [("a", 2)], [("b", 3)], [("c", 4)]]):
        write(spark.createDataFrame(rows, schema), batch_id)
    write(spark.createDataFrame([("c", 5)], schema), 4)  # replayed after a failure
    assert (tmp_path / "log-snapshots" / "before=4" / "_SUCCESS").exists()
    # Batches before the snapshot no longer matter.
    spark.createDataFrame([("a", 99)], schema).write.mode("overwrite").parquet(f"{table}/batch_id=1")
    found = latest(spark, table, ["k"], ["n"], schema).collect()
    assert {(r.k, r.n) for r in found} == {("a", 2), ("b", 3), ("c", 5), (None, 1)}
