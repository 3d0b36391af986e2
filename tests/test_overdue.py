"""Overdue calls, however the log is cut into batches, against reading it line by line."""

import random
from datetime import datetime, timedelta

import pytest

from logflow.streaming.overdue import run_overdue_calls, start_noting_calls, start_watching_calls

START = datetime(2026, 3, 2, 10)


def made_up_log(seed):
    """Calls with random, repeated ids, answers that may be missing, early or late, and lines out of order."""
    dice = random.Random(seed)
    lines, minute = [], 0.0
    for line_id in range(160):
        minute += dice.random() * 0.5
        at = START + timedelta(minutes=minute - (dice.random() < 0.1) * dice.random() * 90)
        kind = dice.choice(["ask", "ask", "answer", "noise", "bare"])
        body = {"ask": '{"payload":{"id":"%d","method":"m%d","params":{}}}', "answer": '{"payload":{"id":"%d","result":%d}}'}.get(kind, "%d %d")
        text = body % (dice.randrange(50), line_id % 3)
        lines.append((line_id, text if kind == "bare" else f"{at:%Y-%m-%d %H:%M:%S},{at.microsecond // 1000:03d} {text}"))
    return lines


def overdue(lines):
    clock, calls, answered, found = datetime.min, {}, set(), {}
    for line_id, line in lines:
        at = None
        if line.startswith("2026"):
            at = datetime.strptime(line[:23], "%Y-%m-%d %H:%M:%S,%f")
            clock = max(clock, at)
        message_id = line.split('"id":"')[1].split('"')[0] if '"id"' in line else None
        if message_id and "params" in line:
            calls.setdefault(message_id, (line_id, at, line.split('"method":"')[1][:2]))
        for known, call in calls.items():
            if known not in answered and clock > call[1] + timedelta(minutes=5):
                found.setdefault(known, call)
        if message_id and "result" in line:
            answered.add(message_id)
    return {(message_id, *call) for message_id, call in found.items()}


@pytest.mark.parametrize("seed, cuts", [(1, [160]), (1, [7, 60, 61, 130, 160]), (2, [80, 160])])
def test_every_late_call_is_reported_once(spark, scratch, seed, cuts):
    lines, start = made_up_log(seed), 0
    schema = "line_id bigint, line string"
    for run, end in enumerate(cuts):
        for part in (lines[start:end][::2], lines[start:end][1::2]) if run == 0 and len(cuts) == 1 else (lines[start:end],):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        found = run_overdue_calls(spark, f"{scratch}/log", f"{scratch}/state", max_files_per_trigger=2).collect()
        assert len({r.message_id for r in found}) == len(found)
        assert {tuple(r) for r in found} == overdue(lines[:end])
        start = end


def test_only_waiting_calls_are_looked_at_again(spark, scratch):
    # Made-up calls: one is late, one is answered and one still has time.
    log = [(1, '10:00:00,000 {"payload":{"id":"late","method":"m","params":{}}}'),
           (2, '10:06:00,000 {"payload":{"id":"done","method":"m","params":{}}}'),
           (3, '10:06:01,000 {"payload":{"id":"done","result":1}}'), (4, '10:06:02,000 {"payload":{"id":"new","method":"m","params":{}}}')]
    spark.createDataFrame([(i, f"2026-03-02 {line}") for i, line in log], "line_id bigint, line string") \
        .coalesce(1).write.parquet(f"{scratch}/log")
    start_noting_calls(spark, f"{scratch}/log", f"{scratch}/state").awaitTermination()
    query = start_watching_calls(spark, f"{scratch}/state")
    query.awaitTermination()
    assert [o.operatorName for o in query.lastProgress.stateOperators] == ["stateStoreSave"]
    assert [r.message_id for r in spark.read.parquet(f"{scratch}/state/waiting/batch_id=0").collect()] == ["new"]
    assert [r.message_id for r in spark.read.parquet(f"{scratch}/state/overdue").collect()] == ["late"]
