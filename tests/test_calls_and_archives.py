"""Calls, log events, observations and message folder jobs on rows worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from logflow.operators import weather as W
from logflow.plans import calls, message_jobs
from logflow.sources.text import read_lines


def at(second, text):
    return f"2026-03-02 10:00:{second:02d},250 INFO [t] x - {text}"


def test_answers_follow_their_requests(spark):
    ask = 'in {"payload":{"id":"%s","method":"m","params":{}}}'
    rows = [at(1, ask % "a"), at(3, 'out {"payload":{"id":"a","result":1}}'), at(4, 'out {"payload":{"id":"a","error":{}}}'),
            at(5, ask % "a"), at(5, 'out {"payload":{"id":"a","error":null}}'), at(6, ask % "b"), ask % "c",
            "2026-13-02 10:00:00,000 " + ask % "d"]
    log = spark.createDataFrame([(i, r) for i, r in enumerate(rows)] + [(1, rows[1])], "line_id long, line string")
    found = calls.answer_times(log)
    assert sorted((r.line_id, r.outcome, r.request_line_id, r.method, r.latency_ms) for r in found.collect()) == [
        (1, "result", 0, "m", 2000), (2, "error", None, None, None), (4, "error", 3, "m", 0)]
    assert [tuple(r) for r in calls.daily_service_levels(found).collect()] == [(date(2026, 3, 2), "m", 2, 1, 0, 2000, 2000)]


def test_waits_do_not_depend_on_the_time_zone(spark):
    rows = [(1, '2024-03-31 01:59:59,000 in {"payload":{"id":"a","params":{}}}'),
            (2, '2024-03-31 03:00:00,000 out {"payload":{"id":"a","result":1}}')]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        found = calls.answer_times(spark.createDataFrame(rows, "line_id long, line string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found.latency_ms == 3_601_000


def test_stack_traces_join_their_event(spark):
    rows = [(7, "f", 1, "early"), (3, "f", 2, at(1, "boom")), (9, "f", 3, "  trace"), (9, "f", 3, "  trace"),
            (5, "f", 4, ""), (6, "f", 5, "2026-03-02 10:00:02,000 warn"), (1, "g", 1, "only")]
    log = spark.createDataFrame(rows, "line_id long, log_file string, line_no long, line string")
    found = {r.line_id: r for r in calls.log_events(log).collect()}
    assert set(found) == {7, 3, 6, 1}
    assert (found[3].level, found[3].lines, found[3].text) == ("INFO", 3, at(1, "boom") + "\n  trace\n")
    assert found[3].logged_at == datetime(2026, 3, 2, 10, 0, 1, 250000)
    assert (found[6].level, found[7].logged_at, found[1].lines) == (None, None, 1)


def test_observations_are_typed(spark):
    line = list(" " * 104)
    for start, text in ((5, "01001099999"), (16, "195001020304"), (29, "+68750-023550"), (47, "+9999"), (88, "-00111"),
                        (94, "00012"), (100, "10132")):
        line[start - 1:start - 1 + len(text)] = text
    good = "".join(line)
    rows = [(2, good), (1, good), (3, good.replace("0102", "0231")), (4, "short")]
    found = {r.record_id: r for r in W.archived_observations(spark.createDataFrame(rows, "record_id long, line string")).collect()}
    assert set(found) == {1, 3, 4} and found[3].observed_at is None and found[4].observed_at is None
    assert tuple(found[1]) == (1, "010010-99999", datetime(1950, 1, 2, 3, 4), 68.75, -23.55, None, -11, "1", None, 10132)


def test_station_coverage(spark):
    readings = spark.createDataFrame([("a", "1950"), ("a", "1960"), ("b", "1970"), ("a", "19x0")], "station string, year string")
    stations = spark.createDataFrame([("a", date(1952, 1, 1), date(1961, 1, 1)), ("c", date(1900, 1, 1), date(1901, 1, 1))],
                                     "station_key string, begin_date date, end_date date")
    found = {r.station: tuple(r)[1:] for r in W.station_coverage(readings, stations).collect()}
    assert found["a"][:2] == (1950, 1960) and found["a"][4:] == (2, -1)
    assert found["b"] == (1970, 1970, None, None, None, None) and found["c"][:2] == (None, None)


def test_message_folder_jobs_read_each_others_output(spark, scratch):
    call = '{"payload":{"id":"%s","params":{"session":{"id":{"type":"msisdn","value":"46"}},"image":{"encoded":"aGk="}}}}'
    rows = [call % "a" + "\t", call % "a", call % "b", "not json", '{"payload":{"id":null,"result":1}}']
    spark.createDataFrame([(r,) for r in rows], "value string").write.text(f"{scratch}/in")
    message_jobs.dedupe_messages(spark, f"{scratch}/in", f"{scratch}/kept")
    message_jobs.count_ids(spark, f"{scratch}/kept", f"{scratch}/ids")
    message_jobs.count_numbers(spark, f"{scratch}/kept", f"{scratch}/numbers")
    message_jobs.export_images(spark, f"{scratch}/kept", f"{scratch}/images")
    lines = lambda job: sorted(r.line for r in read_lines(spark, f"{scratch}/{job}").collect())
    assert lines("kept") == sorted([call % "a", call % "b", rows[4]])
    assert lines("ids") == ["a\t1", "b\t1", "null\t1"] and lines("numbers") == ["46\t2"]
    assert spark.read.format("binaryFile").load(f"{scratch}/images/images").where(F.length("content") == 2).count() == 2
    with pytest.raises(Exception):
        message_jobs.count_ids(spark, f"{scratch}/kept", f"{scratch}/ids")
