"""Command-line jobs: required locations, output modes and the yearly-maxima file."""

import gzip
import os

import pytest

from logflow.plans import cli

# A sample fixed-width record; year and temperature are replaced per test row.
BASE = "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9-00111+99999999999"


def _record(year, raw):
    return BASE[:15] + year + BASE[19:87] + raw + BASE[92:]


def test_refuses_without_both_locations():
    with pytest.raises(SystemExit):
        cli.main(["extract-messages", "only-input"])


def test_max_temperature_golden_file(spark, scratch):
    source = f"{scratch}/records.txt"
    with open(source, "w") as out:
        for year, raw in [("1950", "+0022"), ("1950", "-0011"), ("1950", "+9999"),
                          ("1949", "+0111"), ("1949", "+0050"), ("1949", "01957")]:
            out.write(_record(year, raw) + "\n")
    target = f"{scratch}/out"
    os.makedirs(target)
    open(f"{target}/stale.txt", "w").write("old")
    counts = cli.max_temperature_job(spark, source, target)
    assert counts == {"records": 6, "malformed": 1}
    data = [n for n in os.listdir(target) if not n.startswith(("_", "."))]
    assert len(data) == 1
    assert open(f"{target}/{data[0]}").read() == "1949\t111\n1950\t22\n"


def test_extract_and_report_jobs(spark, scratch):
    # Made-up gateway lines; one file is gzip-compressed.
    lines = ['x in {"payload":{"id":"a","params":{"session":{"id":{"type":"msisdn","value":"1"}}}}}',
             'x in {"payload":{"id":"a","params":{"session":{"id":{"type":"msisdn","value":"1"}}}}}',
             'x out {"payload":{"id":"a","result":1}}',
             'x in {"payload":{"id":"b","params":{"session":{"id":{"type":"msisdn","value":"1"}}}}']
    os.makedirs(f"{scratch}/logs")
    with gzip.open(f"{scratch}/logs/a.log.gz", "wt") as out:
        out.write("\n".join(lines[:2]) + "\n")
    with open(f"{scratch}/logs/b.log", "w") as out:
        out.write("\n".join(lines[2:]) + "\n")
    open(f"{scratch}/logs/_SUCCESS", "w").close()
    assert cli.extract_messages_job(spark, f"{scratch}/logs", f"{scratch}/msgs") == 2
    with pytest.raises(Exception):
        cli.extract_messages_job(spark, f"{scratch}/logs", f"{scratch}/msgs")
    assert cli.extract_messages_job(spark, f"{scratch}/logs", f"{scratch}/msgs", overwrite=True) == 2
    with pytest.raises(Exception, match="malformed JSON message"):
        cli.extract_messages_job(spark, f"{scratch}/logs", f"{scratch}/strict", strict=True)
    assert cli.subscriber_report_job(spark, f"{scratch}/logs", f"{scratch}/subs") == 1
    text = [line for name in os.listdir(f"{scratch}/subs") if name.startswith("part")
            for line in open(f"{scratch}/subs/{name}").read().splitlines()]
    assert text == ["1\t1"]


def test_export_images_job(spark, scratch):
    # Made-up request lines; the second carries a four-byte image.
    lines = ['x in {"payload":{"id":"a","params":{}}}',
             'x in {"payload":{"id":"b","params":{"image":{"encoded":"/9j/2Q=="}}}}']
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/a.log", "w") as out:
        out.write("\n".join(lines) + "\n")
    assert cli.export_images_job(spark, f"{scratch}/logs", f"{scratch}/out") == 1
    files = os.listdir(f"{scratch}/out/images")
    assert len(files) == 1 and files[0].endswith(".jpg")
    assert open(f"{scratch}/out/images/{files[0]}", "rb").read() == bytes.fromhex("FFD8FFD9")


def test_log_analytics_overwrite(spark, scratch):
    # Made-up lines: a request with an image and its response.
    lines = ['x in {"payload":{"id":"a","params":{"image":{"encoded":"/9j/2Q=="}}}}',
             'x out {"payload":{"id":"a","result":1}}']
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/a.log", "w") as out:
        out.write("\n".join(lines) + "\n")
    first = {r.output: r.rows for r in cli.log_analytics_job(spark, f"{scratch}/logs", f"{scratch}/out").collect()}
    assert first == {"json": 2, "json-cnt": 1, "json-excluded": 2, "json-excluded-cnt": 1,
                     "json-decoded": 1}
    with pytest.raises(Exception):
        cli.log_analytics_job(spark, f"{scratch}/logs", f"{scratch}/out").collect()
    again = {r.output: r.rows for r in
             cli.log_analytics_job(spark, f"{scratch}/logs", f"{scratch}/out", overwrite=True).collect()}
    assert again == first
