"""Valid data stays: unusual spellings, deep nesting, very long strings, late and repeated batches."""

import os

import pytest
from pyspark.sql import functions as F

from logflow.operators import dump as D
from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.operators.profile import path_profile
from logflow.plans import incremental
from logflow.plans import log_jobs as J
from logflow.plans.log_analytics import export_images
from logflow.sinks import binary as B


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_images_under_spaced_and_escaped_keys(spark):
    rows = lines(spark, '{"payload":{"id":"a","params":{"image":{"encoded" : "aGk="}}}}',
                 '{"payload":{"id":"b","params":{"image":{"\\u0065ncoded":"aGk="}}}}')
    images = I.decode_images(M.filter_with_id(D.read_messages(rows))).collect()
    assert {(r.message_id, bytes(r.content)) for r in images} == {("a", b"hi"), ("b", b"hi")}


def test_paths_at_any_depth_count_a_message_once(spark):
    deep = '{"a":' * 70 + "1" + "}" * 70
    rows = lines(spark, deep, '{"a.b":1,"a":{"b":2}}', '{"a":[{"c":null}],"b":null,"d":true,"e":"x"}')
    found = {(r.path, r.json_type): r.messages for r in path_profile(D.read_messages(rows)).collect()}
    assert found["$" + ".a" * 70, "number"] == 1
    assert found["$.a.b", "number"] == 1
    assert found["$.a", "object"] == 2 and found["$.a", "array"] == 1
    assert ("$.a.c", "null") not in found and found["$.b", "null"] == 1


def test_very_long_image_is_extracted_and_exported(spark, scratch):
    with open(f"{scratch}/log", "w") as file:
        file.write('in {"payload":{"id":"big","params":{"image":{"encoded":"' + "QUJD" * 5_250_000 + '"}}}} (3 ms)')
    log = spark.read.text(f"{scratch}/log").withColumnRenamed("value", "line")
    assert J.extract_messages(log).select(F.length(M.MESSAGE)).first()[0] > 21_000_000
    written = export_images(J.dedupe_messages(log), f"{scratch}/images").collect()
    assert [(r.message_id, r.n_bytes) for r in written] == [("big", 15_750_000)]


def test_numbers_stay_as_written(spark):
    log = lines(spark, 'in {"payload":{"id":-0,"params":{}}}', 'in {"payload":{"id":0,"params":{}}}',
                'in {"payload":{"id":"0","params":{"x":1}}}')
    assert {r.message_id for r in J.dedupe_messages(log).collect()} == {"-0", "0"}
    assert sorted(r.message_id for r in M.filter_with_id(M.normalize_messages(
        M.slice_embedded_json(log))).collect()) == ["-0", "0", "0"]
    codes = ["1.50", "1e3", "-0", "-32000", '"E7"', "null"]
    errors = lines(spark, *(f'out {{"payload":{{"id":"{i}","error":{{"code":{c}}}}}}}' for i, c in enumerate(codes)))
    assert {r.code for r in J.error_code_counts(errors).collect()} == {"1.50", "1e3", "-0", "-32000", "E7"}


@pytest.mark.parametrize("layout", B.LAYOUTS)
def test_overwrite_leaves_only_the_new_files(spark, scratch, layout):
    rows = spark.createDataFrame([(f"f{i}", b"0123456789") for i in range(4)], "name string, content binary")
    B.write_binary(rows.repartition(4), f"{scratch}/x", layout=layout)
    B.write_binary(rows.limit(1).select("name", F.lit(b"new").alias("content")).coalesce(1),
                   f"{scratch}/x", layout=layout, mode="overwrite")
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/x") for f in names if not f.startswith(".")]
    assert [open(f, "rb").read() for f in files] == [b"new"]


def test_failed_overwrite_keeps_the_earlier_files(spark, scratch):
    rows = spark.createDataFrame([("a", b"old")], "name string, content binary")
    B.write_binary(rows, f"{scratch}/x")
    with pytest.raises(Exception):
        B.write_binary(rows.select(F.lit("not/allowed").alias("name"), "content"), f"{scratch}/x", mode="overwrite")
    assert open(f"{scratch}/x/a", "rb").read() == b"old"


def test_half_finished_batch_with_a_numeric_key_is_written_again(spark, scratch):
    log = lines(spark, 'in {"payload":{"id":"a","params":{}}}', 'in {"payload":{"id":"b","params":{}}}')
    log.write.parquet(f"{scratch}/in/batch=007")
    state = f"{scratch}/state"
    J.extract_messages(log).write.parquet(f"{state}/messages/batch=007")  # as left by a crash before the ledger entry
    assert incremental.extract_messages_incremental(spark, f"{scratch}/in", state).count() == 2


def test_late_batch_still_counts(spark, scratch):
    def record(temperature):
        return "0" * 15 + "1950" + "0" * 68 + temperature + "1"

    for key, temperature in (("2", "+0022"), ("1", "+0099")):
        lines(spark, record(temperature)).write.parquet(f"{scratch}/in/batch={key}")
        found = incremental.max_temperature_upsert(spark, f"{scratch}/in", f"{scratch}/state")
    assert [tuple(r) for r in found.collect()] == [("1950", 99)]


def test_batches_share_messages_and_images(spark, scratch):
    image = 'in {"payload":{"id":"a","params":{"image":{"encoded":"aGk="}}}}'
    lines(spark, image, image, 'in {"payload":{"id":null,"params":{}}}').write.parquet(f"{scratch}/in/batch=1")
    lines(spark, image, 'in {"payload":{"id":"a","params":{}}}').write.parquet(f"{scratch}/in/batch=2")
    assert incremental.extract_messages_incremental(spark, f"{scratch}/in", f"{scratch}/m").count() == 3
    counts = incremental.message_id_counts_upsert(spark, f"{scratch}/in", f"{scratch}/c").collect()
    assert {(r.message_id, r.n) for r in counts} == {("a", 2), (None, 1)}
    assert [r.n_bytes for r in incremental.image_export_incremental(spark, f"{scratch}/in", f"{scratch}/i").collect()] == [2]


def test_batch_in_one_file_is_spread_over_all_cores(spark, scratch):
    lines(spark, *map(str, range(100))).coalesce(1).write.parquet(f"{scratch}/in/batch=1")
    batch = incremental.read_batch(spark, f"{scratch}/in", "1")
    assert batch.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
    assert sorted(int(r.line) for r in batch.collect()) == list(range(100))
