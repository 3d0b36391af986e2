"""Text and binary sinks: round trips, save modes and failed tasks."""

import gzip
import hashlib
import os

import pytest

from logflow.sinks import binary as B
from logflow.sinks import text as T

PARTS = [("a.jpg", bytes.fromhex("FFD8FFD9")), ("b.jpg", bytes.fromhex("000A09")),
         ("c.jpg", None), ("d.jpg", b""), ("e.jpg", bytes.fromhex("FFD8FFD9"))]


def _files(root):
    found = []
    for folder, _, names in os.walk(root):
        found += [os.path.join(folder, n) for n in names if not n.startswith((".", "_"))]
    return sorted(found)


def test_parts_concatenate_in_order(spark, scratch):
    df = spark.createDataFrame(PARTS, "name string, content binary").coalesce(1)
    out = f"{scratch}/parts"
    B.write_binary_parts(df, out)
    files = _files(out)
    assert len(files) == 1
    assert open(files[0], "rb").read() == bytes.fromhex("FFD8FFD9000A09FFD8FFD9")
    assert not os.path.exists(f"{out}/_temporary")


@pytest.mark.parametrize("codec, read", [("none", open), ("gzip", gzip.open)])
def test_appended_parts_stay_beside_earlier_ones(spark, scratch, codec, read):
    for content in (b"first", b"second"):
        part = spark.createDataFrame([(content,)], "content binary").coalesce(1)
        B.write_binary_parts(part, f"{scratch}/x", codec=codec, mode="append")
    assert sorted(read(path, "rb").read() for path in _files(f"{scratch}/x")) == [b"first", b"second"]


def test_files_skip_empty_and_gzip(spark, scratch):
    df = spark.createDataFrame(PARTS, "name string, content binary")
    B.write_binary_files(df, f"{scratch}/plain", subdir="")
    names = sorted(os.path.basename(p) for p in _files(f"{scratch}/plain"))
    assert names == ["a.jpg", "b.jpg", "e.jpg"]
    B.write_binary_files(df, f"{scratch}/gz", subdir="", codec="gzip")
    packed = _files(f"{scratch}/gz")
    assert sorted(os.path.basename(p) for p in packed) == ["a.jpg.gz", "b.jpg.gz", "e.jpg.gz"]
    contents = sorted(gzip.decompress(open(p, "rb").read()) for p in packed)
    assert contents == sorted([bytes.fromhex("FFD8FFD9"), bytes.fromhex("000A09"),
                               bytes.fromhex("FFD8FFD9")])


def test_existing_folder_is_refused(spark, scratch):
    df = spark.createDataFrame(PARTS, "name string, content binary")
    B.write_binary_files(df, f"{scratch}/x")
    with pytest.raises(FileExistsError):
        B.write_binary_files(df, f"{scratch}/x")
    B.write_binary_files(df, f"{scratch}/x", mode="overwrite")
    assert len(_files(f"{scratch}/x")) == 3


def test_failed_task_leaves_no_files(spark, scratch):
    rows = [("ok.jpg", b"\x01\x02"), ("bad/name.jpg", b"\x03")]
    df = spark.createDataFrame(rows, "name string, content binary").coalesce(1)
    with pytest.raises(Exception):
        B.write_binary_files(df, f"{scratch}/failed")
    assert _files(f"{scratch}/failed") == []


def test_large_content_round_trips(spark, scratch):
    import random

    blob = random.Random(7).randbytes(366_276)
    df = spark.createDataFrame([("big.jpg", blob)], "name string, content binary")
    B.write_binary_files(df, f"{scratch}/big")
    read = B.read_binary_files(spark, f"{scratch}/big/images").collect()
    assert hashlib.sha256(read[0].content).hexdigest() == hashlib.sha256(blob).hexdigest()


def test_key_values_and_messages(spark, scratch):
    df = spark.createDataFrame([("a", 2), (None, 1), ('q"t\tx', 3)], "message_id string, n long")
    T.write_key_values(df, "message_id", "n", f"{scratch}/kv")
    lines = sorted(r.line for r in T.read_lines(spark, f"{scratch}/kv").collect())
    assert lines == sorted(["a\t2", "null\t1", 'q"t\tx\t3'])
    msgs = spark.createDataFrame([('{"a":1}',), ('{"b":"\\u00e5"}',)], "message string")
    T.write_messages(msgs, f"{scratch}/m")
    with pytest.raises(Exception):
        T.write_messages(msgs, f"{scratch}/m")
    T.write_messages(msgs.limit(1), f"{scratch}/m", mode="overwrite")
    assert [r.line for r in T.read_lines(spark, f"{scratch}/m").collect()] == ['{"a":1}']


def test_work_folders_live_under_the_checkpoint_root(spark):
    from logflow.session import checkpoint_root, fresh_work_dir

    root = checkpoint_root(spark)
    first, second = fresh_work_dir(spark, "a"), fresh_work_dir(spark, "a")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_compressed_parts(spark, scratch):
    import bz2

    df = spark.createDataFrame(PARTS, "name string, content binary").coalesce(1)
    B.write_binary_compressed(df, f"{scratch}/bz", layout="parts", codec="bz2")
    files = _files(f"{scratch}/bz")
    assert len(files) == 1 and files[0].endswith(".bz2")
    assert bz2.decompress(open(files[0], "rb").read()) == bytes.fromhex("FFD8FFD9000A09FFD8FFD9")
