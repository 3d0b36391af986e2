"""File-writing reports: read back what was written and compare with the inputs."""

import hashlib
from collections import Counter

from logflow.queries import exports, logs


def test_binary_reports_match_blobs(spark, data_dir):
    folder = f"{data_dir}/odd"
    blobs = spark.read.parquet(f"{folder}/binary_blobs.parquet").collect()
    nonempty = Counter((len(b.content), hashlib.sha256(b.content).hexdigest())
                       for b in blobs if b.content)
    got = Counter(tuple(r) for r in exports.write_binary_files(spark, folder).collect())
    assert got == nonempty
    got = Counter(tuple(r) for r in exports.write_binary_compressed(spark, folder).collect())
    assert got == nonempty
    total = sum(len(b.content) for b in blobs if b.content is not None)
    assert exports.write_binary_parts(spark, folder).collect()[0].bytes == total


def test_export_images_match_decoded(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    files = exports.export_images(spark, folder).collect()
    assert len({r.name for r in files}) == len(files)
    assert len({r.message_id for r in files}) == len(files)
    decoded = {r.sha256 for r in logs.decode_nonempty_images(spark, folder).collect()}
    assert {r.sha256 for r in files} <= decoded
    grouped = exports.distinct_images(spark, folder).collect()
    assert sum(r.messages for r in grouped) == len(files)


def test_text_round_trips(spark, data_dir):
    folder = f"{data_dir}/odd"
    messages = Counter(r.message for r in exports.write_messages(spark, folder).collect())
    assert messages == Counter(r.message for r in logs.extract_messages(spark, folder).collect())
    lines = Counter(r.line for r in exports.write_key_values(spark, folder).collect())
    counts = logs.count_message_ids(spark, folder).collect()
    expected = Counter(f"{'null' if r.message_id is None else r.message_id}\t{r.n}" for r in counts)
    assert lines == expected


def test_binary_reports_match_sql(spark, data_dir):
    from logflow.queries import exports_sql
    from tests.oracle import as_multiset, run_sql

    folder = f"{data_dir}/sf0.01"
    for name in ("WRITE_BINARY_FILES", "WRITE_BINARY_COMPRESSED", "WRITE_BINARY_PARTS"):
        got = as_multiset(getattr(exports, name.lower())(spark, folder).collect())
        assert got == as_multiset(run_sql(folder, getattr(exports_sql, name))), name
