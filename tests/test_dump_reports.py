"""Exported-message reports against a row-by-row model."""

import json
from collections import Counter

import pytest

from logflow.queries import dump
from tests import brute_force as bf
from tests.brute_force import canonical_json, member_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(spark, folder):
    df = spark.read.parquet(f"{folder}/rpc_message_dump.parquet").select("dump_id", "line")
    out = []
    for r in df.collect():
        text = r.line[:-1] if r.line.endswith("\t") else r.line
        out.append((r.dump_id, r.line, text))
    return out


def _valid(text):
    return canonical_json(text, require_object=False) is not None


def test_read_and_quarantine_partition_rows(spark, tables):
    rows = _rows(spark, tables)
    good = {(i, t) for i, _, t in rows if _valid(t)}
    bad = {(i, line) for i, line, t in rows if not _valid(t)}
    assert {tuple(r) for r in dump.read_messages(spark, tables).collect()} == good
    assert {tuple(r) for r in dump.quarantine_bad_messages(spark, tables).collect()} == bad


def test_normalize_dump(spark, tables):
    rows = _rows(spark, tables)
    expected = {(i, canonical_json(t)) for i, _, t in rows
                if _valid(t) and canonical_json(t) is not None}
    assert {tuple(r) for r in dump.normalize_dump_messages(spark, tables).collect()} == expected


def _fields(rows):
    for i, _, text in rows:
        if not _valid(text):
            continue
        obj = json.loads(text.lstrip(), strict=True) if text.strip().startswith("{") else None
        body = bf.payload(obj) if isinstance(obj, dict) else None
        if body is None or "id" not in body:
            continue
        yield i, text, member_text(canonical_json(text), ("payload", "id")), obj


def _first_value(text):
    decoder = json.JSONDecoder()
    return decoder.raw_decode(text.lstrip(" \t\n\r"))[0]


def test_dump_counts_and_dedup(spark, tables):
    rows = _rows(spark, tables)
    fields = []
    for i, _, text in rows:
        if not _valid(text):
            continue
        obj = _first_value(text)
        body = bf.payload(obj)
        if body is None or "id" not in body:
            continue
        fields.append((i, text, member_text(canonical_json(text, False), ("payload", "id")), obj))
    got = {r.message_id: r.n for r in dump.count_message_dump_ids(spark, tables).collect()}
    assert got == dict(Counter(mid for _, _, mid, _ in fields))
    kept = {}
    for _, text, mid, obj in fields:
        d = bf.direction(obj)
        if d is None:
            continue
        if (d, mid) not in kept or text.encode() < kept[(d, mid)][0].encode():
            kept[(d, mid)] = (text, obj)
    got = {(r.direction, r.message_id): r.message
           for r in dump.dedupe_message_dump(spark, tables).collect()}
    assert got == {k: v[0] for k, v in kept.items()}
    report = Counter(bf.msisdn(obj) for (d, _), (_, obj) in kept.items()
                     if d == "IN" and bf.msisdn(obj) is not None)
    got = {r.msisdn: r.n for r in dump.dump_subscriber_report(spark, tables).collect()}
    assert got == dict(report)
    plain = Counter(bf.msisdn(obj) for _, _, _, obj in fields
                    if bf.direction(obj) == "IN" and bf.msisdn(obj) is not None)
    got = {r.msisdn: r.n for r in dump.dump_msisdn_counts(spark, tables).collect()}
    assert got == dict(plain)


def _paths(value, prefix="$"):
    for key, item in value.items():
        path = f"{prefix}.{key}"
        if isinstance(item, dict):
            kind = "object"
        elif isinstance(item, list):
            kind = "array"
        elif isinstance(item, str):
            kind = "string"
        elif isinstance(item, bool):
            kind = "boolean"
        elif item is None:
            kind = "null"
        else:
            kind = "number"
        yield path, kind
        if isinstance(item, dict):
            yield from _paths(item, path)


def test_path_profile(spark, tables):
    counts = Counter()
    for _, _, text in _rows(spark, tables):
        if _valid(text):
            obj = _first_value(text)
            if isinstance(obj, dict):
                counts.update(set(_paths(obj)))
    got = {(r.path, r.json_type): r.messages
           for r in dump.message_path_profile(spark, tables).collect()}
    assert got == dict(counts)


def test_export_dump_images(spark, tables):
    import hashlib

    expected = {}
    for i, _, text in _rows(spark, tables):
        if not _valid(text):
            continue
        obj = _first_value(text)
        body = bf.payload(obj)
        if body is None or "id" not in body or bf.image(obj) is None:
            continue
        content = bf.lenient_base64(bf.image(obj))
        if content:
            expected[i] = (len(content), hashlib.sha256(content).hexdigest())
    rows = dump.export_dump_images(spark, tables).collect()
    assert len({r.name for r in rows}) == len(rows)
    assert {r.dump_id: (r.n_bytes, r.sha256) for r in rows} == expected
