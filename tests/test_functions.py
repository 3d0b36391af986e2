"""Column functions on hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from logflow.functions.base64_bytes import decode_lenient_base64
from logflow.functions.json_text import canonical_json, member_text
from logflow.operators import messages as M
from tests import brute_force as bf

BASE64_CASES = ["aGk=", "aGk", "aGl", "aGlh", "a", "", "aG*k=", "aGk=aGk=", "a-_b", "/9j/\n2Q==",
                "YWJj\nZGVm", "YW Jj", "=abc", "QUJD" * 1000 + "QQ"]


def test_lenient_base64(spark):
    df = spark.createDataFrame([(t,) for t in BASE64_CASES], "t string")
    got = [bytes(r.b) if r.b is not None else None
           for r in df.select(decode_lenient_base64(F.col("t")).alias("b")).collect()]
    assert got == [bf.lenient_base64(t) for t in BASE64_CASES]


JSON_CASES = {
    '{"a": 1.50, "b": [1e5, -0, 2E-3]}': '{"a":1.50,"b":[1e5,-0,2E-3]}',
    '{"s": "\\u00e5\\/x\\n\\u0001\\"\\\\"} tail': '{"s":"å/x\\n\\u0001\\"\\\\"}',
    '{"z":1,"a":{"y":null,"b":true}}': '{"z":1,"a":{"y":null,"b":true}}',
    '{"a":1,"a":2}': None,
    '{"a":{"b":1,"b":1}}': None,
    '{"a":NaN}': None,
    '{"a":1': None,
    '{"e":"\\ud83d\\ude00"}': '{"e":"😀"}',
    ' {"k" : [ ] }': '{"k":[]}',
}


@pytest.mark.parametrize("text", sorted(JSON_CASES))
def test_canonical_json(text):
    assert canonical_json(text) == JSON_CASES[text]


def test_member_text():
    assert member_text('{"payload":{"id":7.50}}', ("payload", "id")) == "7.50"
    assert member_text('{"payload":{"id":"x"}}', ("payload", "id")) == "x"
    assert member_text('{"payload":{"id":null}}', ("payload", "id")) is None
    assert member_text('{"payload":{"id":{"b":1,"a":[1, 2]}}}', ("payload", "id")) == '{"b":1,"a":[1,2]}'


# Lines made up for the test, shaped like gateway log lines.
LINES = [
    'INFO in {"payload":{"id":"a","params":{"session":{"id":{"type":"msisdn","value":"0001"}}}}}',
    'INFO in {"payload": {"id": "a", "params": {"session": {"id": {"type": "msisdn", "value": "0001"}}}}} done',
    'INFO in {"payload":{"params":{"session":{"id":{"type":"msisdn","value":"0001"}}},"id":"a"}}',
    'INFO out {"payload":{"id":"a","result":null}} ctx {x}',
    'INFO in {"payload":{"id":"b","params":{"session":{"id":{"type":"msisdn","value":"0001"}},"image":{"encoded":"/9j/2Q=="}}}}',
    'INFO out {"payload":{"id":"b","error":{"code":-1}}}',
    'INFO in {"payload":{"id":"c","params":{"session":{"id":{"type":"MSISDN","value":"0002"}},"image":{"encoded":""}}}}',
    'INFO in {"payload":{"id":"d","params":null,"result":1}}',
    'INFO in {"payload":{"id":"e","params":{"session":{"id":{"type":"msisdn","value":3}}}}}',
    'INFO in {"payload":{"params":{}}}',
    'INFO in { "payload":{"id":"f","params":{}}}',
    'DEBUG heartbeat',
    'INFO in {"payload":{"id":"g","params":{}',
    'INFO in {"payload":',
    'INFO åä {"payload":{"id":"h","params":{}}}',
    'INFO in {"payload":{"id":7,"params":{}}}',
    'INFO in {"payload":{"id":7.50,"params":{}}}',
    'INFO in {"payload":{"id":null,"params":{}}}',
    'INFO in {"payload":{"id":"j","id":"k","params":{}}}',
    'INFO in {"payload":{"id":"m","params":{"x":"\\u00e5"}}} ctx={node=3}',
]


def test_message_fields_on_odd_lines(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "line_id long, line string")
    got = {r.line_id: (r.message, r.message_id, r.direction, r.msisdn)
           for r in M.message_fields(df, keep=("line_id",)).collect()}
    expected = {i: (t, mid, bf.direction(o), bf.msisdn(o) if bf.direction(o) == "IN" else None)
                for i, t, mid, o in bf.with_id(list(enumerate(LINES)))}
    for i in got:
        if got[i][2] != "IN":
            got[i] = got[i][:3] + (None,)
    assert got == expected
    assert got[1][0] == got[0][0]
    assert got[15][1] == "7" and got[16][1] == "7.50" and got[17][1] is None
    assert 12 not in got and 13 not in got and 18 not in got and 9 not in got
    assert got[19][0] == '{"payload":{"id":"m","params":{"x":"å"}}}'


def test_strict_extraction_stops(spark):
    from logflow.plans.log_jobs import extract_messages

    df = spark.createDataFrame([(t,) for t in LINES], "line string")
    with pytest.raises(Exception, match="malformed JSON message"):
        extract_messages(df, on_error="fail").collect()
    clean = spark.createDataFrame([(LINES[0],)], "line string")
    assert extract_messages(clean, on_error="fail").count() == 1


def test_frame_operators_agree_with_field_stage(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "line_id long, line string")
    normalized = M.normalize_messages(M.slice_embedded_json(df))
    with_id = M.filter_with_id(normalized)
    fields = {r.line_id: r for r in M.message_fields(df, keep=("line_id",)).collect()}
    assert {r.line_id: (r.message, r.message_id) for r in with_id.collect()} == \
        {i: (r.message, r.message_id) for i, r in fields.items()}
    assert {r.line_id: r.direction for r in M.classify_direction(with_id).collect()} == \
        {i: r.direction for i, r in fields.items() if r.direction}
    assert {r.line_id: r.msisdn for r in M.select_msisdn(normalized).collect()} == \
        {i: r.msisdn for i, r in fields.items() if r.direction == "IN" and r.msisdn}


def test_stage_counts_on_sample_lines(spark):
    # The first twelve made-up lines: the common message shapes, one case each.
    group = LINES[:12]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(group)],
                               "line_id long, line string")
    from logflow.operators import images as I
    from logflow.plans import log_jobs as J

    assert M.normalize_messages(M.slice_embedded_json(df)).count() == 10
    fields = M.message_fields(df, keep=("line_id",))
    assert fields.count() == 9
    assert J.extract_messages(df).count() == 8
    counts = {r.message_id: r.n for r in J.count_message_ids(df).collect()}
    assert counts == {"a": 3, "b": 2, "c": 1, "d": 1, "e": 1}
    deduped = J.dedupe_messages(df).collect()
    assert sorted((r.direction, r.message_id) for r in deduped) == [
        ("IN", "a"), ("IN", "b"), ("IN", "c"), ("IN", "d"), ("IN", "e"), ("OUT", "a")]
    assert {r.message_id: r.message for r in deduped if r.direction == "IN"}["a"] == \
        group[0][len("INFO in "):]
    assert [tuple(r) for r in J.subscriber_report(df).collect()] == [("0001", 2)]
    images = I.decode_images(J.dedupe_messages(df)).collect()
    assert sorted(r.message_id for r in images) == ["b", "c"]
    nonempty = [r for r in images if len(r.content)]
    assert [(r.message_id, bytes(r.content)) for r in nonempty] == [("b", bytes.fromhex("FFD8FFD9"))]


def test_read_message_files(spark, scratch):
    from logflow.sources.messages import read_message_files

    # Exported lines made up for the test: trailing tabs, a blank line and junk.
    with open(f"{scratch}/part-00000", "w") as out:
        out.write('{"payload":{"id":"a"}}\t\n\nnot json\n{"payload":{"id":"b","params":{}}}\n')
    open(f"{scratch}/_SUCCESS", "w").close()
    got = sorted(r.message for r in read_message_files(spark, scratch).collect())
    assert got == ['{"payload":{"id":"a"}}', '{"payload":{"id":"b","params":{}}}']
    with pytest.raises(Exception, match="not a JSON line"):
        read_message_files(spark, scratch, on_error="fail").collect()
