"""Log reports against the row-by-row model, on generated and odd tables."""

from collections import Counter

import pytest

from logflow.queries import logs
from tests import brute_force as bf


def _lines(spark, folder):
    df = spark.read.parquet(f"{folder}/rpc_log_lines.parquet").select("line_id", "line")
    return [(r.line_id, r.line) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_normalize_matches_python(spark, tables):
    rows = _lines(spark, tables)
    expected = Counter((i, t) for i, t, _ in bf.normalized(rows))
    got = Counter(tuple(r) for r in logs.normalize_messages(spark, tables).collect())
    assert got == expected


def test_extract_messages(spark, tables):
    expected = set(bf.extract(_lines(spark, tables)))
    got = [r.message for r in logs.extract_messages(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_dedupe_messages(spark, tables):
    expected = {k: v[0] for k, v in bf.dedupe(_lines(spark, tables)).items()}
    got = {(r.direction, r.message_id): r.message
           for r in logs.dedupe_messages(spark, tables).collect()}
    assert got == expected


def test_subscriber_report(spark, tables):
    expected = bf.subscriber_report(_lines(spark, tables))
    got = {r.msisdn: r.n for r in logs.subscriber_report(spark, tables).collect()}
    assert got == dict(expected)


def test_id_counts(spark, tables):
    rows = _lines(spark, tables)
    got = {r.message_id: r.n for r in logs.count_message_ids(spark, tables).collect()}
    assert got == dict(bf.count_message_ids(rows))
    got = {r.message_id: r.n for r in logs.count_deduped_message_ids(spark, tables).collect()}
    assert got == dict(bf.count_deduped_message_ids(rows))
    assert set(got.values()) <= {1, 2}


def test_unanswered(spark, tables):
    got = {r.message_id for r in logs.unanswered_requests(spark, tables).collect()}
    assert got == bf.unanswered(_lines(spark, tables))


def test_ordered_id_counts_positions(spark, tables):
    rows = logs.ordered_id_counts(spark, tables).collect()
    rows.sort(key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [r.message_id for r in rows]
    nulls = [k for k in keys if k is None]
    assert keys[:len(nulls)] == nulls
    rest = [k.encode() for k in keys[len(nulls):]]
    assert rest == sorted(rest)


def test_top_and_heavy_subscribers(spark, tables):
    report = bf.subscriber_report(_lines(spark, tables))
    ranked = sorted(report.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = sorted(logs.top_subscribers(spark, tables).collect(), key=lambda r: r.rank)
    assert [(r.msisdn, r.n) for r in got] == ranked
    total = sum(report.values())
    heavy = {r.msisdn for r in logs.approx_heavy_subscribers(spark, tables).collect()}
    assert {m for m, n in report.items() if n >= 0.01 * total} <= heavy
    assert not {m for m, n in report.items() if n < 0.005 * total} & heavy


def test_approximate_counts(spark, tables):
    rows = _lines(spark, tables)
    exact = len(bf.subscriber_report(rows))
    est = logs.approx_distinct_subscribers(spark, tables).collect()[0].subscribers
    assert abs(est - exact) <= 0.05 * exact
    ids = {mid for _, _, mid, _ in bf.with_id(rows) if mid is not None}
    est = logs.approx_distinct_message_ids(spark, tables).collect()[0].ids
    assert abs(est - len(ids)) <= 0.05 * len(ids)


def test_per_line_reports(spark, tables):
    rows = _lines(spark, tables)
    fields = list(bf.with_id(rows))
    got = Counter(tuple(r) for r in logs.filter_with_id(spark, tables).collect())
    assert got == Counter((i, t, mid) for i, t, mid, _ in fields)
    got = Counter(tuple(r) for r in logs.classify_direction(spark, tables).collect())
    assert got == Counter((i, mid, bf.direction(o)) for i, _, mid, o in fields
                          if bf.direction(o) is not None)
    got = Counter(tuple(r) for r in logs.select_msisdn(spark, tables).collect())
    assert got == Counter((i, mid, bf.msisdn(o)) for i, _, mid, o in fields
                          if bf.direction(o) == "IN" and bf.msisdn(o) is not None)


def test_decoded_images(spark, tables):
    fields = list(bf.with_id(_lines(spark, tables)))
    expected = Counter((i, mid, bf.lenient_base64(bf.image(o))) for i, _, mid, o in fields
                       if bf.image(o) is not None)
    got = Counter((r.line_id, r.message_id, bytes(r.content))
                  for r in logs.decode_images(spark, tables).collect())
    assert got == expected


def test_counts_without_dedup(spark, tables):
    rows = _lines(spark, tables)
    extracted = bf.extract(rows)
    expected = Counter(bf.msisdn(o) for mid, o in extracted.values()
                       if bf.direction(o) == "IN" and bf.msisdn(o) is not None)
    got = {r.msisdn: r.n for r in logs.count_msisdn_requests(spark, tables).collect()}
    assert got == dict(expected)
    copies = Counter(mid for mid, o in extracted.values() if bf.direction(o) == "IN")
    got = {r.message_id: r.copies for r in logs.retried_requests(spark, tables).collect()}
    assert got == {k: v for k, v in copies.items() if v >= 2}
    got = Counter(tuple(r) for r in logs.undirected_messages(spark, tables).collect())
    assert got == Counter((mid, t) for t, (mid, o) in extracted.items() if bf.direction(o) is None)


def test_unparseable_and_daily(spark, tables):
    import datetime
    import re

    rows = _lines(spark, tables)
    marked = [c for c in (bf.candidate(l) for _, l in rows) if c is not None]
    from tests.brute_force import canonical_json
    got = logs.count_unparseable_lines(spark, tables).collect()[0]
    assert (got.marked, got.malformed) == (len(marked),
                                           sum(canonical_json(c) is None for c in marked))
    stamp = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}")
    line_of = dict(rows)
    days = {}
    for i, _, mid, o in bf.with_id(rows):
        line = line_of[i]
        if bf.direction(o) != "IN" or not stamp.match(line):
            continue
        day = datetime.date.fromisoformat(line[:10])
        lines_n, calls = days.setdefault(day, [0, set()])
        days[day][0] += 1
        if mid is not None:
            calls.add(mid)
    got = {r.day: (r.lines, r.calls) for r in logs.daily_request_counts(spark, tables).collect()}
    assert got == {d: (n, len(c)) for d, (n, c) in days.items()}


def test_error_and_method_counts(spark, tables):
    rows = _lines(spark, tables)
    codes = Counter()
    for text, (mid, obj) in bf.extract(rows).items():
        error = bf.payload(obj).get("error")
        code = error.get("code") if isinstance(error, dict) else None
        if bf.direction(obj) is None and isinstance(code, (int, str)) and not isinstance(code, bool):
            codes[str(code)] += 1
    got = {r.code: r.n for r in logs.error_code_counts(spark, tables).collect()}
    assert got == dict(codes)
    methods = Counter()
    for (d, _), (_, obj) in bf.dedupe(rows).items():
        if d == "IN":
            method = bf.payload(obj).get("method")
            methods[method if isinstance(method, str) else None] += 1
    got = {r.method: r.n for r in logs.method_request_counts(spark, tables).collect()}
    assert got == dict(methods)


def test_slice_matches_sql(spark, tables):
    from logflow.queries import logs_sql
    from tests.oracle import as_multiset, run_sql

    got = as_multiset(logs.slice_embedded_json(spark, tables).collect())
    assert got == as_multiset(run_sql(tables, logs_sql.SLICE_EMBEDDED_JSON))


def test_subscriber_clusters_cover_the_report(spark, tables):
    report = {r.msisdn: r.n for r in logs.subscriber_report(spark, tables).collect()}
    rows = logs.subscriber_clusters(spark, tables).collect()
    assert {r.msisdn: r.requests for r in rows} == report
    assert len(rows) == len(report)
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
