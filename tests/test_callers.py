"""Sessions, returning callers and method orders against plain-Python models."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from logflow.plans import callers as C
from logflow.queries import logs
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def requests(spark, tables):
    """``(msisdn, at, line_id, message_id, method)`` of each timed request line."""
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{tables}/rpc_log_lines.parquet").collect()}
    found = []
    for line_id, _, message_id, message in bf.with_id(lines.items()):
        number = bf.msisdn(message) if bf.direction(message) == "IN" else None
        try:
            at = datetime.strptime(lines[line_id][:23], "%Y-%m-%d %H:%M:%S,%f")
        except ValueError:
            continue
        if number is not None:
            found.append((number, at, line_id, message_id, bf.payload(message).get("method")))
    return sorted(found)


def test_sessions(spark, tables, requests):
    expected, last = {}, None
    for number, at, _, message_id, _ in requests:
        if last is None or last[0] != number or at - last[1] >= timedelta(minutes=30):
            start = at
            expected[number, start] = [at, set()]
        expected[number, start][0] = at
        expected[number, start][1].add(message_id)
        last = number, at
    found = {(r.msisdn, r.started_at): (r.ended_at, r.calls) for r in logs.caller_sessions(spark, tables).collect()}
    assert found == {key: (end, len(ids)) for key, (end, ids) in expected.items()}


def test_half_an_hour_starts_a_new_session(spark):
    start = datetime(2026, 3, 2, 23, 59)
    rows = [("1", start + timedelta(milliseconds=ms), i) for ms, i in
            ((0, "a"), (1_799_999, "a"), (3_599_999, None), (3_600_000, None), (5_399_999, "b"))]
    found = C.caller_sessions(spark.createDataFrame(rows, "msisdn string, at timestamp_ntz, message_id string")).collect()
    assert sorted((r.started_at, r.ended_at, r.calls) for r in found) == [(rows[0][1], rows[1][1], 1), (rows[2][1], rows[4][1], 2)]


def test_returning_callers(spark, tables, requests, scratch):
    weeks = defaultdict(set)
    for number, at, *_ in requests:
        weeks[at.date() - timedelta(days=at.weekday())].add(number)
    found = {(r.from_week, r.to_week): r.callers for r in logs.returning_callers(spark, tables).collect()}
    assert set(found) == {(a, b) for a in weeks for b in weeks if a <= b}
    for (a, b), callers in found.items():
        assert abs(callers - len(weeks[a] & weeks[b])) <= 0.05 * len(weeks[a] | weeks[b])
    C.store_daily_callers(C.timed_requests(logs.log_lines(spark, tables)), f"{scratch}/days")
    days = defaultdict(set)
    for number, at, *_ in requests:
        days[at.date()].add(number)
    one, other = (date(2026, 3, 3), date(2026, 3, 9)), (date(2026, 3, 8), date(2026, 3, 8))
    first = set().union(*(numbers for day, numbers in days.items() if one[0] <= day <= one[1]))
    assert abs(C.common_callers(spark, f"{scratch}/days", one, other) - len(first & days[other[0]])) <= 0.05 * len(first)


def supports(sequence, pattern):
    rest = iter(sequence)
    return all(item in rest for item in pattern)


def frequent_orders(sequences):
    needed, methods = -(-len(sequences) // 5), sorted({m for s in sequences for m in s})
    level, found = [()], {}
    while level:
        counts = Counter({p + (m,): sum(supports(s, p + (m,)) for s in sequences) for p in level for m in methods})
        level = [p for p, n in counts.items() if n >= needed]
        found |= {p: counts[p] for p in level if len(p) >= 2}
    return found


def test_method_sequences(spark, tables, requests):
    calls = {}
    for number, _, _, message_id, method in requests:
        if isinstance(method, str):
            calls.setdefault((number, message_id), method)
    sequences = defaultdict(list)
    for (number, _), method in calls.items():
        sequences[number].append(method)
    found = {tuple(r.pattern): r.callers for r in logs.method_sequences(spark, tables).collect()}
    assert found == frequent_orders(list(sequences.values()))


def test_method_sequences_with_one_caller_of_very_many_calls(spark):
    dice = random.Random(4)
    rows, sequences = [], []
    for number in range(12):
        sequence = [dice.choice("aaabbcd") for _ in range(3_000 if number == 3 else dice.randrange(1, 7))]
        sequences.append(sequence)
        rows += [(str(number), datetime(2026, 3, 2) + timedelta(seconds=i // 2), number * 10_000 + i, str(i), m)
                 for i, m in enumerate(sequence)]
    table = spark.createDataFrame(rows, "msisdn string, at timestamp_ntz, line_id long, message_id string, method string")
    found = {tuple(r.pattern): r.callers for r in C.method_sequences(table.repartition(5)).collect()}
    assert found == frequent_orders(sequences)
    assert C.method_sequences(table.limit(0)).count() == 0


def test_shortened_sequences_hold_the_same_patterns():
    dice = random.Random(1)
    for _ in range(300):
        sequence, longest = [dice.choice("aabc") for _ in range(dice.randrange(25))], dice.randrange(1, 5)
        short = C.shortened(sequence, longest)
        for n in range(1, longest + 1):
            for pattern in product("abc", repeat=n):
                assert supports(sequence, pattern) == supports(short, pattern)
    assert len(C.shortened(list("abcd") * 5_000, 6)) < 100


def test_strict_extraction_stops_without_output(spark, tables):
    runs = {r.run: r for r in logs.extract_messages_strict(spark, tables).collect()}
    malformed = logs.count_unparseable_lines(spark, tables).first().malformed
    assert (runs["all"].stopped, runs["clean"].stopped) == (malformed > 0, False)
    assert runs["clean"].messages == logs.extract_messages(spark, tables).count()
    assert runs["all"].messages == (None if malformed else runs["clean"].messages)


def test_pseudonyms(spark, tables):
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{tables}/rpc_log_lines.parquet").collect()}
    expected = set()
    for text, (_, message) in bf.extract(lines.items()).items():
        at = ("payload", "params", "session", "id", "value")
        holder = message
        for key in at[:-1]:
            holder = holder.get(key) if isinstance(holder, dict) else None
        if isinstance(holder, dict) and holder.get("value") is not None:
            value = bf.member_text(text, at)
            pseudonym = hashlib.sha256(f"demo-secret:{value}".encode()).hexdigest()
            spelled = json.dumps(holder["value"], ensure_ascii=False, separators=(",", ":"))
            assert text.count(f'"value":{spelled}') == 1
            text = text.replace(f'"value":{spelled}', f'"value":"{pseudonym}"')
        expected.add(text)
    found = [r.message for r in logs.pseudonymized_messages(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    with pytest.raises(ValueError):
        logs.pseudonymized_messages(spark, tables, secret="")
