"""Properties: canonical text is stable, and dedup and counts do not depend on partitioning."""

import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from logflow.functions.json_text import canonical_json
from logflow.operators import messages as M
from logflow.plans import log_jobs as J

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)),
    max_leaves=12)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.text(max_size=5), values, max_size=5), st.sampled_from([None, 2]))
def test_canonical_json_is_stable(obj, indent):
    text = json.dumps(obj, indent=indent, ensure_ascii=bool(indent))
    once = canonical_json(text)
    assert once is not None
    assert canonical_json(once) == once
    assert json.loads(once) == obj
    assert list(json.loads(once)) == list(obj)


def _lines(n=60):
    # Made-up request and response lines with retries and a shared hot id.
    out = []
    for i in range(n):
        mid = "hot" if i % 3 == 0 else f"id-{i % 17}"
        out.append(f'in {{"payload":{{"id":"{mid}","params":{{"session":{{"id":{{"type":"msisdn","value":"{i % 5}"}}}}}}}},"attempt":{i % 4}}}')
        if i % 2:
            out.append(f'out {{"payload":{{"id":"{mid}","result":{i % 3}}}}}')
    return out


def test_dedupe_idempotent_and_partition_free(spark):
    lines = _lines()
    rows = [(t,) for t in lines]
    results = []
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "line string").repartition(parts)
        results.append(Counter(tuple(r) for r in J.dedupe_messages(df).collect()))
    assert results[0] == results[1] == results[2]
    deduped = J.dedupe_messages(spark.createDataFrame(rows, "line string"))
    again = M.dedupe_messages(deduped.select(M.MESSAGE, M.MESSAGE_ID, M.DIRECTION))
    assert Counter(tuple(r) for r in again.collect()) == results[0]
    counts = Counter(r.n for r in M.count_message_ids(deduped).collect())
    assert set(counts) <= {1, 2}
