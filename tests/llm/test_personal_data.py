"""Personal data: exact patterns against plain regular expressions, and other spellings that are learned."""

import random
import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from logflow.llm import queries
from logflow.llm.personal_data import KNOWN, find_known, find_personal_data, score_proposals
from tests.llm.brute_force import sha

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = sum(int(d) if i % 2 == 0 else int("0246813579"[int(d)]) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def known_spans(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


# Made-up addresses and numbers, and texts that nearly hold some.
ODD = ["", "a@b", "a@b.c.@d.e", "@@x.y a@@b.c", "a@b.c@d.e-", "é.ü@x.org", "1.2.3.4.5.6.7.8", "1.2.3.256 000255.1.1.1", "1.2.3.",
       "4539 1488 0343 6467", "4539-1488 0343-6467-", "4539  1488 0343 6467", "0" * 12, "0" * 20, "٤539148803436467",
       "+1 (988) 555-2485.", "+12345678 9", "++46 70-123 45 67)", "+1 +2 +3456789012", "9" * 50_000, "a." * 30_000 + "@b", "+" + "1 " * 400]


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_exact_patterns(text):
    # Plain expressions take too long on very long words, which hold nothing here.
    assert sorted(find_known(text)) == (sorted(known_spans(text)) if len(text) < 5_000 else [])


def test_random_texts():
    dice = random.Random(7)
    for _ in range(20_000):
        text = "".join(dice.choice("a1234567890.@-+ ( )x") for _ in range(40))
        assert sorted(find_known(text)) == sorted(known_spans(text)), text


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_report(spark, data_dir, sf):
    docs = spark.read.parquet(f"{data_dir}/{sf}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for doc_id, text in docs:
        found = sorted((start, KNOWN.index(kind), end, kind) for kind, start, end in known_spans(text or ""))
        kinds = Counter(kind for *_, kind in found)
        expected[(doc_id, *(kinds[k] for k in KNOWN), sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in found)))] += 1
    assert Counter(tuple(r)[:6] for r in queries.document_personal_data(spark, f"{data_dir}/{sf}").collect()) == expected


def test_other_spellings_are_learned(spark):
    # Invented people and numbers. Most are written plainly; a few are spelled so that no exact pattern finds them.
    dice = random.Random(2)

    def digits(n):
        return "".join(dice.choice("123456789") for _ in range(n))

    plain = [text for i in range(300) for text in (
        f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} today", f"write to {'ann.lee bob eve7'.split()[i % 3]}@mail{i % 9}.example.com soon",
        f"order {digits(9)} shipped", f"build {digits(4)}.{digits(4)}", f"in {digits(4)}/{digits(4)}_x", "nothing here")]
    hidden = {"call (988) 555-2485 today": "(988) 555-2485", "write to bob at mail3 dot example dot com": "bob at mail3 dot example dot com"}
    docs = [*plain, *hidden, None, "", *hidden]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(docs)], "doc_id long, text string, start int")
    found = {r.id: [(s.kind, docs[r.id][s.start:s.end]) for s in r.spans] for r in find_personal_data(table).collect()}
    for i, text in enumerate(docs):
        likely = [span for kind, span in found.get(i, []) if kind not in KNOWN]
        assert likely == ([hidden[text]] if text in hidden else []), text


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a@b.org"), (None, "a@b.org"), (3, None)], "doc_id long, text string")
    assert sorted((r.id or 0, [tuple(s) for s in r.spans]) for r in find_personal_data(table).collect()) == \
        [(0, [(0, 1, 7, "email")]), (1, [(0, 1, 7, "email")])]
    assert find_personal_data(table.limit(0)).count() == 0


def test_every_span_is_learned_from(spark):
    # Made-up descriptions. Very few disguised spans look like the one proposal to be found; the others differ in both features.
    rare, usual, other = "array(0D, 1D)", "array(1D, 1D)", "array(0D, 0D)"
    groups = [(True, usual, 450_000), (True, rare, 20), (False, other, 600_000), (False, rare, 1)]
    parts = [spark.range(n).selectExpr("id", f"{at}L text_hash", f"{known} known", "'number' kind", "0 start", "9 end", f"{features} features")
             for at, (known, features, n) in enumerate(groups)]
    found = score_proposals(reduce(DataFrame.unionByName, parts))
    assert [(r.id, r.text_hash) for r in found.collect()] == [(0, 3)]
