"""Filter audits against removing documents one filter after the other."""

import re
from collections import Counter
from itertools import permutations

import pytest

from logflow.llm import queries
from logflow.llm.filter_audit import COUNTS, audit_filters, failure_counts

WORDS = " ".join(f"w{i}" for i in range(100))
# Made up for the test: short, repetitive, shouting, marked-up and copied texts, and rows without text, part or id.
DOCS = [(1, WORDS, "en"), (2, WORDS, "de"), (3, WORDS, "en"), (4, None, "en"), (5, "", None), (6, "short", "de"),
        (7, "same " * 120, "en"), (8, "LOUD " * 120, "en"), (9, WORDS + " #", ""), (10, WORDS.upper(), "en"),
        (11, WORDS + "\x0b\x0c\r x", "de"), (12, "Ä" * 50 + " AB", "de"), (None, WORDS, "en"), (3, WORDS, "en"),
        (13, WORDS[:-4], "fr"), (14, "long" * 30_000, "en"), (1, WORDS, "en")]
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (3, 0, None), (8, None, 1), (10, 1, 0), (None, 1, 1), (99, 1, 1)]


def audited(docs, labels):
    quality = {i for i, good, _ in labels if good == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(least.get(text or "", float("inf")), float("inf") if i is None else i)
    rows = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": (float("inf") if i is None else i) > least[text]}
        rows.append((part or "", {f for f, failed in fails.items() if failed}, i in quality, i in toxic))
    found, shapley = {}, Counter()
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shapley[part, f] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def collected(df):
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in df.collect()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*row, "taken") for row in DOCS], "doc_id long, text string, lang string, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert collected(audit_filters(failure_counts(docs.repartition(3), labels))) == audited(DOCS, LABELS)
    assert audit_filters(failure_counts(docs.limit(0), labels)).count() == 0
    assert audit_filters(failure_counts(docs, labels.limit(0))).count() == 4 * 600


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_generated_documents(spark, data_dir, sf):
    def rows(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{sf}/{name}.parquet").select(*columns).collect()]

    assert collected(queries.filter_interactions(spark, f"{data_dir}/{sf}")) == \
        audited(rows("documents", "doc_id", "text", "lang"), rows("labels", "doc_id", "quality", "toxic"))
