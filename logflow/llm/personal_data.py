"""Personal data in texts: exact patterns, and likely cases that boosted trees learn to tell from other numbers.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern. Generators with high
recall then propose overlapping spans that might be the same things written in another way. What the
patterns found teaches the trees, which decide on the rest.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logflow.llm.words import keyed
from logflow.tables import stage

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KNOWN = ("email", "ip", "card", "phone")
LIKELY = ("number", "address")
KINDS = KNOWN + LIKELY

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")

# Runs of digit groups, and addresses with "at" and "dot" spelled out.
GROUPS = re.compile(r"(?<![0-9A-Za-z])[0-9]++(?:[\x20().\[\]/_-]{1,3}[0-9]++)*+")
ADDRESS = re.compile(r"(?i)[A-Z0-9._%+-]{1,64}(?: at | ?[(\[]at[)\]] ?|@)[A-Z0-9-]{1,63}"
                     r"(?:(?: dot | ?[(\[]dot[)\]] ?|\.)[A-Z0-9-]{1,63})+")
SPELLED = re.compile(r"(?i) dot |[(\[]at[)\]]")
MOST_GROUPS = 6
FEWEST_DIGITS, MOST_DIGITS = 7, 19
# Words that come before personal data, and before other numbers.
CONTACT = re.compile(r"(?i)phone|tel\b|tel[.:]|call|mobile|fax|mail|contact|reach|card|visa|whatsapp|address|\bip\b")
COUNTER = re.compile(r"(?i)version|isbn|issn|order|invoice|page|serial|build|ticket|doi|part\b|\bno\.|\bid\b")
AHEAD = 40

SPANS = {"known": pa.bool_(), "kind": pa.string(), "start": pa.int32(), "end": pa.int32(),
         "features": pa.list_(pa.float64())}
Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their @ so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        free = at + 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(len, DIGITS.findall(match))) <= 15


def find_known(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the exact patterns find: per kind leftmost, without overlaps."""
    found = [("email", *span) for span in _emails(text)]
    if DIGITS.search(text):
        checks: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
            ("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)]
        found += [(kind, *m.span()) for kind, pattern, holds in checks for m in pattern.finditer(text) if holds(m[0])]
    return found


def propose(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that might be personal data; they overlap, since a run of numbers can be cut in many ways."""
    for run in GROUPS.finditer(text):
        if run.end() - run.start() < FEWEST_DIGITS:
            continue
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for a, end in groups[i:i + MOST_GROUPS]:
                digits += end - a
                if digits > MOST_DIGITS:
                    break
                if digits >= FEWEST_DIGITS:
                    yield "number", start - (text[start - 1:start] == "("), end
    if SPELLED.search(text):
        yield from (("address", *m.span()) for m in ADDRESS.finditer(text))


def describe(text: str, start: int, end: int) -> list[float]:
    """How a span is written, and what stands round it."""
    span, ahead = text[start:end], text[max(0, start - AHEAD):start]
    spelled = len(SPELLED.findall(span))
    digits = "" if spelled else "".join(DIGITS.findall(span))  # digits in an address say nothing
    groups = [len(g) for g in DIGITS.findall(span)] if digits else [0]
    return [float(x) for x in (
        sum(groups), len(groups), groups[0], groups[-1], max(groups), len(span),
        *(span.count(mark) for mark in " (-./[_"), sum(c.isalpha() for c in span),
        spelled, "@" in span, len(digits) >= 12 and _passes_luhn(digits), digits[:1] == "0",
        ahead[-1:].isalnum(), text[end:end + 1].isalnum(), ahead[-1:] in tuple("+.-/=_#"),
        text[end:end + 1] in tuple("-/=_%"), bool(CONTACT.search(ahead)), bool(COUNTER.search(ahead)))]


def disguises(kind: str, span: str) -> list[str]:
    """Other ways to write what an exact pattern found, as people do to keep it from being found."""
    if kind == "email":
        name, _, domain = span.partition("@")
        return [f"{name} at {domain.replace('.', ' dot ')}", f"{name}(at){domain}"]
    if kind == "ip":
        return [span.replace(".", "[.]"), span.replace(".", "-")]
    digits = "".join(DIGITS.findall(span))
    if kind == "card":
        return [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))]
    national = re.sub(r"^\+[0-9]{1,3}[^0-9(]*", "", span)
    return [s for s in (national, "-".join((digits[-10:-7], digits[-7:-4], digits[-4:])))
            if sum(map(len, DIGITS.findall(s))) >= FEWEST_DIGITS]


def scan_text(text: str) -> Iterator[tuple[bool, str, int, int, list[float] | None]]:
    """Rows of :data:`SPANS`: known spans, their disguises to learn from (``end`` before ``start``), and proposals."""
    known = find_known(text)
    for kind, start, end in known:
        yield True, kind, start, end, None
        before, after = text[max(0, start - AHEAD):start], text[end:end + 1]
        for other in disguises(kind, text[start:end]):
            yield (True, "address" if kind == "email" else "number", 0, -1,
                   describe(before + other + after, len(before), len(before) + len(other)))
    taken, at = sorted((start, end) for _, start, end in known), 0
    last_end = 0
    for kind, start, end in sorted(propose(text), key=lambda span: span[1]):
        while at < len(taken) and taken[at][0] <= start:
            last_end = max(last_end, taken[at][1])
            at += 1
        if start >= last_end and (at == len(taken) or end <= taken[at][0]):
            yield False, kind, start, end, describe(text, start, end)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, *span) for i, text in enumerate(batch.column("text").to_pylist()) for span in scan_text(text)]
        places, *columns = zip(*found) if found else [()] * 6
        rows = batch.select(["id", "text_hash"]).take(pa.array(places, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, *(pa.array(column, kind) for column, kind in zip(columns, SPANS.values()))],
            ["id", "text_hash", *SPANS])


def score_proposals(spans: DataFrame, most_false: float = 0.01, least_score: float = 0.9) -> DataFrame | None:
    """``(id, text_hash, kind, start, end, score)`` of the proposals that are likely personal data.

    Boosted trees learn to tell disguised copies of known spans from proposals. Every span counts, and both
    sides weigh the same. Spans that are described alike go to the trees as one row with their number.
    A proposal is likely if its score is ``least_score`` at least and among the best ``most_false`` of all
    proposals of its kind. None where there is nothing to tell apart.
    """
    described = spans.where(F.col("features").isNotNull())
    alike = stage(described.groupBy("known", "kind", "features").agg(F.count("*").alias("n")), "described-spans")
    sizes = {r.known: r.n for r in alike.groupBy("known").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    side = F.when(F.col("known"), sizes[True]).otherwise(sizes[False])
    labelled = alike.select(F.col("known").cast("double").alias("label"), array_to_vector("features").alias("vector"),
                            (F.col("n") * (sum(sizes.values()) / 2) / side).alias("weight"))
    model = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(labelled)

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows.where(~F.col("known")).withColumn("vector", array_to_vector("features"))) \
            .withColumn("score", vector_to_array("probability")[1])

    limits = scored(alike).groupBy("kind").agg(F.percentile("score", F.lit(1 - most_false), F.col("n")).alias("limit")).collect()
    limit = F.lit(least_score)
    for r in limits:
        limit = F.when(F.col("kind") == r.kind, max(least_score, r.limit)).otherwise(limit)
    return scored(described).where(F.col("score") >= limit).select("id", "text_hash", "kind", "start", "end", "score")


def _apart(spans: Column) -> Column:
    """Of ``(-score, -length, start, end, kind)`` in order, those that overlap none taken before them."""
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), lambda taken, span: F.when(
        F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"])), taken)
        .otherwise(F.concat(taken, F.array(span))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, spans)`` of the documents that hold personal data, one row per id and text.

    ``spans`` are ``(start, rank, end, kind)`` in order of start, then kind: those of :data:`KNOWN`, then
    likely ones, which overlap neither each other nor a known one. Places count characters from 0,
    the end exclusive. Null and empty texts hold none.
    """
    rows = keyed(docs, id_col, text_col)
    schema = StructType(rows.schema.fields[:2] + from_arrow_schema(pa.schema(SPANS)).fields)
    spans = stage(rows.mapInArrow(_scan, schema), "personal-data")
    found = spans.where(F.col("known") & F.col("features").isNull()).select("id", "text_hash", "kind", "start", "end")
    likely = score_proposals(spans)
    if likely is not None:
        order = F.struct((-F.col("score")).alias("a"), (F.col("start") - F.col("end")).alias("b"), "start", "end", "kind")
        apart = likely.groupBy("id", "text_hash").agg(F.collect_set(order).alias("all")) \
            .select("id", "text_hash", F.explode(_apart(F.col("all"))).alias("span"))
        found = found.unionByName(apart.select("id", "text_hash", "span.kind", "span.start", "span.end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    return found.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", rank, "end", "kind"))).alias("spans"))
