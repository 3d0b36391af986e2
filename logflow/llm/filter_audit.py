"""How document filters act on each other: what each one removes in any order of applying them.

Every document is reduced to the set of filters that it fails. The counts of these sets, part by part,
are stored in a decision diagram, which is then reordered to read off every order of the filters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import factorial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.words import UPPER, WHITE_SPACE
from logflow.tables import stage

# Workers receive the diagram by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
MARKUP = "[#$%&*|]"
COPY = "E"
MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(text: Column) -> dict[str, Column]:
    """What makes a whole text fail each filter that looks at one document alone.

    A: fewer than 100 words; B: fewer than 80 % distinct words; C: over 10 % capital letters;
    D: a character of markup. An empty text fails A only.
    """
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, UPPER, ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
            "C": 100 * capitals > MOST_CAPITALS * F.char_length(text),
            "D": text.rlike(MARKUP)}


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """``(part, failed, documents, good, toxic)``: how many documents fail exactly the filters ``failed``.

    Filter E fails for documents whose text a smaller id has, anywhere in the table. Among equal texts
    a row without an id comes last. Null texts and parts count as empty. ``good`` and ``toxic`` count
    documents labelled ``quality`` 1 and ``toxic`` 1; of repeated labels the largest counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = F.concat(*(F.when(fails, name).otherwise("") for name, fails in failed_filters(text).items()))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")) \
        .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = stage(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                             F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed")), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.lit(True).alias("is_first")) \
        .withColumnRenamed("digest", "first_digest")
    # Both keys together are hardly ever repeated, however many copies a text has.
    marked = rows.join(first, (F.col("digest") == F.col("first_digest"))
                       & F.col("id").eqNullSafe(F.col("first_id")), "left")
    return marked.join(known, F.col("id") == F.col("label_id"), "left") \
        .groupBy("part", F.concat("failed", F.when(F.col("is_first"), "").otherwise(COPY)).alias("failed")) \
        .agg(F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"),
             F.count_if(F.col("toxic") == 1).alias("toxic"))


class FailureDiagram:
    """A decision diagram of failure sets: one level for each filter, an edge for pass and one for fail.

    Nodes are ``(pass, fail)`` pairs of nodes below, leaves are counts, and equal nodes are one. ``None``
    is a branch without documents.
    """

    def __init__(self, order: str, counts: dict[str, tuple[int, ...]]):
        self.order = order
        self.nodes: dict[tuple, tuple] = {}
        self.sums: dict[int, tuple[int, ...]] = {}
        self.root = self._build(order, counts)

    def _node(self, passed, failed):
        if passed is None and failed is None:
            return None
        key = id(passed), id(failed)
        return self.nodes.setdefault(key, (passed, failed))

    def _build(self, order: str, counts: dict[str, tuple[int, ...]]):
        if not counts:
            return None
        if not order:
            return self.nodes.setdefault(("leaf", *counts[""]), counts[""])
        sides = ({s: n for s, n in counts.items() if order[0] not in s},
                 {s.replace(order[0], ""): n for s, n in counts.items() if order[0] in s})
        return self._node(*(self._build(order[1:], side) for side in sides))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and below; only nodes of these two levels change."""
        def exchanged(node, depth: int):
            if node is None:
                return None
            if depth:
                return self._node(exchanged(node[0], depth - 1), exchanged(node[1], depth - 1))
            (pp, pf), (fp, ff) = node[0] or (None, None), node[1] or (None, None)
            return self._node(self._node(pp, fp), self._node(pf, ff))

        self.root = exchanged(self.root, level)
        order = self.order
        self.order = order[:level] + order[level + 1] + order[level] + order[level + 2:]

    def weight(self, node, depth: int) -> tuple[int, ...]:
        """The counts below a node with ``depth`` levels left."""
        if node is None:
            return (0,) * len(MEASURES)
        if depth == 0:
            return node
        if id(node) not in self.sums:
            self.sums[id(node)] = tuple(map(sum, zip(*(self.weight(side, depth - 1) for side in node))))
        return self.sums[id(node)]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Down the path on which all filters pass: each filter with what it keeps and removes."""
        node = self.root
        for depth in range(len(self.order) - 1, -1, -1):
            passed, failed = node or (None, None)
            yield self.order[len(self.order) - 1 - depth], self.weight(passed, depth), self.weight(failed, depth)
            node = passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """The ``n! - 1`` places to swap, one after the other, to pass through every order of ``n`` things once.

    The last thing walks through all the others, which are put in their next order when it is at an end.
    """
    if n < 2:
        return
    inner = adjacent_swaps(n - 1)
    for sweep in range(factorial(n - 1)):
        down = sweep % 2 == 0
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        place = next(inner, None)
        if place is not None:
            yield place + down


def audit_part(counts: dict[str, tuple[int, ...]], filters: str) -> list[tuple]:
    """``(filter_order, step, *COUNTS)`` for every order of ``filters`` and every step of it."""
    diagram = FailureDiagram(filters, counts)
    failing = {f: sum(n[0] for s, n in counts.items() if f in s) for f in filters}
    alone = {f: counts.get(f, (0,))[0] for f in filters}
    shapley, rows = dict.fromkeys(filters, 0), []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            shapley[name] += removed[0]
            rows.append((diagram.order, step, name, kept[0], *removed))
    return [(order, step, kept, removed, failing[name] - removed, alone[name], good, toxic, shapley[name])
            for order, step, name, kept, removed, good, toxic in rows]


def audit_filters(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, for each part of :func:`failure_counts`.

    Returns ``part, filter_order, step`` (from 1) and how many documents of the part the step's filter
    leaves (``kept``), removes (``removed``), would have removed had others not come first
    (``redundant``) or is the only one to fail (``unique_fails``); good and toxic ones among
    the removed; and what it removes summed over all orders (``shapley``). A part gives at most
    ``2 ** len(filters)`` rows to its task, whatever its size. No documents, no rows.
    """
    def audited(part: pd.DataFrame) -> pd.DataFrame:
        own = {row.failed: tuple(int(getattr(row, m)) for m in MEASURES) for row in part.itertuples()}
        found = pd.DataFrame(audit_part(own, filters), columns=["filter_order", "step", *COUNTS])
        found.insert(0, "part", part["part"].iloc[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return counts.groupBy("part").applyInPandas(audited, schema)
