"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.tables import stage

# Workers receive this module by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word, or a mark that opens or closes a quotation.
TOKEN = re.compile(r'[^\W_]+|["«»“”„]')
QUOTES = set('"«»“”„')
# Verbs that report another's words, in the corpus languages.
REPORTING = {"said", "says", "wrote", "called", "quoted", "dijo", "escribió", "llamó",
             "sagte", "schrieb", "nannte", "dit", "écrit", "appelé"}
QUOTE_WORDS = 40
CONTEXT = 5
WINDOW = 30
SHORTEST, LONGEST = 4, 10
FUZZY_LENGTH, STEM_LENGTH = 5, 7
TABLE_WORDS = 500_000


class Lexicon(dict):
    """Trie of terms, and what it says of each word seen so far. A word is hit if it begins with a term or is one edit away from it.

    One edit is an inserted, dropped or changed character. Only terms of at least
    :data:`FUZZY_LENGTH` characters allow it, and none in their first character. Behind a misspelled
    term of at least :data:`STEM_LENGTH` characters the word may go on.
    ``lexicon[word]`` is 2 for a word that begins with a term, 1 for a misspelled term, else 0.
    """

    def __init__(self, terms: Iterable[str]):
        super().__init__()
        self.root: dict = {}
        for term in terms:
            node = self.root
            for char in term:
                node = node.setdefault(char, {})
            node[""] = len(term)

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        hit = self[word] = 2 if self._begins(word) else int(self._misspelled(word))
        return hit

    def _begins(self, word: str) -> bool:
        node = self.root
        for char in word:
            node = node.get(char)
            if node is None:
                return False
            if "" in node:
                return True
        return False

    def _misspelled(self, word: str) -> bool:
        """Run the word's Levenshtein automaton over the trie, leaving branches where it dies.

        Bit i of a state says that i characters of the word are read; one state has no edit, the
        other has one.
        """
        if len(word) < FUZZY_LENGTH - 1 or word[0] not in self.root:
            return False
        places: dict[str, int] = {}
        for i, char in enumerate(word):
            places[char] = places.get(char, 0) | 1 << i
        end = 1 << len(word)
        stack = [(self.root[word[0]], 2, 4)]
        while stack:
            node, clean, edited = stack.pop()
            length, read = node.get("", 0), (clean | edited) & (2 * end - 1)
            if length >= FUZZY_LENGTH and read & end or length >= STEM_LENGTH and read:
                return True
            if not read:
                continue
            for char, after in node.items():
                if char:
                    here = places.get(char, 0)
                    now = (clean & here) << 1
                    # A kept character after the edit; a character added, changed, or dropped.
                    once = (edited & here) << 1 | clean | clean << 1 | now << 1
                    stack.append((after, now, once))
        return False


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What the score is made of: direct, misspelled and quoted hits, their density, the worst window."""
    tokens = TOKEN.findall((text or "").lower())
    kinds = [*map(lexicon.__getitem__, tokens)]
    if not any(kinds):
        return [0.0] * 5
    hits = [(i, kind) for i, kind in enumerate(kinds) if kind]
    quoted = _quoted(tokens, [i for i, _ in hits])
    direct = [i for (i, kind), q in zip(hits, quoted) if kind == 2 and not q]
    fuzzy = sum(kind == 1 and not q for (_, kind), q in zip(hits, quoted))
    worst = start = 0
    for end, place in enumerate(direct):
        while place - direct[start] >= WINDOW:
            start += 1
        worst = max(worst, end - start + 1)
    return [math.log1p(len(direct)), math.log1p(fuzzy), math.log1p(sum(quoted)),
            math.log1p(1000 * len(direct) / len(tokens)), math.log1p(worst)]


def _quoted(tokens: list[str], places: list[int]) -> list[bool]:
    """Whether each place is inside a short quotation or close behind a reporting verb."""
    marks = [i for i, token in enumerate(tokens) if token in QUOTES]
    inside = np.zeros(len(tokens) + 1, dtype=bool)
    for a, b in zip(marks[::2], marks[1::2]):
        if b - a <= QUOTE_WORDS:
            inside[a:b] = True
    return [bool(inside[i]) or not REPORTING.isdisjoint(tokens[max(0, i - CONTEXT):i]) for i in places]


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often words begin in each way, by half of the sample and label; '' stands for all words.

    ``before`` has a bit set for each different word ahead of them, dealt over 63 bits by its checksum.
    """
    for batch in batches:
        uses, before = Counter(), Counter()
        for text, half, label in zip(batch["text"], batch["half"], batch["label"]):
            words, ahead = Counter(), Counter()
            last = ""
            for word in TOKEN.findall((text or "").lower()):
                words[word] += 1
                ahead[word] |= 1 << crc32(last.encode()) % 63
                last = word
            stems = Counter()
            for word, n in words.items():
                for end in range(SHORTEST, min(len(word), LONGEST) + 1):
                    stems[word[:end]] += n
                    before[word[:end], half, label] |= ahead[word]
            # A text that repeats one word says little more than once.
            for stem, n in stems.items():
                uses[stem, half, label] += min(n, 5)
            uses["", half, label] += words.total()
        yield pd.DataFrame([(*key, n, before[key]) for key, n in uses.items()],
                           columns=["stem", "half", "label", "uses", "before"])


def learn_terms(counts: DataFrame, least_ratio: float = 4.0, least_evidence: float = 30.0,
                least_before: int = 5) -> list[str]:
    """Word beginnings that toxic texts use far more often than others, strongest first.

    ``counts`` has ``stem, label, uses, before``. Beginnings are compared by how often they occur
    among all words of either side. One is taken if its rate is ``least_ratio`` times as high and the
    log-likelihood ratio reaches ``least_evidence``, unless it extends, or is extended by, one already
    taken. It must also follow ``least_before`` different words in toxic texts, so the words of one text
    that has many copies are no terms. Only those beyond the limits leave the executors.
    """
    toxic = F.col("label") == 1
    sides = counts.groupBy("stem").agg(
        F.coalesce(F.sum(F.when(toxic, F.col("uses"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(~toxic, F.col("uses"))), F.lit(0)).alias("b"),
        F.bit_count(F.bit_or(F.when(toxic, F.col("before")))).alias("spread"))
    total = sides.where("stem = ''").first()
    if total is None:
        return []
    n_bad, n_clean = total.a + 1, total.b + 1
    a, b = F.col("a"), F.col("b")
    share = (a + b) / (n_bad + n_clean)
    evidence = 2 * (a * F.ln(a / (n_bad * share)) + F.when(b > 0, b * F.ln(b / (n_clean * share))).otherwise(0))
    strong = sides.where((F.col("stem") != "") & (F.col("spread") >= least_before)) \
        .where(a * n_clean >= least_ratio * (b + 0.5) * n_bad) \
        .select("stem", F.round(evidence, 6).alias("evidence")).where(F.col("evidence") >= least_evidence)
    terms: list[str] = []
    for _, _, stem in sorted((-r.evidence, -len(r.stem), r.stem) for r in strong.collect()):
        if not _related(stem, terms):
            terms.append(stem)
    return terms


def _related(stem: str, terms: list[str]) -> bool:
    """Whether ``stem`` extends, or is extended by, one of ``terms``."""
    return any(stem.startswith(term) or term.startswith(stem) for term in terms)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def score(self, texts: Iterable[str | None], lexicon: Lexicon) -> np.ndarray:
        rows = np.array([[1.0, *text_features(text, lexicon)] for text in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def _fit_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)),
                               rows.T @ (labels - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 6_000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn lexicon and weights from at most ``max_rows`` labelled documents.

    The rows are those with the smallest hash of their id, so the same tables give the same
    model. Each half of them teaches a lexicon, by which the texts of the other half are judged; the
    weights are fitted to these judgements. The final lexicon is learned from all rows, less the terms that
    either half alone does not show. Texts stay on the executors: only the terms found and a few numbers for each row reach the driver.
    An id that repeats counts once, with its largest label and its smallest text.
    Without any toxic row nothing is known to be toxic, and every score is near 0.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stage(texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
                   .withColumn("half", F.pmod(F.hash("id"), F.lit(2))), "labelled-texts")
    counts = stage(sample.select("text", "half", "label")
                   .mapInPandas(_count_beginnings, "stem string, half int, label int, uses long, before long")
                   .groupBy("stem", "half", "label").agg(F.sum("uses").alias("uses"), F.bit_or("before").alias("before")),
                   "word-beginnings")
    # Half the rows give half the evidence.
    by_half = [learn_terms(counts.where(F.col("half") == other), least_evidence=15.0) for other in (1, 0)]

    @F.pandas_udf("array<double>")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        lexicons = [Lexicon(terms) for terms in by_half]
        for texts, halves in batches:
            yield pd.Series([text_features(text, lexicons[half]) for text, half in zip(texts, halves)])

    rows = sorted((r.label, *r.features) for r in sample.select("label", judged("text", "half").alias("features")).collect())
    if not any(row[0] for row in rows):
        return ToxicityModel([], np.array([-30.0, 0, 0, 0, 0, 0]))
    toxic, features = np.array(rows)[:, 0], np.array(rows)[:, 1:]
    terms = [term for term in learn_terms(counts) if all(_related(term, half) for half in by_half)]
    return ToxicityModel(terms, _fit_weights(np.column_stack([np.ones(len(rows)), features]), toxic))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a whole text is toxic; null and empty texts get the base rate."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.terms)
        for texts in batches:
            yield pd.Series(model.score(texts, lexicon))

    return score(text)
