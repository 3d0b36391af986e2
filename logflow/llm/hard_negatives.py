"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are exact integers. They come from float32 matrix products of residues modulo small primes, which
processors multiply fastest, and are put together again by Chinese remaindering.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.tables import stage

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_ROWS = 16_384
ANCHOR_ROWS = 4_096
SCORED_AT_ONCE = 128
# Residues lie within half a modulus of 0, so sums over this many components stay below 2 ** 24,
# up to which float32 holds every whole number.
SUMMED_AT_ONCE = 1_024
MODULI = (251, 241, 239, 233, 229, 227, 223, 211, 199)
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _centred(values: np.ndarray, modulus: int) -> np.ndarray:
    """Residues between ``-modulus / 2`` and ``modulus / 2``."""
    half = modulus // 2
    return (values + half) % modulus - half


class ResidueMatrix:
    """Rows of whole numbers, kept as one float32 matrix for each modulus in use."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.largest = int(np.abs(rows).max(initial=0))
        self._residues: dict[int, np.ndarray] = {}

    def residues(self, modulus: int) -> np.ndarray:
        if modulus not in self._residues:
            self._residues[modulus] = _centred(self.rows, modulus).astype(np.float32)
        return self._residues[modulus]

    def products(self, other: ResidueMatrix, start: int, end: int) -> np.ndarray:
        """Inner products of all rows of this matrix with the rows ``start`` to ``end`` of the other.

        Takes as many moduli as the largest possible product needs. Digits of the mixed-radix
        form are centred as well, so negative products need no correction.
        """
        span, width = 2 * self.largest * other.largest * self.rows.shape[1] + 1, self.rows.shape[1]
        total = np.zeros((end - start, len(self.rows)), dtype=np.int64)
        radix, used = 1, []
        for modulus in MODULI:
            own, others = self.residues(modulus), other.residues(modulus)[start:end]
            product = np.zeros(total.shape, dtype=np.int32)
            for at in range(0, width, SUMMED_AT_ONCE):
                part = others[:, at:at + SUMMED_AT_ONCE] @ own[:, at:at + SUMMED_AT_ONCE].T
                product = _centred(product + part.astype(np.int32), modulus)
            digit = product.astype(np.int64) - (total % modulus if used else 0)
            total += _centred(digit * pow(radix, -1, modulus), modulus) * radix
            used.append(modulus)
            radix *= modulus
            if radix >= span:
                return total
        raise OverflowError("inner products do not fit in 64 bits")


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores; of equal ones the first places."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        own = scores[places]
        places = places[own >= np.partition(own, -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _scored(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each place in ``anchors`` with its scores against all ``rows``."""
    own, asked = ResidueMatrix(_matrix(rows)), ResidueMatrix(_matrix(anchors))
    for start in range(0, len(anchors), SCORED_AT_ONCE):
        end = min(start + SCORED_AT_ONCE, len(anchors))
        yield from enumerate(own.products(asked, start, end), start)


def _found(columns: list[list]) -> pa.Table:
    names = [field.split()[0] for field in FOUND.split(", ")]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def _positives(k: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], [], []]
        if len(rows) and len(anchors):
            rows = rows.sort_by("id")
            ids, asked = rows["id"].to_numpy(), anchors["id"].to_numpy()
            for i, scores in _scored(rows, anchors):
                best = _first(scores, ids != asked[i], k)
                for column, values in zip(out, ([asked[i]] * len(best), [None] * len(best), [None] * len(best),
                                                ids[best], scores[best])):
                    column.extend(values)
        return _found(out)

    return search


def _negatives(k: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], [], []]
        if len(rows) and len(anchors):
            rows = rows.sort_by("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            asked, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for i, scores in _scored(rows, anchors):
                other = labels != own_label[i]
                for positive in positives[i]:
                    score = positive["score"]
                    window = (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
                    best = _first(scores, other & window, k)
                    for column, values in zip(out, ([asked[i]] * len(best), [positive["id"]] * len(best),
                                                    [score] * len(best), ids[best], scores[best])):
                        column.extend(values)
        return _found(out)

    return search


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _dealt(count: Column, rows: int, salt: str = "") -> Column:
    """A part number for each id, such that parts of ``count`` rows in all hold about ``rows`` each."""
    parts = F.ceil(count / rows).cast("bigint")
    return F.pmod(F.xxhash64("id", F.lit(salt)), parts).cast("int")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window of scores.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Positives are
    the other rows of the anchor's label with the highest scores. Negatives score from ``low`` to ``high``
    percent of the positive; a positive with a negative score has none. Ties go to the smaller id.

    Components are rounded down to whole steps of ``1 / scale``; scores are exact and must fit in 64 bits.
    Rows with a null id, label or vector, or a null or non-finite component, take no part. Rows that
    share an id count once, with the smallest label and vector. Vectors of different lengths never meet.

    The rows of a label, and then all rows, are dealt into shards, and anchors into blocks. A task
    multiplies one shard with one block, so its memory is bounded however many rows a label has.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                          & F.col(vector_col).isNotNull() & whole)
    rows = known.select(F.col(id_col).cast("bigint").alias("id"), is_anchor.alias("asks"),
                        F.struct(F.col(label_col).cast("bigint").alias("label"), steps.alias("vector")).alias("row")) \
        .groupBy("id").agg(F.max("asks").alias("asks"), F.min("row").alias("row")) \
        .select("id", "asks", "row.*", F.size("row.vector").alias("size"))
    rows = stage(rows.where("size > 0"), "labelled-vectors")

    sizes = rows.groupBy("size", "label").agg(F.count("*").alias("n"), F.count_if("asks").alias("n_asked"))
    placed = rows.join(sizes, ["size", "label"]).where("n_asked > 0") \
        .withColumn("shard", _dealt(F.col("n"), SHARD_ROWS))
    keys = ["size", "label", "shard", "block"]
    blocks = F.ceil(F.col("n_asked") / ANCHOR_ROWS).cast("int")
    of_label = placed.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select(*keys, "id", "vector")
    asked = placed.where("asks").withColumn("block", _dealt(F.col("n_asked"), ANCHOR_ROWS, "block")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / SHARD_ROWS).cast("int") - 1))) \
        .select(*keys, "id", "vector")
    near = of_label.groupBy(*keys).cogroup(asked.toDF(*asked.columns).groupBy(*keys)) \
        .applyInArrow(_positives(positives), FOUND)
    chosen = _ranked(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("positives"))
    anchors = stage(rows.where("asks").select("size", "id", "label", "vector").join(chosen, "id"), "anchors")

    total, n_asked = rows.count(), anchors.count()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(n_asked / ANCHOR_ROWS))
    keys = ["size", "shard", "block"]
    everything = rows.withColumn("shard", _dealt(F.lit(total), SHARD_ROWS)) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(*keys, "id", "label", "vector")
    asking = anchors.withColumn("block", _dealt(F.lit(n_asked), ANCHOR_ROWS, "block")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) \
        .select(*keys, "id", "label", "vector", "positives")
    found = everything.groupBy(*keys).cogroup(asking.groupBy(*keys)) \
        .applyInArrow(_negatives(negatives, low, high), FOUND)
    return _ranked(found, ["anchor_id", "positive_id"], negatives) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
