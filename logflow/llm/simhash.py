"""Near-duplicate detection on SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logflow.llm.components import connected_components
from logflow.llm.words import WHITE_SPACE, keyed, split_words
from logflow.tables import stage

LOW_BITS = 0x5555555555555555
HASHES_AT_ONCE = 1 << 16


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit fingerprint whose bits are set in over half of ``hashes``; 0 for none."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.ascontiguousarray(hashes[at:at + HASHES_AT_ONCE], dtype="<i8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def _fingerprints(hashes: pa.Array) -> pa.Array:
    flat, ends = hashes.values.to_numpy(zero_copy_only=False), hashes.offsets.to_numpy()
    return pa.array([majority_bits(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def fingerprint(words: Column, shingle: int) -> Column:
    """SimHash of an array of words over its runs of ``shingle`` words, repeats included.

    A text with fewer words has one run; one without words gets fingerprint 0. ``words``
    should be a column of its own, because it is read once for each run.
    """
    starts = F.when(F.size(words) > 0, F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size(words) - shingle + 1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, shingle), " ")))
    return _fingerprints(F.coalesce(runs, F.array().cast("array<bigint>")))


def segment_counts(bits: Column) -> Column:
    """The bit count of each of the 32 two-bit segments, written in unary (00, 01, 11).

    Written so, the Manhattan distance of two count vectors is the bit count of their XOR.
    """
    low = bits.bitwiseAND(LOW_BITS)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(nodes: DataFrame, max_distance: int, spare_bands: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` of ``nodes (node, bits)`` that differ in at most ``max_distance`` bits.

    ``bits`` must be distinct. The segment counts are cut into ``max_distance + spare_bands``
    bands. Two vectors within the distance disagree in at most ``max_distance`` bands, so they
    share a grid cell: the counts of some ``spare_bands`` whole bands. Cells are joined on
    equality, the Manhattan distance of the counts (never above the bit distance) drops most
    pairs, and the bits themselves decide. A pair is taken only from the first cell it shares.
    """
    n_bands = max_distance + spare_bands
    edges = [round(32 * i / n_bands) for i in range(n_bands + 1)]
    bands = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    cells = []
    for number, chosen in enumerate(combinations(range(n_bands), spare_bands)):
        # In the first shared cell, every band skipped on the way to the last one differs.
        skipped = [_signed(bands[i]) for i in range(chosen[-1]) if i not in chosen]
        mask = _signed(sum(bands[i] for i in chosen))
        cells.append(F.struct(F.lit(number).alias("cell"), F.col("counts").bitwiseAND(mask).alias("key"),
                              F.array(*map(F.lit, skipped)).cast("array<bigint>").alias("skipped")))
    grid = nodes.withColumn("counts", segment_counts(F.col("bits"))) \
        .select("node", "bits", "counts", F.inline(F.array(*cells)))
    a, b = grid.alias("a"), grid.drop("skipped").alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    return a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.bits") < F.col("b.bits"))
                  & (F.bit_count(apart) <= max_distance)
                  & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance)
                  & F.forall("a.skipped", lambda m: apart.bitwiseAND(m) != 0)) \
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, fingerprint, component)`` of every document: groups linked by close fingerprints.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component`` is the smallest id that can be reached over links. Documents with equal
    fingerprints are reduced to the smallest id before any pair is formed, so large groups
    of copies cost one row. Null and empty texts have fingerprint 0 and are linked like
    any other. Repeated rows stay; rows with a null id are given their group but never name it.
    """
    words = keyed(docs, id_col, text_col) \
        .select("id", "text_hash", split_words(F.col("text"), WHITE_SPACE).alias("words"))
    marked = stage(words.select("id", "text_hash", fingerprint(F.col("words"), shingle).alias("fingerprint")),
                   "fingerprints")
    groups = stage(marked.where(F.col("id").isNotNull()).groupBy("fingerprint")
                   .agg(F.min("id").alias("node")), "fingerprint-groups")
    pairs = near_pairs(groups.select("node", F.col("fingerprint").alias("bits")), max_distance)
    groups = stage(groups.join(connected_components(pairs), "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component")),
                   "fingerprint-components")
    return marked.join(groups, "fingerprint", "left").select("id", "text_hash", "fingerprint", "component")
