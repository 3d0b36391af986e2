"""Benchmark decontamination on a positional inverted index of the training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.words import keyed, split_words, word_blocks
from logflow.tables import stage

BLOCK_WORDS = 256
BROADCAST_BYTES = 32 << 20


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if its rows, written as JSON, take at most :data:`BROADCAST_BYTES`."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def test_phrases(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, phrase)``: each run of ``window`` words, or all words of a shorter item.

    Items that are null or have no words give none.
    """
    words = items.select(F.col(id_col).alias("item_id"), split_words(F.col(text_col)).alias("words")) \
        .where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return words.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, window))).alias("phrase")).distinct()


def rarest_terms(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct phrase with its rarest term in ``docs`` and that term's offset.

    ``docs`` are :func:`~logflow.llm.words.keyed` rows. Returns ``(phrase, term, offset)``.
    """
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).distinct()
    vocabulary = terms.select("term").distinct()
    counts = stage(docs.select(F.explode(split_words(F.col("text"))).alias("term"))
                   .join(_small(vocabulary), "term").groupBy("term").count(), "term-counts")
    # A common word stands in many phrases. Broadcast counts leave them where they are.
    return terms.join(_small(counts), "term", "left") \
        .groupBy("phrase").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "term", "offset")).alias("least")) \
        .select("phrase", "least.term", "least.offset")


def build_postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index: where each of ``terms`` stands in ``docs``, with the words round it.

    Returns ``(term, id, text_hash, place, ahead, near)``; ``near`` has up to ``reach`` words
    either side, ``ahead`` of them before the term.
    """
    blocks = word_blocks(docs, BLOCK_WORDS, reach, reach)
    own = (F.col("i") >= F.col("lead")) & (F.col("i") < F.col("lead") + BLOCK_WORDS)
    return blocks.select("*", F.posexplode("words").alias("i", "term")).where(own) \
        .join(_small(terms.select("term").distinct()), "term") \
        .select("term", "id", "text_hash", (F.col("start") + F.col("i") - F.col("lead")).alias("place"),
                F.least("i", F.lit(reach)).alias("ahead"),
                F.slice("words", F.greatest(F.lit(1), F.col("i") - reach + 1),
                        F.least("i", F.lit(reach)) + reach + 1).alias("near"))


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the phrases of test items occur in documents, exactly or close together.

    Returns ``(id, text_hash, item_id, start, length, exact)``, with word places from 0. An exact
    match has the phrase's words in a row from ``start``. Otherwise all of them stand within
    ``window - 1`` words of the phrase's rarest one, at ``start``, in any order.

    Each phrase is looked up by its rarest term, so only the postings of such terms are
    stored. A posting's place less the term's offset is where the phrase would begin; there the
    lists of the other terms must have their own offsets too, which the stored neighbours tell.
    """
    rows = keyed(docs, id_col, text_col)
    phrases = stage(test_phrases(items, window), "test-phrases")
    anchors = stage(rarest_terms(phrases, rows), "test-terms")
    postings = stage(build_postings(rows, anchors, window - 1), "postings")
    first = F.col("ahead") - F.col("offset")
    exact = (first >= 0) & (F.slice("near", F.greatest(first, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    hits = postings.join(_small(anchors), "term") \
        .withColumn("exact", exact) \
        .where(F.col("exact") | (F.size(F.array_except("phrase", "near")) == 0)) \
        .select("id", "text_hash", "phrase", "exact", F.size("phrase").alias("length"),
                F.when(F.col("exact"), F.col("place") - F.col("offset")).otherwise(F.col("place")).alias("start"))
    return hits.join(_small(phrases), "phrase").drop("phrase")


def contaminated_documents(found: DataFrame) -> DataFrame:
    """Sum up :func:`find_phrases` by document: ``(id, text_hash, n_hit, item_ids, near_item_ids)``.

    ``n_hit`` counts the words inside any exact match once. ``item_ids`` are the items matched
    exactly, ``near_item_ids`` those matched only by terms close together.
    """
    key = ["id", "text_hash"]
    spans = found.where("exact").groupBy(*key, "start").agg(F.max("length").alias("length"))
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    words = spans.select(*key, fresh.alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    items = found.groupBy(*key).agg(
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("item_ids"),
        F.collect_set("item_id").alias("all_items"))
    summed = items.join(words.withColumnsRenamed({"id": "w_id", "text_hash": "w_hash"}),
                        F.col("id").eqNullSafe(F.col("w_id")) & (F.col("text_hash") == F.col("w_hash")), "left")
    return summed.select(*key, F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "item_ids",
                         F.array_except("all_items", "item_ids").alias("near_item_ids"))
