"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with their
columns; the last one returns their piece ids. ``tables_dir`` holds the tables ``labels`` and
``benchmark``. :func:`run` writes what each stage returns and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.contamination import contaminated_documents, find_phrases
from logflow.llm.pieces import encode_texts
from logflow.llm.queries import piece_model_path, toxicity_model
from logflow.llm.secrets import redact, scan_secrets
from logflow.llm.simhash import near_duplicates
from logflow.llm.toxicity import toxicity_score
from logflow.llm.words import join_found
from logflow.tables import load_table, stage

PASSAGE_WORDS = 10


def _with_hash(docs: DataFrame) -> DataFrame:
    """``(id, text_hash, row)``: whole rows, packed so that no column of theirs clashes with what is joined."""
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity_model(spark, docs, tables_dir)
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat both id and text one stays. Rows that share only their id are told
    apart by their text. A row without an id stays if no document with an id is like it.
    """
    texts = stage(near_duplicates(docs).groupBy("id", "text_hash")
                  .agg(F.min("component").alias("component"), F.count("*").alias("n_rows")), "near-copies")
    stays = F.col("id").eqNullSafe(F.col("component"))
    repeated = texts.where(stays & (F.col("n_rows") > 1))
    rows = _with_hash(docs)
    single = join_found(rows, texts.where(~stays | (F.col("n_rows") > 1))).where(F.col("n_rows").isNull())
    one_of_each = join_found(rows, repeated).where(F.col("n_rows").isNotNull()).dropDuplicates(["id", "text_hash"])
    return single.select("row.*").unionByName(one_of_each.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item."""
    phrases = find_phrases(docs, load_table(spark, tables_dir, "benchmark"), window=PASSAGE_WORDS)
    # A shorter item is one phrase of all its words, which clean texts may hold by chance.
    found = contaminated_documents(phrases.where(F.col("length") == PASSAGE_WORDS))
    return join_found(_with_hash(docs), found.where(F.col("n_hit") > 0)) \
        .where(F.col("n_hit").isNull()).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mask in place of every secret; all documents stay."""
    found = join_found(_with_hash(docs), scan_secrets(docs)) \
        .withColumn("text", F.when(F.col("spans").isNotNull(), redact(F.col("row.text"), F.col("spans"))))
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.coalesce("text", "row.text"), "n_chars": F.coalesce(n_chars, "row.n_chars")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, with the length of the text they decode to."""
    return encode_texts(docs, piece_model_path()) \
        .select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"),
                F.char_length("decoded").alias("decoded_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` and return what the last one gives."""
    docs = load_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
