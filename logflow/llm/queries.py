"""Reports of the corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.contamination import contaminated_documents, find_phrases
from logflow.llm.filter_audit import audit_filters, failure_counts
from logflow.llm.licenses import scan_licenses
from logflow.llm.personal_data import KNOWN, find_personal_data
from logflow.llm.pieces import encode_texts
from logflow.llm.secrets import LINKED, scan_secrets
from logflow.llm.sharding import assign_shards
from logflow.llm.simhash import near_duplicates
from logflow.llm.toxicity import fit_toxicity, toxicity_score
from logflow.llm.url_filter import judge_urls
from logflow.llm.vectors import top_inner_products
from logflow.llm.words import join_found, keyed, split_words
from logflow.tables import load_table

N_SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed(load_table(spark, tables_dir, "documents")) \
        .select("id", "text_hash", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document; a document without any has score 0."""
    found = scan_licenses(load_table(spark, tables_dir, "documents"))
    starts = F.transform("places", lambda p: p["place"])
    return join_found(_word_counts(spark, tables_dir), found).select(
        F.col("id").alias("doc_id"), "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.coalesce(_joined(F.transform("places", lambda p: p["label"])), F.lit("")).alias("base_labels"),
        F.coalesce(_joined(F.col("labels")), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document; its size is its text and eight bytes of framing."""
    return assign_shards(load_table(spark, tables_dir, "documents"), N_SHARDS).select(
        F.col("id").alias("doc_id"), (F.col("bytes") + 8).alias("size"), "text_crc32",
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def _held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str):
    labels = load_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    return fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out fifth."""
    docs = load_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    return docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of what they decode to."""
    return encode_texts(load_table(spark, tables_dir, "documents"), piece_model_path()).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document of its group of near copies."""
    return near_duplicates(load_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return top_inner_products(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used; pages that no rule covers are allowed."""
    rules = spark.range(1).select(F.explode(F.create_map(*(
        F.lit(x) for rule in URL_RULES.items() for x in rule))).alias("rule", "verdict"))
    return judge_urls(load_table(spark, tables_dir, "pages"), rules) \
        .select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def _span_list(spans: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ","), F.lit(""))


def _count(kind: str) -> Column:
    own = F.filter("spans", lambda s: s["kind"] == kind)
    return F.coalesce(F.size(own), F.lit(0)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the strong kinds, their digest, and all spans."""
    docs = load_table(spark, tables_dir, "documents")
    found = join_found(keyed(docs).select("id", "text_hash"), scan_secrets(docs))
    strong = F.filter("spans", lambda s: s["kind"] != LINKED)
    return found.select(F.col("id").alias("doc_id"), _count("assign"), _count("access"), _count("hex"),
                        F.sha2(_span_list(strong), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of the exact kinds, their digest, and all spans."""
    docs = load_table(spark, tables_dir, "documents")
    found = join_found(keyed(docs).select("id", "text_hash"), find_personal_data(docs))
    known = F.filter("spans", lambda s: s["kind"].isin(*KNOWN))
    return found.select(F.col("id").alias("doc_id"), *map(_count, KNOWN),
                        F.sha2(_span_list(known), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a ten-word run of a benchmark item."""
    found = find_phrases(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    items = F.coalesce(F.col("item_ids").cast("array<string>"), F.array().cast("array<string>"))
    return join_found(_word_counts(spark, tables_dir), contaminated_documents(found)).select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(_joined(items), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce(F.size("near_item_ids"), F.lit(0)).cast("long").alias("n_near_items"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes in every order of the filters, by language."""
    return audit_filters(failure_counts(load_table(spark, tables_dir, "documents"),
                                        load_table(spark, tables_dir, "labels")))
