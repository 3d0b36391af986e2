"""Column expressions shared by the text operators: ASCII lower case, words, blocks, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII but digits and letters parts words; all other characters belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null gives ''.

    ``lower`` is exact, and much faster, where each character is one byte.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, between: str = BETWEEN_WORDS) -> Column:
    """The words of a whole text in order, with A-Z in lower case; null and '' have none."""
    return F.array_remove(F.split(lower_ascii(text), between), "")


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, text)`` of each row.

    Id and hash together name a row's content, so results found apart from the
    documents can be joined back even where ids repeat or are null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"))


def join_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Left join of ``found``, one row per ``(id, text_hash)``, to rows that carry the same two."""
    found = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return docs.join(found, same, "left").drop("found_id", "found_hash")


def word_blocks(docs: DataFrame, step: int, before: int, after: int) -> DataFrame:
    """Cut the texts of :func:`keyed` rows into blocks of words: ``(id, text_hash, start, lead, words)``.

    Each word belongs to one block of ``step`` words. A block also holds up to ``before``
    words ahead of its own (``lead`` of them) and ``after`` words behind them, so a passage
    is seen whole by the block that owns its first word. Texts without words give no block.
    """
    words = docs.select("id", "text_hash", split_words(F.col("text")).alias("all_words")) \
        .where(F.size("all_words") > 0)

    def block(start: Column) -> Column:
        lead = F.least(start, F.lit(before))
        return F.struct(start.alias("start"), lead.alias("lead"),
                        F.slice("all_words", start - lead + 1, lead + step + after).alias("words"))

    starts = F.sequence(F.lit(0), F.size("all_words") - 1, F.lit(step))
    return words.select("id", "text_hash", F.inline(F.transform(starts, block)))
