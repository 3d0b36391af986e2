"""URL filters: a blocked Bloom filter in front of an exact join with the listed URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.words import UPPER

HOST_AND_PATH = r"^(?s).*?://([^/?#]*)([^?#]*)"
FILTER_BLOCKS = 1 << 16


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; '' for null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")),
                       UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; '' for null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).alias("block")


def _bits(key: Column) -> Column:
    """Four of the 64 bits of the key's block."""
    bits = F.lit(0).cast("long")
    for at in range(4):
        place = F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * at).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(listed: DataFrame) -> DataFrame:
    """``(block, bits)`` of the keys in column ``rule``: at most :data:`FILTER_BLOCKS` rows of 16 bytes."""
    return listed.select(_block(F.col("rule")), _bits(F.col("rule")).alias("bits")) \
        .groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _candidates(host: Column, path: Column, longest_host: Column, longest_path: Column) -> Column:
    """The listings that could cover a URL: its host or a parent domain, with a folder of its path or all of it.

    Nothing longer than the longest listing is built, which bounds the work for long URLs.
    """
    labels = F.split(F.right(host, longest_host + 1), "[.]")
    first = F.when(F.char_length(host) > longest_host, 2).otherwise(1)
    domains = F.transform(F.sequence(first, F.greatest(first, F.size(labels))), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    start = F.left(path, longest_path)
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(start))),
                    lambda i: (F.substring(start, i, F.lit(1)) == "/") | (i == F.char_length(path)))
    prefixes = F.transform(ends, lambda i: F.left(start, i))
    return F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Apply the longest listed rule that covers each URL: ``(id, host, path, rule, verdict)``.

    ``rules`` has ``(rule, verdict)``, where a rule is a canonical URL without its scheme: a host
    and a path. One that ends in ``/``, such as ``example.net/en/``, covers all of that folder;
    any other covers only the page itself. Both hold for the host and its subdomains. Every listing that could cover a URL is tested against the blocked
    Bloom filter, which is one lookup in a table of fixed size; the hits are joined
    with the rules themselves, so none of its false positives remains.

    Every input row gives one row. URLs that no rule covers, null ones
    included, get a null rule and the verdict ``default``. Of rules of the same length
    only one can cover a URL; a rule listed twice takes its smallest verdict.
    """
    rules = rules.groupBy("rule").agg(F.min("verdict").alias("verdict"))
    longest = rules.select(
        F.coalesce(F.max(F.char_length(F.substring_index("rule", "/", 1))), F.lit(0)).alias("host"),
        F.coalesce(F.max(F.char_length("rule") - F.char_length(F.substring_index("rule", "/", 1))),
                   F.lit(0)).alias("path")).first()
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")) \
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    keys = _candidates(F.col("host"), F.col("path"), F.lit(longest["host"]), F.lit(longest["path"]))
    possible = urls.select("id", "url", F.explode(keys).alias("key")) \
        .withColumns({"block": _block(F.col("key")), "key_bits": _bits(F.col("key"))}) \
        .join(F.broadcast(bloom_filter(rules)), "block") \
        .where(F.col("key_bits").bitwiseAND(F.col("bits")) == F.col("key_bits"))
    fits = possible.join(rules, F.col("key") == F.col("rule")) \
        .groupBy("id", "url").agg(F.max_by(F.struct("rule", "verdict"), F.char_length("rule")).alias("best")) \
        .select(F.col("id").alias("fit_id"), F.col("url").alias("fit_url"), "best")
    same = F.col("id").eqNullSafe(F.col("fit_id")) & (F.col("url") == F.col("fit_url"))
    return urls.join(fits, same, "left").select(
        "id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
