"""Log analysis jobs composed from the message operators.

Each job takes a frame of raw gateway log lines (a ``line`` column, plus any
columns the caller wants to keep) and returns a lazy plan; nothing is collected.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import json_fields as jf
from logflow.functions.json_text import replace_member
from logflow.operators import messages as M

EXTRACTED_FIELDS = (M.MESSAGE, M.MESSAGE_ID, M.DIRECTION, M.MSISDN, M.METHOD)


def extract_messages(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Raw log to the distinct, normalized messages that carry an id (``message``)."""
    return M.distinct_messages(M.message_fields(lines, on_error=on_error))


def extracted_with_fields(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Distinct messages with their id, direction, phone number and method.

    The fields are functions of the text, so grouping on all of them keeps one
    row per distinct text while sparing later steps a second parse.
    """
    return M.message_fields(lines, on_error=on_error).select(*EXTRACTED_FIELDS).distinct()


def extracted_digests(lines: DataFrame) -> DataFrame:
    """Like :func:`extracted_with_fields`, with the SHA-256 of each text in its place.

    Counting distinct messages then moves 32 bytes for each, not whole texts with their images.
    """
    digest = F.unhex(F.sha2(M.MESSAGE, 256)).alias("digest")
    return M.message_fields(lines).select(digest, *EXTRACTED_FIELDS[1:]).distinct()


def dedupe_messages(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One request and one response per call id: the smallest text per (direction, id).

    Removing exact copies first would not change any minimum, so the log goes
    straight into one partially aggregated shuffle.
    """
    return M.dedupe_messages(M.message_fields(lines), extra=extra)


def subscriber_report(lines: DataFrame) -> DataFrame:
    """Unique requests per phone number: extraction, dedup and counting as one plan."""
    deduped = dedupe_messages(lines, extra=(M.MSISDN,))
    return M.count_msisdn(deduped.where(F.col(M.DIRECTION) == "IN"))


def count_message_ids(lines: DataFrame) -> DataFrame:
    """Distinct messages per call id; requests, responses and errors together."""
    return M.count_message_ids(extracted_digests(lines))


def count_deduped_message_ids(lines: DataFrame) -> DataFrame:
    """Surviving messages per call id after dedup: 2 when a response survives."""
    return M.count_message_ids(dedupe_messages(lines))


def count_msisdn_requests(lines: DataFrame) -> DataFrame:
    """Requests per phone number over distinct messages, so retries count."""
    return M.count_msisdn(extracted_digests(lines).where(F.col(M.DIRECTION) == "IN"))


def unparseable_line_counts(lines: DataFrame) -> DataFrame:
    """Job-wide tally of lines with the marker (``marked``) and bad JSON (``malformed``)."""
    marked = M.slice_embedded_json(lines)
    bad = jf.parse(F.col(M.MESSAGE)).isNull()
    return marked.agg(F.count(F.lit(1)).alias("marked"),
                      F.count_if(bad).alias("malformed"))


def pseudonymized_messages(lines: DataFrame, secret: str) -> DataFrame:
    """The distinct messages with an id, with each caller's identity replaced by a stable pseudonym.

    The pseudonym of ``payload.params.session.id.value`` is the SHA-256 of the secret, a colon and the value.
    Equal values share one, and without the secret nobody can test a guess. Nothing else changes.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    path = ("payload", "params", "session", "id", "value")

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        def pseudonym(value: str) -> str:
            return hashlib.sha256(f"{secret}:{value}".encode("utf-8", "surrogatepass")).hexdigest()

        return texts.map(lambda text: replace_member(text, path, pseudonym), na_action="ignore")

    identity = {"known": lambda value: F.coalesce(jf.json_type(jf.member(value, jf.SESSION_ID_VALUE)) != "VOID", F.lit(False))}
    found = M.message_fields(lines, extra=identity).select(M.MESSAGE, "known").distinct()
    return found.select(F.when(F.col("known"), replaced(F.when(F.col("known"), F.col(M.MESSAGE))))
                        .otherwise(F.col(M.MESSAGE)).alias(M.MESSAGE)).distinct()


def drop_unparseable_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines without the marker, and those whose embedded JSON is well formed."""
    line = F.col(line_col)
    embedded = F.when(line.contains(M.MARKER), M.embedded_json_candidate(line))
    return lines.where(embedded.isNull() | jf.parse(embedded).isNotNull())


def unanswered_requests(lines: DataFrame) -> DataFrame:
    """Call ids with a surviving request and no surviving result."""
    deduped = dedupe_messages(lines)
    return deduped.groupBy(M.MESSAGE_ID).agg(
        F.max((F.col(M.DIRECTION) == "IN").cast("int")).alias("has_in"),
        F.max((F.col(M.DIRECTION) == "OUT").cast("int")).alias("has_out"),
    ).where("has_in = 1 AND has_out = 0").select(M.MESSAGE_ID)


def undirected_messages(lines: DataFrame) -> DataFrame:
    """Distinct messages that are neither requests nor results, such as errors."""
    return extracted_with_fields(lines).where(F.col(M.DIRECTION).isNull()) \
        .select(M.MESSAGE_ID, M.MESSAGE)


def retried_requests(lines: DataFrame) -> DataFrame:
    """Call ids whose request appears in two or more distinct texts."""
    requests = extracted_digests(lines).where(F.col(M.DIRECTION) == "IN")
    return requests.groupBy(M.MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)


def error_code_counts(lines: DataFrame) -> DataFrame:
    """Distinct error responses per JSON-RPC error code (as written), the messages dedup drops."""
    errors = M.message_fields(lines).where(F.col(M.DIRECTION).isNull()).select(M.MESSAGE).distinct()
    errors = errors.withColumn("code", jf.error_code(jf.parse(F.col(M.MESSAGE)), F.col(M.MESSAGE))) \
        .where(F.col("code").isNotNull())
    return errors.groupBy("code").agg(F.count(F.lit(1)).alias("n"))


def method_request_counts(lines: DataFrame) -> DataFrame:
    """Unique requests per method: the deduplicated requests grouped by ``payload.method``."""
    deduped = dedupe_messages(lines, extra=(M.METHOD,))
    return deduped.where(F.col(M.DIRECTION) == "IN") \
        .groupBy(M.METHOD).agg(F.count(F.lit(1)).alias("n"))


LOG_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"


def log_time(line) -> F.Column:
    """Timestamp at the start of a log line, or NULL when the line has none."""
    return F.when(F.regexp_like(line, F.lit(LOG_TIMESTAMP)),
                  F.try_to_timestamp(F.substring(line, 1, 23), F.lit("yyyy-MM-dd HH:mm:ss,SSS")))


def daily_request_counts(lines: DataFrame) -> DataFrame:
    """Per log day: request lines as stored and distinct call ids among them."""
    fields = M.message_fields(lines.withColumn("_day", F.to_date(log_time(F.col("line")))),
                              keep=("_day",))
    requests = fields.where((F.col(M.DIRECTION) == "IN") & F.col("_day").isNotNull())
    return requests.groupBy(F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(M.MESSAGE_ID).alias("calls"))


def top_subscribers(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` numbers with most unique requests; ties go to the smaller number."""
    from pyspark.sql import Window

    top = report.orderBy(F.col("n").desc(), F.col(M.MSISDN).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(M.MSISDN).asc()))
    return top.select(rank.cast("int").alias("rank"), M.MSISDN, "n")


def heavy_subscribers(report: DataFrame, share: float = 0.0075) -> DataFrame:
    """Numbers holding at least ``share`` of all unique requests.

    The default sits between the 0.5 % a number may have and still be left out
    and the 1 % it must have to be listed. The total is a scalar subquery.
    """
    total = report.select(F.sum("n")).scalar()
    return report.where(F.col("n") >= F.lit(share) * total).select(M.MSISDN)
