"""Reports over the raw gateway log table ``rpc_log_lines``.

Every function takes a session and the folder holding the tables and returns a
lazy DataFrame with the report's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.operators.ordering import with_positions
from logflow.operators.templates import line_templates
from logflow.plans import callers as CALLERS
from logflow.plans import calls as C
from logflow.plans import log_jobs as J
from logflow.plans.log_analytics import extract_strictly
from logflow.session import fresh_work_dir
from logflow.sinks.text import write_messages
from logflow.tables import LOG_LINES, load_table, spread, stage


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, LOG_LINES))


def slice_embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message``: the unparsed JSON cut out of each line with the marker."""
    return M.slice_embedded_json(log_lines(spark, tables_dir)).select("line_id", M.MESSAGE)


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message``: valid cut-out messages in compact, order-keeping form."""
    sliced = M.slice_embedded_json(log_lines(spark, tables_dir))
    return M.normalize_messages(sliced).select("line_id", M.MESSAGE)


def _with_id(spark: SparkSession, tables_dir: str, extra: dict | None = None) -> DataFrame:
    return M.message_fields(log_lines(spark, tables_dir), keep=("line_id",), extra=extra)


def filter_with_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message, message_id`` for messages whose payload has an id."""
    return _with_id(spark, tables_dir).select("line_id", M.MESSAGE, M.MESSAGE_ID)


def classify_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message_id, direction`` (IN or OUT) for messages with an id."""
    return _with_id(spark, tables_dir).where(F.col(M.DIRECTION).isNotNull()) \
        .select("line_id", M.MESSAGE_ID, M.DIRECTION)


def select_msisdn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message_id, msisdn`` for requests carrying a phone number."""
    requests = _with_id(spark, tables_dir).where(F.col(M.DIRECTION) == "IN")
    return requests.where(F.col(M.MSISDN).isNotNull()).select("line_id", M.MESSAGE_ID, M.MSISDN)


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = _with_id(spark, tables_dir, extra={"encoded": I.encoded_image})
    return I.decode_encoded(fields.select("line_id", M.MESSAGE_ID, "encoded"))


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message_id, content``: decoded image bytes, possibly empty."""
    return _images(spark, tables_dir).select("line_id", M.MESSAGE_ID, I.CONTENT)


def decode_nonempty_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message_id, n_bytes, sha256`` of images with at least one byte."""
    images = I.drop_empty_images(_images(spark, tables_dir))
    return I.with_digest(images).select("line_id", M.MESSAGE_ID, "n_bytes", "sha256")


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message``: distinct normalized messages, with or without an id."""
    sliced = M.slice_embedded_json(log_lines(spark, tables_dir))
    return M.distinct_messages(M.normalize_messages(sliced))


def count_unparseable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``marked, malformed``: lines with the marker, and those without valid JSON."""
    return J.unparseable_line_counts(log_lines(spark, tables_dir))


def extract_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message``: distinct normalized messages that carry a call id."""
    return J.extract_messages(log_lines(spark, tables_dir))


def count_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, n``: distinct messages per call id."""
    return J.count_message_ids(log_lines(spark, tables_dir))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``direction, message_id, message``: one request and one response per call."""
    return J.dedupe_messages(log_lines(spark, tables_dir))


def count_deduped_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, n``: deduplicated messages per call id (1 or 2)."""
    return J.count_deduped_message_ids(log_lines(spark, tables_dir))


def subscriber_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, n``: unique requests per subscriber phone number."""
    return J.subscriber_report(log_lines(spark, tables_dir))


def count_msisdn_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, n``: requests per phone number without dedup, so retries count."""
    return J.count_msisdn_requests(log_lines(spark, tables_dir))


def ordered_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, message_id, n``: id counts in UTF-8 byte order of the id, NULL first."""
    counts = J.count_message_ids(log_lines(spark, tables_dir))
    ordered = with_positions(counts, [F.col(M.MESSAGE_ID).asc_nulls_first()])
    return ordered.select("pos", M.MESSAGE_ID, "n")


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id``: calls with a request and no successful response."""
    return J.unanswered_requests(log_lines(spark, tables_dir))


def undirected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, message``: messages that are neither requests nor results."""
    return J.undirected_messages(log_lines(spark, tables_dir))


def retried_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, copies``: calls whose request was logged in several forms."""
    return J.retried_requests(log_lines(spark, tables_dir))


def top_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, msisdn, n``: the ten numbers with the most unique requests."""
    return J.top_subscribers(subscriber_report(spark, tables_dir))


def daily_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, lines, calls``: request lines and distinct call ids per log day."""
    return J.daily_request_counts(log_lines(spark, tables_dir))


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``subscribers``: HyperLogLog++ estimate of numbers with unique requests."""
    deduped = J.dedupe_messages(log_lines(spark, tables_dir), extra=(M.MSISDN,))
    requests = deduped.where(F.col(M.DIRECTION) == "IN")
    return requests.agg(F.approx_count_distinct(M.MSISDN, 0.01).cast("double")
                        .alias("subscribers"))


def approx_distinct_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ids``: HyperLogLog++ estimate of distinct call ids, read straight off the log."""
    ids = M.message_fields(log_lines(spark, tables_dir))
    return ids.agg(F.approx_count_distinct(M.MESSAGE_ID, 0.01).cast("double").alias("ids"))


def approx_heavy_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn``: numbers holding a large share of all unique requests.

    The report is stored once, so the total and the filter both read the
    table instead of each running the log pipeline.
    """
    return J.heavy_subscribers(stage(subscriber_report(spark, tables_dir), "subscriber-report"))


def subscriber_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, cluster, requests``: phone numbers in four groups by request-method mix."""
    from logflow.operators.clusters import cluster_subscribers

    deduped = J.dedupe_messages(log_lines(spark, tables_dir), extra=(M.MSISDN, M.METHOD))
    return cluster_subscribers(deduped.where(F.col(M.DIRECTION) == "IN"))


def error_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``code, n``: distinct error responses per JSON-RPC error code."""
    return J.error_code_counts(log_lines(spark, tables_dir))


def method_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``method, n``: unique requests per method (NULL when the request names none)."""
    return J.method_request_counts(log_lines(spark, tables_dir))


def answer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, message_id, answered_at, outcome, request_line_id, method, latency_ms`` per answer."""
    return C.answer_times(log_lines(spark, tables_dir))


def daily_service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, method, answers, errors, p50_ms, p95_ms, max_ms`` of the answered calls."""
    return C.daily_service_levels(answer_times(spark, tables_dir))


def service_level_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer counts and latencies by day, method and outcome, with all subtotals."""
    return C.service_level_cube(answer_times(spark, tables_dir))


def log_event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log events with their stack traces, written as a table partitioned by day and read back."""
    out = fresh_work_dir(spark, "log-events")
    events = C.log_events(load_table(spark, tables_dir, LOG_LINES))
    events.withColumn("day", F.to_date("logged_at")).write.partitionBy("day").parquet(out)
    return spark.read.schema(events.schema).parquet(out).select(events.columns)


def caller_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, started_at, ended_at, calls``: requests with less than half an hour between them."""
    return CALLERS.caller_sessions(CALLERS.timed_requests(log_lines(spark, tables_dir)))


def returning_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``from_week, to_week, callers``: numbers that called in both weeks, from stored daily summaries."""
    out = fresh_work_dir(spark, "daily-callers")
    CALLERS.store_daily_callers(CALLERS.timed_requests(log_lines(spark, tables_dir)), out)
    return CALLERS.returning_callers(spark.read.parquet(out))


def method_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pattern, callers``: orders of methods that a fifth of the numbers go through."""
    return CALLERS.method_sequences(CALLERS.timed_requests(log_lines(spark, tables_dir)))


def extract_messages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run, stopped, messages``: strict extraction of all lines, and of those without malformed messages."""
    lines = log_lines(spark, tables_dir)
    runs = [(name, extract_strictly(rows, fresh_work_dir(spark, f"strict-{name}")))
            for name, rows in (("all", lines), ("clean", J.drop_unparseable_lines(lines)))]
    return spark.createDataFrame([(name, n is None, n) for name, n in runs], "run string, stopped boolean, messages bigint")


def log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``template, lines, line_id`` of the log lines without a message."""
    line = F.col("line")
    text = F.when(C.logged_at(line).isNull(), line).otherwise(F.substring(line, F.lit(24), F.length(line)))
    rest = M.lines_without_message(log_lines(spark, tables_dir).select("line_id", "line"))
    return line_templates(rest.dropDuplicates(["line_id"]).select("line_id", text.alias("text")))


def pseudonymized_messages(spark: SparkSession, tables_dir: str, secret: str = "demo-secret") -> DataFrame:
    """``message``: extracted messages without identities, written as one JSON document per line and read back."""
    out = fresh_work_dir(spark, "pseudonymized")
    write_messages(J.pseudonymized_messages(log_lines(spark, tables_dir), secret), out)
    return spark.read.text(out).withColumnRenamed("value", M.MESSAGE)
