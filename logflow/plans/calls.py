"""Calls in the gateway log: requests paired with their answers, and how well they are served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import json_fields as jf
from logflow.functions.times import milliseconds_between
from logflow.operators import messages as M
from logflow.operators.carry import with_previous
from logflow.plans.log_jobs import LOG_TIMESTAMP


def logged_at(line: Column) -> Column:
    """The timestamp a line starts with, without a time zone; NULL for none or an impossible one."""
    text = F.concat_ws(".", F.substring(line, 1, 19), F.substring(line, 21, 3))
    return F.when(F.regexp_like(line, F.lit(LOG_TIMESTAMP)), text.try_cast("timestamp_ntz"))


def requests_and_answers(lines: DataFrame) -> DataFrame:
    """``line_id, message_id, at, answers, direction, method`` of messages with an id and a log time."""
    fields = M.message_fields(
        lines.withColumn("at", logged_at(F.col("line"))), keep=("line_id", "at"),
        extra={"fails": lambda value: jf.has_member(value, jf.PAYLOAD_ERROR)})
    asks = F.coalesce(F.col(M.DIRECTION) == "IN", F.lit(False))
    return fields.where(F.col(M.MESSAGE_ID).isNotNull() & F.col("at").isNotNull()
                        & (F.col(M.DIRECTION).isNotNull() | F.col("fails"))) \
        .select("line_id", M.MESSAGE_ID, "at", (~asks).alias("answers"), M.DIRECTION, M.METHOD)


def answer_times(lines: DataFrame) -> DataFrame:
    """One row per answer: the request just before it with the same id, and the time between them.

    Requests and answers of an id are put in the order of their log time, requests first
    at equal times. An answer that does not follow a request directly has none, so a request
    has one answer at most, even where clients reuse ids. Copies of a line count once.
    """
    known = requests_and_answers(lines).dropDuplicates(["line_id"])
    request = F.when(~F.col("before.answers"), F.col("before"))
    waited = milliseconds_between(F.col("request.at"), F.col("at"))
    paired = with_previous(known, [M.MESSAGE_ID], ["at", "answers", "line_id"],
                           F.struct("answers", "line_id", "at", M.METHOD), "before")
    return paired.where("answers").withColumn("request", request).select(
        "line_id", M.MESSAGE_ID, F.col("at").alias("answered_at"),
        F.when(F.col(M.DIRECTION) == "OUT", "result").otherwise("error").alias("outcome"),
        F.col("request.line_id").alias("request_line_id"), F.col(f"request.{M.METHOD}").alias(M.METHOD),
        waited.alias("latency_ms"))


def _latencies() -> list[Column]:
    """The median, 95th percentile and maximum, each a latency that some call had."""
    shares = (F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY latency_ms)").cast("bigint").alias(name)
              for name, share in (("p50_ms", 0.5), ("p95_ms", 0.95)))
    return [*shares, F.max("latency_ms").alias("max_ms")]


def daily_service_levels(answers: DataFrame) -> DataFrame:
    """Per day and method: answered calls, failed ones, and latencies that calls really had."""
    return answers.where(F.col("request_line_id").isNotNull()) \
        .groupBy(F.to_date("answered_at").alias("day"), M.METHOD).agg(
            F.count(F.lit(1)).alias("answers"), F.count_if(F.col("outcome") == "error").alias("errors"),
            *_latencies())


def service_level_cube(answers: DataFrame) -> DataFrame:
    """Counts and latencies of the answered calls by day, method and outcome, with every subtotal.

    ``by_day``, ``by_method`` and ``by_outcome`` tell which columns a row is grouped by, so calls
    without a method differ from a subtotal over all methods.
    """
    keys = ("day", M.METHOD, "outcome")
    return answers.where(F.col("request_line_id").isNotNull()) \
        .select(F.to_date("answered_at").alias("day"), M.METHOD, "outcome", "latency_ms").cube(*keys).agg(
            *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys), F.count("*").alias("answers"), *_latencies()) \
        .select(*(f"by_{key}" for key in keys), *keys, "answers", "p50_ms", "p95_ms", "max_ms")


def log_events(lines: DataFrame) -> DataFrame:
    """Log lines put together as events: ``line_id, log_file, logged_at, level, lines, text``.

    A line with a timestamp begins an event. Lines without one, such as stack traces, belong to
    the event before them in the same file; those ahead of a file's first event form one
    of their own. Copies of a line count once.
    """
    at = logged_at(F.col("line"))
    places = lines.select("line_id", "log_file", "line_no", at.isNotNull().alias("begins")).distinct()
    begun = with_previous(places, ["log_file"], ["line_no", "line_id"], F.when(F.col("begins"), F.col("line_id")), "event")
    events = begun.select(F.col("line_id").alias("id"), F.when(F.col("begins"), F.col("line_id"))
                          .otherwise(F.col("event")).alias("event"))
    row = F.struct("line_no", "line_id", "line", at.alias("at"))
    # Copies of a line are equal, so a set holds each line once.
    events = lines.join(events, F.col("line_id") == F.col("id")).groupBy("log_file", "event") \
        .agg(F.array_sort(F.collect_set(row)).alias("rows"))
    first = F.col("rows")[0]
    level = F.regexp_extract(first["line"], LOG_TIMESTAMP + " ([A-Z]+)", 1)
    return events.select(
        first["line_id"].alias("line_id"), "log_file", first["at"].alias("logged_at"),
        F.when(first["at"].isNotNull() & (level != ""), level).alias("level"),
        F.size("rows").cast("bigint").alias("lines"),
        F.array_join(F.transform("rows", lambda r: r["line"]), "\n").alias("text"))
