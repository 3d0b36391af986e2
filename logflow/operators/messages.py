"""Operators over JSON-RPC messages cut out of gateway log lines.

Frames carry the message text in ``message`` and, while it is still needed,
its parsed variant in ``message_json``. The variant is parsed once, where the
text is normalized, and every later field is read from it. It is dropped before
a shuffle, since variants cannot be grouped and are larger than the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import json_fields as jf
from logflow.functions.json_text import (canonical_text_columns, compact_whitespace,
                                         message_and_id_udf, rewritable_on_jvm)

MARKER = '{"payload":'
MALFORMED = "malformed JSON message: "
MESSAGE = "message"
MESSAGE_JSON = "message_json"
MESSAGE_ID = "message_id"
DIRECTION = "direction"
MSISDN = "msisdn"
METHOD = "method"


def embedded_json_candidate(line: Column, marker: str = MARKER) -> Column:
    """Text from the first ``marker`` through the line's last ``}``; empty if none follows.

    Positions are counted in characters, so non-ASCII prefixes do not shift it.
    """
    start = F.instr(line, marker)
    last_brace = F.length(line) - F.length(F.substring_index(line, "}", -1))
    return F.when(last_brace > start, F.substring(line, start, last_brace - start + 1)) \
        .otherwise(F.lit(""))


def slice_embedded_json(lines: DataFrame, line_col: str = "line",
                        marker: str = MARKER) -> DataFrame:
    """Keep lines that contain ``marker`` and add the cut-out text as ``message``."""
    line = F.col(line_col)
    return lines.where(line.contains(marker)) \
        .withColumn(MESSAGE, embedded_json_candidate(line, marker))


def _parsed(df: DataFrame, text_col: str) -> DataFrame:
    """Attach the variant of ``text_col`` once, unless it is already there."""
    if MESSAGE_JSON in df.columns:
        return df
    return df.withColumn(MESSAGE_JSON, jf.parse(F.col(text_col)))


def _is_object_text(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{"))


def normalize_messages(messages: DataFrame, on_error: str = "drop",
                       text_col: str = MESSAGE) -> DataFrame:
    """Parse ``text_col`` and rewrite it compactly into ``message``, keeping key order.

    Malformed text, text that is not an object and objects with a repeated key
    are dropped, or stop the job when ``on_error='fail'``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    text = F.col(text_col)
    parsed = messages.withColumn(
        MESSAGE_JSON, F.when(_is_object_text(text), jf.parse(text)))
    if on_error == "fail":
        parsed = parsed.withColumn(MESSAGE_JSON, F.when(
            F.col(MESSAGE_JSON).isNull(),
            F.raise_error(F.concat(F.lit(MALFORMED), F.left(text, F.lit(200))))
        ).otherwise(F.col(MESSAGE_JSON)))
    return _with_canonical_text(parsed, text) \
        .where(F.col(MESSAGE_JSON).isNotNull() & F.col(MESSAGE).isNotNull())


def _with_canonical_text(parsed: DataFrame, text: Column) -> DataFrame:
    source = "_source_text"
    return canonical_text_columns(parsed.withColumn(source, text), source, MESSAGE_JSON, MESSAGE).drop(source)


def lines_without_message(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that :func:`normalize_messages` gives no message for: without the marker, or malformed."""
    line = F.col(line_col)
    embedded = lines.withColumn("_embedded", F.when(line.contains(MARKER), embedded_json_candidate(line)))
    text = F.col("_embedded")
    parsed = embedded.withColumn(MESSAGE_JSON, F.when(_is_object_text(text), jf.parse(text)))
    return _with_canonical_text(parsed, text).where(F.col(MESSAGE).isNull()).select(*lines.columns)


def filter_with_id(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload has an ``id`` member (even null) and add ``message_id``."""
    df = _parsed(messages, MESSAGE)
    value = F.col(MESSAGE_JSON)
    return df.where(jf.has_member(value, jf.PAYLOAD_ID)) \
        .withColumn(MESSAGE_ID, jf.payload_id(value, F.col(MESSAGE)))


def with_direction(messages: DataFrame) -> DataFrame:
    """Add ``direction`` (``IN``, ``OUT`` or NULL) without dropping rows."""
    df = _parsed(messages, MESSAGE)
    return df.withColumn(DIRECTION, jf.direction(F.col(MESSAGE_JSON)))


def classify_direction(messages: DataFrame) -> DataFrame:
    """Label requests ``IN`` and results ``OUT``; drop everything else, errors included."""
    return with_direction(messages).where(F.col(DIRECTION).isNotNull())


def with_msisdn(messages: DataFrame) -> DataFrame:
    df = _parsed(messages, MESSAGE)
    return df.withColumn(MSISDN, jf.msisdn(F.col(MESSAGE_JSON)))


def select_msisdn(messages: DataFrame) -> DataFrame:
    """Requests with an id whose session id is an ``msisdn`` string, with ``msisdn``."""
    df = filter_with_id(messages)
    df = df.where(jf.has_member(F.col(MESSAGE_JSON), jf.PAYLOAD_PARAMS))
    return with_msisdn(df).where(F.col(MSISDN).isNotNull())


def message_fields(lines: DataFrame, line_col: str = "line", on_error: str = "drop",
                   keep: tuple[str, ...] = (), extra: dict | None = None) -> DataFrame:
    """Normalized messages that carry an id, with id, direction, phone number and method.

    ``keep`` names input columns to carry along; ``extra`` maps further output
    names to functions of the message variant (for example the image string).
    This is the common first stage of the log jobs. Each candidate is parsed
    once; the rare rows whose text or id the JVM cannot spell exactly go to one
    Arrow-batched Python call together. Only short text columns leave this
    stage, so later shuffles move no variant.
    """
    text = F.col(MESSAGE)
    sliced = slice_embedded_json(lines, line_col)
    parsed = sliced.withColumn(MESSAGE_JSON, F.when(_is_object_text(text), jf.parse(text)))
    if on_error == "fail":
        parsed = parsed.withColumn(MESSAGE_JSON, F.when(
            F.col(MESSAGE_JSON).isNull(),
            F.raise_error(F.concat(F.lit(MALFORMED), F.left(text, F.lit(200))))
        ).otherwise(F.col(MESSAGE_JSON)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    value = F.col(MESSAGE_JSON)
    staged = parsed.withColumn("_on_jvm", F.when(value.isNotNull(), rewritable_on_jvm(text))) \
        .withColumn("_id_kind", F.when(value.isNotNull(), jf.payload_id_kind(value)))
    on_jvm, kind = F.col("_on_jvm"), F.col("_id_kind")
    python = message_and_id_udf(F.when(kind.isNotNull() & ~on_jvm, text),
                                F.when(kind == "rare", text))
    staged = staged.withColumn("_python", python)
    return staged.where(kind.isNotNull()).select(
        *keep,
        F.when(on_jvm, compact_whitespace(text)).otherwise(F.col("_python.message")).alias(MESSAGE),
        F.when(kind == "simple", jf.simple_payload_id(value))
        .when(kind == "rare", F.col("_python.message_id")).alias(MESSAGE_ID),
        jf.direction(value).alias(DIRECTION),
        jf.msisdn(value).alias(MSISDN),
        jf.string_member(value, jf.PAYLOAD_METHOD).alias(METHOD),
        *[make(value).alias(name) for name, make in (extra or {}).items()]) \
        .where(F.col(MESSAGE).isNotNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message text, compared byte for byte."""
    return messages.select(MESSAGE).distinct()


def dedupe_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One message per (direction, message_id): the smallest text in UTF-8 byte order.

    Rows without a direction are dropped. The minimum is taken in a partial and
    a final aggregate, so copies of a hot id are reduced before the shuffle, and
    distinct copies never need to be removed first. ``extra`` columns that are
    functions of the text travel with the winning message.
    """
    if DIRECTION not in messages.columns:
        messages = with_direction(messages)
    kept = F.min(F.struct(MESSAGE, *extra)).alias("kept")
    return messages.where(F.col(DIRECTION).isNotNull()) \
        .groupBy(DIRECTION, MESSAGE_ID).agg(kept) \
        .select(DIRECTION, MESSAGE_ID, *[F.col(f"kept.{c}").alias(c) for c in (MESSAGE, *extra)])


def count_message_ids(messages: DataFrame) -> DataFrame:
    """Rows per ``message_id``; all null ids form one group."""
    return messages.groupBy(MESSAGE_ID).agg(F.count(F.lit(1)).alias("n"))


def count_msisdn(requests: DataFrame) -> DataFrame:
    """Rows per phone number; rows without one are left out."""
    return requests.where(F.col(MSISDN).isNotNull()) \
        .groupBy(MSISDN).agg(F.count(F.lit(1)).alias("n"))
