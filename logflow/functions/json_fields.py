"""Navigation of parsed JSON messages.

A message is parsed once into a variant (``try_parse_json``), which is NULL for
malformed text or a key repeated inside an object. Presence tests treat an
explicit JSON ``null`` as present, and text accessors return a value only when
it is a JSON string, so numbers are never read as phone numbers or images.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.functions.json_text import error_code_text_udf, payload_id_text_udf

PAYLOAD_ID = "$.payload.id"
PAYLOAD_PARAMS = "$.payload.params"
PAYLOAD_RESULT = "$.payload.result"
SESSION_ID_TYPE = "$.payload.params.session.id.type"
SESSION_ID_VALUE = "$.payload.params.session.id.value"
IMAGE_ENCODED = "$.payload.params.image.encoded"
PAYLOAD_METHOD = "$.payload.method"
PAYLOAD_ERROR = "$.payload.error"
ERROR_CODE = "$.payload.error.code"

# Variant types whose text form equals the JSON spelling of the value.
_SPELLED_AS_WRITTEN = ("STRING", "BOOLEAN", "BIGINT", "INT", "SMALLINT", "TINYINT")


# ``try_parse_json`` refuses JSON that holds a longer string, such as a large image.
LONGEST_STRING = 20_000_000


def parse(text: Column) -> Column:
    """Variant of the first JSON value in ``text``; NULL when malformed.

    Only texts that could hold a string beyond :data:`LONGEST_STRING` are tried a second
    time, by a parser without that limit.
    """
    unlimited = F.from_json(text, "variant", {"maxStringLen": str(2**31 - 1)})
    return F.coalesce(F.try_parse_json(text), F.when(F.length(text) > LONGEST_STRING, unlimited))


def member(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def has_member(value: Column, path: str) -> Column:
    """True when ``path`` exists, even holding JSON null."""
    return member(value, path).isNotNull()


def json_type(value: Column) -> Column:
    """Variant type name (``STRING``, ``OBJECT<...>``, ``VOID`` for null, ...)."""
    return F.schema_of_variant(value)


def string_member(value: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, else NULL."""
    found = member(value, path)
    return F.when(json_type(found) == "STRING", F.try_variant_get(found, "$", "string"))


def _spelled_as_written(found: Column) -> Column:
    """True when the variant's text is how the value is written; ``-0`` reads as 0, so 0 is not."""
    kind = json_type(found)
    return kind.isin(*_SPELLED_AS_WRITTEN) & \
        ((kind == "STRING") | (F.try_variant_get(found, "$", "string") != "0"))


def error_code(value: Column, message: Column) -> Column:
    """``payload.error.code`` as written; NULL for null, objects and arrays.

    Numbers the variant would spell differently are read from the message text in Python.
    """
    found = member(value, ERROR_CODE)
    kind = json_type(found)
    simple = _spelled_as_written(found)
    rare = ~simple & (kind != "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    return F.when(simple, F.try_variant_get(found, "$", "string")) \
        .when(rare, error_code_text_udf(F.when(rare, message)))


def payload_id_kind(value: Column) -> Column:
    """``simple`` when the id's text is read off the variant, ``rare`` when it must be
    spelled from the message text, ``null`` for a JSON null id, NULL without an id."""
    found = member(value, PAYLOAD_ID)
    kind = json_type(found)
    return F.when(_spelled_as_written(found), "simple").when(kind == "VOID", "null") \
        .when(found.isNotNull(), "rare")


def simple_payload_id(value: Column) -> Column:
    return F.try_variant_get(member(value, PAYLOAD_ID), "$", "string")


def payload_id(value: Column, message: Column) -> Column:
    """``payload.id`` as text: strings as they are, numbers as written, NULL for null.

    Objects, arrays, zeros and non-integer numbers are spelled from the canonical
    message text by the Python helper, which sees only those rare rows.
    """
    found = member(value, PAYLOAD_ID)
    kind = json_type(found)
    simple = _spelled_as_written(found)
    rare = found.isNotNull() & (kind != "VOID") & ~simple
    return F.when(simple, F.try_variant_get(found, "$", "string")) \
        .when(rare, payload_id_text_udf(F.when(rare, message)))


def direction(value: Column) -> Column:
    """``IN`` for a request (has params), ``OUT`` for a result, else NULL."""
    return F.when(has_member(value, PAYLOAD_PARAMS), F.lit("IN")) \
        .when(has_member(value, PAYLOAD_RESULT), F.lit("OUT"))


def msisdn(value: Column) -> Column:
    """Caller phone number when the session id is of type ``msisdn`` and a string."""
    return F.when(string_member(value, SESSION_ID_TYPE) == "msisdn",
                  string_member(value, SESSION_ID_VALUE))
