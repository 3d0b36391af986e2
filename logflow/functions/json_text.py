"""Compact, order-keeping JSON text.

The canonical form of a JSON value keeps members and items in their original
order and numbers spelled as written, drops all whitespace outside strings and
escapes only quote, backslash and control characters inside strings. Text after
the first complete value is not part of it.

Most rows are rewritten on the JVM: whitespace outside strings is removed with
one regular expression, which is exact when the value already ends the text
and its strings hold no ``\\u`` or ``\\/`` escapes. The remaining rows go, in
Arrow batches, to :func:`canonical_json`, a small pure-Python rewriter.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# One JSON string token. Possessive quantifiers keep the Java regex engine from
# recursing over long strings such as base64 images.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WHITESPACE_OUTSIDE_STRINGS = "(" + STRING_TOKEN + r")|[ \t\n\r]+"


# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Object(list):
    """Members of a JSON object as ``(key, value)`` pairs, in order."""


class _Number(str):
    """A JSON number kept as its original spelling."""


class _DuplicateKey(ValueError):
    pass


def _object_pairs(pairs):
    seen = set()
    for key, _ in pairs:
        if key in seen:
            raise _DuplicateKey(key)
        seen.add(key)
    return _Object(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    """A strict, order-keeping decoder; built per batch, since it cannot be pickled."""
    return json.JSONDecoder(object_pairs_hook=_object_pairs, parse_float=_Number,
                            parse_int=_Number, parse_constant=_reject_constant)

_SURROGATE = re.compile("[\ud800-\udfff]")


def _string(value: str) -> str:
    text = json.dumps(value, ensure_ascii=False)
    if _SURROGATE.search(text):
        text = _SURROGATE.sub(lambda m: "\\u%04x" % ord(m.group(0)), text)
    return text


def _write(value, out: list) -> None:
    if isinstance(value, _Number):
        out.append(value)
    elif isinstance(value, str):
        out.append(_string(value))
    elif isinstance(value, _Object):
        out.append("{")
        for i, (key, item) in enumerate(value):
            if i:
                out.append(",")
            out.append(_string(key))
            out.append(":")
            _write(item, out)
        out.append("}")
    elif isinstance(value, list):
        out.append("[")
        for i, item in enumerate(value):
            if i:
                out.append(",")
            _write(item, out)
        out.append("]")
    elif value is True:
        out.append("true")
    elif value is False:
        out.append("false")
    else:
        out.append("null")


def parse_first_value(text: str, decoder: json.JSONDecoder | None = None):
    """The first JSON value of ``text`` (leading whitespace skipped), or raise ValueError."""
    stripped = text.lstrip(" \t\n\r")
    try:
        value, _ = (decoder or _decoder()).raw_decode(stripped)
    except RecursionError as err:
        raise ValueError("nested too deeply") from err
    return value


def canonical_json(text: str | None, require_object: bool = True,
                   decoder: json.JSONDecoder | None = None) -> str | None:
    """Canonical text of the first JSON value in ``text``; None when malformed."""
    if text is None:
        return None
    try:
        value = parse_first_value(text, decoder)
    except ValueError:
        return None
    if require_object and not isinstance(value, _Object):
        return None
    out: list = []
    _write(value, out)
    return "".join(out)


def member_text(text: str | None, path: tuple[str, ...],
                decoder: json.JSONDecoder | None = None) -> str | None:
    """The value at object ``path`` of canonical JSON ``text``, as text.

    Strings come back unquoted, numbers as written, JSON null as None and other
    values as their canonical JSON text.
    """
    if text is None:
        return None
    try:
        value = parse_first_value(text, decoder)
    except ValueError:
        return None
    for key in path:
        if not isinstance(value, _Object):
            return None
        found = [item for name, item in value if name == key]
        if not found:
            return None
        value = found[0]
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, _Number):
        return str(value)
    out: list = []
    _write(value, out)
    return "".join(out)


def replace_member(text: str, path: tuple[str, ...], replace: Callable[[str], str],
                   decoder: json.JSONDecoder | None = None) -> str:
    """Canonical ``text`` with the value at object ``path`` replaced by the string that ``replace`` makes of its text."""
    whole = holder = parse_first_value(text, decoder)
    for key in path[:-1]:
        holder = dict(holder)[key]
    for i, (name, value) in enumerate(holder):
        if name == path[-1]:
            known: list = [str(value)] if isinstance(value, str) else []
            if not known:
                _write(value, known)
            holder[i] = name, replace("".join(known))
    out: list = []
    _write(whole, out)
    return "".join(out)


def _canonical_batch(texts: pd.Series) -> pd.Series:
    decoder = _decoder()
    return texts.map(lambda t: canonical_json(t, True, decoder), na_action="ignore")


def _payload_id_batch(texts: pd.Series) -> pd.Series:
    decoder = _decoder()
    return texts.map(lambda t: member_text(t, ("payload", "id"), decoder), na_action="ignore")


def _error_code_batch(texts: pd.Series) -> pd.Series:
    decoder = _decoder()
    return texts.map(lambda t: member_text(t, ("payload", "error", "code"), decoder), na_action="ignore")


def _message_and_id_batch(texts: pd.Series, id_texts: pd.Series) -> pd.DataFrame:
    decoder = _decoder()
    return pd.DataFrame({
        "message": texts.map(lambda t: canonical_json(t, True, decoder), na_action="ignore"),
        "message_id": id_texts.map(lambda t: member_text(t, ("payload", "id"), decoder),
                                   na_action="ignore"),
    })


# Marked non-deterministic so that the optimizer neither pushes filters below
# them (which would parse the JSON a second time) nor merges their inputs into
# later projections; they see NULL for every row the JVM path handles.
canonical_json_udf = pandas_udf(_canonical_batch, StringType()).asNondeterministic()
payload_id_text_udf = pandas_udf(_payload_id_batch, StringType()).asNondeterministic()
error_code_text_udf = pandas_udf(_error_code_batch, StringType()).asNondeterministic()
message_and_id_udf = pandas_udf(_message_and_id_batch, StructType([
    StructField("message", StringType()), StructField("message_id", StringType())
])).asNondeterministic()


def compact_whitespace(text: Column) -> Column:
    """Remove whitespace outside strings; exact for one valid JSON value."""
    has_space = (F.instr(text, " ") > 0) | (F.instr(text, "\t") > 0) \
        | (F.instr(text, "\n") > 0) | (F.instr(text, "\r") > 0)
    return F.when(has_space, F.regexp_replace(text, _WHITESPACE_OUTSIDE_STRINGS, "$1")) \
        .otherwise(text)


def ends_with_first_value(text: Column) -> Column:
    """For valid JSON ``text`` ending in ``}``: true when its first value ends the text.

    Without its last character the text still begins with a complete object
    exactly when something followed the first object.
    """
    shorter = F.substring(text, F.lit(1), F.length(text) - 1)
    return F.json_object_keys(shorter).isNull()


def needs_unescaping(text: Column) -> Column:
    """True when ``text`` may hold escapes the canonical form writes literally."""
    return (F.instr(text, "\\u") > 0) | (F.instr(text, "\\/") > 0)


def rewritable_on_jvm(text: Column) -> Column:
    """True when compacting whitespace alone gives the canonical text of valid ``text``."""
    return F.endswith(text, F.lit("}")) & ~needs_unescaping(text) & ends_with_first_value(text)


def canonical_text_columns(df, text_col: str, value_col: str, out_col: str):
    """Add ``out_col``, the canonical text of JSON object ``text_col`` parsed as ``value_col``.

    Rows the JVM path cannot rewrite exactly are handed to the Python rewriter;
    it receives NULL for all other rows. Rows whose ``value_col`` is NULL get NULL.
    """
    text, value = F.col(text_col), F.col(value_col)
    flag = "_rewritable_on_jvm"
    staged = df.withColumn(flag, F.when(value.isNotNull(), rewritable_on_jvm(text)))
    on_jvm = F.col(flag)
    python_text = canonical_json_udf(F.when(~on_jvm, text))
    return staged.withColumn(out_col, F.when(on_jvm, compact_whitespace(text))
                             .otherwise(python_text)).drop(flag)
