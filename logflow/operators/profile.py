"""Which JSON paths, reached through objects only, occur with which value types."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.json_text import _Number, _Object, parse_first_value
from logflow.operators.messages import MESSAGE

# Workers receive the walk by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_type(value) -> str:
    """The JSON type of a value read by :func:`~logflow.functions.json_text.parse_first_value`."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, str):
        return "string"
    return "object" if isinstance(value, _Object) else "array"


def member_paths(text: str) -> set[tuple[str, str]]:
    """Each distinct ``(path, type)`` of the members of a JSON object, at any depth."""
    found, todo = set(), [("$", parse_first_value(text))]
    while todo:
        parent, value = todo.pop()
        if isinstance(value, _Object):
            for key, member in value:
                path = f"{parent}.{key}"
                found.add((path, json_type(member)))
                todo.append((path, member))
    return found


def _walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [pair for text in batch.column(0).to_pylist() for pair in member_paths(text)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([path for path, _ in pairs], pa.string()),
             pa.array([kind for _, kind in pairs], pa.string())], ["path", "json_type"])


def path_profile(messages: DataFrame) -> DataFrame:
    """``path, json_type, messages``: how many messages have a member of that type at that path.

    One pass over the texts gives each message's distinct pairs, which are counted before
    and after a single shuffle. Keys that hold dots can spell the path of a nested
    member; a message then still counts once.
    """
    return messages.select(MESSAGE).mapInArrow(_walk, "path string, json_type string") \
        .groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("messages"))
