"""Spans of time between timestamps without a zone."""

from __future__ import annotations

from pyspark.sql import Column


def milliseconds_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from one zone-free timestamp to another, whatever the session's zone."""
    return ((end - start).cast("interval second").cast("decimal(18,3)") * 1000).cast("bigint")
