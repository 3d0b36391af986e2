"""Images carried in requests as ``params.image.encoded`` base64 strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import json_fields as jf
from logflow.functions.base64_bytes import decode_lenient_base64
from logflow.operators.messages import MESSAGE, MESSAGE_JSON, _parsed

CONTENT = "content"


def decode_images(messages: DataFrame) -> DataFrame:
    """Add ``content``, the decoded image bytes, to messages whose image is a JSON string.

    The bytes are never checked to be a JPEG.
    """
    df = _parsed(messages, MESSAGE)
    encoded = jf.string_member(F.col(MESSAGE_JSON), jf.IMAGE_ENCODED)
    return df.withColumn("_encoded", encoded).where(F.col("_encoded").isNotNull()) \
        .withColumn(CONTENT, decode_lenient_base64(F.col("_encoded"))).drop("_encoded")


def encoded_image(value):
    """The request's base64 image string, or NULL."""
    return jf.string_member(value, jf.IMAGE_ENCODED)


def decode_encoded(df: DataFrame, encoded_col: str = "encoded") -> DataFrame:
    """Decode an already extracted image string column into ``content``."""
    return df.where(F.col(encoded_col).isNotNull()) \
        .withColumn(CONTENT, decode_lenient_base64(F.col(encoded_col))).drop(encoded_col)


def drop_empty_images(images: DataFrame) -> DataFrame:
    """Drop images with no bytes."""
    return images.where(F.length(CONTENT) > 0)


def with_digest(images: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and the lower-case hex ``sha256`` of ``content``."""
    return images.withColumn("n_bytes", F.length(CONTENT).cast("bigint")) \
        .withColumn("sha256", F.sha2(F.col(CONTENT), 256))
