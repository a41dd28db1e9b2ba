"""Encode request bodies as queue messages."""

from pyspark.sql import Column
from pyspark.sql.functions import base64, ceil, coalesce, length, lit, replace


def body_bytes(body: Column | str) -> Column:
    """Return the body as UTF-8 bytes, treating null as empty."""
    return coalesce(body, lit("")).cast("binary")


def encode_message(body: Column | str) -> Column:
    """Encode the body as single-line Base64. Spark wraps at 76 characters, but queues do not."""
    return replace(base64(body_bytes(body)), lit("\r\n"))


def message_length(body: Column | str) -> Column:
    """Compute the length of the `encode_message` output without encoding the body."""
    return ceil(length(body_bytes(body)) / 3) * 4
