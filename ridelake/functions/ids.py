"""Identifiers and hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_text(col: Column) -> Column:
    """Lowercase hex SHA-256 of the value's text; null stays null.

    The hash is unsalted: it hides the value from casual reading but a small id space can be
    enumerated, so it is a pseudonym, not anonymisation.
    """
    return F.sha2(col.cast("string"), 256)


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable id of a message: the hash of its topic, partition and offset.

    A replayed or redelivered message gets the same id, so writes keyed by it are idempotent.
    """
    return F.sha2(F.concat_ws("/", topic, partition.cast("string"), offset.cast("string")), 256)
