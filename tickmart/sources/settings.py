"""Temporary caps on Spark settings whose defaults are too high for a particular step."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def at_most(spark: SparkSession, name: str, limit: int) -> Iterator[None]:
    """Cap a count or byte-size setting at ``limit`` for actions run within the block.

    A lower positive value is left unchanged. The override is visible to other threads sharing the
    session, so use it only for settings that do not affect results.
    """
    original_value = spark.conf.get(name, None)
    digits, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    if 0 < int(digits) * 1024 ** " kmgtp".index(unit) <= limit:
        yield
        return
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)
