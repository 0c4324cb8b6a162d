"""A bounded, repeatable sample of rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` distinct values of ``key``, chosen by hash; reads that column only."""
    return rows.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
