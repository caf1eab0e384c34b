"""Dealing the rows of an input that arrives in few splits to more tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``partitions`` tasks, or as it is when none are named."""
    return df.repartition(partitions) if partitions else df
