"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.tables import saved

__all__ = ["beside", "saved"]


# A side of a join up to this size (as written) is copied to every executor.
BROADCAST_BYTES = 8 << 20


def beside(df: DataFrame) -> DataFrame:
    """A saved table as the small side of a join: broadcast if its files are small enough,
    else left to a shuffled join. The size comes from the files, without a job."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
