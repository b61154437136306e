"""Small helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.sources.tables import Sources


def as_sources(spark: SparkSession, source: str | Sources) -> Sources:
    """Accept either an extract folder or an already built ``Sources``."""
    if isinstance(source, Sources):
        return source
    return Sources(spark, source)


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row.

    The parts are stacked with missing columns as nulls and collapsed by one
    global aggregate, which avoids a cartesian join between one-row tables.
    """
    columns: list[str] = []
    for p in parts:
        columns += [c for c in p.columns if c not in columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def zero_if_null(c, dtype: str):
    """``coalesce(c, 0)`` keeping the declared type."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast(dtype)).cast(dtype)
