"""Written intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.plans.storage import workspace


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Cuts the lineage: what follows reads files that every executor sees, so a
    lost executor costs a re-read and not a second computation.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def columns_of(df: DataFrame) -> list[Column]:
    """All columns in order, also those with a dot in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def running_total(
    df: DataFrame, value: Column, name: str, *, bucket: Column, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in order.

    ``bucket`` must rise with ``order`` and cut every ``by`` group into parts
    that fit one task.  The parts are summed first, so that a group holding a
    third of all rows is spread over as many tasks as it has buckets.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    keys = [*by, "_bucket"]
    sums = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return rows.join(sums, same).withColumn(name, F.col("_before") + F.col("_inside")).select(*df.columns, name)
