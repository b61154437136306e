"""Distributed surrogate-key assignment.

Keys are dense (``start+1 .. start+n``) and follow a business order.  A global
``row_number()`` would pull every row into one task, so the rows are range
partitioned on the order columns instead, numbered inside each partition, and
shifted by the row count of all earlier partitions.  Only one number per
partition reaches the driver (the partition sizes), so the work stays on the
executors whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.lineage import cut_lineage


def assign_keys(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    *,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start+1..start+n`` in ``order``.

    ``order`` must be unique per row for the numbering to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in order]
    tagged = (
        df.repartitionByRange(n, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Pin the partition layout so both uses below see the same numbering.
    tagged = cut_lineage(tagged)
    sizes = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .collect()
    )
    offsets = []
    running = start
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running, row["_first"]))
        running += row["_n"]
    if not offsets:
        return df.withColumn(key, F.lit(None).cast("bigint"))
    table = spark.createDataFrame(offsets, "_part int, _offset long, _first long")
    # One row per partition: the offset table is bounded by the partition count.
    out = tagged.join(F.broadcast(table), "_part")
    out = out.withColumn(key, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_part", "_pos", "_offset", "_first")


def continue_keys(
    existing: DataFrame | None,
    new_rows: DataFrame,
    order: Sequence[str],
    key: str,
) -> DataFrame:
    """Number ``new_rows`` after the largest ``key`` of ``existing``."""
    start = 0
    if existing is not None:
        top = existing.agg(F.max(key)).first()[0]
        start = int(top or 0)
    return assign_keys(new_rows, order, key, start=start)
