"""Id ranges of bounded size, by which many readers extract a table at once.

Ids may have wide gaps and repeat, so the cuts follow the running number of
rows in id order instead of the ids themselves.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.operators.lineage import cut_lineage
from fleetstar.plans.common import as_sources
from fleetstar.sources.schemas import SCHEMAS, SOURCE_TABLES
from fleetstar.sources.tables import Sources


def rows_before(counts: DataFrame, key: str, rows: str) -> DataFrame:
    """Adds ``before``, the sum of ``rows`` over all smaller ``key``s (null is the smallest).

    Ranges of keys are summed apart; only one total per range reaches the Spark driver.
    """
    spark = counts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = cut_lineage(counts.repartitionByRange(ranges, F.col(key).asc_nulls_first()).withColumn("_part", F.spark_partition_id()))
    totals = sorted(parts.groupBy("_part").agg(F.sum(rows)).collect())
    starts, total = [], 0
    for part, size in totals:
        starts.append((part, total))
        total += size
    within = Window.partitionBy("_part").orderBy(F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = F.broadcast(spark.createDataFrame(starts, "_part int, _start bigint"))
    before = F.col("_start") + F.coalesce(F.sum(rows).over(within), F.lit(0))
    return parts.join(offsets, "_part").withColumn("before", before).drop("_part", "_start")


def id_slices(df: DataFrame, key: str, slice_rows: int) -> DataFrame:
    """Ranges of ``key`` with at most ``slice_rows`` rows, unless all share one id: (slice, lower_id, upper_id, rows, condition).

    Ids that begin in the same half-slice of rows go together.  Only a much
    repeated last id can make them too many; it then gets a slice of its own.
    """
    half = max(slice_rows // 2, 1)
    ids = rows_before(df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n")), "id", "n")
    ids = ids.withColumn("bin", F.floor(F.col("before") / half))
    bins = ids.groupBy("bin").agg(
        F.min("id").alias("first"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ids"), F.max(F.struct("before", "id", "n")).alias("last")
    )
    whole = F.array(F.struct("first", "rows"))
    cut = F.array(F.struct("first", (F.col("rows") - F.col("last.n")).alias("rows")), F.struct(F.col("last.id").alias("first"), F.col("last.n").alias("rows")))
    parts = bins.select(F.inline(F.when((F.col("rows") > slice_rows) & (F.col("ids") > 1), cut).otherwise(whole)))
    # One row per slice, not per source row.
    order = Window.orderBy(F.col("first").asc_nulls_first())
    out = parts.select(F.row_number().over(order).alias("slice"), "first", F.lead("first").over(order).alias("upper_id"), "rows")
    out = out.withColumn("lower_id", F.when(F.col("slice") > 1, F.col("first")))
    lower, upper = F.concat(F.lit(f"{key} >= "), "lower_id"), F.concat(F.lit(f"{key} < "), "upper_id")
    first = F.concat(F.lit("("), F.coalesce(upper, F.lit(f"{key} IS NOT NULL")), F.lit(f" OR {key} IS NULL)"))
    condition = F.when(F.col("slice") == 1, first).otherwise(F.concat_ws(" AND ", lower, upper))
    return out.select("slice", "lower_id", "upper_id", "rows", condition.alias("condition"))


def extract_slices(spark: SparkSession, source: str | Sources, slice_rows: int = 20000) -> DataFrame:
    """Slices of every source table; ``condition`` is what ``read_source`` takes to read one."""
    src = as_sources(spark, source)

    def slices(table: str) -> DataFrame:
        key = SCHEMAS[table].fieldNames()[0]
        if src[table].isEmpty():
            everything = (1, None, None, 0, f"({key} IS NOT NULL OR {key} IS NULL)")
            found = spark.createDataFrame([everything], "slice int, lower_id bigint, upper_id bigint, rows bigint, condition string")
        else:
            found = id_slices(src[table], key, slice_rows)
        return found.select(F.lit(table).alias("source_table"), "*")

    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(slices, SOURCE_TABLES))
