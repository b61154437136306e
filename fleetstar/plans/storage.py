"""Where jobs write: a shared folder named by the session.

Written tables live under the folder given by ``fleetstar.warehouse.dir`` or,
when that is unset, under ``spark.checkpoint.dir`` (the shared folder the
cluster names for reliable checkpoints).  Each run takes a fresh sub-folder,
so a job never overwrites or removes what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetstar.operators.lineage import checkpoint_dir


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables; raises when the session names none."""
    base = spark.conf.get("fleetstar.warehouse.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set fleetstar.warehouse.dir or spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/fleetstar/{name}-{uuid.uuid4().hex[:12]}"


def save(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` to the new folder ``path``, in folders by the columns ``by`` if any.

    Warehouse tables are written once and kept, so they are packed more tightly than by default.
    """
    writer = rows.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(*by) if by else writer).parquet(path)


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as read back from the new folder ``path``: what follows uses them several times and computes them once."""
    save(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame, partition_col: str, by: str, values: int) -> DataFrame:
    """Repartition ``df`` for a write partitioned by ``partition_col``.

    Rows of one partition value are spread over several tasks (hash of
    ``by``), as many as the shuffle partitions allow for ``values`` expected
    partition values, so a large year or day is not written by one task.
    """
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, shuffle // max(values, 1))
    # A fixed count: adaptive execution would otherwise merge the write
    # tasks down to a handful, each opening files in thousands of folders.
    if buckets == 1:
        return df.repartition(shuffle, partition_col)
    salt = F.pmod(F.xxhash64(by), F.lit(buckets))
    return df.repartition(shuffle, F.col(partition_col), salt)


def months_between(first: Column | str, last: Column | str) -> Column:
    """One row for the first day of each month that the days from ``first`` to ``last`` touch."""
    return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))


#: About how many days one task writes; it sorts them by folder.
DAYS_A_TASK = 2_000_000


def days_to_write(spans: DataFrame, folder: str, days_a_task: int = DAYS_A_TASK) -> DataFrame:
    """Each day of ``spans`` (``first`` to ``last`` of a car) as ``snapshot_date``, laid out for folders by day or month.

    The spans are stored in ``folder`` first and travel cut by month, so days
    exist only in the task that writes them.  The number of tasks follows the
    number of days, so that a larger fleet takes more tasks, not larger ones.
    """
    spans.write.mode("errorifexists").parquet(folder)
    stored = spans.sparkSession.read.schema(spans.schema).parquet(folder)
    days = stored.agg(F.sum(F.datediff("last", "first") + 1)).first()[0] or 0
    shuffle = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, -(-days // days_a_task), min(shuffle, 16 * days // days_a_task))
    cut = stored.select("*", months_between("first", "last").alias("snapshot_month")).withColumns(
        {"first": F.greatest("first", "snapshot_month"), "last": F.least("last", F.last_day("snapshot_month"))}
    )
    placed = cut.repartitionByRange(tasks, "snapshot_month", "inventory_id").sortWithinPartitions("snapshot_month", "inventory_id", "first")
    return placed.select("*", F.explode(F.sequence("first", "last")).alias("snapshot_date")).drop("first", "last")
