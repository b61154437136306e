"""Lineage cuts for iterative jobs.

Iterative plans (closure rounds, pointer jumping, key assignment) are cut with
a reliable ``checkpoint`` into the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor re-reads the checkpoint instead
of replaying every round.  Without such a folder these jobs refuse to run:
key assignment reads its range partitions twice, and a recomputed plan may cut
the ranges elsewhere, which would give two rows the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``; raises when the session names no shared folder."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
