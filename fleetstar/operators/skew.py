"""Joins that stay balanced when one key carries a large share of the rows.

A single corporate customer can own a tenth (or more) of all rentals.  In a
plain shuffle join every row of that key lands in one task.  ``salted_join``
finds such hot keys with a partial (map-side combined) count, spreads their
rows on the large side over ``buckets`` salt values and replicates only the
hot keys' rows on the other side, so the hot group is processed by
``buckets`` tasks while all other keys join exactly as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows.

    At most ``rows / threshold`` keys qualify, so the result is bounded and is
    safe to broadcast.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > threshold)
        .select(F.col(key).alias("_hot_key"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    *,
    how: str = "left",
    condition: Column | None = None,
    salt_from: str | None = None,
    buckets: int = 32,
    threshold: int = 200_000,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` (plus ``condition``), hot keys salted.

    ``condition`` may reference the columns of both sides by name (the key of
    ``small`` is renamed ``_small_key``).  ``salt_from`` names a column of
    ``big`` that spreads the hot rows (default: a hash of all its columns).
    Supported: ``inner`` and ``left`` joins.
    """
    hot = F.broadcast(hot_keys(big, key, threshold))
    spread = F.xxhash64(F.col(salt_from)) if salt_from else F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = (
        big.join(hot, big[key] == hot["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_hot_key").isNotNull(), F.pmod(spread, F.lit(buckets))).otherwise(0))
        .drop("_hot_key")
    )
    small_s = (
        small.withColumnRenamed(key, "_small_key")
        .join(hot, F.col("_small_key") == hot["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot_key")
    )
    cond = (F.col(key) == F.col("_small_key")) & (big_s["_salt"] == small_s["_salt"])
    if condition is not None:
        cond = cond & condition
    return big_s.join(small_s, cond, how).drop("_salt", "_small_key")
