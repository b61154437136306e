"""What differs between two versions of a table, row by row.

Both versions are reduced to their key and a fingerprint of the other columns,
so one full outer join of narrow rows tells which keys appeared, vanished or
changed, however wide the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart by ``columns``; a null differs from every value and from a null elsewhere."""
    # A hash passes over nulls, so which columns are null is hashed with them.
    nulls = F.concat(F.lit(""), *[F.col(c).isNull().cast("string") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *[F.col(c) for c in columns]).alias(f"part{seed}") for seed in (1, 2)])


def classify_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``keys`` of every row that differs, with ``change``: inserted, updated or deleted.

    Keys must be unique and not null in either version.
    """
    old, new = (table.select(*keys, fingerprint([c for c in before.columns if c not in keys]).alias(name)) for table, name in ((before, "_old"), (after, "_new")))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(F.col("_old") != F.col("_new"), "updated")
    return new.join(old, list(keys), "full_outer").select(*keys, change.alias("change")).where(F.col("change").isNotNull())
