"""Type-1 upsert without MERGE: the next version of a dimension as a DataFrame.

Parquet tables accept no UPDATE, so an upsert produces the whole next version
of the dimension, which the caller writes to a new folder.  The stored rows look
up the incoming ones by business key, so they stay where they are when few rows
come in.  Every row is one of these:

* stored only      -> kept unchanged (dimensions never delete);
* both             -> the incoming values win when their change stamp is
                      newer; the stored surrogate key and the ``kept``
                      columns (for example ``create_date``) stay;
* incoming only    -> a new row; its surrogate key continues after the
                      largest stored key, numbered in business-key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.keys import assign_keys


def upsert_type1(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: str,
    surrogate: str,
    stamp: str,
    *,
    kept: Sequence[str] = (),
    newer_only: bool = True,
) -> DataFrame:
    """Next version of a Type-1 dimension keyed by ``key``.

    ``incoming`` holds one row per key with the dimension's columns except
    ``surrogate``; ``stored`` is the current dimension (or ``None`` when
    empty).  With ``newer_only=False`` every incoming row replaces its stored
    row (for rows re-derived because a looked-up row changed while their own
    stamp did not).  Column order of the result: ``surrogate`` then
    ``incoming``'s.
    """
    cols = incoming.columns
    if stored is None:
        return assign_keys(incoming, [key], surrogate).select(surrogate, *cols)
    s = stored.select(surrogate, *cols).where(F.col(key).isNotNull()).alias("s")
    i = incoming.alias("i")
    joined = s.join(i, F.col(f"s.{key}") == F.col(f"i.{key}"), "left")
    newer = F.col(f"i.{key}").isNotNull() & (
        F.lit(not newer_only)
        | (F.col(f"i.{stamp}") > F.col(f"s.{stamp}"))
        | (F.col(f"s.{stamp}").isNull() & F.col(f"i.{stamp}").isNotNull())
    )
    picked = [
        (F.col(f"s.{c}") if c in kept else F.when(newer, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}"))).alias(c)
        for c in cols
        if c != key
    ]
    existing = joined.select(F.col(f"s.{surrogate}").alias(surrogate), F.col(f"s.{key}").alias(key), *picked).select(surrogate, *cols)
    known = stored.select(key).join(incoming.select(key), key, "left_semi")
    fresh = incoming.join(known, key, "left_anti").select(*cols)
    top = stored.agg(F.max(surrogate)).first()[0]
    numbered = assign_keys(fresh, [key], surrogate, start=int(top or 0)).select(surrogate, *cols)
    return existing.unionByName(numbered)
