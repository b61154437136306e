"""Collapse change extracts to the current row of each business key.

Extracts are appended, so a key repeats once per captured version and whole
rows may be re-extracted unchanged.  The current row is chosen by one
aggregation on the key: ``max`` over a struct that orders the candidates
(change timestamp first, then the tie-breakers, then every remaining column
in table order, nulls lowest).  Because ``max`` is associative the choice does
not depend on row order or on how rows are split over partitions, and the
partial aggregate runs map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    *,
    versions: str | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the greatest row under ``order``.

    ``order`` lists the leading sort expressions; all columns of ``df`` follow
    in table order as the final tie-break, so the pick is total and
    deterministic.  With ``versions`` the number of distinct rows of the key
    is added under that name.
    """
    cols = df.columns
    # The key and a leading column are equal where they would break a tie, so each column travels once.
    later = [c for c in cols if c != key and c not in [o for o in order if isinstance(o, str)]]
    leading = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    rank = F.struct(*leading, *later)
    aggs = [F.max(rank).alias("_latest")]
    if versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias(versions))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    picked = [F.col(c if c == key else f"_latest.{c}").alias(c) for c in cols]
    return out.select(*picked, *([F.col(versions)] if versions else []))


def latest_rentals(rental: DataFrame, *, versions: bool = False) -> DataFrame:
    """Current state of each rental: greatest technical_timestamp, a returned row
    before an open one, then the greatest remaining columns."""
    return latest_by_key(
        rental,
        "rental_id",
        ["technical_timestamp", F.col("return_date").isNotNull()],
        versions="versions" if versions else None,
    )


def latest_renters(renter: DataFrame, *, versions: bool = False) -> DataFrame:
    """Current row of each customer: greatest last_update, then remaining columns."""
    return latest_by_key(renter, "customer_id", ["last_update"], versions="versions" if versions else None)


def latest_payments(payment: DataFrame, *, versions: bool = False) -> DataFrame:
    """Current row of each payment; a corrected amount replaces the earlier one."""
    return latest_by_key(payment, "payment_id", ["last_update"], versions="versions" if versions else None)


def paid_payments(payment: DataFrame) -> DataFrame:
    """Current payments that carry a payment date (the ones that count as paid)."""
    return latest_payments(payment).where(F.col("payment_date").isNotNull())
