"""Type-2 history: versions that open whenever tracked attributes change.

``build_history`` turns the captured rows of each business key into versions.
Rows are ordered by their change timestamp; a row whose tracked attributes
differ (null-safe) from the row before opens a new version at its timestamp
and closes the previous one with the same stamp, so intervals are half-open
``[effective_date, end_date)`` without gaps or overlaps.  Rows that change only
untracked attributes refresh the open version (latest wins).

``valid_on`` resolves, for a stream of events, the version valid on the
event's date.  The versions of a key travel as one array, so each event meets
one row of its key and searches the array in place; hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.operators.skew import salted_join


def build_history(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    tracked: Sequence[str],
    refreshed: Sequence[str],
    *,
    first_effective: str,
    change_effective: str,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Versions per ``key`` with ``version``, ``effective_date``, ``end_date``, ``is_current``.

    ``order``: columns ordering a key's rows (timestamp first, nulls lowest).
    ``tracked``: attributes whose change opens a version.  ``refreshed``:
    attributes taken from the latest row of the version.  ``kept``: attributes
    taken from the row opening the version.  Version 1 starts at the opening
    row's ``first_effective``, later versions at ``change_effective``.
    """
    rows = rows.distinct()
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    changed = None
    for c in tracked:
        diff = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = diff if changed is None else (changed | diff)
    first = F.row_number().over(w) == 1
    marked = rows.withColumn("_opens", (first | changed).cast("int"))
    marked = marked.withColumn(
        "version", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    order_struct = [F.col(c).alias(f"_o_{c}") for c in order]
    opening = F.min(F.struct(*order_struct, *[F.col(c) for c in {*tracked, *kept, first_effective, change_effective}]))
    latest = F.max(F.struct(*order_struct, *[F.col(c) for c in refreshed]))
    per_version = marked.groupBy(key, "version").agg(opening.alias("_first"), latest.alias("_last"))
    effective = F.when(F.col("version") == 1, F.col(f"_first.{first_effective}")).otherwise(
        F.col(f"_first.{change_effective}")
    )
    versions = per_version.select(
        key,
        "version",
        *[F.col(f"_last.{c}").alias(c) for c in refreshed],
        *[F.col(f"_first.{c}").alias(c) for c in tracked],
        *[F.col(f"_first.{c}").alias(c) for c in kept],
        effective.alias("effective_date"),
    )
    wv = Window.partitionBy(key).orderBy("version")
    versions = versions.withColumn("end_date", F.lead("effective_date").over(wv))
    return versions.withColumn("is_current", F.col("end_date").isNull())


def valid_on(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date: str,
    *,
    columns: Sequence[str] = (),
    hot_threshold: int = 200_000,
    salt_from: str | None = None,
    known: str | None = None,
) -> DataFrame:
    """Add to each event the version of its key valid on ``event_date``.

    A version covers ``date(effective_date) <= d < date(end_date)``; the open
    version has no end and version 1 also covers every earlier date.  Versions
    are disjoint by construction, so each event matches at most one.  Adds
    ``version`` and ``columns`` of the matched version (null when none), and
    under the name ``known`` whether the key has any version at all.
    """
    version = F.struct(
        F.col("version").alias("version"), F.to_date("effective_date").alias("_from"), F.to_date("end_date").alias("_to"), *columns
    )
    of_key = versions.groupBy(key).agg(F.collect_list(version).alias("_versions"))
    d = F.col(event_date)

    def covers(v: Column) -> Column:
        return d.isNotNull() & ((v["version"] == 1) | (d >= v["_from"])) & (v["_to"].isNull() | (d < v["_to"]))

    joined = salted_join(events, of_key, key, how="left", salt_from=salt_from, threshold=hot_threshold)
    found = joined.withColumn("_valid", F.get(F.filter("_versions", covers), F.lit(0)))
    return found.select(
        *events.columns,
        *[F.col(f"_valid.{c}").alias(c) for c in ("version", *columns)],
        *([F.col("_versions").isNotNull().alias(known)] if known else []),
    )


def history_violations(history: DataFrame, key: str) -> DataFrame:
    """Rows ``(key, rule, rows)`` for every Type-2 invariant a key breaks.

    Rules: no_current, many_current, bad_interval (end <= effective), gap (end
    differs from the next version's effective), overlap (next starts before
    end), open_not_last (null end on a non-last version), current_closed
    (current with an end).  A correct history yields no rows.
    """
    w = Window.partitionBy(key).orderBy(F.col("effective_date").asc_nulls_first(), F.col("version"))
    h = history.select(key, "effective_date", "end_date", "is_current", "version")
    h = h.withColumn("_next", F.lead("effective_date").over(w)).withColumn(
        "_is_last", F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy(key))
    )
    per_row = h.select(
        key,
        F.col("is_current"),
        (F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("effective_date"))).alias("bad_interval"),
        (F.col("end_date").isNotNull() & F.col("_next").isNotNull() & (F.col("end_date") != F.col("_next"))).alias("gap"),
        (F.col("_next").isNotNull() & F.col("end_date").isNotNull() & (F.col("_next") < F.col("end_date"))).alias("overlap"),
        (F.col("end_date").isNull() & ~F.col("_is_last")).alias("open_not_last"),
        (F.coalesce(F.col("is_current"), F.lit(False)) & F.col("end_date").isNotNull()).alias("current_closed"),
    )
    agg = per_row.groupBy(key).agg(
        F.sum(F.coalesce(F.col("is_current"), F.lit(False)).cast("long")).alias("_current"),
        F.count(F.lit(1)).alias("_versions"),
        *[F.sum(F.col(r).cast("long")).alias(r) for r in ("bad_interval", "gap", "overlap", "open_not_last", "current_closed")],
    )
    rules = F.array(
        F.struct(F.lit("no_current").alias("rule"), F.when(F.col("_current") == 0, F.col("_versions")).otherwise(0).cast("long").alias("rows")),
        F.struct(F.lit("many_current").alias("rule"), F.when(F.col("_current") > 1, F.col("_current")).otherwise(0).cast("long").alias("rows")),
        *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows"))
          for r in ("bad_interval", "gap", "overlap", "open_not_last", "current_closed")],
    )
    out = agg.select(key, F.explode(rules).alias("_r")).select(key, "_r.rule", "_r.rows")
    return out.where(F.col("rows") > 0)
