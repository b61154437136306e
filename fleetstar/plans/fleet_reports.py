"""Where the fleet is day by day: utilisation per store and the status of every car."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import LATEST_RENTAL, with_ctes
from fleetstar.plans.storage import days_to_write, months_between, workspace
from fleetstar.sources.tables import Sources

FIRST_DAY = dt.date(2018, 1, 1)


def rented_spans(src: Sources, as_of: dt.date) -> DataFrame:
    """First and last day of each rental of a car within the period; an open rental lasts to ``as_of``."""
    rent = model.rentals(src).where("rental_date IS NOT NULL AND inventory_id IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)")
    last = F.least(F.coalesce("return_date", F.lit(as_of)), F.lit(as_of))
    return rent.select("inventory_id", F.greatest("rental_date", F.lit(FIRST_DAY)).alias("first"), last.alias("last")).where("first <= last")


def _days(first: Column, last: Column) -> Column:
    return F.greatest(F.datediff(last, first) + 1, F.lit(0))


def unchanged_spans(spans: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Per car the longest periods with equal sums of ``counts`` over the ``spans`` that cover them.

    A span adds its counts on its first day and takes them back after its last, so
    two rows a span are enough, however long it lasts.
    """
    turns = F.array(
        F.struct(F.col("first").alias("day"), *counts),
        F.struct(F.date_add("last", 1).alias("day"), *[(-F.col(c)).alias(c) for c in counts]),
    )
    # Turns of one day are peers in this order: each sums up all of them, and the last one alone has days before the next.
    so_far = Window.partitionBy("inventory_id").orderBy("day")
    rows = spans.select("inventory_id", F.inline(turns)).select(
        "inventory_id", F.col("day").alias("first"), F.date_sub(F.lead("day").over(so_far), 1).alias("last"), *[F.sum(c).over(so_far).alias(c) for c in counts]
    )
    return rows.where("first <= last")


def fleet_utilisation(spark: SparkSession, source: str | Sources, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Share of each store's car days that were rented out, by month.

    Overlapping rentals of a car count once: each gives only the days after the
    end of all before it.  Spans are cut by month, never into single days.
    """
    src = as_sources(spark, source)
    end = F.lit(as_of)
    cars = src["inventory"].select("inventory_id", "store_id", F.to_date("create_date").alias("created"))
    before = Window.partitionBy("inventory_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = rented_spans(src, as_of).withColumn("first", F.greatest("first", F.date_add(F.max("last").over(before), 1)))
    rented = spans.where("first <= last").join(cars, "inventory_id").select("*", months_between("first", "last").alias("month"))
    first, last = F.greatest("first", "month"), F.least("last", F.last_day("month"))
    rented = rented.select(
        "store_id", "month", _days(first, last).alias("rented"),
        # Rented days before the car was entered belong to the fleet too.
        _days(first, F.least(last, F.date_sub("created", 1))).alias("fleet"),
    )
    owned = cars.withColumn("first", F.greatest("created", F.lit(FIRST_DAY))).where(F.col("first") <= end)
    owned = owned.select("*", months_between("first", end).alias("month")).select(
        "store_id", "month", F.lit(0).alias("rented"), _days(F.greatest("first", "month"), F.least(end, F.last_day("month"))).alias("fleet")
    )
    out = owned.unionByName(rented).groupBy("store_id", "month").agg(F.sum("fleet").alias("fleet_days"), F.sum("rented").alias("rented_days"))
    return out.select(
        "store_id", F.year("month").alias("year"), F.month("month").alias("month"), "fleet_days", "rented_days",
        (F.col("rented_days") / F.col("fleet_days")).alias("utilisation"),
    )


def car_status(src: Sources, as_of: dt.date) -> DataFrame:
    """Every car's status (rented, else in service, else free) and active rentals, from ``first`` to ``last`` day."""
    end = F.lit(as_of)
    cars = src["inventory"].select("inventory_id", "store_id", F.greatest(F.to_date("create_date"), F.lit(FIRST_DAY)).alias("first"))
    day = F.col("service_date")
    spans = {
        "owned": cars.select("inventory_id", "first", end.alias("last")).where("first <= last"),
        "active_rentals": rented_spans(src, as_of),
        "serviced": src["service"].where(day.between(F.lit(FIRST_DAY), end)).select("inventory_id", day.alias("first"), day.alias("last")),
    }
    counted = [rows.select("*", *[F.lit(int(c == name)).alias(c) for c in spans]) for name, rows in spans.items()]
    periods = unchanged_spans(reduce(DataFrame.unionByName, counted), list(spans)).where("owned > 0 OR active_rentals > 0 OR serviced > 0")
    status = F.when(F.col("active_rentals") > 0, "rented").when(F.col("serviced") > 0, "service").otherwise("free")
    return periods.join(cars.drop("first"), "inventory_id", "left").select(
        "inventory_id", "first", "last", status.alias("status"), "active_rentals", "store_id"
    )


STATUS_COLUMNS = "snapshot_month date, snapshot_date date, inventory_id bigint, status string, active_rentals bigint, store_id bigint"


def write_months(status: DataFrame, path: str) -> None:
    """Write the days of ``status`` (as from ``car_status``), one folder a month; other months below ``path`` keep their files."""
    days = days_to_write(status, workspace(status.sparkSession, "car_status_spans"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_month").parquet(path)


def daily_snapshot_by_month(spark: SparkSession, source: str | Sources, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Write the daily status of every car, one folder a month, and return it."""
    path = workspace(spark, "car_status")
    write_months(car_status(as_sources(spark, source), as_of), path)
    days = spark.read.schema(STATUS_COLUMNS).parquet(path)
    return days.select("snapshot_month", "snapshot_date", "inventory_id", "status", "active_rentals", "store_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RENTED_DAYS = with_ctes(LATEST_RENTAL) + """
, spans AS (SELECT inventory_id, greatest(rental_date, DATE '2018-01-01') AS s, least(coalesce(return_date, DATE '2025-12-31'), DATE '2025-12-31') AS e
            FROM lr WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date))
, rented AS (SELECT inventory_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS d FROM spans WHERE s <= e)
, owned AS (SELECT inventory_id, unnest(generate_series(greatest(create_date::DATE, DATE '2018-01-01'), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS d FROM inventory)"""

FLEET_UTILISATION_SQL = _RENTED_DAYS + """
, days AS (SELECT inventory_id, d, max(r) AS r FROM (SELECT *, 1 AS r FROM rented UNION ALL SELECT *, 0 FROM owned) GROUP BY 1, 2)
SELECT store_id, year(d)::INT AS year, month(d)::INT AS month, count(*) AS fleet_days, sum(r)::BIGINT AS rented_days, sum(r) / count(*) AS utilisation
FROM days JOIN inventory USING (inventory_id) GROUP BY 1, 2, 3"""

DAILY_SNAPSHOT_BY_MONTH_SQL = _RENTED_DAYS + """
, days AS (SELECT inventory_id, d, sum(r)::BIGINT AS n, max(s) AS s FROM (
    SELECT *, 1 AS r, 0 AS s FROM rented UNION ALL SELECT *, 0, 0 FROM owned
    UNION ALL SELECT inventory_id, service_date, 0, 1 FROM service WHERE service_date BETWEEN DATE '2018-01-01' AND DATE '2025-12-31') GROUP BY 1, 2)
SELECT date_trunc('month', d)::DATE AS snapshot_month, d AS snapshot_date, days.inventory_id,
       CASE WHEN n > 0 THEN 'rented' WHEN s > 0 THEN 'service' ELSE 'free' END AS status, n AS active_rentals, store_id
FROM days LEFT JOIN inventory i ON i.inventory_id = days.inventory_id"""
