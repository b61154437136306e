"""Reports on fitted equipment: popularity, combinations, cars with an item
and equipment chosen in the pandemic periods.

Rentals are first counted per car (and period); only those per-car counts
meet the (car, item) pairs, so a rental is never copied once per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.columns import covid_period
from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.loads import equipment_sets
from fleetstar.plans.sql import LATEST_RENTAL, with_ctes
from fleetstar.sources.tables import Sources


def item_pairs(src: Sources) -> DataFrame:
    """Distinct (inventory_id, equipment_id) pairs whose item exists in the catalogue."""
    pairs = src["inventory_equipment"].select("inventory_id", "equipment_id").where(
        F.col("inventory_id").isNotNull() & F.col("equipment_id").isNotNull()
    )
    items = F.broadcast(src["equipment"].select("equipment_id"))
    return pairs.join(items, "equipment_id", "left_semi").distinct()


def _rentals_per_car(src: Sources, *extra) -> DataFrame:
    rent = model.rentals(src).where(F.col("inventory_id").isNotNull())
    return rent.groupBy("inventory_id", *extra).agg(F.count(F.lit(1)).alias("rentals"))


def equipment_popularity(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per catalogue item: cars fitted, rentals of those cars and a dense popularity rank."""
    src = as_sources(spark, source)
    per_item = (
        item_pairs(src)
        .join(_rentals_per_car(src), "inventory_id", "left")
        .groupBy("equipment_id")
        .agg(F.count(F.lit(1)).alias("cars"), F.sum("rentals").alias("rentals"))
    )
    items = src["equipment"].select("equipment_id", "name")
    out = items.join(per_item, "equipment_id", "left").select(
        "equipment_id",
        "name",
        F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
    )
    # The equipment catalogue is a fixed, small table: the global ranking window is bounded.
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("rentals"))).cast("int"))


def equipment_combinations(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per distinct equipment set: its sorted members, cars with it and their rentals."""
    src = as_sources(spark, source)
    car_sets, groups = equipment_sets(src)
    cars = car_sets.join(_rentals_per_car(src), "inventory_id", "left").groupBy("members").agg(
        F.count(F.lit(1)).alias("cars"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals")
    )
    out = groups.join(cars, "members", "inner")
    return out.select("eq_group_key", F.col("members").alias("equipment_ids"), "cars", "rentals")


def cars_with_equipment(spark: SparkSession, source: str | Sources, equipment_id: int = 1) -> DataFrame:
    """Cars of the fleet fitted with ``equipment_id`` and their number on every row."""
    src = as_sources(spark, source)
    fitted = (
        src["inventory_equipment"]
        .where(F.col("equipment_id") == F.lit(equipment_id))
        .select("inventory_id", "equipment_id")
        .distinct()
    )
    cars = src["inventory"].select("inventory_id", "car_id", "store_id").join(fitted, "inventory_id", "inner")
    # The total is one row per item; it meets the cars on the item id (a one-row broadcast hash join).
    total = cars.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("cars_total"))
    out = cars.join(F.broadcast(total), "equipment_id")
    return out.select("inventory_id", "car_id", "store_id", "cars_total")


def covid_equipment(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per item and pandemic period: rentals of cars fitted with it."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("inventory_id").isNotNull())
    per_car = (
        rent.select("inventory_id", covid_period("rental_date").alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("inventory_id", "period")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = item_pairs(src).join(per_car, "inventory_id").groupBy("equipment_id", "period").agg(
        F.sum("n").cast("bigint").alias("rentals")
    )
    names = F.broadcast(src["equipment"].select("equipment_id", "name"))
    return per.join(names, "equipment_id", "left").select("equipment_id", "period", "name", "rentals")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ITEMS = with_ctes(LATEST_RENTAL) + """
, pairs AS (SELECT DISTINCT ie.inventory_id, ie.equipment_id FROM inventory_equipment ie
            WHERE ie.inventory_id IS NOT NULL AND ie.equipment_id IN (SELECT equipment_id FROM equipment))
, per_car AS (SELECT inventory_id, count(*) AS n FROM lr WHERE inventory_id IS NOT NULL GROUP BY 1)
"""

EQUIPMENT_POPULARITY_SQL = _ITEMS + """
, per AS (SELECT p.equipment_id, count(*) AS cars, coalesce(sum(pc.n), 0) AS rentals
          FROM pairs p LEFT JOIN per_car pc ON pc.inventory_id = p.inventory_id GROUP BY 1)
SELECT e.equipment_id, e.name, coalesce(per.cars, 0)::BIGINT AS cars, coalesce(per.rentals, 0)::BIGINT AS rentals,
       dense_rank() OVER (ORDER BY coalesce(per.rentals, 0) DESC)::INT AS rank
FROM equipment e LEFT JOIN per ON per.equipment_id = e.equipment_id"""

_SETS = with_ctes(LATEST_RENTAL) + """
, fitted AS (SELECT DISTINCT ie.inventory_id, ie.equipment_id FROM inventory_equipment ie
             WHERE ie.equipment_id IN (SELECT equipment_id FROM equipment)
               AND ie.inventory_id IN (SELECT inventory_id FROM inventory))
, car_sets AS (SELECT inventory_id, list_sort(list(equipment_id)) AS members FROM fitted GROUP BY 1)
, grp AS (SELECT members, row_number() OVER (ORDER BY members) AS eq_group_key FROM (SELECT DISTINCT members FROM car_sets))
"""

EQUIPMENT_COMBINATIONS_SQL = _SETS + """
, per_car AS (SELECT inventory_id, count(*) AS n FROM lr WHERE inventory_id IS NOT NULL GROUP BY 1)
SELECT g.eq_group_key, g.members AS equipment_ids, count(*) AS cars, coalesce(sum(pc.n), 0)::BIGINT AS rentals
FROM car_sets cs JOIN grp g ON cs.members = g.members LEFT JOIN per_car pc ON pc.inventory_id = cs.inventory_id
GROUP BY 1, 2"""

CARS_WITH_EQUIPMENT_SQL = """
WITH c AS (SELECT inventory_id, car_id, store_id FROM inventory
           WHERE inventory_id IN (SELECT inventory_id FROM inventory_equipment WHERE equipment_id = 1))
SELECT *, (SELECT count(*) FROM c) AS cars_total FROM c"""

COVID_EQUIPMENT_SQL = _ITEMS + """
, pr AS (SELECT inventory_id, CASE WHEN rental_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-29' THEN 'pre_covid'
                      WHEN rental_date BETWEEN DATE '2020-03-01' AND DATE '2022-06-30' THEN 'covid'
                      WHEN rental_date BETWEEN DATE '2022-07-01' AND DATE '2030-12-31' THEN 'post_covid' END AS period
         FROM lr WHERE inventory_id IS NOT NULL)
SELECT p.equipment_id, pr.period, any_value(e.name) AS name, count(*) AS rentals
FROM pr JOIN pairs p ON p.inventory_id = pr.inventory_id JOIN equipment e ON e.equipment_id = p.equipment_id
WHERE pr.period IS NOT NULL GROUP BY 1, 2"""
