"""Reports on maintenance: cost per year, month, car and brand, duplicates,
and the monthly comparison with rentals.

Every service row counts (credits and double entries included) unless the
report is about the double entries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.columns import norm_text
from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.rental_reports import _yoy
from fleetstar.plans.sql import LATEST_RENTAL, norm, with_ctes
from fleetstar.sources.tables import Sources

COST = "decimal(28,4)"


def _cost(col: str = "service_cost"):
    return F.sum(col).cast(COST).alias("service_cost")


def service_cost_yoy(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Service cost per year with the previous year's cost and the change."""
    src = as_sources(spark, source)
    per_year = src["service"].where(F.col("service_date").isNotNull()).groupBy(
        F.year("service_date").alias("year")
    ).agg(_cost())
    out = _yoy(per_year, "service_cost", "prev_year_cost", COST, "decimal(29,4)")
    return out.select("year", "service_cost", "prev_year_cost", "change", "change_pct")


def service_per_month(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Services, distinct cars and cost per calendar month."""
    src = as_sources(spark, source)
    s = src["service"].where(F.col("service_date").isNotNull())
    return s.groupBy(F.year("service_date").alias("year"), F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("services"), F.count_distinct("inventory_id").alias("cars"), _cost()
    )


def service_per_car(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Services and cost per physical car and month, with its producer as stored."""
    src = as_sources(spark, source)
    s = src["service"].where(F.col("service_date").isNotNull())
    per = s.groupBy("inventory_id", F.year("service_date").alias("year"), F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("services"), _cost()
    )
    cars = model.cars(src).select("inventory_id", "producer")
    out = per.join(cars, "inventory_id", "left")
    return out.select("inventory_id", "year", "month", "producer", "services", "service_cost")


def service_cost_by_brand(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Services and cost per normalised producer, dense-ranked by cost."""
    src = as_sources(spark, source)
    per_car = src["service"].groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"), F.sum("service_cost").alias("c"))
    cars = model.cars(src).select("inventory_id", norm_text("producer").alias("producer"))
    out = per_car.join(cars, "inventory_id", "left").groupBy("producer").agg(
        F.sum("n").cast("bigint").alias("services"), _cost("c")
    )
    # One row per producer: a small, bounded set, so the global ranking window is cheap.
    rank = F.dense_rank().over(Window.orderBy(F.desc("service_cost"))).cast("int")
    return out.withColumn("rank", rank)


def service_duplicate_groups(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Groups of service rows entered twice: same car, normalised type and day."""
    src = as_sources(spark, source)
    s = src["service"].withColumn("service_type", norm_text("service_type"))
    out = s.groupBy("inventory_id", "service_type", "service_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("service_id").alias("first_service_id"),
        F.sum("service_cost").cast(COST).alias("total_cost"),
        F.count_distinct("service_cost").alias("cost_values"),
        F.count_distinct("service_id").alias("_ids"),
    )
    return out.where(F.col("_ids") > 1).drop("_ids")


def rental_vs_service(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per month: rentals (by rental date) next to services and their cost."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("rental_date").isNotNull())
    r = rent.groupBy(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals")
    )
    s = src["service"].where(F.col("service_date").isNotNull())
    s = s.groupBy(F.year("service_date").alias("year"), F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("services"), F.sum("service_cost").alias("c")
    )
    out = r.join(s, ["year", "month"], "full_outer")
    return out.select(
        "year",
        "month",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        F.coalesce("c", F.lit(0)).cast(COST).alias("service_cost"),
    )


def car_age(spark: SparkSession, source: str | Sources, as_of_year: int = 2025) -> DataFrame:
    """Fleet cars (with a catalogue model) per age in years at the report date."""
    src = as_sources(spark, source)
    fleet = model.fleet(src)
    age = (F.lit(as_of_year) - F.col("production_year")).cast("int")
    return fleet.groupBy(age.alias("age")).agg(F.count_distinct("inventory_id").alias("cars"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SERVICE_COST_YOY_SQL = """
WITH y AS (SELECT year(service_date)::INT AS year, CAST(sum(service_cost) AS DECIMAL(28,4)) AS c
           FROM service WHERE service_date IS NOT NULL GROUP BY 1)
SELECT y.year, y.c AS service_cost, p.c AS prev_year_cost, CAST(y.c - coalesce(p.c, 0) AS DECIMAL(29,4)) AS change,
       CASE WHEN p.c IS NULL OR p.c = 0 THEN 0.0 ELSE (y.c - p.c)::DOUBLE / p.c::DOUBLE END AS change_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1"""

SERVICE_PER_MONTH_SQL = """
SELECT year(service_date)::INT AS year, month(service_date)::INT AS month, count(*) AS services,
       count(DISTINCT inventory_id) AS cars, CAST(sum(service_cost) AS DECIMAL(28,4)) AS service_cost
FROM service WHERE service_date IS NOT NULL GROUP BY 1, 2"""

SERVICE_PER_CAR_SQL = """
SELECT s.inventory_id, year(s.service_date)::INT AS year, month(s.service_date)::INT AS month,
       any_value(c.producer) AS producer, count(*) AS services, CAST(sum(s.service_cost) AS DECIMAL(28,4)) AS service_cost
FROM service s LEFT JOIN inventory i ON s.inventory_id = i.inventory_id LEFT JOIN car c ON i.car_id = c.car_id
WHERE s.service_date IS NOT NULL GROUP BY 1, 2, 3"""

SERVICE_COST_BY_BRAND_SQL = f"""
WITH b AS (SELECT {norm('c.producer')} AS producer, count(*) AS services, CAST(sum(s.service_cost) AS DECIMAL(28,4)) AS service_cost
           FROM service s LEFT JOIN inventory i ON s.inventory_id = i.inventory_id LEFT JOIN car c ON i.car_id = c.car_id
           GROUP BY 1)
SELECT *, dense_rank() OVER (ORDER BY service_cost DESC)::INT AS rank FROM b"""

SERVICE_DUPLICATE_GROUPS_SQL = f"""
SELECT inventory_id, {norm('service_type')} AS service_type, service_date, count(*) AS entries,
       min(service_id) AS first_service_id, CAST(sum(service_cost) AS DECIMAL(28,4)) AS total_cost,
       count(DISTINCT service_cost) AS cost_values
FROM service GROUP BY 1, 2, 3 HAVING count(DISTINCT service_id) > 1"""

RENTAL_VS_SERVICE_SQL = with_ctes(LATEST_RENTAL) + """
, r AS (SELECT year(rental_date)::INT AS year, month(rental_date)::INT AS month, count(*) AS rentals
        FROM lr WHERE rental_date IS NOT NULL GROUP BY 1, 2)
, s AS (SELECT year(service_date)::INT AS year, month(service_date)::INT AS month, count(*) AS services,
               sum(service_cost) AS c FROM service WHERE service_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.year, s.year) AS year, coalesce(r.month, s.month) AS month, coalesce(rentals, 0)::BIGINT AS rentals,
       coalesce(services, 0)::BIGINT AS services, CAST(coalesce(c, 0) AS DECIMAL(28,4)) AS service_cost
FROM r FULL OUTER JOIN s ON r.year = s.year AND r.month = s.month"""

CAR_AGE_SQL = """
SELECT (2025 - i.production_year)::INT AS age, count(DISTINCT i.inventory_id) AS cars
FROM inventory i JOIN car c ON i.car_id = c.car_id GROUP BY 1"""
