"""Reports on customers: age, origin, the version valid at rental time and
profiles across the pandemic periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import age_at, covid_period, norm_text
from fleetstar.operators.latest import latest_renters
from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import HISTORY, LATEST_RENTAL, LATEST_RENTER, PLACE, RENTAL_VERSION, norm, with_ctes
from fleetstar.sources.tables import Sources

AS_OF = dt.date(2025, 12, 31)


def customer_age(spark: SparkSession, source: str | Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per age (current row of each customer; null age kept)."""
    cur = latest_renters(as_sources(spark, source)["renter"])
    return cur.groupBy(age_at("birth_date", as_of).alias("age")).agg(F.count(F.lit(1)).alias("customers"))


def customer_origin(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Customers per normalised home city and country of their current row."""
    src = as_sources(spark, source)
    cur = model.current_customers(src)
    return cur.groupBy(norm_text("city").alias("city"), norm_text("country").alias("country")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def temporal_customer_lookup(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Every rental with the customer version (city, country) valid on its date."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "customer_id", "rental_date")
    out = model.rentals_with_customer_version(src, rent, columns=("city", "country"))
    return out.select(
        "rental_id", "customer_id", "rental_date", F.col("version").cast("int").alias("customer_version"),
        "city", "country",
    )


def covid_profile(spark: SparkSession, source: str | Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Per pandemic period and home city/country (valid version): customers, rentals, mean age."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "customer_id", "rental_date")
    rent = rent.withColumn("period", covid_period("rental_date")).where(F.col("period").isNotNull())
    known = src["renter"].select("customer_id").distinct()
    rent = rent.join(known, "customer_id", "left_semi")
    versioned = model.rentals_with_customer_version(src, rent)
    versioned = versioned.withColumn("age", age_at("birth_date", as_of))
    # Age is averaged over distinct customers: one row per (group, customer) first.
    per_customer = versioned.groupBy("period", "city", "country", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("age").alias("age")
    )
    return per_customer.groupBy("period", "city", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").cast("bigint").alias("rentals"),
        F.avg("age").cast("double").alias("avg_age"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_AGE_SQL = with_ctes(LATEST_RENTER) + """
SELECT (2025 - year(birth_date))::INT AS age, count(*) AS customers FROM lc GROUP BY 1"""

CUSTOMER_ORIGIN_SQL = with_ctes(LATEST_RENTER, PLACE) + f"""
SELECT {norm('p.city')} AS city, {norm('p.country')} AS country, count(*) AS customers
FROM lc LEFT JOIN place p ON lc.address_id = p.address_id GROUP BY 1, 2"""

TEMPORAL_CUSTOMER_LOOKUP_SQL = with_ctes(LATEST_RENTAL, PLACE, HISTORY, RENTAL_VERSION) + """
SELECT rental_id, customer_id, rental_date, customer_version, city, country FROM rvx"""

COVID_PROFILE_SQL = with_ctes(LATEST_RENTAL, PLACE, HISTORY, RENTAL_VERSION) + """
, p AS (SELECT *, CASE WHEN rental_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-29' THEN 'pre_covid'
                      WHEN rental_date BETWEEN DATE '2020-03-01' AND DATE '2022-06-30' THEN 'covid'
                      WHEN rental_date BETWEEN DATE '2022-07-01' AND DATE '2030-12-31' THEN 'post_covid' END AS period
        FROM rvx WHERE customer_id IN (SELECT customer_id FROM renter))
, pc AS (SELECT period, city, country, customer_id, count(*) AS n, max(2025 - year(birth_date)) AS age
         FROM p WHERE period IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT period, city, country, count(*) AS customers, sum(n)::BIGINT AS rentals, avg(age)::DOUBLE AS avg_age
FROM pc GROUP BY 1, 2, 3"""
