"""Distinct customers of any period from stored daily summaries.

A theta sketch keeps a sample of hashed customers of fixed size.  Sketches of days
merge into those of any period and can be intersected, so questions about periods
never read the rentals again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.storage import workspace
from fleetstar.plans.trend_reports import FIRST_MONTH, LAST_MONTH
from fleetstar.sources.tables import Sources

#: A sketch keeps up to 2 to this power of customers: exact below, 0.6% standard error above.
PRECISION = 15


def daily_sketches(src: Sources) -> DataFrame:
    """One row per rental date: ``day`` and the ``sketch`` of its customers."""
    pairs = model.rentals(src).where("customer_id IS NOT NULL AND rental_date IS NOT NULL").select(F.col("rental_date").alias("day"), "customer_id")
    # Repeated rentals of a customer on a day go before the sketch is built.
    return pairs.distinct().groupBy("day").agg(F.theta_sketch_agg("customer_id", PRECISION).alias("sketch"))


def merged_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """The daily sketches merged per ``period``."""
    return sketches.groupBy(period.alias("period")).agg(F.theta_union_agg("sketch", PRECISION).alias("sketch"))


def approx_customer_overlap(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Store a sketch a day, then estimate the customers of every two months and those they have in common."""
    folder = workspace(spark, "customer-sketches")
    daily_sketches(as_sources(spark, source)).write.mode("errorifexists").parquet(folder)
    days = spark.read.schema("day date, sketch binary").parquet(folder)
    days = days.where(F.col("day").between(F.lit(FIRST_MONTH), F.last_day(F.lit(LAST_MONTH))))
    months = merged_sketches(days, F.trunc("day", "month")).withColumn("n", F.theta_sketch_estimate("sketch"))
    a, b = (months.select(F.col("period").alias(f"month_{x}"), F.col("n").alias(f"customers_{x}"), F.col("sketch").alias(f"_{x}")) for x in "ab")
    common = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    # One row a month on each side.
    return a.join(b, F.col("month_a") < F.col("month_b")).select("month_a", "month_b", "customers_a", "customers_b", common.alias("common"))
