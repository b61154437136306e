"""The calendar table and what happened on each of its days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.latest import latest_payments
from fleetstar.plans import loads, model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import LATEST_PAYMENT, LATEST_RENTAL, with_ctes
from fleetstar.plans.storage import read_or_empty, workspace
from fleetstar.sources.tables import Sources


def extend_calendar(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """Add those of ``days`` to the calendar table at ``path`` that it lacks, and return the table."""
    stored = read_or_empty(spark, path, days.schema)
    missing = days.join(stored.select("date"), "date", "left_anti").select(*days.columns)
    missing.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(days.schema).parquet(path)


def calendar_activity(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Load the calendar; every day with its attributes, pick-ups, returns, deadlines, payments and services."""
    src = as_sources(spark, source)
    calendar = extend_calendar(spark, workspace(spark, "dim_date"), loads.build_dim_date(spark))
    kinds = {"pickups": "rental_date", "returns": "return_date", "deadlines": "payment_deadline"}
    happened = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("date")) for k, c in kinds.items()]))
    events = (
        model.rentals(src).select(happened.alias("e")).select("e.kind", "e.date")
        .unionByName(latest_payments(src["payment"]).select(F.lit("payments").alias("kind"), F.col("payment_date").alias("date")))
        .unionByName(src["service"].select(F.lit("services").alias("kind"), F.col("service_date").alias("date")))
    )
    names = [*kinds, "payments", "services"]
    per_day = events.where(F.col("date").isNotNull()).groupBy("date").agg(*[F.count(F.when(F.col("kind") == n, 1)).alias(n) for n in names])
    return calendar.join(per_day, "date", "left").select(
        "date", "date_key", "day_of_week", F.col("day_name").alias("day_of_week_name"), "day_of_month", "week_of_year", "month", "month_name",
        "quarter", "year", "is_weekend", "is_pre_covid", "is_covid", "is_post_covid", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names],
    )


CALENDAR_ACTIVITY_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
, e AS (SELECT 1 AS k, rental_date AS d FROM lr UNION ALL SELECT 2, return_date FROM lr UNION ALL SELECT 3, payment_deadline FROM lr
        UNION ALL SELECT 4, payment_date FROM lp UNION ALL SELECT 5, service_date FROM service)
, c AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS date)
SELECT date, strftime(date, '%Y%m%d')::INT AS date_key, isodow(date)::INT AS day_of_week, dayname(date) AS day_of_week_name, day(date)::INT AS day_of_month,
       weekofyear(date)::INT AS week_of_year, month(date)::INT AS month, monthname(date) AS month_name, quarter(date)::INT AS quarter, year(date)::INT AS year,
       isodow(date) >= 6 AS is_weekend, date < DATE '2020-03-01' AS is_pre_covid, date BETWEEN DATE '2020-03-01' AND DATE '2022-06-30' AS is_covid,
       date > DATE '2022-06-30' AS is_post_covid, count(*) FILTER (k = 1) AS pickups, count(*) FILTER (k = 2) AS returns,
       count(*) FILTER (k = 3) AS deadlines, count(*) FILTER (k = 4) AS payments, count(*) FILTER (k = 5) AS services
FROM c LEFT JOIN e ON e.d = c.date GROUP BY date"""
