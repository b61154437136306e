"""How rentals develop over time: trend and season, completeness of recent months, and a forecast per store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import LATEST_RENTAL, with_ctes
from fleetstar.sources.tables import Sources

FIRST_MONTH, LAST_MONTH = dt.date(2018, 1, 1), dt.date(2025, 12, 1)
LAST_KNOWN = dt.date(2026, 2, 1)
FORECAST_START, FORECAST_WEEKS = dt.date(2025, 1, 6), 51


def _months(first: dt.date, last: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))


def _per_store(src: Sources, period: Column, name: str) -> DataFrame:
    """Rentals per home store of the car and period; summed per car before the stores are looked up."""
    per_car = model.rentals(src).groupBy("inventory_id", period.alias(name)).agg(F.count("*").alias("n"))
    homes = src["inventory"].select("inventory_id", "store_id")
    return per_car.join(homes, "inventory_id", "left").groupBy("store_id", name).agg(F.sum("n").alias("rentals"))


def rental_seasonality(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Monthly rentals of the business and of each store as trend, season and rest.

    The trend is a centred average over twelve months; the season of a calendar
    month is what its rentals differ from the trend on average, and the twelve
    seasons add up to nothing.
    """
    src = as_sources(spark, source)
    counted = _per_store(src, F.trunc("rental_date", "month"), "month")
    whole = counted.groupBy("month").agg(F.sum("rentals").alias("rentals"))
    counts = whole.select(F.lit("all").alias("level"), F.lit(-1).cast("bigint").alias("of"), "month", "rentals").unionByName(
        counted.where("store_id IS NOT NULL").select(F.lit("store").alias("level"), F.col("store_id").alias("of"), "month", "rentals")
    )
    series = src["store"].select(F.lit("store").alias("level"), F.col("store_id").alias("of")).distinct()
    series = series.unionByName(spark.range(1).select(F.lit("all").alias("level"), F.lit(-1).cast("bigint").alias("of")))
    rows = series.select("*", _months(FIRST_MONTH, LAST_MONTH).alias("month")).join(counts, ["level", "of", "month"], "left")
    rows = rows.withColumn("rentals", F.coalesce("rentals", F.lit(0)).cast("bigint"))
    # A series has one row a month, so a window over it stays small.
    by_month = Window.partitionBy("level", "of").orderBy("month")
    ends = F.lag("rentals", 6).over(by_month) + F.lead("rentals", 6).over(by_month)
    rows = rows.withColumn("trend", (ends / 2 + F.sum("rentals").over(by_month.rowsBetween(-5, 5))) / 12)
    mean = rows.groupBy("level", "of", F.month("month").alias("m")).agg(F.avg(F.col("rentals") - F.col("trend")).alias("mean"))
    season = mean.withColumn("season", F.col("mean") - F.avg("mean").over(Window.partitionBy("level", "of"))).drop("mean")
    rows = rows.withColumn("m", F.month("month")).join(season, ["level", "of", "m"])
    rest = F.col("rentals") - F.col("trend") - F.col("season")
    return rows.select(
        "level", F.when(F.col("level") == "store", F.col("of")).alias("store_id"), "month", "rentals",
        *[F.round(c, 6).alias(name) for name, c in (("trend", F.col("trend")), ("season", F.col("season")), ("rest", rest))],
    )


def revenue_development(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals and revenue of each month as they were known at the end of this and every later month.

    A rental's state holds from the month it arrived in until the month a newer
    one did.  It is added once where it begins and taken off where it ends, so
    running sums over the months give every month's knowledge without repeating
    a rental for each of them.
    """
    src = as_sources(spark, source)
    cols = [c for c in src["rental"].columns if c != "rental_id"]
    rank = F.struct(F.col("technical_timestamp"), F.col("return_date").isNotNull().alias("_returned"), *[F.col(c).alias(f"_{c}") for c in cols])
    arrived = F.trunc("technical_timestamp", "month").alias("known_month")
    states = src["rental"].where("rental_id IS NOT NULL").groupBy("rental_id", arrived).agg(F.max(rank).alias("s"))
    states = states.withColumn("until", F.lead("known_month").over(Window.partitionBy("rental_id").orderBy("known_month")))
    moves = F.explode(F.array(F.struct(F.col("known_month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    moved = states.select(F.trunc("s._rental_date", "month").alias("rental_month"), "s", moves.alias("move")).where("move.at IS NOT NULL")
    sign = F.col("move.sign")
    # What was known before a rental's month began counts from that month on.
    moved = moved.groupBy("rental_month", F.greatest("move.at", "rental_month").alias("known_month")).agg(
        F.sum(sign).alias("rentals"), F.sum(sign * F.col("s._rental_rate")).alias("revenue"), F.sum(F.when(F.col("s._return_date").isNull(), sign)).alias("open_rentals")
    )
    grid = spark.range(1).select(_months(FIRST_MONTH, LAST_MONTH).alias("rental_month"))
    known = F.explode(F.sequence("rental_month", F.lit(LAST_KNOWN), F.expr("interval 1 month")))
    rows = grid.select("rental_month", known.alias("known_month")).join(moved, ["rental_month", "known_month"], "left")
    so_far = Window.partitionBy("rental_month").orderBy("known_month")
    rows = rows.select(
        "rental_month", "known_month",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in (("rentals", "bigint"), ("revenue", "decimal(22,2)"), ("open_rentals", "bigint"))],
    )
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("double")
    return rows.withColumn("completeness", F.when(final != 0, F.col("revenue").cast("double") / final))


def forecast_rentals(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Weekly rentals expected per store in the year from ``FORECAST_START``, beside what came and the year before.

    Each store's weekly level over the last year is spread over the weeks by the
    season of the whole business, which is the average of all earlier years and
    of the weeks around.  Nothing dated later takes part.
    """
    src = as_sources(spark, source)
    week = F.trunc("rental_date", "week")
    # Summed per store and week: one small row each from here on.
    counts = _per_store(src, week, "week_start").where("store_id IS NOT NULL AND week_start IS NOT NULL")
    start = F.lit(FORECAST_START)
    past = counts.where((F.col("week_start") < start) & (F.col("week_start") >= F.lit(FIRST_MONTH)))
    level = past.where(F.col("week_start") >= F.date_sub(start, 364)).groupBy("store_id").agg((F.sum("rentals") / 52).alias("level"))
    # Weeks are numbered backwards from the start, so that equal numbers lie 364 days apart.
    number = F.pmod(F.datediff("week_start", start) / 7, F.lit(52)).cast("int")
    around = F.explode(F.array(*[F.pmod(number + k, F.lit(52)) for k in range(-2, 3)])).alias("week")
    season = past.select(around, "rentals").groupBy("week").agg(F.sum("rentals").alias("_sum"))
    season = season.withColumn("factor", F.col("_sum") * 52 / F.sum("_sum").over(Window.partitionBy(F.lit(1)))).drop("_sum")
    weeks = F.explode(F.sequence(start, F.date_add(start, 7 * (FORECAST_WEEKS - 1)), F.expr("interval 7 days")))
    rows = src["store"].select("store_id").distinct().select("store_id", weeks.alias("week_start"))
    now, year_before = counts.select("store_id", "week_start", "rentals"), counts.select("store_id", F.date_add("week_start", 364).alias("week_start"), F.col("rentals").alias("baseline"))
    rows = rows.join(now, ["store_id", "week_start"], "left").join(year_before, ["store_id", "week_start"], "left").join(level, "store_id", "left")
    rows = rows.withColumn("week", number).join(F.broadcast(season), "week", "left")
    return rows.select(
        "store_id", "week_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rentals", "baseline")],
        F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

RENTAL_SEASONALITY_SQL = with_ctes(LATEST_RENTAL) + """
, m AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month)
, s AS (SELECT 'all' AS level, NULL::BIGINT AS store_id UNION ALL SELECT 'store', store_id FROM store)
, c AS (SELECT s.level, s.store_id, m.month, coalesce(any_value(x.n), 0) AS rentals FROM s CROSS JOIN m LEFT JOIN (
          SELECT 'all' AS level, NULL::BIGINT AS store_id, date_trunc('month', rental_date)::DATE AS month, count(*) AS n FROM lr GROUP BY 3
          UNION ALL SELECT 'store', i.store_id, date_trunc('month', rental_date)::DATE, count(*) FROM lr JOIN inventory i USING (inventory_id) GROUP BY 2, 3) x
        ON x.level = s.level AND x.store_id IS NOT DISTINCT FROM s.store_id AND x.month = m.month GROUP BY 1, 2, 3)
, t AS (SELECT *, (lag(rentals, 6) OVER w + lead(rentals, 6) OVER w
                   + 2 * sum(rentals) OVER (PARTITION BY level, store_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) / 24.0::DOUBLE AS trend
        FROM c WINDOW w AS (PARTITION BY level, store_id ORDER BY month))
, a AS (SELECT level, store_id, month(month) AS m, avg(rentals - trend) AS mean FROM t GROUP BY 1, 2, 3)
, z AS (SELECT level, store_id, m, mean - avg(mean) OVER (PARTITION BY level, store_id) AS season FROM a)
SELECT t.level, t.store_id, t.month, t.rentals, round(t.trend, 6) AS trend, round(z.season, 6) AS season, round(t.rentals - t.trend - z.season, 6) AS rest
FROM t JOIN z ON t.level = z.level AND t.store_id IS NOT DISTINCT FROM z.store_id AND month(t.month) = z.m"""

# For each known month, the current rentals among the rows that had arrived by its end.
REVENUE_DEVELOPMENT_SQL = """
WITH k AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS known_month)
, r AS (SELECT k.known_month, x.* FROM k JOIN (SELECT DISTINCT * FROM rental WHERE rental_id IS NOT NULL) x ON x.technical_timestamp < k.known_month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY known_month, rental_id ORDER BY technical_timestamp DESC, (return_date IS NOT NULL) DESC,
          rental_rate DESC NULLS LAST, customer_id DESC NULLS LAST, inventory_id DESC NULLS LAST, staff_id DESC NULLS LAST, rental_date DESC NULLS LAST,
          return_date DESC NULLS LAST, payment_deadline DESC NULLS LAST, create_date DESC NULLS LAST) = 1)
, c AS (SELECT m.known_month AS rental_month, k.known_month, count(r.rental_id) AS rentals, coalesce(sum(r.rental_rate), 0) AS revenue,
               count(r.rental_id) FILTER (WHERE r.return_date IS NULL) AS open_rentals
        FROM k m JOIN k ON m.known_month <= k.known_month AND m.known_month < DATE '2026-01-01'
        LEFT JOIN r ON r.known_month = k.known_month AND date_trunc('month', r.rental_date) = m.known_month GROUP BY 1, 2)
SELECT c.*, c.revenue::DOUBLE / nullif(l.revenue, 0)::DOUBLE AS completeness
FROM c JOIN c l ON l.rental_month = c.rental_month AND l.known_month = DATE '2026-02-01'"""
