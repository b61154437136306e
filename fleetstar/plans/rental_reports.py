"""Business reports over rentals: where, what, when and how long.

Every report starts from the current state of each rental (one row per
rental_id), pre-aggregates on the executors and joins the small catalogue
lookups afterwards, so the shuffles carry aggregates rather than rental rows.
Revenue is the sum of ``rental_rate`` (nulls ignored).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.columns import (
    CALENDAR_END,
    CALENDAR_START,
    covid_period,
    days_between,
    norm_text,
)
from fleetstar.operators.keys import assign_keys
from fleetstar.plans import model
from fleetstar.plans.loads import build_car_profit
from fleetstar.plans.common import as_sources, one_row, zero_if_null
from fleetstar.plans.fleet_reports import rented_spans, unchanged_spans
from fleetstar.plans.sql import CAR_STORE, LATEST_RENTAL, PLACE, norm, with_ctes
from fleetstar.plans.storage import days_to_write, spread, workspace
from fleetstar.sources.tables import Sources

REVENUE = "decimal(22,2)"


def _revenue(col: str = "rental_rate"):
    return F.sum(col).cast(REVENUE).alias("revenue")


def _duration():
    return days_between("return_date", "rental_date")


def _per_car(src: Sources) -> DataFrame:
    """Rentals and their rates per car, so that joins meet one row per car."""
    return model.rentals(src).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"), F.sum("rental_rate").alias("rental_rate"))


def _totals() -> tuple[Column, Column]:
    """Rentals and revenue of rows that hold these sums already."""
    return F.sum("rentals").alias("rentals"), _revenue()


def rentals_by_store_city(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals and revenue by the (normalised) city and country of the car's home store."""
    src = as_sources(spark, source)
    rent = model.rental_store_city(src, _per_car(src))
    return rent.groupBy(norm_text("city").alias("city"), norm_text("country").alias("country")).agg(
        *_totals()
    )


def rentals_by_producer(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals, revenue and distinct cars rented per normalised car producer."""
    src = as_sources(spark, source)
    rent = model.rental_cars(src, _per_car(src))
    return rent.groupBy(norm_text("producer").alias("producer")).agg(
        *_totals(), F.count("inventory_id").alias("cars")
    )


def avg_duration(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Mean length of returned rentals per catalogue model and overall (car_id null)."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("return_date").isNotNull() & F.col("rental_date").isNotNull())
    rent = rent.select("inventory_id", _duration().alias("d"))
    per_car_in = rent.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("s"))
    known = model.fleet(src).select("inventory_id", "car_id", "producer", "model")
    per_model = (
        per_car_in.join(known, "inventory_id")
        .groupBy("car_id", "producer", "model")
        .agg(F.sum("n").alias("returned"), (F.sum("s") / F.sum("n")).cast("double").alias("avg_duration"))
    )
    overall = rent.agg(F.count(F.lit(1)).alias("returned"), F.avg("d").cast("double").alias("avg_duration"))
    overall = overall.where(F.col("returned") > 0).select(
        F.lit(None).cast("bigint").alias("car_id"),
        F.lit(None).cast("string").alias("producer"),
        F.lit(None).cast("string").alias("model"),
        "returned",
        "avg_duration",
    )
    return per_model.unionByName(overall)


def returning_customers(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Known customers with more than two rentals, with first and last rental date."""
    src = as_sources(spark, source)
    per = (
        model.rentals(src)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.min("rental_date").alias("first_rental_date"),
            F.max("rental_date").alias("last_rental_date"),
        )
        .where(F.col("rentals") > 2)
    )
    return per.join(src["renter"].select("customer_id"), "customer_id", "left_semi")


def _yoy(per_year: DataFrame, value: str, prev: str, dtype: str, change_type: str) -> DataFrame:
    prior = per_year.select((F.col("year") + 1).alias("year"), F.col(value).alias(prev))
    out = per_year.join(prior, "year", "left")
    change = (F.col(value) - F.coalesce(F.col(prev), F.lit(0).cast(dtype))).cast(change_type)
    pct = F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(0.0)).otherwise(
        change.cast("double") / F.col(prev).cast("double")
    )
    return out.withColumn("change", change).withColumn("change_pct", pct.cast("double"))


def revenue_yoy(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Revenue per year of rental date, the previous year's revenue and the change."""
    src = as_sources(spark, source)
    per_year = (
        model.rentals(src)
        .where(F.col("rental_date").isNotNull())
        .groupBy(F.year("rental_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rentals"), _revenue())
    )
    out = _yoy(per_year, "revenue", "prev_year_revenue", REVENUE, "decimal(23,2)")
    return out.select("year", "rentals", "revenue", "prev_year_revenue", "change", "change_pct")


def revenue_by_store(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals, revenue and distinct cars per home store (null when unknown)."""
    src = as_sources(spark, source)
    rent = model.rental_stores(src, _per_car(src))
    return rent.groupBy("store_id").agg(
        *_totals(), F.count("inventory_id").alias("cars")
    )


def store_ranking(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Every store ranked by revenue and by rentals (dense ranks, 1 = best)."""
    src = as_sources(spark, source)
    per = revenue_by_store(spark, src).select("store_id", "rentals", "revenue")
    stores = src["store"].select("store_id").distinct()
    out = stores.join(per, "store_id", "left").select(
        "store_id", zero_if_null("rentals", "bigint").alias("rentals"), zero_if_null("revenue", REVENUE).alias("revenue")
    )
    # The store list is a fixed catalogue, so the unpartitioned ranking window is bounded.
    return out.withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.desc("revenue")))).withColumn(
        "rentals_rank", F.dense_rank().over(Window.orderBy(F.desc("rentals")))
    )


def rental_trend(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals and revenue by month with quarter, year and grand-total subtotals."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("rental_date").isNotNull())
    # Subtotals are made of months, not of single rentals.
    months = rent.groupBy(
        F.year("rental_date").alias("year"), F.quarter("rental_date").alias("quarter"), F.month("rental_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("rentals"), F.sum("rental_rate").alias("rental_rate"))
    out = months.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_g"), *_totals()
    )
    level = (
        F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 3, "year").otherwise("total")
    )
    return out.select(level.alias("level"), "year", "quarter", "month", "rentals", "revenue")


def geo_rollup(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals and revenue drilled country -> city -> home store, with subtotals."""
    src = as_sources(spark, source)
    rent = model.rental_store_city(src, _per_car(src))
    out = rent.rollup("country", "city", "store_id").agg(
        F.grouping_id().alias("_g"), *_totals()
    )
    level = (
        F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "city").when(F.col("_g") == 3, "country").otherwise("total")
    )
    return out.select(level.alias("level"), "country", "city", "store_id", "rentals", "revenue")


def weekend_pattern(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals, revenue and mean length for weekend and weekday pick-ups."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("rental_date").isNotNull())
    return rent.groupBy(F.dayofweek("rental_date").isin(1, 7).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("rentals"), _revenue(), F.avg(_duration()).cast("double").alias("avg_duration")
    )


def typical_rental(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Total revenue, mean length and rate, and the most rented producer."""
    src = as_sources(spark, source)
    per_car = model.rentals(src).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rental_rate").cast(REVENUE).alias("revenue"),
        F.count("rental_rate").alias("rated"),
        F.sum(_duration()).alias("days"),
        F.count(_duration()).alias("returned"),
    )
    totals = per_car.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rentals"),
        F.sum("revenue").cast(REVENUE).alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("rated")).alias("avg_rate"),
        F.try_divide(F.sum("days").cast("double"), F.sum("returned")).alias("avg_duration"),
    )
    per_producer = (
        model.rental_cars(src, per_car.select("inventory_id", "n"))
        .select(norm_text("producer").alias("p"), "n")
        .where(F.col("p").isNotNull())
        .groupBy("p")
        .agg(F.sum("n").alias("n"))
    )
    # Most rentals first; equal counts go to the alphabetically smallest producer.
    modal = per_producer.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("p").alias("p"))).alias("m")).select(
        F.col("m.p").alias("modal_producer")
    )
    return one_row(totals, modal).select("rentals", "total_revenue", "avg_rate", "avg_duration", "modal_producer")


def car_availability(spark: SparkSession, source: str | Sources, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Fleet size, cars out on rent on ``as_of`` (returned that day counts) and cars available."""
    src = as_sources(spark, source)
    d = F.lit(as_of)
    out_on = (
        model.rentals(src)
        .where((F.col("rental_date") <= d) & (F.col("return_date").isNull() | (F.col("return_date") >= d)))
        .select("inventory_id")
        .distinct()
        .withColumn("_rented", F.lit(1))
    )
    fleet = model.fleet(src).select("inventory_id").join(out_on, "inventory_id", "left")
    agg = fleet.agg(F.count(F.lit(1)).alias("total_cars"), F.count("_rented").alias("rented_cars"))
    return agg.select(
        d.alias("as_of"), "total_cars", "rented_cars", (F.col("total_cars") - F.col("rented_cars")).alias("available_cars")
    )


def _rentals_per_car(src: Sources) -> DataFrame:
    return (
        model.rentals(src)
        .where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("car_rentals"))
    )


def least_rented(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Cars, rentals and never-rented cars per producer and per fuel type."""
    src = as_sources(spark, source)
    cars = model.cars(src).select("inventory_id", norm_text("producer").alias("producer"), norm_text("fuel_type").alias("fuel_type"))
    cars = cars.join(_rentals_per_car(src), "inventory_id", "left")
    dims = F.array(
        F.struct(F.lit("producer").alias("dimension"), F.col("producer").alias("value")),
        F.struct(F.lit("fuel_type").alias("dimension"), F.col("fuel_type").alias("value")),
    )
    stacked = cars.select(F.explode(dims).alias("_d"), F.coalesce("car_rentals", F.lit(0)).alias("n"))
    return stacked.groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("cars"),
        F.sum("n").cast("bigint").alias("rentals"),
        F.count(F.when(F.col("n") == 0, 1)).alias("never_rented"),
    )


def fuel_distribution(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Cars, fleet share and rentals per normalised fuel type."""
    src = as_sources(spark, source)
    cars = src["inventory"].select("inventory_id", norm_text("fuel_type").alias("fuel_type"))
    cars = cars.join(_rentals_per_car(src), "inventory_id", "left")
    per = cars.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("cars"), F.coalesce(F.sum("car_rentals"), F.lit(0)).cast("bigint").alias("rentals")
    )
    # One row per fuel type: a handful of rows, so the global window is cheap.
    share = (F.col("cars") / F.sum("cars").over(Window.partitionBy())).cast("double")
    return per.select("fuel_type", "cars", share.alias("share"), "rentals")


def customer_segments(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Every known customer's rentals and revenue, segmented vip/frequent/occasional/inactive."""
    src = as_sources(spark, source)
    per = (
        model.rentals(src)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rental_rate").alias("rev"))
    )
    customers = src["renter"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    out = customers.join(per, "customer_id", "left").select(
        "customer_id", zero_if_null("n", "bigint").alias("rentals"), zero_if_null("rev", REVENUE).alias("revenue")
    )
    segment = (
        F.when(F.col("rentals") >= 10, "vip")
        .when(F.col("rentals") >= 3, "frequent")
        .when(F.col("rentals") >= 1, "occasional")
        .otherwise("inactive")
    )
    return out.withColumn("segment", segment)


def double_bookings(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals that began while the same car was still out, or its return was never recorded.

    ``clashes`` counts the earlier rentals of the car that were not back by the
    pick-up: those begun before, less those returned by that day.  Both counts
    run along the car's calendar, so no rental is paired with another.
    ``free_from`` is when the last of them came back, null while one is open.
    """
    rent = model.rentals(as_sources(spark, source)).select("rental_id", "inventory_id", "rental_date", "return_date")
    rent = rent.where("rental_date IS NOT NULL AND inventory_id IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)")
    car = Window.partitionBy("inventory_id")
    begun = car.orderBy("rental_date", "rental_id").rowsBetween(Window.unboundedPreceding, -1)
    # A rental back on its own day is returned by then, but only those of smaller id came earlier.
    same_day = Window.partitionBy("inventory_id", "rental_date").orderBy(F.desc("rental_id")).rowsBetween(Window.unboundedPreceding, 0)
    starts = rent.select(
        "*", F.count(F.lit(1)).over(begun).alias("earlier"), F.max("return_date").over(begun).alias("last_return"),
        F.count(F.when(F.col("return_date").isNull(), 1)).over(begun).alias("open"),
        F.count(F.when(F.col("return_date") == F.col("rental_date"), 1)).over(same_day).alias("not_earlier"),
        F.col("rental_date").alias("day"), F.lit(1).alias("starts"),
    )
    ends = rent.where("return_date IS NOT NULL").select("inventory_id", F.col("return_date").alias("day"), F.lit(0).alias("starts"))
    returned = F.count(F.when(F.col("starts") == 0, 1)).over(car.orderBy("day", "starts"))
    rows = starts.unionByName(ends, allowMissingColumns=True).withColumn("returned", returned).where("starts = 1")
    clashes = F.col("earlier") - (F.col("returned") - F.col("not_earlier"))
    free_from = F.when(F.col("open") == 0, F.col("last_return"))
    return rows.select("rental_id", "inventory_id", "rental_date", clashes.alias("clashes"), free_from.alias("free_from")).where("clashes > 0")


def approx_distinct_renters_by_month(spark: SparkSession, source: str | Sources, log_entries: int = 14) -> DataFrame:
    """Distinct renting customers per month by theta sketch, with the exact number of rentals.

    A sketch of 2**``log_entries`` entries is exact up to that many customers and
    about 1% off beyond.  Rentals without a customer count as rentals; months
    without any customer are left out.
    """
    rent = model.rentals(as_sources(spark, source)).where(F.col("rental_date").isNotNull())
    months = rent.groupBy(F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("rentals"),
    )
    return months.where(F.col("customers") > 0)


def approx_rental_duration_quantiles(spark: SparkSession, source: str | Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate 25/50/75/90/99th percentile of rental length per normalised producer."""
    src = as_sources(spark, source)
    rent = model.rentals(src).where(F.col("return_date").isNotNull() & F.col("rental_date").isNotNull())
    rent = model.rental_cars(src, rent.select("rental_id", "inventory_id", _duration().alias("d")))
    rent = rent.where(F.col("d") >= 0)
    qs = F.percentile_approx("d", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    out = rent.groupBy(norm_text("producer").alias("producer")).agg(F.count(F.lit(1)).alias("returned"), qs.alias("q"))
    return out.select(
        "producer", "returned", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])]
    )


def cars_on_rent(src: Sources, as_of: dt.date) -> DataFrame:
    """Every car's active rentals from ``first`` to ``last`` day, where it has any, with its store."""
    periods = unchanged_spans(rented_spans(src, as_of).withColumn("active_rentals", F.lit(1)), ["active_rentals"]).where("active_rentals > 0")
    return periods.join(src["inventory"].select("inventory_id", "store_id"), "inventory_id", "left")


SNAPSHOT_COLUMNS = ("snapshot_date", "inventory_id", "active_rentals", "store_id")


def daily_car_status_snapshot(spark: SparkSession, source: str | Sources, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One row per (day, car) out on rent, with overlapping rentals counted."""
    periods = cars_on_rent(as_sources(spark, source), as_of)
    return periods.withColumn("snapshot_date", F.explode(F.sequence("first", "last"))).select(*SNAPSHOT_COLUMNS)


def write_daily_car_status_snapshot(snapshot: DataFrame, path: str, replace_days: bool = True, laid_out: bool = False) -> None:
    """Write the snapshot partitioned by day.

    With ``replace_days`` the write refreshes an existing snapshot, replacing
    only the days present; without it the target must not exist yet and the
    days are written in place, skipping the per-day staging and renames of a
    dynamic overwrite.  A day's rows are spread over several tasks when the
    shuffle partitions allow it, so a large fleet's day is not written by one
    task; rows that are ``laid_out`` for the write stay in their tasks.
    """
    rows = snapshot if laid_out else spread(snapshot, "snapshot_date", "inventory_id", 365 * 8)
    writer = rows.write.partitionBy("snapshot_date")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def out_of_range_dates(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals with impossible dates, one row per (rental, issue)."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "rental_date", "return_date", "payment_deadline")
    lo, hi = F.lit(CALENDAR_START), F.lit(CALENDAR_END)
    checks = [
        ("rental_date_out_of_range", (F.col("rental_date") < lo) | (F.col("rental_date") > hi)),
        ("return_date_out_of_range", (F.col("return_date") < lo) | (F.col("return_date") > hi)),
        ("return_before_rental", F.col("return_date") < F.col("rental_date")),
        ("deadline_before_rental", F.col("payment_deadline") < F.col("rental_date")),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return rent.select("rental_id", F.explode(issues).alias("issue"), "rental_date", "return_date", "payment_deadline")


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", covid_period("rental_date"))


PERIOD_COUNTS = {p: f"{p}_rentals" for p in ("pre_covid", "covid", "post_covid")}


def _periods_per_car(src: Sources) -> DataFrame:
    """Rentals of each car in each pandemic period, so that joins meet one row per car."""
    rent = _with_period(model.rentals(src).select("rental_id", "inventory_id", "rental_date")).where(F.col("period").isNotNull())
    return rent.groupBy("inventory_id").agg(*[F.count(F.when(F.col("period") == p, 1)).alias(c) for p, c in PERIOD_COUNTS.items()])


def _period_sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in PERIOD_COUNTS.values()]


def covid_rentals(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals before, during and after the pandemic, impact and recovery."""
    src = as_sources(spark, source)
    rent = _with_period(model.rentals(src).select("rental_id", "rental_date"))
    agg = rent.agg(
        *[F.count(F.when(F.col("period") == p, 1)).alias(p) for p in ("pre_covid", "covid", "post_covid")],
        F.count(F.when(F.col("period").isNull(), 1)).alias("no_period"),
    )
    return agg.select(
        "pre_covid",
        "covid",
        "post_covid",
        (F.col("covid") - F.col("pre_covid")).alias("covid_impact"),
        (F.col("post_covid") - F.col("covid")).alias("covid_recovery"),
        "no_period",
    )


def covid_by_producer(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals per normalised producer in each pandemic period."""
    src = as_sources(spark, source)
    rent = _periods_per_car(src)
    rent = model.rental_cars(src, rent)
    return rent.groupBy(norm_text("producer").alias("producer")).agg(*_period_sums())


def covid_by_city(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals per normalised home-store city and country in each pandemic period."""
    src = as_sources(spark, source)
    rent = _periods_per_car(src)
    rent = model.rental_store_city(src, rent)
    return rent.groupBy(norm_text("city").alias("city"), norm_text("country").alias("country")).agg(*_period_sums())


def covid_customers(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Distinct renting customers and rentals per pandemic period."""
    src = as_sources(spark, source)
    rent = _with_period(model.rentals(src).select("rental_id", "customer_id", "rental_date")).where(F.col("period").isNotNull())
    return rent.groupBy("period").agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rentals"))


def daily_car_status_snapshot_table(spark: SparkSession, source: str | Sources, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Write the daily snapshot partitioned by day in a fresh folder and read it back."""
    path = workspace(spark, "daily_car_status")
    periods = cars_on_rent(as_sources(spark, source), as_of)
    days = days_to_write(periods, workspace(spark, "cars_on_rent")).select(*SNAPSHOT_COLUMNS)
    write_daily_car_status_snapshot(days, path, replace_days=False, laid_out=True)
    return spark.read.schema(days.schema).parquet(path).select(*SNAPSHOT_COLUMNS)


def car_profit_ranking(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Cars with a known net profit, numbered 1..n by profit (ties by inventory_id).

    The numbering is distributed (range partitioning plus per-partition
    offsets), so the whole fleet is never pulled into one task.
    """
    src = as_sources(spark, source)
    profit = build_car_profit(src).where(F.col("net_profit").isNotNull()).select("inventory_id", "net_profit")
    profit = profit.withColumn("_neg", -F.col("net_profit"))
    ranked = assign_keys(profit, ["_neg", "inventory_id"], "rank")
    car = model.cars(src).select("inventory_id", "producer", "model")
    out = ranked.join(car, "inventory_id", "left")
    return out.select("inventory_id", "producer", "model", "net_profit", F.col("rank").cast("int"))


def revenue_reconcile(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Total revenue from the rental detail against the per-car pre-aggregate."""
    src = as_sources(spark, source)
    per_car = model.rentals(src).groupBy("inventory_id").agg(F.sum("rental_rate").alias("revenue"), F.count(F.lit(1)).alias("n"))
    known = src["inventory"].select(F.col("inventory_id").alias("_ki"))
    detail = per_car.join(known, F.col("inventory_id") == F.col("_ki"), "left").agg(
        F.sum("revenue").cast(REVENUE).alias("detail_revenue"),
        F.coalesce(F.sum(F.when(F.col("_ki").isNull(), F.col("n"))), F.lit(0)).alias("unmatched_rentals"),
    )
    pre = build_car_profit(src).agg(F.sum("total_revenue").cast(REVENUE).alias("preaggregate_revenue"))
    out = one_row(detail, pre)
    diff = (F.coalesce("detail_revenue", F.lit(0)) - F.coalesce("preaggregate_revenue", F.lit(0))).cast("decimal(23,2)")
    return out.select(
        "detail_revenue", "preaggregate_revenue", diff.alias("difference"), (diff == 0).alias("agree"), "unmatched_rentals"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LR = with_ctes(LATEST_RENTAL)
_LR_STORE = with_ctes(LATEST_RENTAL, PLACE, CAR_STORE)

RENTALS_BY_STORE_CITY_SQL = _LR_STORE + f"""
SELECT {norm('cs.city')} AS city, {norm('cs.country')} AS country, count(*) AS rentals,
       CAST(sum(lr.rental_rate) AS DECIMAL(22,2)) AS revenue
FROM lr LEFT JOIN car_store cs ON lr.inventory_id = cs.inventory_id GROUP BY 1, 2"""

RENTALS_BY_PRODUCER_SQL = _LR + f"""
SELECT {norm('c.producer')} AS producer, count(*) AS rentals, CAST(sum(lr.rental_rate) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT lr.inventory_id) AS cars
FROM lr LEFT JOIN inventory i ON lr.inventory_id = i.inventory_id LEFT JOIN car c ON i.car_id = c.car_id GROUP BY 1"""

AVG_DURATION_SQL = _LR + """
, ret AS (SELECT inventory_id, datediff('day', rental_date, return_date) AS d FROM lr
          WHERE return_date IS NOT NULL AND rental_date IS NOT NULL)
SELECT i.car_id, c.producer, c.model, count(*) AS returned, avg(d)::DOUBLE AS avg_duration
FROM ret JOIN inventory i ON ret.inventory_id = i.inventory_id JOIN car c ON i.car_id = c.car_id
GROUP BY 1, 2, 3
UNION ALL
SELECT NULL, NULL, NULL, count(*), avg(d)::DOUBLE FROM ret"""

RETURNING_CUSTOMERS_SQL = _LR + """
SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental_date, max(rental_date) AS last_rental_date
FROM lr WHERE customer_id IN (SELECT customer_id FROM renter) GROUP BY 1 HAVING count(*) > 2"""

REVENUE_YOY_SQL = _LR + """
, y AS (SELECT year(rental_date)::INT AS year, count(*) AS rentals, CAST(sum(rental_rate) AS DECIMAL(22,2)) AS revenue
        FROM lr WHERE rental_date IS NOT NULL GROUP BY 1)
SELECT y.year, y.rentals, y.revenue, p.revenue AS prev_year_revenue,
       CAST(y.revenue - coalesce(p.revenue, 0) AS DECIMAL(23,2)) AS change,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN 0.0
            ELSE (y.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS change_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1"""

REVENUE_BY_STORE_SQL = _LR + """
SELECT i.store_id, count(*) AS rentals, CAST(sum(lr.rental_rate) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT lr.inventory_id) AS cars
FROM lr LEFT JOIN inventory i ON lr.inventory_id = i.inventory_id GROUP BY 1"""

STORE_RANKING_SQL = _LR + """
, per AS (SELECT s.store_id, count(lr.rental_id) AS rentals, CAST(coalesce(sum(lr.rental_rate), 0) AS DECIMAL(22,2)) AS revenue
          FROM store s LEFT JOIN inventory i ON i.store_id = s.store_id
          LEFT JOIN lr ON lr.inventory_id = i.inventory_id GROUP BY 1)
SELECT store_id, rentals, revenue, dense_rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
       dense_rank() OVER (ORDER BY rentals DESC)::INT AS rentals_rank FROM per"""

RENTAL_TREND_SQL = _LR + """
, r AS (SELECT year(rental_date)::INT AS y, quarter(rental_date)::INT AS q, month(rental_date)::INT AS m, rental_rate
        FROM lr WHERE rental_date IS NOT NULL)
SELECT 'month' AS level, y AS year, q AS quarter, m AS month, count(*) AS rentals,
       CAST(sum(rental_rate) AS DECIMAL(22,2)) AS revenue FROM r GROUP BY y, q, m
UNION ALL SELECT 'quarter', y, q, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r GROUP BY y, q
UNION ALL SELECT 'year', y, NULL, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r GROUP BY y
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r"""

GEO_ROLLUP_SQL = _LR_STORE + """
, r AS (SELECT cs.country, cs.city, cs.store_id, lr.rental_rate FROM lr LEFT JOIN car_store cs ON lr.inventory_id = cs.inventory_id)
SELECT 'store' AS level, country, city, store_id, count(*) AS rentals, CAST(sum(rental_rate) AS DECIMAL(22,2)) AS revenue
FROM r GROUP BY country, city, store_id
UNION ALL SELECT 'city', country, city, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r GROUP BY country, city
UNION ALL SELECT 'country', country, NULL, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), CAST(sum(rental_rate) AS DECIMAL(22,2)) FROM r"""

WEEKEND_PATTERN_SQL = _LR + """
SELECT isodow(rental_date) IN (6, 7) AS is_weekend, count(*) AS rentals, CAST(sum(rental_rate) AS DECIMAL(22,2)) AS revenue,
       avg(datediff('day', rental_date, return_date))::DOUBLE AS avg_duration
FROM lr WHERE rental_date IS NOT NULL GROUP BY 1"""

TYPICAL_RENTAL_SQL = _LR + f"""
, rc AS (SELECT lr.*, {norm('c.producer')} AS p FROM lr LEFT JOIN inventory i ON lr.inventory_id = i.inventory_id
         LEFT JOIN car c ON i.car_id = c.car_id)
SELECT count(*) AS rentals, CAST(sum(rental_rate) AS DECIMAL(22,2)) AS total_revenue, avg(rental_rate::DOUBLE) AS avg_rate,
       avg(datediff('day', rental_date, return_date))::DOUBLE AS avg_duration,
       (SELECT p FROM rc WHERE p IS NOT NULL GROUP BY p ORDER BY count(*) DESC, p ASC LIMIT 1) AS modal_producer
FROM rc"""

CAR_AVAILABILITY_SQL = _LR + """
, fleet AS (SELECT i.inventory_id FROM inventory i JOIN car c ON i.car_id = c.car_id)
SELECT DATE '2024-06-30' AS as_of, count(*) AS total_cars,
       count(*) FILTER (WHERE inventory_id IN (SELECT inventory_id FROM lr WHERE rental_date <= DATE '2024-06-30'
                        AND (return_date >= DATE '2024-06-30' OR return_date IS NULL))) AS rented_cars,
       count(*) - count(*) FILTER (WHERE inventory_id IN (SELECT inventory_id FROM lr WHERE rental_date <= DATE '2024-06-30'
                        AND (return_date >= DATE '2024-06-30' OR return_date IS NULL))) AS available_cars
FROM fleet"""

LEAST_RENTED_SQL = _LR + f"""
, per AS (SELECT inventory_id, count(*) AS n FROM lr GROUP BY 1)
, cars AS (SELECT {norm('c.producer')} AS producer, {norm('i.fuel_type')} AS fuel_type, coalesce(per.n, 0) AS n
           FROM inventory i LEFT JOIN car c ON i.car_id = c.car_id LEFT JOIN per ON per.inventory_id = i.inventory_id)
SELECT 'producer' AS dimension, producer AS value, count(*) AS cars, sum(n)::BIGINT AS rentals,
       count(*) FILTER (WHERE n = 0) AS never_rented FROM cars GROUP BY producer
UNION ALL
SELECT 'fuel_type', fuel_type, count(*), sum(n)::BIGINT, count(*) FILTER (WHERE n = 0) FROM cars GROUP BY fuel_type"""

FUEL_DISTRIBUTION_SQL = _LR + f"""
, per AS (SELECT inventory_id, count(*) AS n FROM lr GROUP BY 1)
SELECT {norm('i.fuel_type')} AS fuel_type, count(*) AS cars, count(*)::DOUBLE / (SELECT count(*) FROM inventory) AS share,
       coalesce(sum(per.n), 0)::BIGINT AS rentals
FROM inventory i LEFT JOIN per ON per.inventory_id = i.inventory_id GROUP BY 1"""

CUSTOMER_SEGMENTS_SQL = _LR + """
, per AS (SELECT customer_id, count(*) AS n, sum(rental_rate) AS rev FROM lr GROUP BY 1)
, c AS (SELECT DISTINCT customer_id FROM renter WHERE customer_id IS NOT NULL)
SELECT c.customer_id, coalesce(n, 0)::BIGINT AS rentals, CAST(coalesce(rev, 0) AS DECIMAL(22,2)) AS revenue,
       CASE WHEN coalesce(n, 0) >= 10 THEN 'vip' WHEN coalesce(n, 0) >= 3 THEN 'frequent'
            WHEN coalesce(n, 0) >= 1 THEN 'occasional' ELSE 'inactive' END AS segment
FROM c LEFT JOIN per ON per.customer_id = c.customer_id"""

_PERIOD = """CASE WHEN rental_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-29' THEN 'pre_covid'
     WHEN rental_date BETWEEN DATE '2020-03-01' AND DATE '2022-06-30' THEN 'covid'
     WHEN rental_date BETWEEN DATE '2022-07-01' AND DATE '2030-12-31' THEN 'post_covid' END"""

COVID_RENTALS_SQL = _LR + f"""
, p AS (SELECT {_PERIOD} AS period FROM lr)
SELECT count(*) FILTER (WHERE period = 'pre_covid') AS pre_covid, count(*) FILTER (WHERE period = 'covid') AS covid,
       count(*) FILTER (WHERE period = 'post_covid') AS post_covid,
       count(*) FILTER (WHERE period = 'covid') - count(*) FILTER (WHERE period = 'pre_covid') AS covid_impact,
       count(*) FILTER (WHERE period = 'post_covid') - count(*) FILTER (WHERE period = 'covid') AS covid_recovery,
       count(*) FILTER (WHERE period IS NULL) AS no_period
FROM p"""

COVID_BY_PRODUCER_SQL = _LR + f"""
, p AS (SELECT lr.inventory_id, {_PERIOD} AS period FROM lr)
SELECT {norm('c.producer')} AS producer, count(*) FILTER (WHERE period = 'pre_covid') AS pre_covid_rentals,
       count(*) FILTER (WHERE period = 'covid') AS covid_rentals, count(*) FILTER (WHERE period = 'post_covid') AS post_covid_rentals
FROM p LEFT JOIN inventory i ON p.inventory_id = i.inventory_id LEFT JOIN car c ON i.car_id = c.car_id
WHERE period IS NOT NULL GROUP BY 1"""

COVID_BY_CITY_SQL = _LR_STORE + f"""
, p AS (SELECT lr.inventory_id, {_PERIOD} AS period FROM lr)
SELECT {norm('cs.city')} AS city, {norm('cs.country')} AS country, count(*) FILTER (WHERE period = 'pre_covid') AS pre_covid_rentals,
       count(*) FILTER (WHERE period = 'covid') AS covid_rentals, count(*) FILTER (WHERE period = 'post_covid') AS post_covid_rentals
FROM p LEFT JOIN car_store cs ON p.inventory_id = cs.inventory_id WHERE period IS NOT NULL GROUP BY 1, 2"""

COVID_CUSTOMERS_SQL = _LR + f"""
SELECT period, count(DISTINCT customer_id) AS customers, count(*) AS rentals
FROM (SELECT customer_id, {_PERIOD} AS period FROM lr) WHERE period IS NOT NULL GROUP BY 1"""

OUT_OF_RANGE_DATES_SQL = _LR + """
SELECT rental_id, issue, rental_date, return_date, payment_deadline FROM (
  SELECT *, 'rental_date_out_of_range' AS issue FROM lr WHERE rental_date < DATE '2018-01-01' OR rental_date > DATE '2030-12-31'
  UNION ALL SELECT *, 'return_date_out_of_range' FROM lr WHERE return_date < DATE '2018-01-01' OR return_date > DATE '2030-12-31'
  UNION ALL SELECT *, 'return_before_rental' FROM lr WHERE return_date < rental_date
  UNION ALL SELECT *, 'deadline_before_rental' FROM lr WHERE payment_deadline < rental_date)"""

DAILY_CAR_STATUS_SNAPSHOT_SQL = _LR + """
, spans AS (SELECT inventory_id, greatest(rental_date, DATE '2018-01-01') AS s,
                   least(coalesce(return_date, DATE '2025-12-31'), DATE '2025-12-31') AS e
            FROM lr WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL
              AND (return_date IS NULL OR return_date >= rental_date))
, days AS (SELECT inventory_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS snapshot_date FROM spans WHERE s <= e)
SELECT d.snapshot_date, d.inventory_id, count(*) AS active_rentals, any_value(i.store_id) AS store_id
FROM days d LEFT JOIN inventory i ON d.inventory_id = i.inventory_id GROUP BY 1, 2"""

CAR_PROFIT_RANKING_SQL = _LR + """
, rev AS (SELECT inventory_id, sum(rental_rate) AS r FROM lr GROUP BY 1)
, cost AS (SELECT inventory_id, sum(service_cost) AS c FROM service GROUP BY 1)
, p AS (SELECT i.inventory_id, c.producer, c.model,
               CAST(coalesce(rev.r, 0) - i.purchase_price - coalesce(cost.c, 0) AS DECIMAL(30,4)) AS net_profit
        FROM inventory i LEFT JOIN rev ON rev.inventory_id = i.inventory_id LEFT JOIN cost ON cost.inventory_id = i.inventory_id
        LEFT JOIN car c ON i.car_id = c.car_id)
SELECT inventory_id, producer, model, net_profit, row_number() OVER (ORDER BY net_profit DESC, inventory_id)::INT AS rank
FROM p WHERE net_profit IS NOT NULL"""

REVENUE_RECONCILE_SQL = _LR + """
, d AS (SELECT CAST(sum(rental_rate) AS DECIMAL(22,2)) AS detail_revenue,
               count(*) FILTER (WHERE inventory_id IS NULL OR inventory_id NOT IN (SELECT inventory_id FROM inventory)) AS unmatched_rentals FROM lr)
, p AS (SELECT CAST(sum(rental_rate) AS DECIMAL(22,2)) AS preaggregate_revenue FROM lr WHERE inventory_id IN (SELECT inventory_id FROM inventory))
SELECT detail_revenue, preaggregate_revenue, CAST(detail_revenue - preaggregate_revenue AS DECIMAL(23,2)) AS difference,
       detail_revenue - preaggregate_revenue = 0 AS agree, unmatched_rentals FROM d, p"""

DOUBLE_BOOKINGS_SQL = with_ctes(LATEST_RENTAL) + """
, r AS (SELECT * FROM lr WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date))
SELECT r.rental_id, r.inventory_id, r.rental_date, count(*) AS clashes,
       CASE WHEN count(e.return_date) = count(*) THEN max(e.return_date) END AS free_from
FROM r JOIN r e ON e.inventory_id = r.inventory_id AND (e.rental_date, e.rental_id) < (r.rental_date, r.rental_id)
  AND (e.return_date IS NULL OR e.return_date > r.rental_date)
GROUP BY 1, 2, 3"""
