"""The committed star schema as views, and one readable row per rental through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import full_name
from fleetstar.operators.skew import salted_join
from fleetstar.plans.sql import HISTORY, LATEST_PAYMENT, LATEST_RENTAL, PLACE, RENTAL_VERSION, with_ctes
from fleetstar.plans.storage import workspace
from fleetstar.plans.warehouse import PUBLISHED, Warehouse, run_nightly


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register every table of the last committed run as a view ``<prefix><table>``; runs under way stay unseen."""
    run = wh.last_run()
    held = wh.written(run)
    names = [name for name in PUBLISHED if name in held]
    for name in names:
        wh.spark.read.parquet(*held[name][0]).createOrReplaceTempView(prefix + name)
    return [prefix + name for name in names]


def readable_rentals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """One row per rental of the fact view with names in place of keys; unknown members give nulls."""
    fact = spark.table(f"{prefix}fact_rental")
    versions = spark.table(f"{prefix}dim_customer").select(
        "customer_id", F.col("version").alias("_version"), F.col("city").alias("customer_city"), F.col("country").alias("customer_country")
    )
    late = spark.table(f"{prefix}dim_payment").groupBy("rental_id").agg(F.max("is_late_payment").alias("_late"))
    cars = spark.table(f"{prefix}dim_car").select("inventory_id", "producer", "model", "fuel_type")
    # Stores are a fixed catalogue.
    stores = F.broadcast(
        spark.table(f"{prefix}dim_store").select("store_id", F.col("city").alias("store_city"), F.col("country").alias("store_country"))
    )
    staff = spark.table(f"{prefix}dim_staff").select("staff_id", full_name("first_name", "last_name").alias("staff_name"), "manager_name")
    rows = fact.select(
        "rental_id", "customer_id", "customer_version", "inventory_id", "staff_id", "store_id",
        "rental_date", "return_date", "rental_rate", "rental_duration", "payment_amount",
    )
    # Names come last, so that they don't travel with the rows.
    out = rows.join(late.where("_late"), "rental_id", "left")
    # A few corporate customers hold a large share of the rentals.
    out = salted_join(out, versions, "customer_id", condition=F.col("customer_version") == F.col("_version"), salt_from="rental_id")
    out = out.join(cars, "inventory_id", "left").join(stores, "store_id", "left").join(staff, "staff_id", "left")
    return out.select(
        "rental_id", "rental_date", "return_date", "customer_city", "customer_country", "producer", "model", "fuel_type", "store_city",
        "store_country", "staff_name", "manager_name", "rental_rate", "rental_duration", "payment_amount", F.coalesce("_late", F.lit(False)).alias("paid_late"),
    )


def serve_bi_views(spark: SparkSession, source: str) -> DataFrame:
    """Load a fresh warehouse, serve it as views and return its readable rentals."""
    root = workspace(spark, "warehouse")
    run_nightly(spark, source, root, "run-1")
    register_views(Warehouse(spark, root))
    return readable_rentals(spark)


SERVE_BI_VIEWS_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT, PLACE, HISTORY, RENTAL_VERSION) + """
, paid AS (SELECT lp.rental_id, sum(amount) FILTER (payment_date IS NOT NULL) AS amount, bool_or(coalesce(payment_date > payment_deadline, false)) AS late
           FROM lp JOIN lr USING (rental_id) GROUP BY 1)
, cars AS (SELECT inventory_id, producer, model, fuel_type FROM inventory JOIN car USING (car_id))
SELECT r.rental_id, r.rental_date, r.return_date, r.city AS customer_city, r.country AS customer_country, c.producer, c.model, c.fuel_type,
       sp.city AS store_city, sp.country AS store_country, s.first_name || ' ' || s.last_name AS staff_name, m.first_name || ' ' || m.last_name AS manager_name,
       r.rental_rate, (r.return_date - r.rental_date)::INT AS rental_duration, paid.amount AS payment_amount, coalesce(paid.late, false) AS paid_late
FROM rvx r LEFT JOIN cars c USING (inventory_id) LEFT JOIN inventory i USING (inventory_id) LEFT JOIN store st ON st.store_id = i.store_id
LEFT JOIN place sp ON sp.address_id = st.address_id LEFT JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN staff m ON m.staff_id = s.manager_id
LEFT JOIN paid ON paid.rental_id = r.rental_id"""
