"""Reports on payments: lateness, balances and per-rental payment summaries.

Payments are first reduced to their current row per payment_id (a corrected
amount replaces the earlier one) and aggregated per rental before they meet
the rental state, so each join is one-to-one on rental_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.columns import age_at
from fleetstar.operators.latest import paid_payments
from fleetstar.plans import model
from fleetstar.plans.common import as_sources, one_row
from fleetstar.plans.sql import CAR_STORE, HISTORY, LATEST_PAYMENT, LATEST_RENTAL, PLACE, RENTAL_VERSION, with_ctes
from fleetstar.sources.tables import Sources

AS_OF = dt.date(2025, 12, 31)


def _rental_late(src: Sources, rent: DataFrame) -> DataFrame:
    """Rental rows with ``paid`` and ``late`` flags (false when unpaid)."""
    flags = model.late_flags(src, rent)
    out = rent.join(flags, "rental_id", "left")
    return out.withColumn("paid", F.coalesce("paid", F.lit(False))).withColumn("late", F.coalesce("late", F.lit(False)))


def late_rentals(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals, paid and late rentals, late share and the delay of late payments."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "payment_deadline")
    counts = _rental_late(src, rent).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_rentals"),
        F.count(F.when(F.col("late"), 1)).alias("late_rentals"),
    )
    pay = model.payments_with_deadline(src, rent).where(F.col("days_overdue") > 0)
    delay = pay.agg(
        F.avg("days_overdue").cast("double").alias("avg_days_overdue"),
        F.max("days_overdue").cast("int").alias("max_days_overdue"),
    )
    out = one_row(counts, delay)
    share = F.when(F.col("paid_rentals") > 0, F.col("late_rentals") / F.col("paid_rentals")).cast("double")
    return out.select(
        "rentals", "paid_rentals", "late_rentals", share.alias("late_share"), "avg_days_overdue", "max_days_overdue"
    )


def late_by_store(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Rentals, late rentals and late share per home store, with its city."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "inventory_id", "payment_deadline")
    per_car = _rental_late(src, rent).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count(F.when(F.col("late"), 1)).alias("late_rentals")
    )
    per = model.rental_stores(src, per_car).groupBy("store_id").agg(
        F.sum("rentals").alias("rentals"), F.sum("late_rentals").alias("late_rentals")
    )
    loc = F.broadcast(model.store_locations(src).select("store_id", "city", "country"))
    out = per.join(loc, "store_id", "left")
    return out.select(
        "store_id", "city", "country", "rentals", "late_rentals",
        (F.col("late_rentals") / F.col("rentals")).cast("double").alias("late_share"),
    )


def late_payer_profile(spark: SparkSession, source: str | Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Late rentals and mean days overdue by customer city, country and age.

    The customer attributes are those of the version valid on the rental date.
    """
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "customer_id", "rental_date", "payment_deadline")
    late_pay = model.payments_with_deadline(src, rent).where(F.col("is_late")).select("rental_id", "days_overdue")
    # Only rentals with a late payment need their customer version.
    late_rent = rent.join(late_pay.select("rental_id").distinct(), "rental_id", "left_semi")
    known = src["renter"].select("customer_id").distinct()
    late_rent = late_rent.join(known, "customer_id", "left_semi")
    versioned = model.rentals_with_customer_version(src, late_rent)
    out = late_pay.join(versioned.select("rental_id", "city", "country", "birth_date"), "rental_id")
    return out.groupBy("city", "country", age_at("birth_date", as_of).alias("age")).agg(
        F.count_distinct("rental_id").alias("late_rentals"),
        F.avg("days_overdue").cast("double").alias("avg_days_overdue"),
    )


def _paid_of_rentals(src: Sources, rent: DataFrame) -> DataFrame:
    pay = paid_payments(src["payment"]).select("payment_id", "rental_id", "amount", "payment_date")
    return pay.join(rent.select("rental_id"), "rental_id", "left_semi")


def payment_per_rental(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per rental: instalments, paid amount, first and last payment date and balance."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "rental_rate")
    per = _paid_of_rentals(src, rent).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.sum("amount").alias("_paid"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )
    out = rent.join(per, "rental_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(22,2)")
    return out.select(
        "rental_id",
        F.coalesce("instalments", F.lit(0)).cast("bigint").alias("instalments"),
        paid.alias("paid_amount"),
        "first_payment_date",
        "last_payment_date",
        (F.col("rental_rate") - paid).cast("decimal(23,2)").alias("balance"),
    )


def payment_installments(src: Sources) -> DataFrame:
    """The instalment fact: each dated payment of a known rental in sequence.

    ``paid_so_far`` adds up to this instalment; ``remaining`` is what the rental's
    rate leaves then, negative when overpaid.
    """
    rent = model.rentals(src).select("rental_id", "rental_rate")
    order = Window.partitionBy("rental_id").orderBy("payment_date", "payment_id")
    paid = F.coalesce(F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("decimal(22,2)")
    return _paid_of_rentals(src, rent).join(rent, "rental_id").select(
        "payment_id", "rental_id",
        F.row_number().over(order).alias("installment_no"),
        F.count(F.lit(1)).over(Window.partitionBy("rental_id")).cast("int").alias("installments"),
        "payment_date", "amount", paid.alias("paid_so_far"),
        (F.col("rental_rate") - paid).cast("decimal(23,2)").alias("remaining"),
    )


def payment_balance(spark: SparkSession, source: str | Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Totals of rental amounts and payments: outstanding, unpaid, overdue and overpaid rentals."""
    src = as_sources(spark, source)
    rent = model.rentals(src).select("rental_id", "rental_rate", "payment_deadline")
    per = _paid_of_rentals(src, rent).groupBy("rental_id").agg(F.sum("amount").alias("_paid"), F.lit(True).alias("_any"))
    j = rent.join(per, "rental_id", "left")
    unpaid = F.col("_any").isNull()
    out = j.agg(
        F.sum("rental_rate").cast("decimal(22,2)").alias("rental_total"),
        F.sum("_paid").cast("decimal(22,2)").alias("paid_total"),
        F.count(F.when(unpaid, 1)).alias("unpaid_rentals"),
        F.count(F.when(unpaid & (F.col("payment_deadline") < F.lit(as_of)), 1)).alias("overdue_unpaid"),
        F.count(F.when(F.col("_paid") > F.col("rental_rate"), 1)).alias("overpaid_rentals"),
    )
    outstanding = (F.col("rental_total") - F.col("paid_total")).cast("decimal(23,2)")
    return out.select(
        "rental_total", "paid_total", outstanding.alias("outstanding"), "unpaid_rentals", "overdue_unpaid",
        "overpaid_rentals",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PAY_FLAGS = """
, pay AS (SELECT lp.payment_id, lp.rental_id, lp.amount, lp.payment_date, lr.payment_deadline,
                 datediff('day', lr.payment_deadline, lp.payment_date)::INT AS days_overdue
          FROM lp JOIN lr ON lp.rental_id = lr.rental_id WHERE lp.payment_date IS NOT NULL)
, flags AS (SELECT rental_id, bool_or(coalesce(days_overdue > 0, false)) AS late FROM pay GROUP BY 1)
"""
_PAID = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + _PAY_FLAGS

LATE_RENTALS_SQL = _PAID + """
SELECT (SELECT count(*) FROM lr) AS rentals, (SELECT count(*) FROM flags) AS paid_rentals,
       (SELECT count(*) FROM flags WHERE late) AS late_rentals,
       CASE WHEN (SELECT count(*) FROM flags) > 0
            THEN (SELECT count(*) FROM flags WHERE late)::DOUBLE / (SELECT count(*) FROM flags) END AS late_share,
       (SELECT avg(days_overdue)::DOUBLE FROM pay WHERE days_overdue > 0) AS avg_days_overdue,
       (SELECT max(days_overdue)::INT FROM pay WHERE days_overdue > 0) AS max_days_overdue"""

LATE_BY_STORE_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT, PLACE, CAR_STORE) + _PAY_FLAGS + """
SELECT i.store_id, cs.city, cs.country, count(*) AS rentals, count(*) FILTER (WHERE coalesce(f.late, false)) AS late_rentals,
       (count(*) FILTER (WHERE coalesce(f.late, false)))::DOUBLE / count(*) AS late_share
FROM lr LEFT JOIN inventory i ON lr.inventory_id = i.inventory_id LEFT JOIN car_store cs ON cs.inventory_id = i.inventory_id
LEFT JOIN flags f ON f.rental_id = lr.rental_id GROUP BY 1, 2, 3"""

LATE_PAYER_PROFILE_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT, PLACE, HISTORY, RENTAL_VERSION) + """
, pay AS (SELECT lp.rental_id, datediff('day', lr.payment_deadline, lp.payment_date)::INT AS days_overdue
          FROM lp JOIN lr ON lp.rental_id = lr.rental_id WHERE lp.payment_date IS NOT NULL)
SELECT r.city, r.country, (2025 - year(r.birth_date))::INT AS age, count(DISTINCT pay.rental_id) AS late_rentals,
       avg(pay.days_overdue)::DOUBLE AS avg_days_overdue
FROM pay JOIN rvx r ON pay.rental_id = r.rental_id
WHERE pay.days_overdue > 0 AND r.customer_id IN (SELECT customer_id FROM renter) GROUP BY 1, 2, 3"""

PAYMENT_PER_RENTAL_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
, per AS (SELECT rental_id, count(*) AS n, sum(amount) AS paid, min(payment_date) AS f, max(payment_date) AS l
          FROM lp WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT lr.rental_id, coalesce(n, 0)::BIGINT AS instalments, CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       f AS first_payment_date, l AS last_payment_date, CAST(lr.rental_rate - coalesce(paid, 0) AS DECIMAL(23,2)) AS balance
FROM lr LEFT JOIN per ON per.rental_id = lr.rental_id"""

PAYMENT_BALANCE_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
, per AS (SELECT rental_id, sum(amount) AS paid FROM lp WHERE payment_date IS NOT NULL GROUP BY 1)
, j AS (SELECT lr.*, per.paid, per.rental_id IS NOT NULL AS any_paid FROM lr LEFT JOIN per ON per.rental_id = lr.rental_id)
SELECT CAST(sum(rental_rate) AS DECIMAL(22,2)) AS rental_total, CAST(sum(paid) AS DECIMAL(22,2)) AS paid_total,
       CAST(sum(rental_rate) - sum(paid) AS DECIMAL(23,2)) AS outstanding,
       count(*) FILTER (WHERE NOT any_paid) AS unpaid_rentals,
       count(*) FILTER (WHERE NOT any_paid AND payment_deadline < DATE '2025-12-31') AS overdue_unpaid,
       count(*) FILTER (WHERE paid > rental_rate) AS overpaid_rentals
FROM j"""

LOAD_FACT_PAYMENT_INSTALLMENTS_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
, p AS (SELECT lp.*, lr.rental_rate,
          coalesce(sum(amount) OVER (PARTITION BY lp.rental_id ORDER BY lp.payment_date, lp.payment_id ROWS UNBOUNDED PRECEDING), 0) AS paid
        FROM lp JOIN lr ON lp.rental_id = lr.rental_id WHERE lp.payment_date IS NOT NULL)
SELECT payment_id, rental_id,
       CAST(row_number() OVER (PARTITION BY rental_id ORDER BY payment_date, payment_id) AS INTEGER) AS installment_no,
       CAST(count(*) OVER (PARTITION BY rental_id) AS INTEGER) AS installments, payment_date, amount,
       CAST(paid AS DECIMAL(22,2)) AS paid_so_far, CAST(rental_rate - paid AS DECIMAL(23,2)) AS remaining
FROM p"""
