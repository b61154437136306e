"""Shared building blocks of the loads and reports, derived from the sources.

Each function takes ``Sources`` and returns a lazy DataFrame.  The four fixed
catalogue tables (city, car, equipment, store) hold the same rows at every
data size, so they are broadcast explicitly; joins between growing tables are
left to Catalyst and adaptive execution, which broadcast a side only after
measuring it at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.latest import latest_payments, latest_renters, latest_rentals, paid_payments
from fleetstar.operators.scd2 import build_history, valid_on
from fleetstar.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_WATERMARK = dt.datetime(2022, 7, 1)


def rentals(src: Sources) -> DataFrame:
    """Current state of every rental (one row per rental_id)."""
    return src.current["rental"] if "rental" in src.current else latest_rentals(src["rental"])


def payments(src: Sources) -> DataFrame:
    """Current row of every payment (one row per payment_id)."""
    return src.current["payment"] if "payment" in src.current else latest_payments(src["payment"])


def cars(src: Sources) -> DataFrame:
    """Every inventory car with its catalogue producer and model (null when unknown)."""
    car = F.broadcast(src["car"].select("car_id", "producer", "model", F.col("rental_rate").alias("list_rate")))
    return src["inventory"].join(car, "car_id", "left")


def fleet(src: Sources) -> DataFrame:
    """Inventory cars whose catalogue model exists (the car dimension's rows)."""
    car = F.broadcast(src["car"].select("car_id", "producer", "model"))
    return src["inventory"].join(car, "car_id", "inner")


def addresses_of(src: Sources, ids: DataFrame) -> DataFrame:
    """Address rows (with city and country) for the address_ids in ``ids``.

    ``ids`` is semi-joined first so that only the referenced addresses travel
    to the later join.
    """
    city = F.broadcast(src["city"].select("city_id", "city", "country"))
    address = src["address"].join(ids.select("address_id").distinct(), "address_id", "left_semi")
    return address.join(city, "city_id", "left")


def store_locations(src: Sources) -> DataFrame:
    """store_id, address fields, city, country and last updates for every store."""
    store = src["store"]
    addr = addresses_of(src, store).select(
        "address_id", "address", "address2", "postal_code", "city", "country",
        F.col("last_update").alias("address_last_update"),
    )
    return store.join(F.broadcast(addr), "address_id", "left")


def rental_stores(src: Sources, rent: DataFrame) -> DataFrame:
    """Adds the home store of each rental's car (``store_id``, null when missing)."""
    inv = src["inventory"].select("inventory_id", "store_id")
    return rent.join(inv, "inventory_id", "left")


def rental_store_city(src: Sources, rent: DataFrame) -> DataFrame:
    """Adds store_id, city and country of each rental's home store."""
    loc = F.broadcast(store_locations(src).select("store_id", "city", "country"))
    return rental_stores(src, rent).join(loc, "store_id", "left")


def rental_cars(src: Sources, rent: DataFrame) -> DataFrame:
    """Adds car_id, producer and model of each rental's car (null when unknown)."""
    car = cars(src).select("inventory_id", "car_id", "producer", "model")
    return rent.join(car, "inventory_id", "left")


def customer_rows(src: Sources) -> DataFrame:
    """Distinct renter rows with the city and country of their address."""
    renter = src["renter"].distinct()
    addr = addresses_of(src, renter).select("address_id", "city", "country")
    return renter.join(addr, "address_id", "left")


CUSTOMER_ORDER = ("last_update", "first_name", "last_name", "address_id", "email", "birth_date", "create_date")


def customer_history(src: Sources) -> DataFrame:
    """Type-2 customer versions: city or country change opens a version."""
    return build_history(
        customer_rows(src),
        "customer_id",
        CUSTOMER_ORDER,
        tracked=("city", "country"),
        refreshed=("first_name", "last_name", "email", "birth_date", "last_update"),
        kept=("create_date",),
        first_effective="create_date",
        change_effective="last_update",
    )


def current_customers(src: Sources) -> DataFrame:
    """Latest row of each customer with the city and country of its address."""
    cur = latest_renters(src["renter"])
    addr = addresses_of(src, cur).select("address_id", "city", "country")
    return cur.join(addr, "address_id", "left")


def rentals_with_customer_version(
    src: Sources, rent: DataFrame, columns=("city", "country", "birth_date"), history: DataFrame | None = None, known: str | None = None
) -> DataFrame:
    """Adds the customer version valid on each rental's date (and its attributes).

    ``history`` is a built customer history (for example the written
    dimension); by default it is derived from the sources.  ``known`` names a
    column to add that tells whether the customer exists.
    """
    versions = customer_history(src) if history is None else history
    return valid_on(rent, versions, "customer_id", "rental_date", columns=columns, salt_from="rental_id", known=known)


def payments_with_deadline(src: Sources, rent: DataFrame) -> DataFrame:
    """Paid current payments of known rentals with the rental's deadline.

    Adds ``days_overdue`` (payment_date - payment_deadline) and ``is_late``.
    """
    pay = paid_payments(src["payment"]).select("payment_id", "rental_id", "amount", "payment_date")
    dl = rent.select("rental_id", "payment_deadline")
    out = pay.join(dl, "rental_id", "inner")
    overdue = F.datediff("payment_date", "payment_deadline").cast("int")
    return out.withColumn("days_overdue", overdue).withColumn("is_late", F.coalesce(overdue > 0, F.lit(False)))


def late_flags(src: Sources, rent: DataFrame) -> DataFrame:
    """Per rental_id with payments: ``paid`` and ``late`` (any payment after the deadline)."""
    pay = payments_with_deadline(src, rent)
    return pay.groupBy("rental_id").agg(F.lit(True).alias("paid"), F.max("is_late").alias("late"))
