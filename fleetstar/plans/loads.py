"""Warehouse targets: dimensions, bridges and facts built from the sources.

Each ``build_*`` function returns the target's rows as a lazy DataFrame for a
load from an empty warehouse; the incremental variants (``stored`` arguments)
return the next version of a target given its current one.  Writing and
publishing happen in ``fleetstar.plans.warehouse``.

Scale notes: dimensions hang off the four fixed catalogue tables (broadcast)
or are keyed hash aggregations; the fact load joins the rental state with the
customer history on ``customer_id`` (hot customers salted), with inventory and
staff (hash joins on their ids; adaptive execution broadcasts them when they
are small) and with per-rental payment totals (pre-aggregated before the
join, so payment rows never fan out the fact).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import date_key, days_between, full_name, ts_literal
from fleetstar.operators.keys import assign_keys
from fleetstar.operators.latest import latest_payments, latest_rentals
from fleetstar.operators.sets import member_sets, number_sets
from fleetstar.operators.upsert import upsert_type1
from fleetstar.plans import model
from fleetstar.plans.sql import HISTORY, LATEST_PAYMENT, LATEST_RENTAL, PLACE, RENTAL_VERSION, with_ctes
from fleetstar.sources.tables import Sources

CALENDAR_DAYS = ("2018-01-01", "2030-12-31")
WATERMARK = dt.datetime(2022, 7, 1)


# ---------------------------------------------------------------- calendar


def build_dim_date(spark: SparkSession, start: str = CALENDAR_DAYS[0], end: str = CALENDAR_DAYS[1]) -> DataFrame:
    """One row per calendar day with yyyymmdd key, parts, names and period flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.extract(F.lit("DAYOFWEEK_ISO"), d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d <= F.lit(dt.date(2020, 2, 29))).alias("is_pre_covid"),
        d.between(F.lit(dt.date(2020, 3, 1)), F.lit(dt.date(2022, 6, 30))).alias("is_covid"),
        (d >= F.lit(dt.date(2022, 7, 1))).alias("is_post_covid"),
    )


# ---------------------------------------------------------------- dimensions


def equipment_rows(src: Sources) -> DataFrame:
    return src["equipment"].select("equipment_id", "name", "type", "version", "create_date", "last_update")


def build_dim_equipment(src: Sources, stored: DataFrame | None = None) -> DataFrame:
    """Type-1 equipment dimension (``eq_key`` by equipment_id)."""
    return upsert_type1(stored, equipment_rows(src), "equipment_id", "eq_key", "last_update", kept=("create_date",))


def store_rows(src: Sources) -> DataFrame:
    loc = model.store_locations(src)
    return loc.select(
        "store_id",
        "address_id",
        "address",
        "address2",
        "postal_code",
        "city",
        "country",
        "store_manager_id",
        F.greatest("last_update", "address_last_update").alias("last_update"),
    )


def build_dim_store(src: Sources, stored: DataFrame | None = None, *, newer_only: bool = True) -> DataFrame:
    """Type-1 store dimension denormalised with address, city and country."""
    return upsert_type1(stored, store_rows(src), "store_id", "store_key", "last_update", newer_only=newer_only)


def staff_rows(src: Sources) -> DataFrame:
    staff = src["staff"]
    addr = model.addresses_of(src, staff).select("address_id", "city", "country")
    return staff.join(addr, "address_id", "left").select(
        "staff_id", "first_name", "last_name", "email", "hired_date", "store_id", "address_id",
        "city", "country", "manager_id", "last_update",
    )


def resolve_managers(dim: DataFrame) -> DataFrame:
    """Adds ``manager_staff_key`` and ``manager_name`` by a self lookup on manager_id.

    Runs over the whole dimension after new rows have their keys, so staff
    loaded in the same run are found.
    """
    mgr = dim.select(
        F.col("staff_id").alias("_mid"),
        F.col("staff_key").alias("manager_staff_key"),
        full_name("first_name", "last_name").alias("manager_name"),
    )
    out = dim.join(mgr, dim["manager_id"] == mgr["_mid"], "left").drop("_mid")
    return out.select(
        "staff_key", "staff_id", "first_name", "last_name", "email", "hired_date", "store_id", "address_id",
        "city", "country", "manager_id", "manager_staff_key", "manager_name", "last_update",
    )


def build_dim_staff(src: Sources, stored: DataFrame | None = None, *, newer_only: bool = True) -> DataFrame:
    """Type-1 staff dimension with manager key and name."""
    base = None if stored is None else stored.drop("manager_staff_key", "manager_name")
    rows = staff_rows(src)
    return resolve_managers(upsert_type1(base, rows, "staff_id", "staff_key", "last_update", newer_only=newer_only))


def car_rows(src: Sources) -> DataFrame:
    car = F.broadcast(
        src["car"].select("car_id", "producer", "model", "rental_rate", F.col("last_update").alias("_car_update"))
    )
    inv = src["inventory"]
    return inv.join(car, "car_id", "inner").select(
        "inventory_id", "car_id", "producer", "model", "rental_rate", "production_year", "fuel_type",
        "license_plates", "purchase_price", "sell_price", "store_id", "create_date",
        F.greatest("last_update", "_car_update").alias("last_update"),
    )


def build_dim_car(src: Sources, stored: DataFrame | None = None, *, newer_only: bool = True) -> DataFrame:
    """Type-1 car dimension: physical cars with their catalogue model."""
    return upsert_type1(stored, car_rows(src), "inventory_id", "car_key", "last_update", newer_only=newer_only)


CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "version", "first_name", "last_name", "email", "birth_date", "city", "country",
    "effective_date", "end_date", "is_current", "create_date", "last_update",
)


def build_dim_customer(src: Sources) -> DataFrame:
    """Type-2 customer history with ``customer_key`` by (customer_id, version)."""
    hist = model.customer_history(src)
    return assign_keys(hist, ["customer_id", "version"], "customer_key").select(*CUSTOMER_COLUMNS)


def payment_rows(src: Sources) -> DataFrame:
    pay = model.payments(src).select("payment_id", "rental_id", "customer_id", "amount", "payment_date")
    deadline = model.rentals(src).select("rental_id", F.col("payment_deadline"))
    out = pay.join(deadline, "rental_id", "inner")
    overdue = days_between("payment_date", "payment_deadline")
    return out.select(
        "payment_id", "rental_id", "customer_id", "amount", "payment_date", "payment_deadline",
        F.coalesce(overdue > 0, F.lit(False)).alias("is_late_payment"),
        overdue.alias("days_overdue"),
    )


def build_dim_payment(src: Sources, stored: DataFrame | None = None) -> DataFrame:
    """Every current payment of a known rental with its deadline and lateness."""
    return merge_payments(payment_rows(src), stored)


def merge_payments(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The payment dimension ``stored`` with its new and changed ``rows``."""
    return upsert_type1(stored, rows, "payment_id", "payment_key", "payment_date", newer_only=False)


# ---------------------------------------------------------------- bridges and groups


def fitted_pairs(src: Sources) -> DataFrame:
    """Distinct (inventory_id, equipment_id) pairs of existing cars and items."""
    pairs = src["inventory_equipment"].select("inventory_id", "equipment_id").where(
        F.col("inventory_id").isNotNull() & F.col("equipment_id").isNotNull()
    )
    items = F.broadcast(src["equipment"].select("equipment_id"))
    cars = src["inventory"].select("inventory_id")
    return pairs.join(items, "equipment_id", "left_semi").join(cars, "inventory_id", "left_semi").distinct()


def equipment_sets(src: Sources) -> tuple[DataFrame, DataFrame]:
    """``(car_sets, groups)``: each car's sorted set and the numbered distinct sets."""
    car_sets = member_sets(fitted_pairs(src), "inventory_id", "equipment_id")
    groups = number_sets(car_sets, "eq_group_key")
    return car_sets, groups


def build_equipment_groups(src: Sources) -> DataFrame:
    """One row per (group, member) with the group's size."""
    _, groups = equipment_sets(src)
    return groups.select(
        "eq_group_key", F.explode("members").alias("equipment_id"), F.size("members").alias("group_size")
    )


def build_car_group_bridge(src: Sources) -> DataFrame:
    """Each car with a non-empty set linked to the group of exactly that set."""
    car_sets, groups = equipment_sets(src)
    out = car_sets.join(groups, "members", "inner")
    return out.select("inventory_id", "eq_group_key", F.size("members").alias("equipment_count"))


def build_car_equipment_bridge(src: Sources) -> DataFrame:
    """Flat bridge: each distinct fitted (car, item) pair."""
    return fitted_pairs(src).select("inventory_id", "equipment_id")


# ---------------------------------------------------------------- facts


def payment_totals(current: DataFrame) -> DataFrame:
    """Per rental_id: summed amount and greatest date of its paid payments, given the current rows."""
    return current.where(F.col("payment_date").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("payment_amount"),
        F.max("payment_date").alias("payment_date"),
    )


FACT_COLUMNS = (
    "rental_id", "customer_id", "customer_version", "inventory_id", "staff_id", "store_id", "rental_date",
    "return_date", "payment_deadline_date", "payment_date", "rental_date_key", "return_date_key",
    "payment_deadline_date_key", "payment_date_key", "rental_amount", "rental_rate", "payment_amount",
    "rental_duration", "rental_delay_days",
)


def fact_rows(src: Sources, rent: DataFrame, payment: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Fact rows for the given rental states (one row per rental_id) and the extract rows of their payments.

    ``history`` is the customer dimension to resolve versions against (by
    default the history derived from the sources).
    """
    return fact_of_current(src, rent, latest_payments(payment), history)


def fact_of_current(src: Sources, rent: DataFrame, payment: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """As ``fact_rows``, given one current row per payment.

    The customer's version is looked up with the few columns that it takes; the
    others travel once, to where a rental meets its version and its payments.
    """
    dated = rent.select("rental_id", "customer_id", "rental_date")
    minus_one = F.lit(-1).cast("bigint")
    customers = model.rentals_with_customer_version(src, dated, columns=(), history=history, known="_known").select(
        "rental_id",
        F.when(~F.col("_known"), minus_one).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(~F.col("_known"), F.lit(-1)).otherwise(F.col("version")).cast("int").alias("customer_version"),
    )
    inv = src["inventory"].select(F.col("inventory_id").alias("_ki"), F.col("store_id").alias("_store"))
    staff = src["staff"].select(F.col("staff_id").alias("_ks"))
    rest = rent.select("rental_id", "inventory_id", "staff_id", "rental_date", "return_date", "payment_deadline", "rental_rate")
    out = (
        rest.join(inv, rest["inventory_id"] == inv["_ki"], "left")
        .join(staff, rest["staff_id"] == staff["_ks"], "left")
        .withColumn("inventory_id", F.when(F.col("_ki").isNull(), minus_one).otherwise(F.col("inventory_id")))
        .withColumn("staff_id", F.when(F.col("_ks").isNull(), minus_one).otherwise(F.col("staff_id")))
        .withColumn("store_id", F.coalesce(F.col("_store"), minus_one))
        .drop("_ki", "_ks", "_store")
        .join(customers, "rental_id")
        .join(payment_totals(payment), "rental_id", "left")
    )
    return out.select(
        "rental_id",
        "customer_id",
        "customer_version",
        "inventory_id",
        "staff_id",
        "store_id",
        "rental_date",
        "return_date",
        F.col("payment_deadline").alias("payment_deadline_date"),
        "payment_date",
        date_key("rental_date").alias("rental_date_key"),
        date_key("return_date").alias("return_date_key"),
        date_key("payment_deadline").alias("payment_deadline_date_key"),
        date_key("payment_date").alias("payment_date_key"),
        F.col("rental_rate").alias("rental_amount"),
        "rental_rate",
        "payment_amount",
        days_between("return_date", "rental_date").alias("rental_duration"),
        F.lit(None).cast("int").alias("rental_delay_days"),
    )


def build_fact_rental(src: Sources, customers: DataFrame | None = None) -> DataFrame:
    """The rental fact over all rentals (versions from ``customers`` when given)."""
    return fact_of_current(src, model.rentals(src), model.payments(src), customers)


def build_fact_service(src: Sources) -> DataFrame:
    """One row per service event with the car's home store (-1 when unknown)."""
    inv = src["inventory"].select("inventory_id", F.col("store_id").alias("_store"))
    out = src["service"].join(inv, "inventory_id", "left")
    return out.select(
        "service_id", "inventory_id", F.coalesce("_store", F.lit(-1).cast("bigint")).alias("store_id"),
        "service_date", date_key("service_date").alias("service_date_key"), "service_type", "service_cost",
    )


def build_car_profit(src: Sources) -> DataFrame:
    """Per physical car: rentals, services, revenue, service cost and net profit.

    Revenue and cost are aggregated separately to one row per car before the
    joins, so rentals and services of one car never multiply each other.
    """
    rev = model.rentals(src).where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rental_rate").alias("_rev")
    )
    cost = src["service"].groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("services"), F.sum("service_cost").alias("_cost")
    )
    inv = src["inventory"].select("inventory_id", "purchase_price")
    out = inv.join(rev, "inventory_id", "left").join(cost, "inventory_id", "left")
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)")
    service_cost = F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(28,4)")
    out = out.select(
        "inventory_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        revenue.alias("total_revenue"),
        service_cost.alias("total_service_cost"),
        "purchase_price",
    )
    profit = (F.col("total_revenue") - F.col("purchase_price") - F.col("total_service_cost")).cast("decimal(30,4)")
    return out.select(
        "inventory_id", "rentals", "services", "total_revenue", "total_service_cost", profit.alias("net_profit")
    )


# ---------------------------------------------------------------- late-arriving updates


def loaded_at(rental: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Rental state as loaded by a run at ``watermark`` (rows stamped <= watermark)."""
    return latest_rentals(rental.where(F.col("technical_timestamp") <= ts_literal(watermark)))


def late_returns(rental: DataFrame, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Return dates arriving after ``watermark`` for rentals loaded without one."""
    open_at = loaded_at(rental, watermark).where(F.col("return_date").isNull()).select("rental_id")
    later = rental.where(
        (F.col("technical_timestamp") > ts_literal(watermark)) & F.col("return_date").isNotNull()
    )
    return return_updates(later).join(open_at, "rental_id", "left_semi")


def return_updates(rental: DataFrame) -> DataFrame:
    """Per rental the return date that its latest returned row in ``rental`` brings."""
    pick = rental.where(F.col("return_date").isNotNull()).groupBy("rental_id").agg(
        F.max(F.struct("technical_timestamp", "return_date", "rental_date")).alias("_r")
    )
    return pick.select(
        "rental_id",
        F.col("_r.return_date").alias("return_date"),
        date_key("_r.return_date").alias("return_date_key"),
        days_between("_r.return_date", "_r.rental_date").alias("rental_duration"),
    )


def late_payments(rental: DataFrame, payment: DataFrame, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Payments arriving after ``watermark`` for loaded rentals unpaid at it."""
    wm = ts_literal(watermark)
    loaded = rental.where(F.col("technical_timestamp") <= wm).select("rental_id").distinct()
    paid_before = payment.where((F.col("last_update") <= wm) & F.col("payment_date").isNotNull()).select("rental_id")
    unpaid = loaded.join(paid_before, "rental_id", "left_anti")
    # An undated correction doesn't hide the dated payment before it.
    return payment_updates(payment.where(F.col("last_update") > wm)).join(unpaid, "rental_id", "left_semi")


def payment_updates(payment: DataFrame) -> DataFrame:
    """Per rental the last date and the sum of the dated payments in ``payment``."""
    dated = latest_payments(payment.where(F.col("payment_date").isNotNull())).where(F.col("rental_id").isNotNull())
    out = dated.groupBy("rental_id").agg(
        F.max("payment_date").alias("payment_date"), F.sum("amount").cast("decimal(22,2)").alias("payment_amount")
    )
    return out.select("rental_id", "payment_date", "payment_amount", date_key("payment_date").alias("payment_date_key"))


def apply_late_returns(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill ``return_date`` (and its key and duration) only where the fact has none."""
    u = updates.select(
        "rental_id",
        F.col("return_date").alias("_ret"),
        F.col("return_date_key").alias("_ret_key"),
        F.col("rental_duration").alias("_dur"),
    )
    j = fact.join(u, "rental_id", "left")
    fill = F.col("return_date").isNull() & F.col("_ret").isNotNull()
    swap = {"return_date": "_ret", "return_date_key": "_ret_key", "rental_duration": "_dur"}
    return j.select(
        *[F.when(fill, F.col(swap[c])).otherwise(F.col(c)).alias(c) if c in swap else F.col(c) for c in fact.columns]
    )


def apply_late_payments(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill payment date, key and amount only where the fact has no payment yet."""
    u = updates.select(
        "rental_id",
        F.col("payment_date").alias("_pd"),
        F.col("payment_date_key").alias("_pk"),
        F.col("payment_amount").alias("_pa"),
    )
    j = fact.join(u, "rental_id", "left")
    fill = F.col("payment_date").isNull() & F.col("_pd").isNotNull()
    swap = {"payment_date": "_pd", "payment_date_key": "_pk", "payment_amount": "_pa"}
    return j.select(
        *[F.when(fill, F.col(swap[c])).otherwise(F.col(c)).alias(c) if c in swap else F.col(c) for c in fact.columns]
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_DIM_EQUIPMENT_SQL = """
SELECT row_number() OVER (ORDER BY equipment_id) AS eq_key, equipment_id, name, type, version, create_date, last_update
FROM equipment"""

LOAD_DIM_STORE_SQL = """
SELECT row_number() OVER (ORDER BY s.store_id) AS store_key, s.store_id, s.address_id, a.address, a.address2, a.postal_code,
       c.city, c.country, s.store_manager_id, greatest(s.last_update, a.last_update) AS last_update
FROM store s LEFT JOIN address a ON s.address_id = a.address_id LEFT JOIN city c ON a.city_id = c.city_id"""

LOAD_DIM_STAFF_SQL = """
WITH d AS (
  SELECT row_number() OVER (ORDER BY s.staff_id) AS staff_key, s.*, c.city, c.country
  FROM staff s LEFT JOIN address a ON s.address_id = a.address_id LEFT JOIN city c ON a.city_id = c.city_id)
SELECT d.staff_key, d.staff_id, d.first_name, d.last_name, d.email, d.hired_date, d.store_id, d.address_id, d.city, d.country,
       d.manager_id, m.staff_key AS manager_staff_key, m.first_name || ' ' || m.last_name AS manager_name, d.last_update
FROM d LEFT JOIN d m ON d.manager_id = m.staff_id"""

LOAD_DIM_CAR_SQL = """
SELECT row_number() OVER (ORDER BY i.inventory_id) AS car_key, i.inventory_id, i.car_id, c.producer, c.model, c.rental_rate,
       i.production_year, i.fuel_type, i.license_plates, i.purchase_price, i.sell_price, i.store_id, i.create_date,
       greatest(i.last_update, c.last_update) AS last_update
FROM inventory i JOIN car c ON i.car_id = c.car_id"""

LOAD_DIM_CUSTOMER_SCD2_SQL = with_ctes(PLACE, HISTORY) + """
SELECT row_number() OVER (ORDER BY customer_id, version) AS customer_key, customer_id, version, first_name, last_name, email,
       birth_date, city, country, effective_date, end_date, is_current, create_date, last_update
FROM hist"""

LOAD_DIM_PAYMENT_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
SELECT row_number() OVER (ORDER BY lp.payment_id) AS payment_key, lp.payment_id, lp.rental_id, lp.customer_id, lp.amount,
       lp.payment_date, lr.payment_deadline,
       coalesce(datediff('day', lr.payment_deadline, lp.payment_date) > 0, false) AS is_late_payment,
       datediff('day', lr.payment_deadline, lp.payment_date)::INT AS days_overdue
FROM lp JOIN lr ON lp.rental_id = lr.rental_id"""

_FITTED = """
WITH fitted AS (SELECT DISTINCT ie.inventory_id, ie.equipment_id FROM inventory_equipment ie
                WHERE ie.equipment_id IN (SELECT equipment_id FROM equipment)
                  AND ie.inventory_id IN (SELECT inventory_id FROM inventory))
, car_sets AS (SELECT inventory_id, list_sort(list(equipment_id)) AS members FROM fitted GROUP BY 1)
, grp AS (SELECT members, row_number() OVER (ORDER BY members) AS eq_group_key FROM (SELECT DISTINCT members FROM car_sets))
"""

LOAD_EQUIPMENT_GROUPS_SQL = _FITTED + """
SELECT eq_group_key, unnest(members) AS equipment_id, len(members)::INT AS group_size FROM grp"""

LOAD_CAR_EQUIPMENT_GROUP_BRIDGE_SQL = _FITTED + """
SELECT cs.inventory_id, g.eq_group_key, len(cs.members)::INT AS equipment_count FROM car_sets cs JOIN grp g ON cs.members = g.members"""

LOAD_CAR_EQUIPMENT_BRIDGE_SQL = _FITTED + """
SELECT inventory_id, equipment_id FROM fitted"""

LOAD_FACT_SERVICE_SQL = """
SELECT s.service_id, s.inventory_id, coalesce(i.store_id, -1) AS store_id, s.service_date,
       (year(s.service_date) * 10000 + month(s.service_date) * 100 + day(s.service_date))::INT AS service_date_key,
       s.service_type, s.service_cost
FROM service s LEFT JOIN inventory i ON s.inventory_id = i.inventory_id"""


def _key(col: str) -> str:
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))::INT"


LOAD_FACT_RENTAL_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT, PLACE, HISTORY, RENTAL_VERSION) + f"""
, pt AS (SELECT rental_id, CAST(sum(amount) AS DECIMAL(22,2)) AS payment_amount, max(payment_date) AS payment_date
         FROM lp WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT r.rental_id,
       CASE WHEN r.customer_id IN (SELECT customer_id FROM renter) THEN r.customer_id ELSE -1 END AS customer_id,
       CASE WHEN r.customer_id IN (SELECT customer_id FROM renter) THEN r.customer_version ELSE -1 END::INT AS customer_version,
       CASE WHEN r.inventory_id IN (SELECT inventory_id FROM inventory) THEN r.inventory_id ELSE -1 END AS inventory_id,
       CASE WHEN r.staff_id IN (SELECT staff_id FROM staff) THEN r.staff_id ELSE -1 END AS staff_id,
       coalesce(i.store_id, -1) AS store_id, r.rental_date, r.return_date, r.payment_deadline AS payment_deadline_date,
       pt.payment_date, {_key('r.rental_date')} AS rental_date_key, {_key('r.return_date')} AS return_date_key,
       {_key('r.payment_deadline')} AS payment_deadline_date_key, {_key('pt.payment_date')} AS payment_date_key,
       r.rental_rate AS rental_amount, r.rental_rate, pt.payment_amount,
       datediff('day', r.rental_date, r.return_date)::INT AS rental_duration, NULL::INT AS rental_delay_days
FROM rvx r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN pt ON pt.rental_id = r.rental_id"""

APPLY_LATE_RETURNS_SQL = f"""
WITH b1 AS (
  SELECT rental_id, return_date, row_number() OVER (PARTITION BY rental_id ORDER BY technical_timestamp DESC,
         (return_date IS NOT NULL) DESC, rental_rate DESC NULLS LAST, customer_id DESC NULLS LAST, inventory_id DESC NULLS LAST,
         staff_id DESC NULLS LAST, rental_date DESC NULLS LAST, return_date DESC NULLS LAST, payment_deadline DESC NULLS LAST,
         create_date DESC NULLS LAST) AS rn
  FROM rental WHERE technical_timestamp <= TIMESTAMP '2022-07-01 00:00:00' AND rental_id IS NOT NULL)
, open_at AS (SELECT rental_id FROM b1 WHERE rn = 1 AND return_date IS NULL)
, later AS (
  SELECT rental_id, return_date, rental_date, row_number() OVER (PARTITION BY rental_id
         ORDER BY technical_timestamp DESC, return_date DESC, rental_date DESC NULLS LAST) AS rn
  FROM rental WHERE technical_timestamp > TIMESTAMP '2022-07-01 00:00:00' AND return_date IS NOT NULL)
SELECT l.rental_id, l.return_date, {_key('l.return_date')} AS return_date_key,
       datediff('day', l.rental_date, l.return_date)::INT AS rental_duration
FROM later l JOIN open_at o ON l.rental_id = o.rental_id WHERE l.rn = 1"""

APPLY_LATE_PAYMENTS_SQL = f"""
WITH loaded AS (SELECT DISTINCT rental_id FROM rental WHERE technical_timestamp <= TIMESTAMP '2022-07-01 00:00:00')
, unpaid AS (SELECT rental_id FROM loaded WHERE rental_id NOT IN (
    SELECT rental_id FROM payment WHERE payment_date IS NOT NULL AND last_update <= TIMESTAMP '2022-07-01 00:00:00'
      AND rental_id IS NOT NULL))
, lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC,
           customer_id DESC NULLS LAST, rental_id DESC NULLS LAST, amount DESC NULLS LAST, payment_date DESC NULLS LAST) AS rn
         FROM payment WHERE last_update > TIMESTAMP '2022-07-01 00:00:00' AND payment_date IS NOT NULL) WHERE rn = 1)
SELECT lp.rental_id, max(payment_date) AS payment_date, CAST(sum(amount) AS DECIMAL(22,2)) AS payment_amount,
       {_key('max(payment_date)')} AS payment_date_key
FROM lp JOIN unpaid u ON lp.rental_id = u.rental_id GROUP BY 1"""

BUILD_CAR_PROFIT_SQL = with_ctes(LATEST_RENTAL) + """
, rev AS (SELECT inventory_id, count(*) AS n, sum(rental_rate) AS r FROM lr GROUP BY 1)
, cost AS (SELECT inventory_id, count(*) AS n, sum(service_cost) AS c FROM service GROUP BY 1)
SELECT i.inventory_id, coalesce(rev.n, 0) AS rentals, coalesce(cost.n, 0) AS services,
       CAST(coalesce(rev.r, 0) AS DECIMAL(22,2)) AS total_revenue, CAST(coalesce(cost.c, 0) AS DECIMAL(28,4)) AS total_service_cost,
       CAST(coalesce(rev.r, 0) - i.purchase_price - coalesce(cost.c, 0) AS DECIMAL(30,4)) AS net_profit
FROM inventory i LEFT JOIN rev ON rev.inventory_id = i.inventory_id LEFT JOIN cost ON cost.inventory_id = i.inventory_id"""
