"""The staff hierarchy: closure table, chains up and down, cycles, staffing
per store and revenue per salesperson and per management chain.

The closure table is built by breadth-first rounds of an equi self-join (at
most ten, the depth limit), each round keyed by the ancestor reached so far.
Chain revenue joins per-staff rental aggregates to the closure, so rental
rows are never repeated per ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import full_name
from fleetstar.operators.hierarchy import closure, cycles
from fleetstar.plans import model
from fleetstar.plans.common import as_sources, zero_if_null
from fleetstar.plans.sql import CAR_STORE, LATEST_RENTAL, PLACE, with_ctes
from fleetstar.sources.tables import Sources

MAX_DEPTH = 10


def staff_closure(src: Sources) -> DataFrame:
    """(staff_id, ancestor_staff_id, depth) for 0..10 manager steps, smallest depth per pair."""
    out = closure(src["staff"].select("staff_id", "manager_id"), "staff_id", "manager_id", max_depth=MAX_DEPTH)
    return out.select(
        F.col("node").alias("staff_id"), F.col("ancestor").alias("ancestor_staff_id"), F.col("depth").cast("int")
    )


def staff_below(spark: SparkSession, source: str | Sources) -> DataFrame:
    """(manager_staff_id, staff_id, depth) for everyone below a manager."""
    c = staff_closure(as_sources(spark, source)).where(F.col("depth") > 0)
    return c.select(F.col("ancestor_staff_id").alias("manager_staff_id"), "staff_id", "depth")


def managers_above(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per employee: number of managers above and the topmost one reached."""
    c = staff_closure(as_sources(spark, source))
    top = F.max(F.when(F.col("depth") > 0, F.struct("depth", "ancestor_staff_id")))
    out = c.groupBy("staff_id").agg(
        F.count(F.when(F.col("depth") > 0, 1)).alias("managers_above"), top.alias("_top")
    )
    return out.select(
        "staff_id",
        "managers_above",
        F.col("_top.ancestor_staff_id").alias("top_manager_id"),
        F.coalesce(F.col("_top.depth"), F.lit(0)).cast("int").alias("top_depth"),
    )


def staff_hierarchy_cycles(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Staff on a management cycle with the cycle's smallest id and length."""
    src = as_sources(spark, source)
    out = cycles(src["staff"].select("staff_id", "manager_id"), "staff_id", "manager_id")
    return out.select(F.col("node").alias("staff_id"), "cycle_id", F.col("cycle_length").cast("int"))


def revenue_by_chain(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per staff member: own rentals and the rentals and revenue of the chain below."""
    src = as_sources(spark, source)
    own = model.rentals(src).where(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rental_rate").alias("rev")
    )
    c = staff_closure(src)
    chain = c.join(own, "staff_id", "left").groupBy("ancestor_staff_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("chain_rentals"),
        F.sum("rev").alias("chain_rev"),
        F.count(F.lit(1)).alias("chain_staff"),
    )
    staff = src["staff"].select("staff_id").distinct()
    out = staff.join(own, "staff_id", "left").join(
        chain, F.col("staff_id") == F.col("ancestor_staff_id"), "left"
    )
    return out.select(
        "staff_id",
        zero_if_null("n", "bigint").alias("own_rentals"),
        zero_if_null("chain_rentals", "bigint").alias("chain_rentals"),
        zero_if_null("chain_rev", "decimal(22,2)").alias("chain_revenue"),
        zero_if_null("chain_staff", "bigint").alias("chain_staff"),
    )


def staff_per_store(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per store: staff, managers among them, the store manager and whether they work there."""
    src = as_sources(spark, source)
    staff = src["staff"].select("staff_id", "store_id", "manager_id")
    managers = (
        staff.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("staff_id")))
        .select(F.col("manager_id").alias("_mid"))
        .distinct()
    )
    flagged = staff.join(managers, staff["staff_id"] == managers["_mid"], "left")
    per = flagged.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("staff"), F.count("_mid").alias("managers")
    )
    store = src["store"].select("store_id", "store_manager_id")
    home = staff.select(F.col("staff_id").alias("_sid"), F.col("store_id").alias("_home"))
    out = store.join(per, "store_id", "left").join(home, F.col("store_manager_id") == F.col("_sid"), "left")
    return out.select(
        "store_id",
        zero_if_null("staff", "bigint").alias("staff"),
        zero_if_null("managers", "bigint").alias("managers"),
        "store_manager_id",
        F.coalesce(F.col("_home") == F.col("store_id"), F.lit(False)).alias("manager_in_store"),
    )


def revenue_by_staff(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per salesperson and home store of the car: rentals and revenue, with names and city."""
    src = as_sources(spark, source)
    staff = src["staff"].select("staff_id", "first_name", "last_name", "manager_id")
    per_car = model.rentals(src).groupBy("staff_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rental_rate").alias("revenue"))
    per_car = per_car.join(staff.select("staff_id"), "staff_id", "left_semi")
    per = model.rental_stores(src, per_car).groupBy("staff_id", "store_id").agg(
        F.sum("n").alias("rental_count"), F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")
    )
    names = staff.select("staff_id", "manager_id", full_name("first_name", "last_name").alias("employee"))
    mgr = staff.select(F.col("staff_id").alias("_mid"), full_name("first_name", "last_name").alias("manager_name"))
    loc = F.broadcast(model.store_locations(src).select("store_id", F.col("city").alias("store_city")))
    out = (
        per.join(names, "staff_id", "left")
        .join(mgr, F.col("manager_id") == F.col("_mid"), "left")
        .join(loc, "store_id", "left")
    )
    return out.select("staff_id", "store_id", "employee", "manager_name", "store_city", "rental_count", "total_revenue")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Recursive walk up the manager edges (to existing staff), at most ten steps,
# keeping the fewest steps per pair.
_CLOSURE = """
WITH RECURSIVE e AS (
  SELECT s.staff_id AS child, s.manager_id AS parent FROM staff s WHERE s.manager_id IN (SELECT staff_id FROM staff)),
walk(staff_id, ancestor_staff_id, depth) AS (
  SELECT staff_id, staff_id, 0 FROM staff
  UNION
  SELECT w.staff_id, e.parent, w.depth + 1 FROM walk w JOIN e ON w.ancestor_staff_id = e.child WHERE w.depth < 10),
clo AS (SELECT staff_id, ancestor_staff_id, min(depth)::INT AS depth FROM walk GROUP BY 1, 2)
"""

LOAD_STAFF_HIERARCHY_SQL = _CLOSURE + "SELECT * FROM clo"

STAFF_BELOW_SQL = _CLOSURE + """
SELECT ancestor_staff_id AS manager_staff_id, staff_id, depth FROM clo WHERE depth > 0"""

MANAGERS_ABOVE_SQL = _CLOSURE + """
SELECT s.staff_id, count(*) FILTER (WHERE c.depth > 0) AS managers_above,
       max_by(c.ancestor_staff_id, c.depth) FILTER (WHERE c.depth > 0) AS top_manager_id,
       coalesce(max(c.depth) FILTER (WHERE c.depth > 0), 0)::INT AS top_depth
FROM (SELECT DISTINCT staff_id FROM staff) s JOIN clo c ON c.staff_id = s.staff_id GROUP BY 1"""

REVENUE_BY_CHAIN_SQL = _CLOSURE + """
, lr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY technical_timestamp DESC,
           (return_date IS NOT NULL) DESC, rental_rate DESC NULLS LAST, customer_id DESC NULLS LAST, inventory_id DESC NULLS LAST,
           staff_id DESC NULLS LAST, rental_date DESC NULLS LAST, return_date DESC NULLS LAST, payment_deadline DESC NULLS LAST,
           create_date DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM rental WHERE rental_id IS NOT NULL)) WHERE rn = 1)
, own AS (SELECT staff_id, count(*) AS n, sum(rental_rate) AS rev FROM lr GROUP BY 1)
, chain AS (SELECT c.ancestor_staff_id, coalesce(sum(o.n), 0) AS chain_rentals, sum(o.rev) AS chain_rev, count(*) AS chain_staff
            FROM clo c LEFT JOIN own o ON o.staff_id = c.staff_id GROUP BY 1)
SELECT s.staff_id, coalesce(o.n, 0)::BIGINT AS own_rentals, coalesce(ch.chain_rentals, 0)::BIGINT AS chain_rentals,
       CAST(coalesce(ch.chain_rev, 0) AS DECIMAL(22,2)) AS chain_revenue, coalesce(ch.chain_staff, 0)::BIGINT AS chain_staff
FROM staff s LEFT JOIN own o ON o.staff_id = s.staff_id LEFT JOIN chain ch ON ch.ancestor_staff_id = s.staff_id"""

# A member is on a cycle when its own id is among its ancestors at some depth > 0
# (the walk is long enough: at most as many steps as there are staff).
STAFF_HIERARCHY_CYCLES_SQL = """
WITH RECURSIVE e AS (
  SELECT s.staff_id AS child, s.manager_id AS parent FROM staff s WHERE s.manager_id IN (SELECT staff_id FROM staff)),
walk(start, node, steps) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT w.start, e.parent, w.steps + 1 FROM walk w JOIN e ON w.node = e.child
  WHERE w.node <> w.start AND w.steps < (SELECT count(*) FROM staff)),
on_cycle AS (SELECT DISTINCT start AS staff_id FROM walk WHERE node = start),
members AS (SELECT o.staff_id, w.node FROM on_cycle o JOIN walk w ON w.start = o.staff_id)
SELECT staff_id, min(node) AS cycle_id, count(DISTINCT node)::INT AS cycle_length FROM members GROUP BY 1"""

STAFF_PER_STORE_SQL = """
WITH mgr AS (SELECT DISTINCT manager_id FROM staff WHERE manager_id IS NOT NULL AND manager_id <> staff_id)
, per AS (SELECT store_id, count(*) AS staff, count(*) FILTER (WHERE staff_id IN (SELECT manager_id FROM mgr)) AS managers
          FROM staff WHERE store_id IS NOT NULL GROUP BY 1)
SELECT st.store_id, coalesce(per.staff, 0) AS staff, coalesce(per.managers, 0) AS managers, st.store_manager_id,
       coalesce(h.store_id = st.store_id, false) AS manager_in_store
FROM store st LEFT JOIN per ON per.store_id = st.store_id LEFT JOIN staff h ON h.staff_id = st.store_manager_id"""

REVENUE_BY_STAFF_SQL = with_ctes(LATEST_RENTAL, PLACE, CAR_STORE) + """
SELECT lr.staff_id, cs.store_id, any_value(s.first_name || ' ' || s.last_name) AS employee,
       any_value(m.first_name || ' ' || m.last_name) AS manager_name, any_value(cs.city) AS store_city,
       count(*) AS rental_count, CAST(sum(lr.rental_rate) AS DECIMAL(22,2)) AS total_revenue
FROM lr JOIN staff s ON lr.staff_id = s.staff_id LEFT JOIN staff m ON s.manager_id = m.staff_id
LEFT JOIN car_store cs ON lr.inventory_id = cs.inventory_id GROUP BY 1, 2"""
