"""Data-quality checks over the sources and over a built customer history.

Reference checks aggregate the child column by value before meeting the
parent keys, so a value repeated millions of times (the corporate customer)
is one row in the join, and every rule is one small aggregate; all rules of a
report run as one Spark job through a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import CALENDAR_END, CALENDAR_START
from fleetstar.operators.hierarchy import cycles
from fleetstar.operators.scd2 import history_violations
from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import HISTORY, LATEST_PAYMENT, LATEST_RENTAL, PLACE, with_ctes
from fleetstar.sources.schemas import REFERENCES
from fleetstar.sources.tables import Sources


def reference_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: rows, null_rows, orphan_rows, orphan_values of ``child.column``."""
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    j = per_value.join(keys, per_value["_v"] == keys["_p"], "left")
    orphan = F.col("_v").isNotNull() & F.col("_p").isNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_values"),
    )


def orphan_references(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Per source reference: child rows, null references and orphans."""
    src = as_sources(spark, source)
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        counts = reference_counts(src[child], column, src[parent], parent_column)
        parts.append(
            counts.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                "rows", "null_rows", "orphan_rows", "orphan_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Count of child rows whose non-null ``column`` is absent from the parent."""
    return reference_counts(child, column, parent, parent_column).select(F.col("orphan_rows").alias("violations"))


def _count_if(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count(F.when(cond, 1)).alias("violations"))


def _rule(name: str, table: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(name).alias("rule"), F.lit(table).alias("table_name"), F.col("violations").cast("bigint"))


def quality_rules(src: Sources) -> DataFrame:
    """One row per rule with its violation count (0 = clean)."""
    rent = model.rentals(src)
    pay = model.payments(src)
    staff = src["staff"]
    lo, hi = F.lit(CALENDAR_START), F.lit(CALENDAR_END)
    service = src["service"]
    dup = service.groupBy("inventory_id", "service_type", "service_date").agg(F.count(F.lit(1)).alias("n"))
    service_dup = dup.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
    renter = src["renter"].distinct()
    conflicts = (
        renter.groupBy("customer_id", "last_update")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("customer_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    in_cycle = cycles(staff.select("staff_id", "manager_id"), "staff_id", "manager_id").agg(
        F.count(F.lit(1)).alias("violations")
    )
    rules = [
        _rule("rental_orphan_customer", "rental", _missing(rent, "customer_id", src["renter"], "customer_id")),
        _rule("rental_orphan_inventory", "rental", _missing(rent, "inventory_id", src["inventory"], "inventory_id")),
        _rule("rental_orphan_staff", "rental", _missing(rent, "staff_id", staff, "staff_id")),
        _rule("rental_null_customer", "rental", _count_if(rent, F.col("customer_id").isNull())),
        _rule(
            "rental_date_out_of_range", "rental", _count_if(rent, (F.col("rental_date") < lo) | (F.col("rental_date") > hi))
        ),
        _rule("rental_return_before_pickup", "rental", _count_if(rent, F.col("return_date") < F.col("rental_date"))),
        _rule("payment_orphan_rental", "payment", _missing(pay, "rental_id", rent, "rental_id")),
        _rule("inventory_orphan_car", "inventory", _missing(src["inventory"], "car_id", src["car"], "car_id")),
        _rule("inventory_orphan_store", "inventory", _missing(src["inventory"], "store_id", src["store"], "store_id")),
        _rule("address_orphan_city", "address", _missing(src["address"], "city_id", src["city"], "city_id")),
        _rule("staff_orphan_manager", "staff", _missing(staff, "manager_id", staff, "staff_id")),
        _rule("staff_in_cycle", "staff", in_cycle),
        _rule("service_duplicate", "service", service_dup),
        _rule("renter_conflicting_versions", "renter", conflicts),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def data_quality_report(spark: SparkSession, source: str | Sources) -> DataFrame:
    return quality_rules(as_sources(spark, source))


def scd2_integrity_check(spark: SparkSession, source: str | Sources, history: DataFrame | None = None) -> DataFrame:
    """Type-2 invariant violations of ``history`` (default: the history built from the sources)."""
    if history is None:
        history = model.customer_history(as_sources(spark, source))
    return history_violations(history, "customer_id").select("customer_id", "rule", F.col("rows").cast("bigint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_values
FROM {child} c"""
    for child, column, parent, pcol in REFERENCES
)

SCD2_INTEGRITY_CHECK_SQL = with_ctes(PLACE, HISTORY) + """
, o AS (SELECT *, lead(effective_date) OVER w AS next_eff,
               row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_last
        FROM hist WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date NULLS FIRST, version))
, per AS (SELECT customer_id, count(*) FILTER (WHERE is_current) AS cur, count(*) AS n,
                 count(*) FILTER (WHERE end_date <= effective_date) AS bad_interval,
                 count(*) FILTER (WHERE end_date <> next_eff) AS gap,
                 count(*) FILTER (WHERE next_eff < end_date) AS overlap,
                 count(*) FILTER (WHERE end_date IS NULL AND NOT is_last) AS open_not_last,
                 count(*) FILTER (WHERE is_current AND end_date IS NOT NULL) AS current_closed
          FROM o GROUP BY 1)
SELECT customer_id, rule, rows FROM (
  SELECT customer_id, 'no_current' AS rule, CASE WHEN cur = 0 THEN n ELSE 0 END AS rows FROM per
  UNION ALL SELECT customer_id, 'many_current', CASE WHEN cur > 1 THEN cur ELSE 0 END FROM per
  UNION ALL SELECT customer_id, 'bad_interval', bad_interval FROM per
  UNION ALL SELECT customer_id, 'gap', gap FROM per
  UNION ALL SELECT customer_id, 'overlap', overlap FROM per
  UNION ALL SELECT customer_id, 'open_not_last', open_not_last FROM per
  UNION ALL SELECT customer_id, 'current_closed', current_closed FROM per)
WHERE rows > 0"""

DATA_QUALITY_REPORT_SQL = with_ctes(LATEST_RENTAL, LATEST_PAYMENT) + """
, e AS (SELECT staff_id AS child, manager_id AS parent FROM staff WHERE manager_id IN (SELECT staff_id FROM staff))
SELECT 'rental_orphan_customer' AS rule, 'rental' AS table_name,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)) AS violations FROM lr
UNION ALL SELECT 'rental_orphan_inventory', 'rental',
       count(*) FILTER (WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)) FROM lr
UNION ALL SELECT 'rental_orphan_staff', 'rental', count(*) FILTER (WHERE staff_id NOT IN (SELECT staff_id FROM staff)) FROM lr
UNION ALL SELECT 'rental_null_customer', 'rental', count(*) FILTER (WHERE customer_id IS NULL) FROM lr
UNION ALL SELECT 'rental_date_out_of_range', 'rental',
       count(*) FILTER (WHERE rental_date < DATE '2018-01-01' OR rental_date > DATE '2030-12-31') FROM lr
UNION ALL SELECT 'rental_return_before_pickup', 'rental', count(*) FILTER (WHERE return_date < rental_date) FROM lr
UNION ALL SELECT 'payment_orphan_rental', 'payment', count(*) FILTER (WHERE rental_id NOT IN (SELECT rental_id FROM lr)) FROM lp
UNION ALL SELECT 'inventory_orphan_car', 'inventory', count(*) FILTER (WHERE car_id NOT IN (SELECT car_id FROM car)) FROM inventory
UNION ALL SELECT 'inventory_orphan_store', 'inventory',
       count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM store)) FROM inventory
UNION ALL SELECT 'address_orphan_city', 'address', count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city)) FROM address
UNION ALL SELECT 'staff_orphan_manager', 'staff', count(*) FILTER (WHERE manager_id NOT IN (SELECT staff_id FROM staff)) FROM staff
UNION ALL SELECT 'staff_in_cycle', 'staff', count(*) FROM (
  WITH RECURSIVE walk(start, node, steps) AS (
    SELECT child, parent, 1 FROM e
    UNION SELECT w.start, e.parent, w.steps + 1 FROM walk w JOIN e ON w.node = e.child
    WHERE w.node <> w.start AND w.steps < (SELECT count(*) FROM staff))
  SELECT DISTINCT start FROM walk WHERE node = start)
UNION ALL SELECT 'service_duplicate', 'service', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM service GROUP BY inventory_id, service_type, service_date)
UNION ALL SELECT 'renter_conflicting_versions', 'renter', count(DISTINCT customer_id) FROM (
  SELECT customer_id FROM (SELECT DISTINCT * FROM renter) GROUP BY customer_id, last_update HAVING count(*) > 1)"""
