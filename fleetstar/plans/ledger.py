"""The ledger of data-quality violations: which row breaks which rule, and since when.

The quality report counts violations; the ledger names the rows, so that they can
be corrected, and tells the next night which of them are new and which are gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import CALENDAR_END, CALENDAR_START
from fleetstar.operators.hierarchy import cycles
from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.incremental_sources import merged, read_changes
from fleetstar.plans.sql import LATEST_PAYMENT, LATEST_RENTAL, NIGHTS, with_ctes
from fleetstar.plans.storage import workspace
from fleetstar.sources.tables import Sources


def _orphans(child: DataFrame, row_id: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Ids of rows that point to a missing parent; a value repeated in many rows is looked up once."""
    values = child.select(F.col(column).alias("_value")).where("_value IS NOT NULL").distinct()
    missing = values.join(parent.select(F.col(parent_column).alias("_value")), "_value", "left_anti")
    return child.join(missing, F.col(column) == F.col("_value"), "left_semi").select(F.col(row_id).alias("row_id"))


def _unmatched(child: DataFrame, row_id: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """As ``_orphans``, where few rows share a value: each row is looked up itself, in one join instead of two."""
    rows = child.select(F.col(row_id).alias("row_id"), F.col(column).alias("_value")).where("_value IS NOT NULL")
    return rows.join(parent.select(F.col(parent_column).alias("_value")), "_value", "left_anti").select("row_id")


def violations(src: Sources) -> DataFrame:
    """One row (``rule``, ``row_id``) for every row that breaks a rule of the quality report."""
    rent, pay, staff = model.rentals(src), model.payments(src), src["staff"]
    in_row = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), "rental_null_customer"),
        F.when((F.col("rental_date") < F.lit(CALENDAR_START)) | (F.col("rental_date") > F.lit(CALENDAR_END)), "rental_date_out_of_range"),
        F.when(F.col("return_date") < F.col("rental_date"), "rental_return_before_pickup"),
    ))
    first = F.struct("inventory_id", "service_type", "service_date")
    service = src["service"].select("service_id", first.alias("_event"))
    repeated = service.groupBy("_event").agg(F.min("service_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    renter = src["renter"].distinct()
    found = {
        "rental_orphan_customer": _orphans(rent, "rental_id", "customer_id", src["renter"], "customer_id"),
        "rental_orphan_inventory": _orphans(rent, "rental_id", "inventory_id", src["inventory"], "inventory_id"),
        "rental_orphan_staff": _orphans(rent, "rental_id", "staff_id", staff, "staff_id"),
        "payment_orphan_rental": _unmatched(pay, "payment_id", "rental_id", rent, "rental_id"),
        "inventory_orphan_car": _orphans(src["inventory"], "inventory_id", "car_id", src["car"], "car_id"),
        "inventory_orphan_store": _orphans(src["inventory"], "inventory_id", "store_id", src["store"], "store_id"),
        "address_orphan_city": _orphans(src["address"], "address_id", "city_id", src["city"], "city_id"),
        "staff_orphan_manager": _orphans(staff, "staff_id", "manager_id", staff, "staff_id"),
        "staff_in_cycle": cycles(staff.select("staff_id", "manager_id"), "staff_id", "manager_id").select(F.col("node").alias("row_id")),
        "service_duplicate": service.join(repeated, service["_event"].eqNullSafe(repeated["_event"])).where("service_id != _first").select(F.col("service_id").alias("row_id")),
        "renter_conflicting_versions": renter.groupBy("customer_id", "last_update").count().where("count > 1").select(F.col("customer_id").alias("row_id")),
    }
    parts = [rent.select(F.explode(in_row).alias("rule"), F.col("rental_id").alias("row_id"))]
    parts += [rows.select(F.lit(rule).alias("rule"), "row_id") for rule, rows in found.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def next_ledger(before: DataFrame, now: DataFrame) -> DataFrame:
    """``now`` with the ``status`` of each violation: new, open since ``before``, or resolved."""
    old, new = before.withColumn("_old", F.lit(True)), now.withColumn("_new", F.lit(True))
    status = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "resolved").otherwise("open")
    return old.join(new, ["rule", "row_id"], "full_outer").select("rule", "row_id", status.alias("status"))


def quality_ledger(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Write the ledger of the second night and return it."""
    src = as_sources(spark, source)
    folder = workspace(spark, "quality-ledger")
    ledger = next_ledger(violations(src), violations(merged(src, read_changes(spark, src.base))))
    ledger.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(ledger.schema).parquet(folder)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _orphans_sql(rule: str, child: str, row_id: str, column: str, parent: str, parent_column: str) -> str:
    return f"SELECT '{rule}' AS rule, {row_id} AS row_id FROM {child} WHERE {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)"


def _violations_sql(name: str, night: str) -> str:
    """Violations over the tables whose names begin with ``night``; lr and lp hold its current rentals and payments."""
    rules = [
        _orphans_sql("rental_orphan_customer", f"{night}lr", "rental_id", "customer_id", f"{night}renter", "customer_id"),
        _orphans_sql("rental_orphan_inventory", f"{night}lr", "rental_id", "inventory_id", f"{night}inventory", "inventory_id"),
        _orphans_sql("rental_orphan_staff", f"{night}lr", "rental_id", "staff_id", f"{night}staff", "staff_id"),
        _orphans_sql("payment_orphan_rental", f"{night}lp", "payment_id", "rental_id", f"{night}lr", "rental_id"),
        _orphans_sql("inventory_orphan_car", f"{night}inventory", "inventory_id", "car_id", f"{night}car", "car_id"),
        _orphans_sql("inventory_orphan_store", f"{night}inventory", "inventory_id", "store_id", f"{night}store", "store_id"),
        _orphans_sql("address_orphan_city", f"{night}address", "address_id", "city_id", "city", "city_id"),
        _orphans_sql("staff_orphan_manager", f"{night}staff", "staff_id", "manager_id", f"{night}staff", "staff_id"),
        f"SELECT 'rental_null_customer', rental_id FROM {night}lr WHERE customer_id IS NULL",
        f"SELECT 'rental_date_out_of_range', rental_id FROM {night}lr WHERE rental_date < DATE '2018-01-01' OR rental_date > DATE '2030-12-31'",
        f"SELECT 'rental_return_before_pickup', rental_id FROM {night}lr WHERE return_date < rental_date",
        f"SELECT 'staff_in_cycle', start FROM {night}walk WHERE node = start",
        """SELECT 'service_duplicate', service_id FROM service
           QUALIFY service_id > min(service_id) OVER (PARTITION BY inventory_id, service_type, service_date)""",
        f"SELECT 'renter_conflicting_versions', customer_id FROM (SELECT DISTINCT * FROM {night}renter) GROUP BY customer_id, last_update HAVING count(*) > 1",
    ]
    return f""", {night}e AS (SELECT staff_id AS child, manager_id AS parent FROM {night}staff WHERE manager_id IN (SELECT staff_id FROM {night}staff))
, {night}walk(start, node, steps) AS (
    SELECT child, parent, 1 FROM {night}e
    UNION SELECT w.start, e.parent, w.steps + 1 FROM {night}walk w JOIN {night}e e ON w.node = e.child
    WHERE w.node <> w.start AND w.steps < (SELECT count(*) FROM {night}staff))
, {name} AS ({' UNION '.join(rules)})"""


def _of_both(cte: str, name: str, table: str) -> str:
    return cte.replace(f"{name} AS", f"both_{name} AS").replace(f"FROM {table}", f"FROM both_{table}")


QUALITY_LEDGER_SQL = (
    with_ctes(*NIGHTS, LATEST_RENTAL, LATEST_PAYMENT, _of_both(LATEST_RENTAL, "lr", "rental"), _of_both(LATEST_PAYMENT, "lp", "payment")).replace("WITH", "WITH RECURSIVE", 1)
    + _violations_sql("old", "")
    + _violations_sql("new", "both_")
    + """
SELECT rule, row_id, CASE WHEN old.rule IS NULL THEN 'new' WHEN new.rule IS NULL THEN 'resolved' ELSE 'open' END AS status
FROM old FULL JOIN new USING (rule, row_id)"""
)
