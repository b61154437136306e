"""Rentals that were loaded before their customer or car was known get it once it arrives.

Such a rental is stored under member -1 and put on a waiting list with the id it
asks for.  When members arrive, only the waiting list is searched; what it finds is
filled into the stored rentals and leaves the list, so a rerun mends nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.plans import model
from fleetstar.plans.common import as_sources
from fleetstar.plans.sql import LATEST_RENTAL, with_ctes
from fleetstar.plans.storage import workspace
from fleetstar.sources.tables import Sources

UNKNOWN = -1
COLUMNS = {"customer": "customer_id", "car": "inventory_id"}


def arrived_members(src: Sources) -> DataFrame:
    """The first day (``since``) of every customer and car, as ``member`` and ``member_id``."""
    customers = src["renter"].groupBy(F.col("customer_id").alias("member_id")).agg(F.to_date(F.min("last_update")).alias("since"))
    cars = src["inventory"].groupBy(F.col("inventory_id").alias("member_id")).agg(F.to_date(F.min("create_date")).alias("since"))
    both = customers.select(F.lit("customer").alias("member"), "*").unionByName(cars.select(F.lit("car").alias("member"), "*"))
    return both.where("member_id IS NOT NULL")


def arrived_rentals(src: Sources) -> DataFrame:
    """Current customer and car of each rental with the day it was first loaded."""
    first = src["rental"].groupBy("rental_id").agg(F.to_date(F.min("technical_timestamp")).alias("loaded_on"))
    return model.rentals(src).select("rental_id", *COLUMNS.values()).join(first, "rental_id")


def load_rentals(rentals: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rentals as first stored, and the waiting list of those whose member was not known on their day.

    Members are looked up once per id, so a customer with very many rentals is one row there.
    """
    stored, waiting = rentals, []
    for member, column in COLUMNS.items():
        since = members.where(F.col("member") == member).select(F.col("member_id").alias(column), F.col("since").alias("_since"))
        # Only ids used by a rental before their day can leave it waiting.
        early = rentals.groupBy(column).agg(F.min("loaded_on").alias("_first")).join(since, column, "left")
        early = early.where(F.col(column).isNotNull() & (F.col("_since").isNull() | (F.col("_since") > F.col("_first"))))
        joined = stored.join(early.select(column, F.coalesce("_since", F.to_date(F.lit("9999-12-31"))).alias("_until")), column, "left")
        late = F.coalesce(F.col("_until") > F.col("loaded_on"), F.lit(False))
        waiting.append(joined.where(late).select("rental_id", F.lit(member).alias("member"), F.col(column).alias("member_id"), "loaded_on"))
        known = F.when(late | F.col(column).isNull(), UNKNOWN).otherwise(F.col(column)).cast("bigint")
        stored = joined.withColumn(column, known).select(*rentals.columns)
    return stored, reduce(DataFrame.unionByName, waiting)


def mended(waiting: DataFrame, members: DataFrame) -> DataFrame:
    """The entries of the waiting list whose member has arrived, with the day it did."""
    return waiting.join(members, ["member", "member_id"]).select("rental_id", "member", "member_id", "loaded_on", F.col("since").alias("mended_on"))


def fill_members(stored: DataFrame, mends: DataFrame) -> DataFrame:
    """The stored rentals with the members that arrived filled in."""
    found = mends.groupBy("rental_id").agg(*[F.max(F.when(F.col("member") == m, F.col("member_id"))).alias(f"_{c}") for m, c in COLUMNS.items()])
    filled = stored.join(found, "rental_id", "left")
    return filled.select(*[F.coalesce(f"_{c}", c).alias(c) if c in COLUMNS.values() else c for c in stored.columns])


def mend_late_members(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Store the rentals as their nights left them, mend them, and return what was mended."""
    src = as_sources(spark, source)
    folder = workspace(spark, "late-members")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    members = written("members", arrived_members(src))
    stored, waiting = (written(name, rows) for name, rows in zip(("stored", "waiting"), load_rentals(written("rentals", arrived_rentals(src)), members), strict=True))
    mends = written("mends", mended(waiting, members))
    written("mended", fill_members(stored, mends))
    written("still-waiting", waiting.join(mends, ["rental_id", "member"], "left_anti"))
    return mends


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEND_LATE_MEMBERS_SQL = with_ctes(LATEST_RENTAL) + """
, l AS (SELECT rental_id, min(technical_timestamp)::DATE AS loaded_on FROM rental GROUP BY 1)
, m AS (SELECT 'customer' AS member, customer_id AS member_id, min(last_update)::DATE AS mended_on FROM renter GROUP BY 2
        UNION ALL SELECT 'car', inventory_id, min(create_date)::DATE FROM inventory GROUP BY 2)
SELECT lr.rental_id, m.member, m.member_id, l.loaded_on, m.mended_on
FROM lr JOIN l USING (rental_id) JOIN m ON m.member_id = CASE m.member WHEN 'customer' THEN lr.customer_id ELSE lr.inventory_id END
WHERE m.mended_on > l.loaded_on"""
