"""Extraction, change scans, current-state collapses, key assignment and the
per-source high-water marks.

A watermark is one literal timestamp, resolved before the scan, so the
filter reaches the parquet reader (or the database ``WHERE``) as a pushed
predicate and every row is judged against the same value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import ts_literal
from fleetstar.operators.keys import assign_keys
from fleetstar.operators.latest import latest_payments as collapse_payments
from fleetstar.operators.latest import latest_renters as collapse_renters
from fleetstar.operators.latest import latest_rentals as collapse_rentals
from fleetstar.plans.common import as_sources, one_row
from fleetstar.plans.sql import LATEST_PAYMENT, LATEST_RENTAL, LATEST_RENTER, with_ctes
from fleetstar.plans.storage import save, workspace
from fleetstar.sources.schemas import FILLED, SCHEMAS, SOURCE_TABLES
from fleetstar.sources.tables import Sources, read_source

WATERMARK = dt.datetime(2022, 7, 1)
EPOCH = dt.datetime(1900, 1, 1)

# (target, source) pairs whose high-water marks the nightly run keeps.
WATERMARK_PAIRS: tuple[tuple[str, str], ...] = (
    ("fact_rental", "rental"),
    ("fact_rental", "payment"),
    ("dim_customer", "renter"),
    ("dim_car", "inventory"),
    ("dim_car", "car"),
    ("dim_store", "store"),
    ("dim_staff", "staff"),
    ("dim_eq", "equipment"),
)


def change_stamp(df: DataFrame) -> Column:
    """When a row last changed: the latest of its change stamps, nulls ignored.

    A row without ``last_update`` (never edited) counts from its ``create_date``.
    """
    stamps = [c for c in ("create_date", "technical_timestamp", "last_update") if c in df.columns]
    return F.greatest(*stamps) if len(stamps) > 1 else F.col(stamps[0])


def changed_since(df: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Rows of ``df`` with a change stamp strictly after ``watermark``."""
    wm = ts_literal(watermark)
    later = [F.col(c) > wm for c in ("create_date", "technical_timestamp", "last_update") if c in df.columns]
    # Plain comparisons joined by OR reach the scan.
    return df.where(reduce(Column.__or__, later))


def incremental_scan(spark: SparkSession, source: str | Sources, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Rental extract rows created or re-extracted after ``watermark``."""
    src = as_sources(spark, source)
    return changed_since(src["rental"], watermark)


def latest_rentals(spark: SparkSession, source: str | Sources) -> DataFrame:
    return collapse_rentals(as_sources(spark, source)["rental"], versions=True)


def latest_renters(spark: SparkSession, source: str | Sources) -> DataFrame:
    return collapse_renters(as_sources(spark, source)["renter"], versions=True)


def latest_payments(spark: SparkSession, source: str | Sources) -> DataFrame:
    return collapse_payments(as_sources(spark, source)["payment"], versions=True)


def new_keys(existing: DataFrame | None, ids: DataFrame, key_col: str, surrogate: str) -> DataFrame:
    """Keys for the ids of ``ids`` not yet in ``existing``, continuing after its largest key."""
    if existing is None:
        return assign_keys(ids.select(key_col).distinct(), [key_col], surrogate)
    fresh = ids.select(key_col).distinct().join(existing.select(key_col), key_col, "left_anti")
    top = existing.agg(F.max(surrogate)).first()[0]
    return assign_keys(fresh, [key_col], surrogate, start=int(top or 0))


def surrogate_keys(spark: SparkSession, source: str | Sources, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Customer keys in two batches: first-seen by ``watermark``, then the rest after them."""
    src = as_sources(spark, source)
    first_seen = src["renter"].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("create_date").alias("_first")
    )
    early = first_seen.where(F.col("_first") <= ts_literal(watermark))
    batch1 = new_keys(None, early, "customer_id", "customer_key").withColumn("batch", F.lit(1))
    batch2 = new_keys(batch1, first_seen, "customer_id", "customer_key").withColumn("batch", F.lit(2))
    return batch1.unionByName(batch2).select("customer_id", "customer_key", F.col("batch").cast("int"))


def watermarks(src: Sources, previous: dt.datetime | Mapping[tuple[str, str], dt.datetime] = WATERMARK) -> DataFrame:
    """Next high-water mark per (target, source) after reading the rows newer than its previous one."""
    parts = []
    for target, table in previous if isinstance(previous, Mapping) else WATERMARK_PAIRS:
        mark = previous[target, table] if isinstance(previous, Mapping) else previous
        df = changed_since(src[table], mark)
        first = SCHEMAS[table].fieldNames()[0]
        agg = df.agg(
            F.max(change_stamp(df)).alias("_ts"),
            F.max(first).cast("bigint").alias("last_id"),
            F.count(F.lit(1)).alias("records_processed"),
        )
        parts.append(
            agg.select(
                F.lit(target).alias("target_table"),
                F.lit(table).alias("source_table"),
                F.coalesce(F.col("_ts"), ts_literal(mark)).alias("last_timestamp"),
                "last_id",
                "records_processed",
                F.lit("SUCCESS").alias("status"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def merge_watermarks(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Upsert of the watermark table: new marks replace the stored ones per pair."""
    if stored is None:
        return fresh
    keep = stored.join(fresh.select("target_table", "source_table"), ["target_table", "source_table"], "left_anti")
    return keep.unionByName(fresh)


def accepted_condition(table: str) -> Column:
    cond = F.lit(True)
    for c in FILLED[table]:
        cond = cond & F.col(c).isNotNull()
    return cond


def land_sources(spark: SparkSession, base: str, landing: str) -> DataFrame:
    """Read every source with its declared schema, land accepted rows, quarantine the rest.

    A source whose file lacks a declared column or stores it with another
    type raises ``SchemaMismatch`` before anything is written for it.
    Accepted rows go to ``landing/accepted/<table>.parquet`` (a folder the
    readers take like a source extract); quarantined rows, with their table
    name, to ``landing/quarantine/<table>.parquet``.  Returns the counts
    per table, read back from the written files (one small row per table).
    """
    def land(table: str) -> DataFrame:
        df = read_source(spark, base, table, validate=True)
        ok = accepted_condition(table)
        save(df.where(ok), f"{landing}/accepted/{table}.parquet")
        bad = df.where(~ok).withColumn("table_name", F.lit(table))
        save(bad, f"{landing}/quarantine/{table}.parquet")
        acc = spark.read.schema(SCHEMAS[table]).parquet(f"{landing}/accepted/{table}.parquet")
        quar = spark.read.parquet(f"{landing}/quarantine/{table}.parquet")
        counts = one_row(acc.agg(F.count(F.lit(1)).alias("a")), quar.agg(F.count(F.lit(1)).alias("q"))).first()
        return (table, counts["a"] + counts["q"], counts["a"], counts["q"])

    # The tables are independent: their landing jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        rows = list(pool.map(land, SOURCE_TABLES))
    schema = "table_name string, rows_read bigint, rows_accepted bigint, rows_quarantined bigint"
    return spark.createDataFrame(rows, schema)


def extract_source_tables(spark: SparkSession, source: str) -> DataFrame:
    """Land every source table in a fresh landing area and report the counts."""
    return land_sources(spark, source, workspace(spark, "landing"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCREMENTAL_SCAN_SQL = """
SELECT * FROM rental WHERE create_date > TIMESTAMP '2022-07-01 00:00:00' OR technical_timestamp > TIMESTAMP '2022-07-01 00:00:00'"""

LATEST_RENTALS_SQL = with_ctes(LATEST_RENTAL) + """
, v AS (SELECT rental_id, count(*) AS versions FROM (SELECT DISTINCT * FROM rental WHERE rental_id IS NOT NULL) GROUP BY 1)
SELECT lr.*, v.versions FROM lr JOIN v USING (rental_id)"""

LATEST_RENTERS_SQL = with_ctes(LATEST_RENTER) + """
, v AS (SELECT customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM renter WHERE customer_id IS NOT NULL) GROUP BY 1)
SELECT lc.*, v.versions FROM lc JOIN v USING (customer_id)"""

LATEST_PAYMENTS_SQL = with_ctes(LATEST_PAYMENT) + """
, v AS (SELECT payment_id, count(*) AS versions FROM (SELECT DISTINCT * FROM payment WHERE payment_id IS NOT NULL) GROUP BY 1)
SELECT lp.*, v.versions FROM lp JOIN v USING (payment_id)"""

SURROGATE_KEYS_SQL = """
WITH f AS (SELECT customer_id, CASE WHEN min(create_date) <= TIMESTAMP '2022-07-01 00:00:00' THEN 1 ELSE 2 END AS batch
           FROM renter WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, row_number() OVER (ORDER BY batch, customer_id) AS customer_key, batch::INT AS batch FROM f"""



def _mark_sql(target: str, table: str) -> str:
    stamps = [c for c in ("create_date", "technical_timestamp", "last_update") if c in SCHEMAS[table].fieldNames()]
    return f"""SELECT '{target}' AS target_table, '{table}' AS source_table, coalesce(max(ts), TIMESTAMP '2022-07-01 00:00:00') AS last_timestamp,
       max(id) AS last_id, count(*) AS records_processed, 'SUCCESS' AS status
FROM (SELECT {SCHEMAS[table].fieldNames()[0]} AS id, greatest({', '.join(stamps)}) AS ts FROM {table}) WHERE ts > TIMESTAMP '2022-07-01 00:00:00'"""


UPDATE_WATERMARKS_SQL = " UNION ALL ".join(_mark_sql(*pair) for pair in WATERMARK_PAIRS)
