"""Whether the nightly updates leave the warehouse as one full reload would.

The sources are cut at a watermark: a first run loads what an extract taken
then would have held, a second brings the later rows as one night's changes.
Another warehouse gets everything in one full load, and both are compared
target by target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.functions.columns import ts_literal
from fleetstar.operators.changes import fingerprint
from fleetstar.operators.sets import member_sets
from fleetstar.plans import control
from fleetstar.plans.common import as_sources, one_row
from fleetstar.plans.incremental import run_changes
from fleetstar.plans.incremental_sources import APPENDED, MASTER, Changes
from fleetstar.plans.storage import workspace
from fleetstar.plans.warehouse import PUBLISHED, Warehouse, run_nightly
from fleetstar.sources.schemas import SOURCE_TABLES
from fleetstar.sources.tables import Sources, table_path

#: Numbers that depend on the order in which rows arrived; what they stand for is compared instead.
SURROGATES = ("eq_key", "store_key", "staff_key", "manager_staff_key", "car_key", "customer_key", "payment_key", "eq_group_key")
#: Counts of one run, not of the warehouse.
OF_A_RUN = {"etl_watermarks": ("last_id", "records_processed")}


def split_at(src: Sources, watermark: dt.datetime) -> tuple[Sources, Changes]:
    """The sources as an extract taken at ``watermark`` held them, and the later rows as one night's changes.

    Tables without change stamps are the same in every extract.  Master tables keep
    only the newest state of a row: what was edited later stands in the earlier
    extract as it is now, but with a stamp that lets the edit take effect.
    """
    early, later = {}, {}
    wm = ts_literal(watermark)
    for table in (*MASTER, *APPENDED):
        rows = src[table]
        is_later = F.coalesce(control.change_stamp(rows) > wm, F.lit(False))
        later[table] = rows.where(is_later)
        if table in APPENDED:
            early[table] = rows.where(~is_later)
        else:
            existed = F.coalesce(F.col("create_date") <= wm, F.lit(True)) if "create_date" in rows.columns else F.lit(True)
            stamp = F.when(F.col("last_update") > wm, wm).otherwise(F.col("last_update"))
            early[table] = rows.where(existed).withColumn("last_update", stamp)
    parts = [later[t].select(F.lit(t).alias("source_table"), F.monotonically_increasing_id().alias("change_id"), "*") for t in MASTER]
    master = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return src.with_tables(**early), Changes(master, **{t: later[t] for t in APPENDED})


def comparable(name: str, table: Callable[[str], DataFrame]) -> DataFrame:
    """Target ``name`` without surrogate keys; the members stand for the key of an equipment group."""
    rows = table(name)
    if name in ("dim_eq_group", "bridge_eq_group"):
        sets = member_sets(table("dim_eq_group"), "eq_group_key", "equipment_id")
        return sets.select("members") if name == "dim_eq_group" else rows.join(sets, "eq_group_key", "left").select("inventory_id", "members")
    return rows.drop(*SURROGATES, *OF_A_RUN.get(name, ()))


def difference(name: str, full: DataFrame, incremental: DataFrame) -> DataFrame:
    """One row: how many rows both have, and how many only one of them has.

    A row that occurs more often in one of them counts for the excess.  Only
    fingerprints travel: equal rows of both take each other off.
    """
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in full.schema]
    sides = [rows.select(*columns).select(fingerprint(full.columns).alias("_row")).select("_row.*", F.lit(n).alias("_n")) for rows, n in ((full, 1), (incremental, -1))]
    excess = sides[0].unionByName(sides[1]).groupBy("part1", "part2").agg(F.sum("_n").alias("_n"))
    sizes = one_row(
        full.agg(F.count(F.lit(1)).alias("full_rows")),
        incremental.agg(F.count(F.lit(1)).alias("incremental_rows")),
        excess.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).alias(c) for c, n in (("only_in_full", F.col("_n")), ("only_in_incremental", -F.col("_n")))]),
    )
    counts = ("full_rows", "incremental_rows", "only_in_full", "only_in_incremental")
    return sizes.select(F.lit(name).alias("table_name"), *counts, ((F.col("only_in_full") == 0) & (F.col("only_in_incremental") == 0)).alias("equal"))


def full_reload_equivalence(spark: SparkSession, source: str, watermark: dt.datetime = control.WATERMARK) -> DataFrame:
    """Compare every target after two nights, cut at ``watermark``, with one full load.

    A rental keeps the values it was loaded with, but for returns and payments
    that were missing; the report counts rentals whose loaded values changed later.
    """
    root = workspace(spark, "equivalence")
    early, changes = split_at(as_sources(spark, source), watermark)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda t: early[t].write.mode("errorifexists").parquet(table_path(f"{root}/extract", t)), SOURCE_TABLES))
    run_nightly(spark, f"{root}/extract", f"{root}/nights", "night-1")
    run_changes(spark, changes, f"{root}/nights", "night-2")
    run_nightly(spark, source, f"{root}/reload", "reload")
    nights, reload = Warehouse(spark, f"{root}/nights"), Warehouse(spark, f"{root}/reload")
    report = [difference(name, comparable(name, reload.table), comparable(name, nights.table)) for name in PUBLISHED]
    return reduce(DataFrame.unionByName, report)
