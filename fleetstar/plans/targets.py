"""Jobs that load one warehouse target: write it, publish it and return the stored table.

Each run takes a fresh warehouse folder; the facts and Type-1 dimensions can
also continue an existing one.  ``warehouse.run_nightly`` loads all targets together, and ``incremental.run_changes`` keeps them up to date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.operators.changes import classify_changes
from fleetstar.plans import control, incremental, loads, payment_reports, staff_reports
from fleetstar.plans.common import as_sources
from fleetstar.plans.storage import workspace
from fleetstar.plans.warehouse import Outcome, Step, Warehouse, batch_sources, store
from fleetstar.sources.tables import Sources


def _run(wh: Warehouse, run_id: str, *steps: Step) -> None:
    """Write the targets one after the other and publish them together."""
    done: dict = {}
    for step in steps:
        wh.load_wave(run_id, run_id, [step], done)
    wh.commit(run_id)


def _insert(name: str, rows: DataFrame) -> Step:
    def write(path: str) -> Outcome:
        paths = store(name, rows, path)
        return Outcome(paths, rows.sparkSession.read.parquet(*paths).count())

    return name, "INSERT", write


def load(spark: SparkSession, source: str | Sources, name: str, build: Callable[[Sources], DataFrame]) -> DataFrame:
    """Write the rows of ``build`` as target ``name`` of a fresh warehouse and read them back."""
    wh = Warehouse(spark, workspace(spark, name))
    _run(wh, "load", _insert(name, build(as_sources(spark, source))))
    return wh.table(name)


def _committed(wh: Warehouse) -> dict[str, tuple[list[str], int]]:
    """The targets of the last committed run, none in a new warehouse."""
    try:
        return wh.written(wh.last_run())
    except LookupError:
        return {}


def _continue(wh: Warehouse, last: dict[str, tuple[list[str], int]], *steps: Step) -> None:
    """Write some targets and publish them with all others as the last run left them."""
    named = {name for name, _, _ in steps}
    kept = [(name, "KEEP", lambda path, folders=folders: Outcome(folders)) for name, (folders, _) in last.items() if name not in named]
    _run(wh, f"load-{uuid.uuid4().hex[:8]}", *steps, *kept)


def upsert(spark: SparkSession, source: str | Sources, name: str, build: Callable[[Sources, DataFrame | None], DataFrame], root: str | None) -> DataFrame:
    """Bring dimension ``name`` of the warehouse at ``root``, by default a new one, up to date; stored rows keep their keys."""
    wh = Warehouse(spark, root or workspace(spark, name))
    last = _committed(wh)
    stored = wh.table(name) if name in last else None
    rows = build(as_sources(spark, source), stored)

    def write(path: str) -> Outcome:
        paths = store(name, rows, path)
        written = spark.read.parquet(*paths)
        if stored is None:
            return Outcome(paths, written.count())
        return Outcome(paths, **incremental.count_changes(classify_changes(stored, written, incremental.REPORTED[name])))

    _continue(wh, last, (name, "UPSERT", write))
    return wh.table(name)


def load_dim_equipment(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    return upsert(spark, source, "dim_eq", lambda src, stored: loads.build_dim_equipment(src, stored), root)


def load_dim_store(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    return upsert(spark, source, "dim_store", lambda src, stored: loads.build_dim_store(src, stored, newer_only=False), root)


def load_dim_staff(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    return upsert(spark, source, "dim_staff", lambda src, stored: loads.build_dim_staff(src, stored, newer_only=False), root)


def load_dim_car(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    return upsert(spark, source, "dim_car", lambda src, stored: loads.build_dim_car(src, stored, newer_only=False), root)


def load_dim_customer_scd2(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "dim_customer", loads.build_dim_customer)


def load_dim_payment(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "dim_payment", loads.build_dim_payment)


def load_staff_hierarchy(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "bridge_staff_hierarchy", staff_reports.staff_closure)


def load_equipment_groups(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "dim_eq_group", loads.build_equipment_groups)


def load_car_equipment_group_bridge(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "bridge_eq_group", loads.build_car_group_bridge)


def load_car_equipment_bridge(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "bridge_car_equipment", loads.build_car_equipment_bridge)


def _append(name: str, folders: list[str], rows: DataFrame) -> Step:
    """Write rows in new folders beside those that the target has."""

    def write(path: str) -> Outcome:
        paths = store(name, rows, path)
        return Outcome(folders + paths, rows.sparkSession.read.parquet(*paths).count())

    return name, "INSERT", write


def load_fact_rental(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    """Add rentals that changed after the stored watermark and are not loaded yet, and advance the mark.

    ``root`` is the warehouse to continue, by default a new one, which gets all
    rentals.  Loaded rentals keep their rows; late returns and payments have jobs of their own.
    """
    src, pair = as_sources(spark, source), ("fact_rental", "rental")
    wh = Warehouse(spark, root or workspace(spark, "fact_rental"))
    last = _committed(wh)
    folders, mark, stored = last.get("fact_rental", ([], 0))[0], control.EPOCH, None
    if "etl_watermarks" in last:
        stored = wh.table("etl_watermarks")
        mark = next((r["last_timestamp"] for r in stored.collect() if (r["target_table"], r["source_table"]) == pair), mark)
    rental, payment = src["rental"], src["payment"]
    if folders:
        loaded = spark.read.parquet(*folders).select("rental_id")
        fresh = control.changed_since(rental, mark).select("rental_id").distinct().join(loaded, "rental_id", "left_anti")
        rental = rental.join(fresh, "rental_id", "left_semi")
        # All rows of these payments: a correction may have moved one to another rental.
        payment = payment.join(payment.join(fresh, "rental_id", "left_semi").select("payment_id"), "payment_id", "left_semi")
    marks = control.watermarks(src, {pair: mark})
    marks = marks if stored is None else control.merge_watermarks(stored, marks)
    _continue(wh, last, _append("fact_rental", folders, loads.fact_rows(src, loads.latest_rentals(rental), payment)), _insert("etl_watermarks", marks))
    return wh.table("fact_rental")


def load_fact_service(spark: SparkSession, source: str | Sources, root: str | None = None) -> DataFrame:
    """Add the services that the warehouse at ``root``, by default a new one, does not hold yet."""
    wh = Warehouse(spark, root or workspace(spark, "fact_service"))
    last = _committed(wh)
    folders, rows = last.get("fact_service", ([], 0))[0], loads.build_fact_service(as_sources(spark, source))
    if folders:
        rows = rows.join(spark.read.parquet(*folders).select("service_id"), "service_id", "left_anti").select(*rows.columns)
    _continue(wh, last, _append("fact_service", folders, rows))
    return wh.table("fact_service")


def load_fact_payment_installments(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "fact_payment_installments", payment_reports.payment_installments)


def build_car_profit(spark: SparkSession, source: str | Sources) -> DataFrame:
    return load(spark, source, "car_profit", loads.build_car_profit)


def update_watermarks(spark: SparkSession, source: str | Sources, previous: dt.datetime = control.WATERMARK) -> DataFrame:
    """Advance a watermark table that stands at ``previous`` by the rows changed since."""
    src = as_sources(spark, source)
    wh = Warehouse(spark, workspace(spark, "watermarks"))
    _run(wh, "before", _insert("etl_watermarks", control.watermarks(batch_sources(src, previous), control.EPOCH)))
    marks = {pair: previous for pair in control.WATERMARK_PAIRS}
    _run(wh, "after", _insert("etl_watermarks", control.merge_watermarks(wh.table("etl_watermarks"), control.watermarks(src, marks))))
    return wh.table("etl_watermarks")


def _apply_late(spark: SparkSession, src: Sources, watermark: dt.datetime, table: str, returns: DataFrame, payments: DataFrame) -> DataFrame:
    """Load the fact as of ``watermark``, fill the late updates into it, then advance the mark of ``table``; returns the fact."""
    wh = Warehouse(spark, workspace(spark, "late"))
    first = batch_sources(src, watermark)
    pair = ("fact_rental", table)
    _run(
        wh, "loaded",
        _insert("fact_rental", loads.fact_rows(first, loads.loaded_at(src["rental"], watermark), first["payment"])),
        _insert("etl_watermarks", control.watermarks(first, {pair: control.EPOCH})),
    )
    folders = wh.written("loaded")["fact_rental"][0]
    ids = returns.select("rental_id").unionByName(payments.select("rental_id")).distinct()

    def fill(path: str) -> Outcome:
        return incremental.fill_late(folders, incremental.find_loaded(folders, ids, f"{path}/loaded"), returns, payments, f"{path}/late")

    marks = control.merge_watermarks(wh.table("etl_watermarks"), control.watermarks(src, {pair: watermark}))
    _run(wh, "late", ("fact_rental", "UPDATE", fill), _insert("etl_watermarks", marks))
    return wh.table("fact_rental")


def _as_filled(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """What ``fact`` holds of the rentals and columns in ``updates``."""
    return fact.join(updates.select("rental_id"), "rental_id", "left_semi").select(*[F.col(f.name).cast(f.dataType) for f in updates.schema])


def apply_late_returns(spark: SparkSession, source: str | Sources, watermark: dt.datetime = control.WATERMARK) -> DataFrame:
    """Fill return dates that came after ``watermark`` into the fact loaded at it, and read them back from it."""
    src = as_sources(spark, source)
    updates = loads.late_returns(src["rental"], watermark)
    fact = _apply_late(spark, src, watermark, "rental", updates, loads.payment_updates(src["payment"].where(F.lit(False))))
    return _as_filled(fact, updates)


def apply_late_payments(spark: SparkSession, source: str | Sources, watermark: dt.datetime = control.WATERMARK) -> DataFrame:
    """Fill payments that came after ``watermark`` into the still unpaid rentals of the fact loaded at it, and read them back from it."""
    src = as_sources(spark, source)
    updates = loads.late_payments(src["rental"], src["payment"], watermark)
    fact = _apply_late(spark, src, watermark, "payment", loads.return_updates(src["rental"].where(F.lit(False))), updates)
    return _as_filled(fact, updates)
