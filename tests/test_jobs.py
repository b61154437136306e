"""Jobs without a plain SQL statement: sketches, the nightly run and its
restart, partitioned late updates, landing, streams and batch equivalence."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetstar.operators.latest import latest_payments, latest_rentals
from fleetstar.plans import control, equivalence, loads, model, rental_reports, targets, warehouse
from fleetstar.plans.common import as_sources
from fleetstar.sources.schemas import SCHEMAS
from fleetstar.sources.tables import SchemaMismatch, read_source


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def fresh_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_approx_distinct_renters_within_five_percent(spark, sf001):
    got = {(r["year"], r["month"]): r for r in rental_reports.approx_distinct_renters_by_month(spark, sf001).collect()}
    rent = model.rentals(as_sources(spark, sf001)).where(F.col("rental_date").isNotNull())
    exact = rent.groupBy(F.year("rental_date").alias("y"), F.month("rental_date").alias("m")).agg(
        F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n")
    )
    want = {(r["y"], r["m"]): (r["c"], r["n"]) for r in exact.collect() if r["c"]}
    assert set(got) == set(want)
    for k, (c, n) in want.items():
        assert got[k]["rentals"] == n
        if c < 100:
            assert got[k]["customers"] == c
        else:
            assert abs(got[k]["customers"] - c) <= 0.05 * c


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    src = as_sources(spark, sf001)
    got = {r["producer"]: r for r in rental_reports.approx_rental_duration_quantiles(spark, sf001).collect()}
    rent = model.rentals(src).where(F.col("return_date").isNotNull() & F.col("rental_date").isNotNull())
    rent = model.rental_cars(src, rent).select(
        F.lower(F.trim("producer")).alias("p"), F.datediff("return_date", "rental_date").alias("d")
    ).where(F.col("d") >= 0)
    by_producer = {}
    for r in rent.collect():
        by_producer.setdefault(r["p"], []).append(r["d"])
    assert set(got) == set(by_producer)
    for p, ds in by_producer.items():
        ds.sort()
        n = len(ds)
        assert got[p]["returned"] == n
        for q in (25, 50, 75, 90, 99):
            value = got[p][f"p{q}"]
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (p, q)


def test_nightly_run_resume_and_rerun(spark, sf0001):
    root = fresh_folder()
    full = {r["target_table"]: r["rows"] for r in warehouse.run_nightly(spark, sf0001, root, "a").collect()}
    assert full["dim_date"] == 4748 and full["etl_watermarks"] == 8
    src = as_sources(spark, sf0001)
    assert full["fact_rental"] == latest_rentals(src["rental"]).count()
    assert full["dim_customer"] == loads.build_dim_customer(src).count()
    # A second warehouse loses its rental fact on the first attempt, then starts again.
    other = fresh_folder()

    def stop(src, table):
        raise InterruptedError

    waves = [[(n, op, stop if n == "fact_rental" else build) for n, op, build in wave] for wave in warehouse.targets(spark)]
    with pytest.raises(InterruptedError):
        warehouse.run_nightly(spark, sf0001, other, "a", waves)
    wh = warehouse.Warehouse(spark, other)
    assert not wh.is_committed("a")
    resumed = {r["target_table"]: r["rows"] for r in warehouse.run_nightly(spark, sf0001, other, "a").collect()}
    assert resumed == full
    audit = wh.audit()
    assert audit.where(F.col("status") == "FAILED").count() >= 1
    # Each target has exactly one successful write across both attempts.
    per = audit.where(F.col("status") == "SUCCESS").groupBy("target_table").count()
    assert per.where(F.col("count") != 1).count() == 0
    # Same content in both warehouses, and a run already committed changes nothing.
    for name in ("fact_rental", "dim_customer", "bridge_staff_hierarchy"):
        a = warehouse.Warehouse(spark, root).table(name, "a")
        b = wh.table(name, "a")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = {r["target_table"]: r["rows"] for r in warehouse.run_nightly(spark, sf0001, other, "a").collect()}
    assert again == full
    assert wh.audit().count() == audit.count()


def test_late_updates_rewrite_only_their_year_partitions(spark, sf0001):
    src = as_sources(spark, sf0001)
    path = os.path.join(fresh_folder(), "fact")
    wm = dt.datetime(2022, 7, 1)
    fact1 = loads.fact_rows(src, loads.loaded_at(src["rental"], wm), src["payment"])
    warehouse.write_fact_by_year(fact1, path)
    returns = loads.late_returns(src["rental"], wm)
    years = fact1.join(returns.select("rental_id"), "rental_id", "left_semi").select(
        F.year("rental_date").alias("rental_year")
    ).distinct()
    touched = {r["rental_year"] for r in years.collect()}
    before = {
        d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("rental_year=")
    }
    warehouse.update_fact_partitions(
        spark, path, lambda f: loads.apply_late_returns(f, returns), years, os.path.join(fresh_folder(), "staging")
    )
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("rental_year=")}
    for d, files in before.items():
        year = d.split("=", 1)[1]
        year = None if year == "__HIVE_DEFAULT_PARTITION__" else int(year)
        if year not in touched:
            assert after[d] == files, d
    fact = spark.read.parquet(path)
    filled = fact.join(returns.select("rental_id", F.col("return_date").alias("r")), "rental_id")
    assert filled.where(~F.col("return_date").eqNullSafe(F.col("r"))).count() == 0
    assert fact.count() == fact1.count()


def test_landing_rejects_mistyped_columns(spark, sf0001):
    folder = fresh_folder()
    for t in SCHEMAS:
        df = read_source(spark, sf0001, t)
        if t == "city":
            df = df.withColumn("city_id", F.col("city_id").cast("string"))
        df.write.parquet(f"{folder}/{t}.parquet")
    with pytest.raises(SchemaMismatch):
        control.land_sources(spark, folder, f"{fresh_folder()}/landing")


def test_landing_quarantines_rows_missing_filled_columns(spark, sf0001):
    folder = fresh_folder()
    for t in SCHEMAS:
        df = read_source(spark, sf0001, t)
        if t == "payment":
            # A made-up extract row without its change stamp.
            bad = df.limit(1).withColumn("last_update", F.lit(None).cast("timestamp_ntz"))
            df = df.unionByName(bad)
        df.write.parquet(f"{folder}/{t}.parquet")
    counts = {r["table_name"]: r for r in control.land_sources(spark, folder, f"{fresh_folder()}/landing").collect()}
    assert counts["payment"]["rows_quarantined"] == 1
    assert all(r["rows_read"] == r["rows_accepted"] + r["rows_quarantined"] for r in counts.values())


def _stage(spark, df, inbox, arrival, files=3):
    df.repartition(files).write.parquet(f"{inbox}/arrival-{arrival}")


def test_two_nights_leave_what_one_full_load_does(spark, sf0001):
    report = {r["table_name"]: r for r in equivalence.full_reload_equivalence(spark, sf0001).collect()}
    assert set(report) == set(warehouse.PUBLISHED)
    # The fact keeps the members it was loaded with; all else must agree row by row.
    assert [name for name, r in report.items() if not r["equal"]] == ["fact_rental"]
    assert report["fact_rental"]["full_rows"] == report["fact_rental"]["incremental_rows"]


def test_daily_snapshot_refresh_replaces_only_its_days(spark):
    path = os.path.join(fresh_folder(), "snapshot")
    cols = "snapshot_date date, inventory_id int, active_rentals long, store_id int"
    first = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1, 10), (dt.date(2024, 1, 1), 2, 2, 10), (dt.date(2024, 1, 2), 1, 1, 10)], cols
    )
    rental_reports.write_daily_car_status_snapshot(first, path, replace_days=False)
    kept = sorted(os.listdir(os.path.join(path, "snapshot_date=2024-01-01")))
    refresh = spark.createDataFrame([(dt.date(2024, 1, 2), 3, 1, 20)], cols)
    rental_reports.write_daily_car_status_snapshot(refresh, path)
    assert sorted(os.listdir(os.path.join(path, "snapshot_date=2024-01-01"))) == kept
    rows = {tuple(r) for r in spark.read.parquet(path).select("snapshot_date", "inventory_id", "active_rentals").collect()}
    assert rows == {(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 1), 2, 2), (dt.date(2024, 1, 2), 3, 1)}
    with pytest.raises(Exception):
        rental_reports.write_daily_car_status_snapshot(first, path, replace_days=False)


def test_facts_continue_an_existing_warehouse(spark, sf0001):
    root = fresh_folder()
    src = as_sources(spark, sf0001)
    first = warehouse.batch_sources(src, control.WATERMARK).with_tables(service=src["service"].where("service_id % 3 != 0"))
    early = {r["rental_id"]: r for r in targets.load_fact_rental(spark, first, root).collect()}
    assert targets.load_fact_service(spark, first, root).count() == first["service"].count()
    files = warehouse.Warehouse(spark, root).table("fact_rental").inputFiles()
    fact = targets.load_fact_rental(spark, src, root)
    full = {r["rental_id"]: r for r in loads.build_fact_rental(src).collect()}
    after = {r["rental_id"]: r.asDict() for r in fact.collect()}
    assert set(files) < set(fact.inputFiles()) and fact.count() == len(full) > len(early) > 0
    assert after == {i: (early.get(i) or r).asDict() for i, r in full.items()}
    services = targets.load_fact_service(spark, src, root)
    assert services.count() == services.select("service_id").distinct().count() == src["service"].count()
    # Nothing new: the same rows again, and the other fact is still there.
    assert targets.load_fact_service(spark, src, root).count() == services.count()
    assert warehouse.Warehouse(spark, root).table("fact_rental").count() == len(full)


def test_dimensions_continue_an_existing_warehouse(spark, sf0001):
    root, src = fresh_folder(), as_sources(spark, sf0001)
    first = src.with_tables(store=src["store"].where("store_id > 5"))
    before = {r["store_id"]: r["store_key"] for r in targets.load_dim_store(spark, first, root).collect()}
    targets.load_dim_equipment(spark, src, root)
    stores = targets.load_dim_store(spark, src, root)
    after = {r["store_id"]: r["store_key"] for r in stores.collect()}
    assert len(after) == src["store"].count() and before.items() <= after.items()
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    wh = warehouse.Warehouse(spark, root)
    audit = wh.audit().where("target_table = 'dim_store' AND operation = 'UPSERT'").orderBy("start_time").collect()
    assert [(r["rows_inserted"], r["rows_updated"], r["rows_deleted"]) for r in audit] == [(len(before), 0, 0), (len(after) - len(before), 0, 0)]
    assert wh.table("dim_eq").count() == src["equipment"].count()
