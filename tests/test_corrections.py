"""Cases on small made-up rows in which rows without a date, or a stop in between, must not lose anything."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetstar.operators import keys, lineage
from fleetstar.plans import loads, rental_reports, warehouse
from fleetstar.plans.common import as_sources
from fleetstar.plans.storage import read_or_empty
from fleetstar.sources.schemas import SCHEMAS

DAY = dt.date(2022, 8, 1)


def make_rows(spark, table, rows):
    """Rows given as dicts; columns they leave out are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def fresh_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_keys_need_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(lineage, "checkpoint_dir", lambda _: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        keys.assign_keys(spark.range(10), ["id"], "key")


def test_an_undated_correction_keeps_the_dated_late_payment(spark):
    at = lambda day: dt.datetime(2022, 8, day)
    rental = make_rows(spark, "rental", [{"rental_id": 1, "create_date": dt.datetime(2022, 6, 1), "technical_timestamp": dt.datetime(2022, 6, 1)}])
    payment = make_rows(spark, "payment", [
        {"payment_id": 5, "rental_id": 1, "amount": Decimal(10), "payment_date": DAY, "last_update": at(1)},
        {"payment_id": 5, "rental_id": 1, "amount": Decimal(10), "last_update": at(2)},
    ])
    found = loads.late_payments(rental, payment, dt.datetime(2022, 7, 1)).collect()
    assert [(r["rental_id"], r["payment_date"]) for r in found] == [(1, DAY)]


def test_rentals_without_customer_count_as_rentals(spark, sf001):
    stamp = dt.datetime(2022, 8, 2)
    rows = [{"rental_id": i, "customer_id": c, "rental_date": DAY, "create_date": stamp, "technical_timestamp": stamp} for i, c in enumerate([1, 1, 2, None])]
    rows.append(rows[3] | {"rental_id": 9, "rental_date": dt.date(2022, 9, 1)})
    src = as_sources(spark, sf001).with_tables(rental=make_rows(spark, "rental", rows))
    assert [tuple(r) for r in rental_reports.approx_distinct_renters_by_month(spark, src).collect()] == [(2022, 8, 2, 4)]


def test_undated_rentals_are_updated_in_their_partition(spark):
    path = os.path.join(fresh_folder(), "fact")
    fact = spark.createDataFrame([(1, None, None), (2, DAY, None)], "rental_id long, rental_date date, return_date date")
    warehouse.write_fact_by_year(fact, path)
    years = spark.createDataFrame([(None,)], "rental_year int")
    warehouse.update_fact_partitions(spark, path, lambda f: f.withColumn("return_date", F.lit(DAY)), years, os.path.join(fresh_folder(), "staging"))
    assert {r["rental_id"]: r["return_date"] for r in spark.read.parquet(path).collect()} == {1: DAY, 2: None}


def test_jobs_that_write_partitions_accept_an_empty_rental_table(spark, sf001):
    src = as_sources(spark, sf001).with_tables(rental=make_rows(spark, "rental", []))
    assert warehouse.partition_fact_by_year(spark, src).count() == 0
    assert rental_reports.daily_car_status_snapshot_table(spark, src).count() == 0


def test_only_a_missing_path_reads_as_empty(spark):
    folder = fresh_folder()
    assert read_or_empty(spark, f"{folder}/none", "a int").count() == 0
    with pytest.raises(Exception):
        read_or_empty(spark, "nosuchscheme://x/y", "a int").count()
