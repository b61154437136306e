"""Loads move no more than they need; all rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from fleetstar.operators.upsert import upsert_type1
from fleetstar.plans import equivalence, ledger, loads, model, storage
from fleetstar.sources.schemas import SCHEMAS
from fleetstar.sources.tables import Sources

DAY, STAMP = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)


def test_customer_versions_are_looked_up_with_few_columns(spark, monkeypatch):
    blank = dict.fromkeys(SCHEMAS["rental"].fieldNames()) | {"customer_id": 6, "create_date": STAMP, "technical_timestamp": STAMP}
    rows = [blank | {"rental_id": 1, "inventory_id": 7, "rental_date": DAY}, blank | {"rental_id": 2, "inventory_id": 5}]
    rental = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["rental"].fieldNames()) for r in rows], SCHEMAS["rental"])
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("staff", "payment")}
    inventory = spark.createDataFrame([(7, 3), (8, 4)], "inventory_id long, store_id long")
    history = spark.createDataFrame([(6, 1, STAMP, None)], "customer_id long, version int, effective_date timestamp_ntz, end_date timestamp_ntz")
    asked, lookup = [], model.rentals_with_customer_version
    monkeypatch.setattr(model, "rentals_with_customer_version", lambda src, rent, **how: asked.append(rent.columns) or lookup(src, rent, **how))
    fact = loads.fact_of_current(Sources(spark, "").with_tables(inventory=inventory, **empty), rental, empty["payment"], history)
    assert asked == [["rental_id", "customer_id", "rental_date"]]
    assert fact.columns == list(loads.FACT_COLUMNS)
    found = sorted(tuple(r) for r in fact.select("rental_id", "customer_id", "customer_version", "inventory_id", "staff_id", "store_id").collect())
    assert found == [(1, 6, 1, 7, -1, 3), (2, 6, None, -1, -1, -1)]


def test_kept_tables_are_packed_tightly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    storage.save(spark.range(10).selectExpr("id", "id % 2 AS half"), path, "half")
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert spark.read.parquet(path).count() == 10


def test_payments_without_their_rental_are_found_in_one_join(spark):
    payments = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, None)], "payment_id long, rental_id long")
    rentals = spark.createDataFrame([(10,), (10,)], "rental_id long")
    found = ledger._unmatched(payments, "payment_id", "rental_id", rentals, "rental_id")
    assert sorted(r["row_id"] for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Aggregate" not in plan


def test_stored_rows_only_look_up_the_incoming_ones(spark):
    stored = spark.createDataFrame([(1, 10, "a", 1), (2, 20, "b", 1)], "key long, id long, name string, stamp int")
    incoming = spark.createDataFrame([(20, "B", 2), (30, "c", 2), (30, "c", 2)], "id long, name string, stamp int").distinct()
    merged = upsert_type1(stored, incoming, "id", "key", "stamp")
    assert sorted(map(tuple, merged.collect())) == [(1, 10, "a", 1), (2, 20, "B", 2), (3, 30, "c", 2)]
    assert "FullOuter" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_versions_of_a_table_are_compared_by_fingerprints(spark):
    full = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, name string")
    other = spark.createDataFrame([("a", 1), (None, 2), ("d", 3), ("e", 4), ("e", 4)], "name string, id int")
    report = equivalence.difference("t", full, other)
    assert tuple(report.first()) == ("t", 4, 5, 2, 3, False)
    assert tuple(equivalence.difference("t", full, full).first()) == ("t", 4, 4, 0, 0, True)
    assert tuple(equivalence.difference("t", full.limit(0), full.limit(0)).first()) == ("t", 0, 0, 0, 0, True)
    assert "replicaterows" not in report._jdf.queryExecution().optimizedPlan().toString().lower()
