"""A second night on top of a committed warehouse, on the tables with nulls and repeated rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetstar.operators.changes import classify_changes
from fleetstar.plans import loads, warehouse

DIMENSIONS = {
    "dim_eq": (loads.LOAD_DIM_EQUIPMENT_SQL, "eq_key"),
    "dim_store": (loads.LOAD_DIM_STORE_SQL, "store_key"),
    "dim_staff": (loads.LOAD_DIM_STAFF_SQL, "staff_key"),
    "dim_car": (loads.LOAD_DIM_CAR_SQL, "car_key"),
}


def test_a_failed_target_is_audited_and_nothing_is_published(spark, odd):
    def broken(src, table):
        raise ValueError("no such column")

    wave = [("dim_eq", "UPSERT", lambda src, table: loads.build_dim_equipment(src)), ("dim_car", "UPSERT", broken)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(ValueError, match="no such column"):
        warehouse.run_nightly(spark, odd, root, "run", [wave])
    wh = warehouse.Warehouse(spark, root)
    status = {r["target_table"]: r["status"] for r in wh.audit().collect()}
    assert status == {"landing": "SUCCESS", "dim_eq": "SUCCESS", "dim_car": "FAILED"}
    with pytest.raises(LookupError):
        wh.table("dim_eq", "run")
    with pytest.raises(LookupError):
        wh.last_run()
    # The second attempt keeps what was written.
    whole = [[wave[0], ("dim_car", "UPSERT", lambda src, table: loads.build_dim_car(src))]]
    assert {r[0] for r in warehouse.run_nightly(spark, odd, root, "run", whole).collect()} == {"dim_eq", "dim_car"}
    assert wh.audit().where(F.col("target_table") == "dim_eq").count() == 1


def keyed(rows, cols, keys):
    return {":".join(str(r[cols.index(k)]) for k in keys): r for r in rows}


def test_changes_tell_nulls_apart(spark):
    schema = "k int, a string, b string"
    before = spark.createDataFrame([(1, None, "x"), (2, None, None), (3, "", "y"), (4, "a", "b")], schema)
    after = spark.createDataFrame([(1, "x", None), (2, None, None), (3, None, "y"), (5, "a", "b")], schema)
    found = {r["k"]: r["change"] for r in classify_changes(before, after, ["k"]).collect()}
    assert found == {1: "updated", 3: "updated", 4: "deleted", 5: "inserted"}
