import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "city", "car", "equipment", "store", "address", "renter", "staff", "inventory", "inventory_equipment",
    "rental", "payment", "service", "next_master", "next_renter", "next_rental", "next_payment",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_over(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duck_over(odd)
    yield con
    con.close()
