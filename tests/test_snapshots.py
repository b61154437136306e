"""The daily snapshots handle periods, not days, until the days are written."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetstar.plans import fleet_reports, rental_reports, storage
from fleetstar.plans.common import as_sources

CALENDAR = (dt.date(2018, 1, 1), dt.date(2025, 12, 31))


def test_long_spans_stay_few_rows(spark):
    spans = spark.createDataFrame(
        [(1, *CALENDAR, 1), (1, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1), (2, *CALENDAR, 1), (2, *CALENDAR, 1)],
        "inventory_id bigint, first date, last date, rented int",
    )
    rows = {tuple(r) for r in fleet_reports.unchanged_spans(spans, ["rented"]).where("rented > 0").collect()}
    assert rows == {
        (1, CALENDAR[0], dt.date(2019, 12, 31), 1), (1, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 2), (1, dt.date(2020, 1, 2), CALENDAR[1], 1),
        (2, *CALENDAR, 2),
    }


def test_months_are_written_again_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "months")
    cols = "inventory_id bigint, first date, last date, status string, active_rentals bigint, store_id bigint"
    fleet_reports.write_months(spark.createDataFrame([(1, dt.date(2024, 1, 30), dt.date(2024, 2, 2), "free", 0, 5)], cols), path)
    kept = sorted(os.listdir(f"{path}/snapshot_month=2024-01-01"))
    fleet_reports.write_months(spark.createDataFrame([(1, dt.date(2024, 2, 1), dt.date(2024, 2, 1), "rented", 1, 5)], cols), path)
    assert sorted(os.listdir(f"{path}/snapshot_month=2024-01-01")) == kept
    rows = {tuple(r) for r in spark.read.parquet(path).select("snapshot_date", "status").collect()}
    assert rows == {(dt.date(2024, 1, 30), "free"), (dt.date(2024, 1, 31), "free"), (dt.date(2024, 2, 1), "rented")}


def test_more_days_take_more_tasks_not_larger_ones(spark, sf001):
    periods = rental_reports.cars_on_rent(as_sources(spark, sf001), CALENDAR[1])
    days = storage.days_to_write(periods, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "periods"), days_a_task=20_000)
    sizes = [r["count"] for r in days.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rental_reports.daily_car_status_snapshot(spark, sf001).count()
    assert max(sizes) < 60_000
