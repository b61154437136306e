"""fleetstar: a Spark-native car-rental warehouse.

The package loads the operational extracts of a car-rental business into a
star schema (calendar, Type-1 dimensions, a Type-2 customer history, a staff
closure table, equipment groups, rental and service facts with late-arriving
returns and payments, watermarks, audit rows and data-quality checks) and
answers the business reports built on it.  Every job is a DataFrame plan:
Catalyst prunes columns and pushes filters into the parquet scans, and the
heavy work runs on the executors.

Sub-packages:

* ``sources``    declared schemas, readers, landing/quarantine, change scans
* ``functions``  column expressions shared by all jobs (date keys, periods, text)
* ``operators``  generic building blocks (latest row per key, keys, upsert,
                 SCD-2, closure, set grouping, skew-safe joins)
* ``plans``      the warehouse loads, control tables and business reports
* ``streaming``  Structured Streaming versions of the change-data loads
"""

__all__ = ["sources", "functions", "operators", "plans"]
