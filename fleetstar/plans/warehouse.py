"""The nightly warehouse run: land, load in dependency order, publish.

Targets are written in dependency waves (dimensions, then bridges and facts,
then aggregates and quality, then watermarks); the targets of one wave do not
depend on each other and are submitted as concurrent Spark jobs.

Layout under a warehouse folder ``root`` (all tables parquet):

* ``runs/<run_id>/<target>-<attempt>``  one folder per written target attempt;
* ``audit``                             append-only log, one row per target attempt;
* ``commits``                           append-only; a run's row here publishes it.

A target counts as written once its audit row says SUCCESS; the row is
appended only after the target's files are committed, and readers only
follow the paths listed by a committed run.  So an interrupted run leaves at
most unreferenced folders, and starting it again with the same ``run_id``
reuses every target written before the stop, rewrites the rest into fresh
attempt folders and publishes all targets together with one commit row.
Nothing is deleted: stale attempts are simply never referenced.

An audit row lists all folders a target consists of.  A later run names the
folders it leaves as they are again, so the rental fact, kept in one folder
per rental year, is rewritten only in the years that change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetstar.functions.columns import array_median, ts_literal
from fleetstar.operators.latest import latest_payments, latest_rentals
from fleetstar.plans import control, loads, quality
from fleetstar.plans.common import as_sources
from fleetstar.plans.staff_reports import staff_closure
from fleetstar.plans.storage import read_or_empty, save, workspace
from fleetstar.sources.schemas import CHANGE_COLUMNS, SCHEMAS, SOURCE_TABLES
from fleetstar.sources.tables import Sources, table_path

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("attempt", StringType()),
        StructField("target_table", StringType()),
        StructField("operation", StringType()),
        StructField("paths", ArrayType(StringType())),
        StructField("rows_inserted", LongType()),
        StructField("rows_updated", LongType()),
        StructField("rows_deleted", LongType()),
        StructField("rows_failed", LongType()),
        StructField("start_time", TimestampNTZType()),
        StructField("end_time", TimestampNTZType()),
        StructField("duration_seconds", DoubleType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
        StructField("watermark_before", TimestampNTZType()),
        StructField("watermark_after", TimestampNTZType()),
    ]
)

COMMIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("committed_at", TimestampNTZType()),
        StructField("complete", BooleanType()),
    ]
)


Builder = Callable[[Sources, Callable[[str], DataFrame]], DataFrame]
Waves = list[list[tuple[str, str, Builder]]]


@dataclass(frozen=True)
class Outcome:
    """What writing a target came to: its folders and the rows it gained, changed, refused and lost."""

    paths: list[str]
    inserted: int = 0
    updated: int = 0
    failed: int = 0
    deleted: int = 0


#: Up to where a target's sources were read before a run and after it.
Marks = tuple[dt.datetime | None, dt.datetime | None]

#: (target, operation, action): the action writes below the folder it is given.
Step = tuple[str, str, Callable[[str], Outcome]]


def targets(spark: SparkSession) -> Waves:
    """Targets in dependency waves: (name, operation, builder of its rows).

    A builder gets the sources and a reader of targets written in earlier
    waves.  Dimensions come first; the rental fact resolves customer versions
    against the written customer dimension; watermarks are written last.
    Targets of one wave are independent and are written concurrently.
    """
    return [
        [
            ("dim_date", "REBUILD", lambda src, table: loads.build_dim_date(spark)),
            ("dim_eq", "UPSERT", lambda src, table: loads.build_dim_equipment(src)),
            ("dim_store", "UPSERT", lambda src, table: loads.build_dim_store(src)),
            ("dim_staff", "UPSERT", lambda src, table: loads.build_dim_staff(src)),
            ("dim_car", "UPSERT", lambda src, table: loads.build_dim_car(src)),
            ("dim_customer", "SCD2", lambda src, table: loads.build_dim_customer(src)),
        ],
        [
            ("bridge_staff_hierarchy", "REBUILD", lambda src, table: staff_closure(src)),
            ("dim_eq_group", "REBUILD", lambda src, table: loads.build_equipment_groups(src)),
            ("bridge_eq_group", "REBUILD", lambda src, table: loads.build_car_group_bridge(src)),
            ("bridge_car_equipment", "REBUILD", lambda src, table: loads.build_car_equipment_bridge(src)),
            ("fact_rental", "INSERT", lambda src, table: loads.build_fact_rental(src, table("dim_customer"))),
            ("fact_service", "INSERT", lambda src, table: loads.build_fact_service(src)),
            ("dim_payment", "INSERT", lambda src, table: loads.build_dim_payment(src)),
        ],
        [
            ("car_profit", "REBUILD", lambda src, table: loads.build_car_profit(src)),
            ("dq_report", "REBUILD", lambda src, table: quality.quality_rules(src)),
        ],
        [("etl_watermarks", "UPSERT", lambda src, table: control.watermarks(src, control.EPOCH))],
    ]


# Targets reported as the warehouse's content (control and quality tables excluded).
PUBLISHED = (
    "dim_date", "dim_eq", "dim_store", "dim_staff", "dim_car", "dim_customer", "bridge_staff_hierarchy",
    "dim_eq_group", "bridge_eq_group", "bridge_car_equipment", "fact_rental", "fact_service", "dim_payment",
    "car_profit", "etl_watermarks",
)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def audit(self) -> DataFrame:
        return read_or_empty(self.spark, self.audit_path, AUDIT_SCHEMA)

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, self.commits_path, COMMIT_SCHEMA)

    def append_audit(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def written(self, run_id: str) -> dict[str, tuple[list[str], int]]:
        """Targets of ``run_id`` already written: name -> (folders, rows inserted)."""
        done = (
            self.audit()
            .where((F.col("run_id") == run_id) & (F.col("status") == "SUCCESS"))
            .groupBy("target_table")
            .agg(F.max(F.struct("end_time", "paths", "rows_inserted")).alias("_last"))
            .collect()
        )
        return {r["target_table"]: (r["_last"]["paths"], r["_last"]["rows_inserted"]) for r in done}

    def is_committed(self, run_id: str) -> bool:
        return self.commits().where(F.col("run_id") == run_id).limit(1).count() > 0

    def last_run(self) -> str:
        """The run committed last; raises when none is."""
        last = self.commits().agg(F.max(F.struct("committed_at", "run_id")).alias("_last")).first()["_last"]
        if last is None:
            raise LookupError(f"no run is committed in {self.root}")
        return last["run_id"]

    def check_base(self, landings: list[str]) -> None:
        """Raise unless the last committed run is the one that landed ``landings`` last."""
        last = self.last_run()
        if self.written(last)["landing"][0] != landings:
            raise RuntimeError(f"run {last} was committed meanwhile; load these changes again under a new run id")

    def commit(self, run_id: str) -> None:
        """Publish all targets of ``run_id`` at once."""
        row = self.spark.createDataFrame([(run_id, _now(), True)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def table(self, name: str, run_id: str | None = None) -> DataFrame:
        """Target ``name`` as committed by ``run_id``, by default by the last run."""
        run_id = run_id or self.last_run()
        if not self.is_committed(run_id):
            raise LookupError(f"run {run_id} is not committed")
        return self.spark.read.parquet(*self.written(run_id)[name][0])

    def load_wave(
        self, run_id: str, attempt: str, steps: list[Step], done: dict[str, tuple[list[str], int]], marks: Mapping[str, Marks] | None = None
    ) -> None:
        """Write the targets of one wave side by side, leaving out those in ``done``, and add them to it.

        Every target gets an audit row, failed ones with their error, before
        the first error is raised.  ``marks`` gives the watermarks of targets
        that read only newer rows.
        """

        def load(step: Step) -> tuple[tuple, Exception | None]:
            name, operation, action = step
            start, result, error = _now(), Outcome([]), None
            try:
                result = action(f"{self.root}/runs/{run_id}/{name}-{attempt}")
            except Exception as failure:
                error = failure
            end = _now()
            status = "SUCCESS" if error is None else "FAILED"
            return (run_id, attempt, name, operation, result.paths, result.inserted, result.updated, result.deleted, result.failed,
                    start, end, (end - start).total_seconds(), status, error and str(error)[:1000], *(marks or {}).get(name, (None, None))), error

        todo = [step for step in steps if step[0] not in done]
        if not todo:
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            loaded = list(pool.map(load, todo))
        self.append_audit([row for row, _ in loaded])
        for _, error in loaded:
            if error is not None:
                raise error
        done.update({row[2]: (row[4], row[5]) for row, _ in loaded})


def _now() -> dt.datetime:
    return dt.datetime.now()


def store(name: str, rows: DataFrame, path: str) -> list[str]:
    """Write a target's rows below ``path`` and return its folders: one a year for the rental fact."""
    if name != "fact_rental":
        save(rows, path)
        return [path]
    write_fact_by_year(rows, path)
    schema = StructType([*rows.schema, StructField("rental_year", IntegerType())])
    years = rows.sparkSession.read.schema(schema).parquet(path).select("rental_year").distinct().collect()
    if not years:
        # A file without rows still tells readers the columns.
        rows.limit(0).write.parquet(f"{path}/empty")
        return [f"{path}/empty"]
    return [f"{path}/rental_year={'__HIVE_DEFAULT_PARTITION__' if y is None else y}" for (y,) in years]


#: Extracts with many rows a key, whose current rows most targets need, and these keys.
COLLAPSED = {"rental": (latest_rentals, "rental_id"), "payment": (latest_payments, "payment_id")}


def write_current(src: Sources, landing: str) -> None:
    """Keep the current row of each rental and payment in ``src`` beside the landed extracts, for all targets of the run."""
    with ThreadPoolExecutor(max_workers=len(COLLAPSED)) as pool:
        list(pool.map(lambda t: save(COLLAPSED[t][0](src[t]), table_path(f"{landing}/current", t)), COLLAPSED))


def read_current(src: Sources, landings: list[str]) -> Sources:
    """``src`` with the current rentals and payments after all ``landings``.

    The first landing holds them all, each later one those it touched, which
    replace the earlier rows.  Landings of earlier versions hold none; their
    extracts are collapsed when they are read.
    """
    tables = {}
    for t, (latest, key) in COLLAPSED.items():
        first, *later = [table_path(f"{folder}/current", t) for folder in landings]
        try:
            tables[t] = src.spark.read.schema(SCHEMAS[t]).parquet(first)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        if later:
            touched = src.spark.read.schema(SCHEMAS[t]).parquet(*later)
            # One landing alone holds each key once.
            tables[t] = tables[t].join(touched.select(key), key, "left_anti").unionByName(latest(touched) if len(later) > 1 else touched)
    return src.with_current(**tables)


def run_nightly(spark: SparkSession, source: str, root: str, run_id: str, waves: Waves | None = None) -> DataFrame:
    """Run (or resume) the full load ``run_id`` over the sources in ``source``.

    ``waves`` are the targets to load, by default all.  Returns one row per
    published target with its row count.
    """
    wh = Warehouse(spark, root)
    if wh.is_committed(run_id):
        return run_targets(wh, run_id)
    attempt = uuid.uuid4().hex[:8]
    done = wh.written(run_id)

    def land(path: str) -> Outcome:
        counts = control.land_sources(spark, source, path).collect()
        write_current(Sources(spark, f"{path}/accepted"), path)
        return Outcome([path], sum(r["rows_accepted"] for r in counts), 0, sum(r["rows_quarantined"] for r in counts))

    wh.load_wave(run_id, attempt, [("landing", "LAND", land)], done)
    src = read_current(Sources(spark, f"{done['landing'][0][0]}/accepted"), done["landing"][0])

    def table(name: str) -> DataFrame:
        return spark.read.parquet(*done[name][0])

    def step(name: str, operation: str, build: Builder) -> Step:
        def write(path: str) -> Outcome:
            paths = store(name, build(src, table), path)
            return Outcome(paths, spark.read.parquet(*paths).count())

        return name, operation, write

    for wave in waves or targets(spark):
        wh.load_wave(run_id, attempt, [step(*target) for target in wave], done)
    wh.commit(run_id)
    return run_targets(wh, run_id)


def run_targets(wh: Warehouse, run_id: str) -> DataFrame:
    """(target_table, rows) of the published targets of a full load, from its audit rows."""
    done = wh.written(run_id)
    rows = [(name, int(done[name][1])) for name in PUBLISHED if name in done]
    return wh.spark.createDataFrame(rows, "target_table string, rows bigint")


def nightly_warehouse_load(spark: SparkSession, source: str) -> DataFrame:
    """A full nightly run into a fresh warehouse folder; row count per target."""
    return run_nightly(spark, source, workspace(spark, "warehouse"), "run-1")


def _run_with_a_stop(spark: SparkSession, source: str, root: str) -> DataFrame:
    """A nightly run that loses its rental fact on the first attempt and is started again."""

    def stop(src: Sources, table: Callable[[str], DataFrame]) -> DataFrame:
        raise InterruptedError("stopped while loading the rental fact")

    waves = [[(name, op, stop if name == "fact_rental" else build) for name, op, build in wave] for wave in targets(spark)]
    try:
        run_nightly(spark, source, root, "run-1", waves)
    except InterruptedError:
        pass
    return run_nightly(spark, source, root, "run-1")


def resume_interrupted_load(spark: SparkSession, source: str) -> DataFrame:
    """Stop a nightly run part-way, start it again, and report the final targets."""
    return _run_with_a_stop(spark, source, workspace(spark, "warehouse"))


def write_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """The audit rows of an interrupted and resumed nightly run."""
    root = workspace(spark, "warehouse")
    _run_with_a_stop(spark, source, root)
    return Warehouse(spark, root).audit()


#: Earlier runs that tell what is usual, and how few of them are enough.
RUNS, ENOUGH = 28, 5
#: How many spreads a run may lie away from the usual value; a spread is at least a tenth of it.
TOLERANCE = 5


def _usual(values: Column, least: float) -> tuple[Column, Column]:
    """Median of earlier values, and how far from it a run may lie; null when they are too few."""
    usual = F.when(F.size(values) >= ENOUGH, array_median(values))
    spread = array_median(F.transform(values, lambda v: F.abs(v - array_median(values))))
    return usual, TOLERANCE * F.greatest(spread, usual / 10, F.lit(least))


def summarise(audit: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Per run and target: duration, rows written, and what needs a look.

    ``rows`` counts inserted, updated and deleted rows of successful attempts.
    ``zero_rows`` marks a first load that brought nothing; a later night may leave
    a target as it is.  ``failed`` marks a target without a successful attempt.
    ``over_threshold`` marks a slow target and ``unusual_rows`` one with far more
    or fewer rows than usual.  Usual is what the target's earlier runs show; with
    fewer than five of them, slow means above ``threshold_seconds``.
    """
    done = F.col("status") == "SUCCESS"
    rows = F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted")
    runs = audit.groupBy("run_id", "target_table").agg(
        F.sum("duration_seconds").alias("duration_seconds"),
        F.coalesce(F.sum(F.when(done, rows)), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(done, F.col("rows_failed"))), F.lit(0)).alias("rows_failed"),
        (~F.max(done)).alias("failed"),
        F.min("start_time").alias("_start"),
    )
    before = Window.partitionBy("target_table").orderBy("_start", "run_id").rowsBetween(-RUNS, -1)
    for name in ("duration_seconds", "rows"):
        runs = runs.withColumn(f"_{name}", F.collect_list(F.when(~F.col("failed"), F.col(name))).over(before))
    # The first run that loaded a target had nothing to keep.
    first = F.size("_rows") == 0
    seconds, slower = _usual(F.col("_duration_seconds"), 1.0)
    usual_rows, away = _usual(F.col("_rows"), 1.0)
    return runs.select(
        "run_id",
        "target_table",
        "duration_seconds",
        "rows",
        "rows_failed",
        ((F.col("rows") == 0) & ~F.col("failed") & first).alias("zero_rows"),
        (F.col("duration_seconds") > F.coalesce(seconds + slower, F.lit(threshold_seconds))).alias("over_threshold"),
        "failed",
        F.coalesce(~F.col("failed") & (F.abs(F.col("rows") - usual_rows) > away), F.lit(False)).alias("unusual_rows"),
    )


def run_summary(spark: SparkSession, source: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Summary of one nightly run: duration and rows per target with alert flags."""
    root = workspace(spark, "warehouse")
    run_nightly(spark, source, root, "run-1")
    return summarise(Warehouse(spark, root).audit(), threshold_seconds)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = workspace(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the quality report table and return it."""
    return _published(spark, "dq_report", quality.quality_rules(as_sources(spark, source)))


# ---------------------------------------------------------------- partitioned fact


def write_fact_by_year(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by rental year (null dates in their own partition).

    Every task writes its rentals of each year: the rows stay where the last
    join left them, and a large year is shared by all tasks.
    """
    save(fact.withColumn("rental_year", F.year("rental_date")), path, "rental_year")


def update_fact_partitions(spark: SparkSession, path: str, changed: Callable[[DataFrame], DataFrame], years: DataFrame, staging: str) -> None:
    """Rewrite only the year partitions listed in ``years`` with ``changed`` applied.

    A null year names the partition of rentals without a date.  The affected partitions are read (partition pruning keeps the others
    unread), transformed into a staging folder and then swapped in with
    dynamic partition overwrite, so untouched years keep their files.
    """
    fact = spark.read.parquet(path)
    # Bounded by the calendar years present.
    listed = F.broadcast(years.select(F.col("rental_year").alias("_year")).distinct())
    affected = fact.join(listed, F.col("rental_year").eqNullSafe(F.col("_year")), "left_semi")
    changed(affected.drop("rental_year")).withColumn("rental_year", F.year("rental_date")).write.mode(
        "errorifexists"
    ).partitionBy("rental_year").parquet(staging)
    staged = spark.read.schema(fact.schema).parquet(staging)
    staged.select(*fact.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "rental_year"
    ).parquet(path)


def partition_fact_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Write the rental fact by year and report rentals and revenue per partition."""
    src = as_sources(spark, source)
    path = workspace(spark, "fact_by_year")
    rows = loads.build_fact_rental(src)
    write_fact_by_year(rows, path)
    fact = spark.read.schema(StructType([*rows.schema, StructField("rental_year", IntegerType())])).parquet(path)
    return fact.groupBy(F.col("rental_year").cast("int").alias("rental_year")).agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rental_rate").cast("decimal(22,2)").alias("revenue")
    )


# ---------------------------------------------------------------- earlier extracts


def batch_sources(src: Sources, watermark: dt.datetime) -> Sources:
    """The sources as an extract taken at ``watermark`` would have held them.

    Tables with change stamps keep their rows stamped at or before it; the
    tables without stamps (city, inventory_equipment, service) are full
    snapshots either way.
    """
    wm = ts_literal(watermark)
    cut = {}
    for table in CHANGE_COLUMNS:
        cut[table] = src[table].where(control.change_stamp(src[table]) <= wm)
    return src.with_tables(**cut)


__all__ = [
    "Warehouse",
    "run_nightly",
    "nightly_warehouse_load",
    "resume_interrupted_load",
    "write_audit_log",
    "run_summary",
    "partition_fact_by_year",
    "SOURCE_TABLES",
]
