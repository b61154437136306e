"""Nights whose extract was empty or far from the usual size, by limits learnt from the nights before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.functions.columns import array_median
from fleetstar.plans.common import as_sources
from fleetstar.sources.tables import Sources

ARRIVED = {"rental": "technical_timestamp", "payment": "last_update", "renter": "last_update"}
#: Nights that tell what is usual, and how many spreads a night may lie away from it.
NIGHTS, TOLERANCE = 28, 5


def nightly_rows(src: Sources) -> DataFrame:
    """Rows that arrived per source table and night, nights without any included."""
    parts = [src[t].select(F.lit(t).alias("source_table"), F.to_date(stamp).alias("night")) for t, stamp in ARRIVED.items()]
    counts = reduce(DataFrame.unionByName, parts).where("night IS NOT NULL").groupBy("source_table", "night").agg(F.count("*").alias("rows"))
    span = counts.groupBy("source_table").agg(F.sequence(F.min("night"), F.max("night")).alias("nights"))
    nights = span.select("source_table", F.explode("nights").alias("night"))
    return nights.join(counts, ["source_table", "night"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))


def unusual_nights(nights: DataFrame) -> DataFrame:
    """The nights of ``nightly_rows`` that need a look.

    Usual is the median of the nights just before, and the spread is the median
    distance from it, so single odd nights do not move the limits.
    """
    before = F.collect_list("rows").over(Window.partitionBy("source_table").orderBy("night").rowsBetween(-NIGHTS, -1))
    rows = nights.withColumn("_before", before).where(F.size("_before") == NIGHTS)
    rows = rows.withColumn("usual_rows", array_median(F.col("_before")))
    distances = F.transform("_before", lambda n: F.abs(n - F.col("usual_rows")))
    rows = rows.withColumn("spread", F.greatest(array_median(distances), F.lit(1.0)))
    away = F.col("rows") - F.col("usual_rows")
    alert = F.when((F.col("rows") == 0) & (F.col("usual_rows") > 0), "empty").when(away > TOLERANCE * F.col("spread"), "high").when(-away > TOLERANCE * F.col("spread"), "low")
    return rows.select("source_table", "night", "rows", "usual_rows", "spread", alert.alias("alert")).where("alert IS NOT NULL")


def extract_volume_alerts(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Unusual nights of the three appended extracts."""
    return unusual_nights(nightly_rows(as_sources(spark, source)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXTRACT_VOLUME_ALERTS_SQL = """
WITH a AS (SELECT 'rental' AS source_table, technical_timestamp::DATE AS night FROM rental
           UNION ALL SELECT 'payment', last_update::DATE FROM payment UNION ALL SELECT 'renter', last_update::DATE FROM renter)
, d AS (SELECT source_table, unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS night FROM a GROUP BY 1)
, c AS (SELECT d.source_table, d.night, count(a.night) AS rows FROM d LEFT JOIN a ON a.source_table = d.source_table AND a.night = d.night GROUP BY 1, 2)
, w AS (SELECT *, list(rows) OVER (PARTITION BY source_table ORDER BY night ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before FROM c)
, u AS (SELECT *, list_aggregate(before, 'median') AS usual_rows FROM w WHERE len(before) = 28)
, s AS (SELECT *, greatest(list_aggregate(list_transform(before, lambda n: abs(n - usual_rows)), 'median'), 1) AS spread FROM u)
SELECT * FROM (SELECT source_table, night, rows, usual_rows, spread,
  CASE WHEN rows = 0 AND usual_rows > 0 THEN 'empty' WHEN rows > usual_rows + 5 * spread THEN 'high' WHEN rows < usual_rows - 5 * spread THEN 'low' END AS alert FROM s)
WHERE alert IS NOT NULL"""
