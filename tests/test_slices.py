"""Slices hold every row once and keep their bounds, with gaps, repeats and nulls among the ids."""

import pytest
from pyspark.sql import functions as F

from fleetstar.plans.slices import extract_slices, id_slices
from fleetstar.sources.schemas import SCHEMAS, SOURCE_TABLES
from fleetstar.plans.common import as_sources


@pytest.mark.parametrize("ids", [
    list(range(0, 900, 3)),
    [1] * 5 + [2] * 60 + [10**12] + [10**12 + 1] * 30 + list(range(5, 20)),
    [None] * 3 + [7, 8, 9],
    [4] * 50,
])
def test_slices_are_bounded_and_complete(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    slices = sorted(id_slices(rows, "id", 20).collect())
    assert [s["slice"] for s in slices] == list(range(1, len(slices) + 1)) and len(slices) <= 1 + len(ids) / 10
    assert slices[0]["lower_id"] is None and slices[-1]["upper_id"] is None
    assert [s["upper_id"] for s in slices[:-1]] == [s["lower_id"] for s in slices[1:]]
    found = [rows.where(s["condition"]) for s in slices]
    assert [f.count() for f in found] == [s["rows"] for s in slices] and sum(s["rows"] for s in slices) == len(ids)
    assert all(s["rows"] <= 20 or f.distinct().count() == 1 for s, f in zip(slices, found))


def test_every_table_is_sliced_even_an_empty_one(spark, odd):
    src = as_sources(spark, odd).with_tables(store=spark.createDataFrame([], SCHEMAS["store"]))
    rows = extract_slices(spark, src, 500).groupBy("source_table").agg(F.sum("rows").alias("n")).collect()
    assert {r["source_table"]: r["n"] for r in rows} == {t: src[t].count() for t in SOURCE_TABLES}
