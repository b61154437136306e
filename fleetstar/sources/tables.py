"""Readers for the operational extracts.

``read_source`` reads one table from a parquet landing folder (or, given a
``jdbc`` option dict, from the operational database) with its declared schema.
``Sources`` bundles the twelve tables of one extract location so jobs can ask
for them by name; every read is lazy, so Catalyst prunes the columns and
pushes the filters each job actually needs into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetstar.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def validate_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(
    spark: SparkSession,
    base: str,
    name: str,
    *,
    validate: bool = False,
    jdbc: dict[str, str] | None = None,
    conditions: list[str] | None = None,
) -> DataFrame:
    """Read source table ``name`` with its declared schema.

    With ``jdbc`` (url, user, password, ... and optionally partitionColumn,
    lowerBound, upperBound, numPartitions) the table is read from the
    operational database in parallel slices; zoneless datetimes stay
    ``timestamp_ntz``.  ``conditions`` (one per slice, see
    ``fleetstar.plans.slices``) give every slice a reader of its own.  Otherwise ``base`` is a folder of ``<name>.parquet``.
    With ``validate`` the file footer is checked against the declaration first.
    """
    schema = SCHEMAS[name]
    if jdbc is not None:
        options = jdbc | {"preferTimestampNTZ": "true"}
        if conditions:
            url = options.pop("url")
            df = spark.read.jdbc(url, name, predicates=conditions, properties=options)
        else:
            df = spark.read.format("jdbc").options(**options).option("dbtable", name).load()
        validate_schema(df.schema, schema, name)
        return df.select(*schema.fieldNames())
    path = table_path(base, name)
    if validate:
        validate_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Sources:
    """The twelve source tables of one extract location, read on demand."""

    spark: SparkSession
    base: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    #: Extracts that were already collapsed to the current row of each key, by table.
    current: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_source(self.spark, self.base, name)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Sources(self.spark, self.base, merged, {t: rows for t, rows in self.current.items() if t not in tables})

    def with_current(self, **tables: DataFrame) -> "Sources":
        """A copy that knows the current rows of the named tables."""
        return Sources(self.spark, self.base, self.overrides, self.current | tables)
