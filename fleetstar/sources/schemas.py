"""Declared schemas of the twelve operational source tables.

Sources are always read with these schemas: nothing is inferred.  ``FILLED``
lists the columns a landed row must carry (a null there sends the row to
quarantine) and ``REFERENCES`` lists the foreign keys between the tables.
None of the references is enforced by the operational database, so orphans
and nulls are expected and are counted by the quality jobs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
PRICE = DecimalType(18, 2)
COST = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "city": _schema(
        ("city_id", LongType()),
        ("city", StringType()),
        ("country_id", LongType()),
        ("country", StringType()),
    ),
    "car": _schema(
        ("car_id", LongType()),
        ("producer", StringType()),
        ("model", StringType()),
        ("rental_rate", MONEY),
        ("create_date", TimestampNTZType()),
        ("last_update", TimestampNTZType()),
    ),
    "equipment": _schema(
        ("equipment_id", LongType()),
        ("name", StringType()),
        ("type", StringType()),
        ("version", StringType()),
        ("create_date", TimestampNTZType()),
        ("last_update", TimestampNTZType()),
    ),
    "store": _schema(
        ("store_id", LongType()),
        ("store_manager_id", LongType()),
        ("address_id", LongType()),
        ("last_update", TimestampNTZType()),
    ),
    "address": _schema(
        ("address_id", LongType()),
        ("address", StringType()),
        ("address2", StringType()),
        ("city_id", LongType()),
        ("postal_code", StringType()),
        ("last_update", TimestampNTZType()),
    ),
    "renter": _schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("address_id", LongType()),
        ("email", StringType()),
        ("birth_date", DateType()),
        ("create_date", TimestampNTZType()),
        ("last_update", TimestampNTZType()),
    ),
    "staff": _schema(
        ("staff_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("store_id", LongType()),
        ("address_id", LongType()),
        ("email", StringType()),
        ("manager_id", LongType()),
        ("hired_date", DateType()),
        ("last_update", TimestampNTZType()),
    ),
    "inventory": _schema(
        ("inventory_id", LongType()),
        ("car_id", LongType()),
        ("production_year", IntegerType()),
        ("fuel_type", StringType()),
        ("store_id", LongType()),
        ("purchase_price", PRICE),
        ("sell_price", PRICE),
        ("create_date", TimestampNTZType()),
        ("last_update", TimestampNTZType()),
        ("license_plates", StringType()),
    ),
    "inventory_equipment": _schema(
        ("id", LongType()),
        ("inventory_id", LongType()),
        ("equipment_id", LongType()),
    ),
    "rental": _schema(
        ("rental_id", LongType()),
        ("rental_rate", MONEY),
        ("customer_id", LongType()),
        ("inventory_id", LongType()),
        ("staff_id", LongType()),
        ("rental_date", DateType()),
        ("return_date", DateType()),
        ("payment_deadline", DateType()),
        ("create_date", TimestampNTZType()),
        ("technical_timestamp", TimestampNTZType()),
    ),
    "payment": _schema(
        ("payment_id", LongType()),
        ("customer_id", LongType()),
        ("rental_id", LongType()),
        ("amount", MONEY),
        ("payment_date", DateType()),
        ("last_update", TimestampNTZType()),
    ),
    "service": _schema(
        ("service_id", LongType()),
        ("inventory_id", LongType()),
        ("service_type", StringType()),
        ("service_date", DateType()),
        ("service_cost", COST),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns a landed row must carry; a null in any of them quarantines the row.
FILLED: dict[str, tuple[str, ...]] = {
    "city": ("city_id",),
    "car": ("car_id", "create_date", "last_update"),
    "equipment": ("create_date", "equipment_id", "last_update"),
    "store": ("last_update", "store_id"),
    "address": ("address_id", "last_update"),
    "renter": ("create_date", "customer_id", "last_update"),
    "staff": ("last_update", "staff_id"),
    "inventory": ("create_date", "inventory_id"),
    "inventory_equipment": ("id",),
    "rental": ("create_date", "rental_id", "technical_timestamp"),
    "payment": ("last_update", "payment_id"),
    "service": ("inventory_id", "service_cost", "service_date", "service_id", "service_type"),
}

# Foreign keys between source tables: (child, child column, parent, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("address", "city_id", "city", "city_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("store", "store_manager_id", "staff", "staff_id"),
    ("staff", "manager_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("inventory", "car_id", "car", "car_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("inventory_equipment", "inventory_id", "inventory", "inventory_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("service", "inventory_id", "inventory", "inventory_id"),
    ("inventory_equipment", "equipment_id", "equipment", "equipment_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
)

# Change timestamps of the tables loaded incrementally (rental has two).
CHANGE_COLUMNS: dict[str, tuple[str, ...]] = {
    "rental": ("create_date", "technical_timestamp"),
    "payment": ("last_update",),
    "renter": ("last_update",),
    "inventory": ("last_update",),
    "car": ("last_update",),
    "store": ("last_update",),
    "staff": ("last_update",),
    "equipment": ("last_update",),
    "address": ("last_update",),
}
