"""Index of the reference SQL statements by job name.

A job ``name`` has reference SQL when its module defines ``<NAME>_SQL``.
"""

from __future__ import annotations

from fleetstar.plans import (
    calendar_reports,
    control,
    customer_reports,
    equipment_reports,
    fleet_reports,
    late_members,
    ledger,
    loads,
    payment_reports,
    quality,
    rental_reports,
    service_reports,
    serving,
    staff_reports,
    trend_reports,
    volume_alerts,
)

MODULES = (
    calendar_reports, control, customer_reports, equipment_reports, fleet_reports, late_members, ledger, loads, payment_reports, quality,
    rental_reports, service_reports, serving, staff_reports, trend_reports, volume_alerts,
)


def oracle_queries() -> dict[str, str]:
    """name -> DuckDB SQL over the source tables registered under their names."""
    out: dict[str, str] = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
