"""Column expressions shared by the jobs."""

from fleetstar.functions.columns import (
    CALENDAR_END,
    CALENDAR_START,
    age_at,
    covid_period,
    date_key,
    days_between,
    full_name,
    in_calendar,
    norm_text,
    null_safe_differs,
    ts_literal,
)

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "age_at",
    "covid_period",
    "date_key",
    "days_between",
    "full_name",
    "in_calendar",
    "norm_text",
    "null_safe_differs",
    "ts_literal",
]
