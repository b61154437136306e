"""Tables kept by streams change only where a batch has keys."""

import datetime as dt
import tempfile
from decimal import Decimal

from fleetstar.plans import warehouse


def test_the_summary_tells_kept_empty_and_failed_targets_apart(spark):
    at = dt.datetime(2025, 1, 1)

    def row(run, target, status, inserted=0, updated=0, deleted=0, day=0):
        start = at + dt.timedelta(days=day)
        return (run, "a", target, "UPSERT", [], inserted, updated, deleted, 0, start, start, 10.0, status, None, None, None)

    audit = [
        row("r1", "dim_a", "SUCCESS", 5), row("r1", "dim_b", "SUCCESS"), row("r1", "dim_c", "FAILED"),
        row("r2", "dim_a", "SUCCESS", updated=3, day=1), row("r2", "dim_c", "FAILED", day=1), row("r2", "dim_c", "SUCCESS", 4, day=2), row("r3", "dim_a", "SUCCESS", day=3),
    ]
    found = warehouse.summarise(spark.createDataFrame(audit, warehouse.AUDIT_SCHEMA), 15).collect()
    assert {(r["run_id"], r["target_table"]): (r["rows"], r["zero_rows"], r["failed"], r["over_threshold"]) for r in found} == {
        ("r1", "dim_a"): (5, False, False, False), ("r1", "dim_b"): (0, True, False, False), ("r1", "dim_c"): (0, False, True, False),
        ("r2", "dim_a"): (3, False, False, False), ("r2", "dim_c"): (4, False, False, True), ("r3", "dim_a"): (0, False, False, False),
    }


def test_earlier_runs_tell_which_run_is_slow_or_has_unusual_rows(spark):
    audit = []

    def run(day, seconds, inserted=0, updated=0, status="SUCCESS", target="fact"):
        start = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
        audit.append((f"r{day:02}", "a", target, "INSERT", [], inserted, updated, 0, 0, start, start, float(seconds), status, None, None, None))

    run(0, 900, inserted=100_000)
    for day in range(1, 9):
        run(day, 60 + day % 3, inserted=1000 + 10 * day)
    run(9, 61, updated=1020)
    run(10, 200, inserted=1000)
    run(11, 60)
    run(12, 60, status="FAILED")
    run(13, 62, inserted=1010)
    for day in range(14):
        run(day, 3, target="kept")
    found = warehouse.summarise(spark.createDataFrame(audit, warehouse.AUDIT_SCHEMA)).where("target_table = 'fact'").collect()
    flagged = {r["run_id"]: [c for c in ("over_threshold", "unusual_rows", "failed") if r[c]] for r in found}
    assert {run: flags for run, flags in flagged.items() if flags} == {
        "r00": ["over_threshold"], "r10": ["over_threshold"], "r11": ["unusual_rows"], "r12": ["failed"],
    }
    kept = warehouse.summarise(spark.createDataFrame(audit, warehouse.AUDIT_SCHEMA)).where("target_table = 'kept' AND (unusual_rows OR over_threshold)")
    assert kept.count() == 0
