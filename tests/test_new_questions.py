"""Equipment rules, customer sketches, forecasts and late members against exact counts."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetstar.plans import customer_sketches, equipment_rules, late_members, loads, model, trend_reports
from fleetstar.sources.tables import Sources


def plain_rules(sets, support):
    total, held = sum(n for _, n in sets), Counter()
    for members, n in sets:
        for size in range(1, len(members) + 1):
            for items in itertools.combinations(members, size):
                held[items] += n
    rules = {}
    for items, n in held.items():
        if len(items) > 1 and n >= support * total:
            for c in items:
                rest = tuple(i for i in items if i != c)
                rules[",".join(map(str, rest)), c] = (n, n / total, n / held[rest], n / held[rest] / (held[c,] / total))
    return rules


def test_equipment_rules_equal_counting_every_subset(spark):
    # Made-up equipment sets with the number of rentals of each.
    sets = [([1, 2, 3], 40), ([1, 2], 25), ([2, 3, 10, 11], 5), ([4], 20), ([1, 4, 10], 9), ([5, 6], 1)]
    for support in (0.01, 0.05, 0.3):
        found = equipment_rules.item_rules(spark.createDataFrame(sets, "members array<bigint>, baskets bigint"), support)
        got = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in found.collect()}
        want = plain_rules(sets, support)
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert equipment_rules.item_rules(spark.createDataFrame([], "members array<bigint>, baskets bigint")).isEmpty()


def test_equipment_rules_of_the_tables(spark, odd):
    sets = [(r["members"], r["baskets"]) for r in equipment_rules.rented_sets(Sources(spark, odd)).collect()]
    found = equipment_rules.equipment_rules(spark, odd).collect()
    assert {(r["antecedent"], r["consequent"]): r["baskets"] for r in found} == {k: v[0] for k, v in plain_rules(sets, 0.01).items()} and found


def test_sketched_customers_stay_within_five_percent(spark, sf001, monkeypatch):
    monkeypatch.setattr(customer_sketches, "PRECISION", 12)  # Small enough to estimate at this size.
    rentals = model.rentals(Sources(spark, sf001)).where("customer_id IS NOT NULL AND rental_date BETWEEN '2018-01-01' AND '2025-12-31'")
    exact = {r[0]: set(r[1]) for r in rentals.groupBy(F.trunc("rental_date", "month")).agg(F.collect_set("customer_id")).collect()}
    found = customer_sketches.approx_customer_overlap(spark, sf001).collect()
    assert {(r["month_a"], r["month_b"]) for r in found} == {(a, b) for a in exact for b in exact if a < b}
    for r in found:
        a, b = exact[r["month_a"]], exact[r["month_b"]]
        assert abs(r["customers_a"] - len(a)) <= 0.05 * len(a) and abs(r["customers_b"] - len(b)) <= 0.05 * len(b)
        assert abs(r["common"] - len(a & b)) <= 0.05 * len(a | b)


def test_forecasts_beat_the_year_before_and_see_nothing_later(spark, sf001):
    rows = trend_reports.forecast_rentals(spark, sf001).collect()
    error = sum((r["forecast"] - r["rentals"]) ** 2 for r in rows) / sum((r["baseline"] - r["rentals"]) ** 2 for r in rows)
    assert error <= 0.8 and all(r["forecast"] >= 0 for r in rows)
    src = Sources(spark, sf001)
    earlier = src.with_tables(rental=model.rentals(src).where("rental_date < '2025-01-06'"))
    again = {(r["store_id"], r["week_start"]): r["forecast"] for r in trend_reports.forecast_rentals(spark, earlier).collect()}
    assert again == pytest.approx({(r["store_id"], r["week_start"]): r["forecast"] for r in rows})


def test_mended_rentals_equal_the_fact_and_a_rerun_mends_none(spark, odd):
    src = Sources(spark, odd)
    members = late_members.arrived_members(src)
    stored, waiting = late_members.load_rentals(late_members.arrived_rentals(src), members)
    mends = late_members.mended(waiting, members)
    columns = ["rental_id", "customer_id", "inventory_id"]
    filled = late_members.fill_members(stored, mends).select(*columns)
    fact = loads.build_fact_rental(src).select(*columns)
    assert filled.exceptAll(fact).isEmpty() and fact.exceptAll(filled).isEmpty()
    assert late_members.mended(waiting.join(mends, ["rental_id", "member"], "left_anti"), members).isEmpty()
