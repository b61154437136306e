"""Operators on small hand-built rows, odd rows included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetstar.operators.hierarchy import closure, cycles
from fleetstar.operators.keys import assign_keys, continue_keys
from fleetstar.operators.latest import latest_by_key, latest_rentals
from fleetstar.operators.scd2 import build_history, history_violations, valid_on
from fleetstar.operators.sets import member_sets, number_sets
from fleetstar.operators.skew import salted_join
from fleetstar.operators.upsert import upsert_type1
from fleetstar.sources.schemas import SCHEMAS

T = dt.datetime
D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def rental_rows(spark, data):
    return spark.createDataFrame(data, SCHEMAS["rental"])


def test_latest_rental_prefers_newest_then_returned_row(spark):
    ts = T(2024, 1, 5)
    data = [
        (1, None, 7, 3, 2, D(2024, 1, 1), None, None, T(2024, 1, 1), T(2024, 1, 2)),
        (1, None, 7, 3, 2, D(2024, 1, 1), None, None, T(2024, 1, 1), ts),
        (1, None, 7, 3, 2, D(2024, 1, 1), D(2024, 1, 4), None, T(2024, 1, 1), ts),
        (1, None, 7, 3, 2, D(2024, 1, 1), D(2024, 1, 4), None, T(2024, 1, 1), ts),  # identical re-extract
        (None, None, 7, 3, 2, D(2024, 1, 1), None, None, T(2024, 1, 1), ts),  # null key is dropped
        (2, None, None, None, None, None, None, None, T(2024, 1, 1), T(2024, 1, 1)),
    ]
    out = latest_rentals(rental_rows(spark, data), versions=True)
    got = {r["rental_id"]: (r["return_date"], r["versions"]) for r in out.collect()}
    assert got == {1: (D(2024, 1, 4), 3), 2: (None, 1)}


def test_latest_by_key_does_not_depend_on_row_order(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(1, 5), rnd.choice([None, 1, 2]), rnd.choice([None, "a", "b"])) for _ in range(60)]
    schema = "k int, ts int, v string"
    a = latest_by_key(spark.createDataFrame(data, schema), "k", ["ts"])
    rnd.shuffle(data)
    b = latest_by_key(spark.createDataFrame(data, schema).repartition(5), "k", ["ts"])
    assert rows(a, "k", "ts", "v") == rows(b, "k", "ts", "v")
    # Brute force: the greatest (ts, v) per key, nulls lowest.
    want = {}
    for k, ts, v in data:
        cand = (ts is not None, ts or 0, v is not None, v or "")
        if k not in want or cand > want[k][0]:
            want[k] = (cand, (k, ts, v))
    assert rows(a, "k", "ts", "v") == sorted(x[1] for x in want.values())


def test_closure_chain_and_limits(spark):
    # Chain 1 <- 2 <- 3, a manager that does not exist, a two-person cycle (5, 6) and a self-manager 7.
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 7)], "staff_id long, manager_id long"
    )
    got = rows(closure(staff, "staff_id", "manager_id"), "node", "ancestor", "depth")
    assert got == [
        (1, 1, 0), (2, 1, 1), (2, 2, 0), (3, 1, 2), (3, 2, 1), (3, 3, 0), (4, 4, 0),
        (5, 5, 0), (5, 6, 1), (6, 5, 1), (6, 6, 0), (7, 7, 0),
    ]


def test_closure_stops_at_ten_levels(spark):
    chain = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(13)], "staff_id long, manager_id long")
    c = closure(chain, "staff_id", "manager_id", max_depth=10)
    assert c.agg(F.max("depth")).first()[0] == 10
    assert c.where((F.col("node") == 12) & (F.col("ancestor") == 1)).count() == 0
    assert c.where((F.col("node") == 12) & (F.col("ancestor") == 2)).first()["depth"] == 10


def test_closure_matches_walking_each_chain(spark):
    # A random forest of 60 people with a few cycles, missing managers and self-managers.
    rnd = random.Random(11)
    parent = {i: rnd.choice([None, 999] + list(range(60))) for i in range(60)}
    for i in range(0, 60, 7):
        parent[i] = i  # manages itself
    staff = spark.createDataFrame(list(parent.items()), "staff_id long, manager_id long")
    want = []
    for start in parent:
        seen = {start: 0}
        cur, d = start, 0
        while d < 10 and parent[cur] in parent:
            cur, d = parent[cur], d + 1
            seen.setdefault(cur, d)
        want += [(start, a, dd) for a, dd in seen.items()]
    got = rows(closure(staff, "staff_id", "manager_id"), "node", "ancestor", "depth")
    assert got == sorted(want)


def test_cycles_with_tails(spark):
    # 1 -> 2 -> 3 -> 1 is a cycle; 4 -> 1 leads into it; 5 -> 5 manages itself; 6 -> 7 ends.
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (6, 7), (7, None)]
    df = spark.createDataFrame(edges, "staff_id long, manager_id long")
    got = rows(cycles(df, "staff_id", "manager_id"), "node", "cycle_id", "cycle_length")
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1)]


def test_cycles_on_a_long_ring_match_brute_force(spark):
    n = 37
    edges = [(i, (i + 1) % n) for i in range(n)] + [(100 + i, i) for i in range(5)]
    df = spark.createDataFrame(edges, "staff_id long, manager_id long")
    got = rows(cycles(df, "staff_id", "manager_id"), "node", "cycle_id", "cycle_length")
    assert got == [(i, 0, n) for i in range(n)]


def test_cycles_on_a_tree_are_empty(spark):
    # A chain of ten managers with two reports under each level, and one dangling manager id.
    edges = [(i, i - 1 if i > 0 else None) for i in range(10)] + [(10 + i, i) for i in range(10)] + [(50, 999)]
    df = spark.createDataFrame(edges, "staff_id long, manager_id long")
    assert rows(cycles(df, "staff_id", "manager_id"), "node", "cycle_id", "cycle_length") == []


def test_equipment_sets_group_by_exact_set(spark):
    pairs = spark.createDataFrame(
        [(1, 3), (1, 2), (1, 1), (2, 1), (2, 2), (2, 3), (2, 3), (3, 1), (3, 4), (4, 1)], "inv long, eq long"
    )
    sets = member_sets(pairs, "inv", "eq")
    groups = number_sets(sets, "g")
    got = rows(groups, "g", "members")
    # Sorted id lists in element order; a proper prefix sorts first.
    assert [tuple(m) for _, m in got] == [(1,), (1, 2, 3), (1, 4)]
    linked = rows(sets.join(groups, "members"), "inv", "g")
    assert linked == [(1, 2), (2, 2), (3, 3), (4, 1)]


def test_assign_keys_dense_and_continuing(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("id")).repartition(7)
    keyed = assign_keys(df, ["id"], "k", start=10)
    got = rows(keyed, "id", "k")
    assert got == [(i, i + 11) for i in range(500)]
    more = continue_keys(keyed, spark.range(500, 503).select("id"), ["id"], "k")
    assert rows(more, "id", "k") == [(500, 511), (501, 512), (502, 513)]


def test_upsert_type1_newer_wins_and_is_idempotent(spark):
    schema = "id long, name string, create_date timestamp_ntz, last_update timestamp_ntz"
    first = spark.createDataFrame([(1, "a", T(2020, 1, 1), T(2020, 1, 1)), (2, "b", T(2020, 1, 1), T(2020, 1, 1))], schema)
    dim = upsert_type1(None, first, "id", "key", "last_update", kept=("create_date",))
    second = spark.createDataFrame(
        [(2, "B", T(2021, 1, 1), T(2021, 1, 1)), (3, "c", T(2021, 1, 1), T(2021, 1, 1)),
         (1, "old", T(2019, 1, 1), T(2019, 1, 1))], schema
    )
    dim2 = upsert_type1(dim, second, "id", "key", "last_update", kept=("create_date",))
    got = rows(dim2, "key", "id", "name", "create_date")
    assert got == [(1, 1, "a", T(2020, 1, 1)), (2, 2, "B", T(2020, 1, 1)), (3, 3, "c", T(2021, 1, 1))]
    again = upsert_type1(dim2, second, "id", "key", "last_update", kept=("create_date",))
    assert rows(again, "key", "id", "name", "create_date") == got


def test_customer_history_move_and_lookup(spark):
    # Made-up customer who moves from Warsaw to Krakow and later only changes e-mail.
    schema = "customer_id long, city string, country string, email string, create_date timestamp_ntz, last_update timestamp_ntz"
    data = [
        (1, "Warsaw", "Poland", "a@x", T(2020, 1, 1), T(2020, 1, 1)),
        (1, "Krakow", "Poland", "a@x", T(2020, 1, 1), T(2021, 6, 1)),
        (1, "Krakow", "Poland", "b@x", T(2020, 1, 1), T(2022, 1, 1)),
        (2, None, None, None, T(2020, 5, 1), T(2020, 5, 1)),
        (2, None, "Poland", None, T(2020, 5, 1), T(2020, 7, 1)),
        (2, "Gdansk", "Poland", None, T(2020, 5, 1), T(2020, 7, 1, 12)),  # second change on the same day
    ]
    h = build_history(
        spark.createDataFrame(data, schema), "customer_id", ("last_update", "city", "country", "email"),
        tracked=("city", "country"), refreshed=("email", "last_update"), kept=("create_date",),
        first_effective="create_date", change_effective="last_update",
    )
    got = rows(h, "customer_id", "version", "city", "email", "effective_date", "end_date", "is_current")
    assert got[:2] == [
        (1, 1, "Warsaw", "a@x", T(2020, 1, 1), T(2021, 6, 1), False),
        (1, 2, "Krakow", "b@x", T(2021, 6, 1), None, True),
    ]
    assert history_violations(h, "customer_id").count() == 0
    events = spark.createDataFrame(
        [(10, 1, D(2019, 1, 1)), (11, 1, D(2021, 5, 31)), (12, 1, D(2021, 6, 1)), (13, 2, D(2020, 7, 1)),
         (14, 3, D(2021, 1, 1)), (15, 1, None)],
        "rental_id long, customer_id long, rental_date date",
    )
    out = valid_on(events, h, "customer_id", "rental_date", columns=("city",))
    assert rows(out, "rental_id", "version", "city") == [
        (10, 1, "Warsaw"), (11, 1, "Warsaw"), (12, 2, "Krakow"), (13, 3, "Gdansk"), (14, None, None), (15, None, None)
    ]


def test_history_violations_detects_a_cleared_current_flag(spark):
    schema = "customer_id long, version int, effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
    h = spark.createDataFrame(
        [(1, 1, T(2020, 1, 1), T(2021, 1, 1), False), (1, 2, T(2021, 1, 1), None, False),
         (2, 1, T(2020, 1, 1), None, True)], schema
    )
    assert rows(history_violations(h, "customer_id"), "customer_id", "rule", "rows") == [(1, "no_current", 2)]


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(3000)], "id long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    salted = salted_join(big, small, "k", how="left", salt_from="id", buckets=8, threshold=100)
    plain = big.join(small, "k", "left")
    assert rows(salted, "id", "k", "v") == rows(plain, "id", "k", "v")
