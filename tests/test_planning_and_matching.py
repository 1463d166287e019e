"""Jobs whose result a plain loop states best: capacity planning, name matching, working minutes, sketches."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from repairlens import jobs
from repairlens.operators.allocation import allocate_whole_cents
from repairlens.operators.customers import customers_served, monthly_customer_sketches
from repairlens.operators.follow_ups import plan_within_capacity
from repairlens.operators.name_matching import match_names, plain_name
from repairlens.operators.working_time import WorkingHours, working_hours_between
from repairlens.sources.tables import read_table

DAY = dt.date(2026, 1, 1)


def simulated(contacts, limits):
    """Queue each channel's contacts and fill day after day."""
    planned, full = {}, Counter()
    for order, kind, channel, due in sorted(contacts, key=lambda c: (c[2], c[3], c[0], c[1])):
        day = due
        while full[channel, day] >= limits[channel]:
            day += dt.timedelta(days=1)
        full[channel, day] += 1
        planned[order, kind] = day
    return planned


@pytest.mark.parametrize("per_day", [None, {"A": 2, "B": 7}])
def test_planned_like_a_queue(spark, per_day):
    rng = random.Random(1)
    contacts = [(f"O{i:03}", rng.choice("xy"), rng.choice("AAB"), DAY + dt.timedelta(days=int(rng.choice([3, 3, 3, 90]) * rng.random() ** 2))) for i in range(400)]
    df = spark.createDataFrame(contacts, "order_id string, contact_type string, channel string, due_date date")
    limits = per_day
    if not limits:
        due = defaultdict(list)
        for c in contacts:
            due[c[2]].append(c[3])
        limits = {k: math.ceil(1.5 * len(v) / ((max(v) - min(v)).days + 1)) for k, v in due.items()}
    got = {(r.order_id, r.contact_type): r.planned_date for r in plan_within_capacity(df, per_day).collect()}
    assert got == simulated(contacts, limits)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_match_like_all_pairs(spark):
    # Made-up names, most of them a few letters away from one another.
    rng = random.Random(2)
    change = lambda w: "".join(rng.choice(["", c, c, c, c, c, c, c, c + rng.choice("aé ")]) for c in w)
    base = ["ana lima", "josé d'avelar", "bo", "x", "retail direct", "abcabcabcabc", "maria " * 20]
    known = [(f"C{i}", name) for i, name in enumerate([*base, *[change(rng.choice(base)) for _ in range(80)], "bo"])]
    names = sorted({*base, "", *[change(change(rng.choice(base))) for _ in range(150)]})
    df = match_names(spark.createDataFrame([(n,) for n in names if n], "name string"),
                     spark.createDataFrame([k for k in known if k[1]], "id string, name string"))
    want = {}
    for name in filter(None, names):
        near = [(distance(name, k), i) for i, k in known if k]
        least = min(d for d, _ in near)
        ids = [i for d, i in near if d == least] if least <= 2 else []
        want[name] = (least if ids else None, len(ids), ids[0] if len(ids) == 1 else None)
    got = {r.name: (r.distance, r.candidates, r.matched_id) for r in df.collect()}
    assert got == want and len({d for d, *_ in got.values()}) == 4


def test_names_are_made_plain(spark):
    df = spark.createDataFrame([("  Ana\t  LIMA ",)], "n string")
    assert df.select(plain_name("n")).first()[0] == "ana lima"


def test_working_minutes(spark):
    hours = WorkingHours(weekdays=(1, 3, 6), start=9, end=12.5, holidays=("01-03",))
    rng = random.Random(3)
    start = dt.datetime(2025, 12, 20)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(40_000)), start + dt.timedelta(minutes=rng.randrange(40_000))) for i in range(60)]
    works = lambda t: t.isoweekday() in (1, 3, 6) and 540 <= t.hour * 60 + t.minute < 750 and (t.month, t.day) != (1, 3)
    want = {i: sum(works(a + dt.timedelta(minutes=m)) for m in range(max(0, int((b - a).total_seconds() // 60)))) for i, a, b in rows}
    df = spark.createDataFrame([*rows, (99, start, None)], "i int, a timestamp_ntz, b timestamp_ntz")
    got = {r.i: r.h for r in working_hours_between(df, {"h": ("a", "b")}, hours).collect()}
    assert got.pop(99) is None and {i: round(h * 60) for i, h in got.items()} == want


def test_cents_add_up(spark):
    lines = [("P", f"L{i}", w) for i, w in enumerate([1, 1, 1, 5, 2])] + [("N", "L8", 3), ("N", "L9", 3), ("alone", "L7", 1)]
    pools = [("P", "1.00"), ("N", "-0.05"), ("empty", "3.00")]
    lines = spark.createDataFrame(lines, "k string, line string, w int").selectExpr("k", "line", "cast(w as decimal(18,2)) w")
    pools = spark.createDataFrame(pools, "k string, p string").selectExpr("k", "cast(p as decimal(28,2)) p")
    got = {r.line: str(r.allocated) for r in allocate_whole_cents(lines, pools, ["k"], "w", "p", "line").collect()}
    assert got == {"L0": "0.10", "L1": "0.10", "L2": "0.10", "L3": "0.50", "L4": "0.20", "L8": "-0.03", "L9": "-0.02"}


def test_customers_of_any_period(spark, data_root):
    orders = read_table(spark, os.path.join(data_root, "sf0.01"), "fact_service_order")
    served = defaultdict(set)
    for r in orders.filter("closed_at is not null and approved_revenue > 0").collect():
        served[r.closed_at.date().replace(day=1)].add(r.customer_id)
    got = {(r.first_month, r.last_month): r.customers for r in customers_served(monthly_customer_sketches(orders)).collect()}
    months = sorted(served)
    assert len(got) == len(months) * (len(months) + 1) // 2
    for (first, last), customers in got.items():
        exact = len(set().union(*(served[m] for m in months if first <= m <= last)))
        assert abs(customers - exact) <= 0.05 * exact


def test_exported_names_find_their_ids(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = jobs.export_name_matching(spark, path).collect()
    assert {r.kind for r in rows} == {"company", "customer"}
    assert sum(r.distance == 0 for r in rows) > 0.9 * len(rows)
