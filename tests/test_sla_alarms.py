"""SLA alarms while events stream in: late, early, repeated and missing closing events."""

import datetime as dt
import random

import pytest

from repairlens.streaming.sla_alarms import read_sla_alarms, track_sla_alarms

at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
ORDERS = [("in time", 10), ("late", 10), ("open", 10), ("not due", 500), ("no target", None), ("zero", 0), ("silent", 24), ("twice", 10)]
EVENTS = [("in time", "delivered", 10), ("in time", "delivered", 90), ("late", "awaiting_part", 5), ("late", "cancelled", 12),
          ("late", "delivered", 30), ("open", "in_repair", 40), ("not due", "in_repair", 100), ("no target", "created", 1),
          ("zero", "delivered", 9), ("twice", "delivered", 60), ("twice", "quote_rejected", 11), ("unknown", "delivered", 3)]
SCHEMA = "status_id string, order_id string, status_name string, status_at timestamp_ntz"
WANT = [("late", "T", at(10), at(12), 2.0), ("open", "T", at(10), None, 90.0), ("silent", "T", at(24), None, 76.0), ("twice", "T", at(10), at(11), 1.0)]


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame([(o, "T", at(0), n) for o, n in ORDERS],
                                 "order_id string, technician_id string, opened_at timestamp_ntz, sla_target_hours int")


def land(spark, events, folder):
    rows = [(str(i), order, name, at(hour)) for i, (order, name, hour) in enumerate(events)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_any_arrival_order_ends_the_same(spark, orders, scratch_dir, seed):
    events = EVENTS + EVENTS[:4]
    random.Random(seed).shuffle(events)
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (events[:5], events[5:6], events[6:]):
        land(spark, part, f"{scratch_dir}/in")
        track_sla_alarms(spark, f"{scratch_dir}/in", schema, orders, f"{scratch_dir}/sla", f"{scratch_dir}/ck")
    assert sorted(map(tuple, read_sla_alarms(spark, f"{scratch_dir}/sla").collect())) == WANT


def test_alarms_come_at_once_and_go_with_late_events(spark, orders, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    seen = []
    for events in ([("open", "created", 9)], [("open", "in_repair", 11)], [("in time", "delivered", 10)], [("late", "delivered", 12)], [("x", "created", 10)]):
        land(spark, events, f"{scratch_dir}/in")
        track_sla_alarms(spark, f"{scratch_dir}/in", schema, orders, f"{scratch_dir}/sla", f"{scratch_dir}/ck")
        seen.append({r.order_id: r.hours_late for r in read_sla_alarms(spark, f"{scratch_dir}/sla").collect()})
    first = {"in time": 1.0, "late": 1.0, "open": 1.0, "twice": 1.0}
    later = {"late": 1.0, "open": 1.0, "twice": 1.0}
    assert seen == [{}, first, later, {"late": 2.0, "open": 2.0, "twice": 2.0}, {"late": 2.0, "open": 2.0, "twice": 2.0}]
