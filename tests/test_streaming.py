"""Streaming jobs over files that land in two drops, with a stop and restart in between."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repairlens.operators.export import typed_export
from repairlens.operators.customers import latest_customer_contact
from repairlens.operators.costs import company_monthly_unlinked_costs
from repairlens.sources.tables import read_table
from repairlens.streaming import event_streams, export_stream
from repairlens.operators.status_log import latest_event
from repairlens.streaming.versions import KeyedTable


def land(df, order_col, landing, first_half):
    pos = F.regexp_extract(F.col(order_col).cast("string"), r"(\d+)$", 1).cast("bigint")
    mid = df.agg(F.expr(f"percentile_approx(cast(regexp_extract(cast({order_col} as string), '(\\\\d+)$', 1) as bigint), 0.5)")).first()[0]
    part = df.filter(pos <= mid) if first_half else df.filter(pos > mid)
    part.coalesce(2).write.mode("append").parquet(landing)


def rows(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_pools_and_contacts_survive_restart(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    costs = read_table(spark, data, "fact_cost_entry")
    contacts = read_table(spark, data, "fact_customer_contact")
    for first in (True, False):
        land(costs, "cost_id", f"{scratch_dir}/costs", first)
        event_streams.track_overhead_pools(spark, f"{scratch_dir}/costs", costs.schema, f"{scratch_dir}/pools",
                                           f"{scratch_dir}/ck-pools")
        land(contacts, "contact_id", f"{scratch_dir}/contacts", first)
        event_streams.track_latest_contact(spark, f"{scratch_dir}/contacts", contacts.schema,
                                           f"{scratch_dir}/latest", f"{scratch_dir}/ck-latest")
    # A rerun with nothing new changes nothing.
    event_streams.track_overhead_pools(spark, f"{scratch_dir}/costs", costs.schema, f"{scratch_dir}/pools",
                                       f"{scratch_dir}/ck-pools")
    pools = event_streams.read_pools(spark, f"{scratch_dir}/pools")
    cols = ["company_id", "cost_month", "unlinked_cost", "entries"]
    assert rows(pools, cols) == rows(company_monthly_unlinked_costs(costs), cols)
    latest = event_streams.read_latest_contact(spark, f"{scratch_dir}/latest")
    cols = ["customer_id", "contact_id", "contact_type", "contact_at"]
    assert rows(latest, cols) == rows(latest_customer_contact(contacts), cols)


def test_status_and_backlog_follow_late_and_repeated_events(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    history, orders = (read_table(spark, data, name) for name in ("fact_order_status_history", "fact_service_order"))
    for first in (True, False):
        land(history, "status_id", f"{scratch_dir}/events", first)
        land(history, "status_id", f"{scratch_dir}/events", True)  # everything early is sent again
        event_streams.track_order_status(spark, f"{scratch_dir}/events", history.schema, f"{scratch_dir}/status",
                                         f"{scratch_dir}/ck", orders=orders, backlog_path=f"{scratch_dir}/backlog")
    last = latest_event(history)
    cols = ["order_id", "current_status", "status_since", "events"]
    assert rows(event_streams.read_order_status(spark, f"{scratch_dir}/status"), cols) == rows(last, cols)
    backlog = last.filter(F.col("current_status").isin("awaiting_part", "in_repair", "ready_for_pickup")).join(orders, "order_id")
    want = backlog.groupBy("technician_id", "service_line").agg(F.count("*").alias("backlog_orders"))
    assert rows(event_streams.read_backlog(spark, f"{scratch_dir}/backlog"), want.columns) == rows(want, want.columns)


def test_a_file_without_a_required_column_stops_the_stream(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "service_orders_raw").limit(5)
    raw.drop("order_id", "city").write.parquet(f"{scratch_dir}/landing")
    with pytest.raises(PySparkException, match="missing required columns: city, order_id"):
        export_stream.ingest_bronze(spark, f"{scratch_dir}/landing", raw.schema, f"{scratch_dir}/bronze", f"{scratch_dir}/ck")


def test_snapshots_and_replays_keep_the_current_rows(spark, scratch_dir):
    table, want = KeyedTable(spark, f"{scratch_dir}/table", ["k"], snapshot_every=3), {}
    assert table.read() is None
    for batch in (0, 1, 2, 2, 3, 4, 5, 6):
        changed = {(batch * 7 + i) % 20: batch for i in range(5)}
        want |= changed
        table.write(spark.createDataFrame([(k, v, k == 3) for k, v in changed.items()], "k int, v int, _deleted boolean"), batch)
        want.pop(3, None)
        assert {r.k: r.v for r in table.read().collect()} == want
    touched = spark.createDataFrame([(1,)], "k int")
    assert {r.k: r.v for r in table.read(touched=touched).collect()}.get(1) == want.get(1)


def noted(rows, seen):
    """The same rows, each counted whenever it is computed."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def test_a_batch_is_cleaned_once(spark, data_root, scratch_dir, monkeypatch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "service_orders_raw").limit(300)
    seen = spark.sparkContext.accumulator(0)
    raw.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    monkeypatch.setattr(export_stream, "typed_export", lambda rows: noted(typed_export(rows), seen))
    export_stream.merge_export(spark, f"{scratch_dir}/landing", raw.schema, "2026-04-15", f"{scratch_dir}/silver",
                               f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint", daily_path=f"{scratch_dir}/daily")
    assert seen.value == 300


def test_all_tasks_share_the_cleaning_of_one_file(spark, data_root, scratch_dir, monkeypatch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "service_orders_raw").limit(300)
    tasks, seen = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    raw.coalesce(1).write.parquet(f"{scratch_dir}/landing")

    def shares(batches):
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            yield batch
        tasks.add(1 if rows else 0)
        seen.add(rows)

    monkeypatch.setattr(export_stream, "typed_export", lambda rows: typed_export(rows.mapInArrow(shares, rows.schema)))
    small = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(small, "1b")  # this file is far too small to be shared out otherwise
    try:
        export_stream.merge_export(spark, f"{scratch_dir}/landing", raw.schema, "2026-04-15", f"{scratch_dir}/silver",
                                   f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.unset(small)
    assert seen.value == 300 and tasks.value > 1
