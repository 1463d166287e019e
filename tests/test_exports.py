"""Exports written and read back, and the tables that jobs publish."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from repairlens import jobs
from repairlens.operators.export import MissingColumnsError, export_value_parsing
from repairlens.operators.follow_ups import schedule_follow_ups
from repairlens.operators.milestones import milestones_to_status_events
from repairlens.sources.exports import display_header, flatten_orders, load_order_exports
from repairlens.sources.tables import ModelTables

REQUIRED = ("order_id,customer_name,phone_number,company_name,service_line,device_type,current_status,opened_at,closed_at,"
            "quoted_amount_brl,approved_revenue_brl,technician_name,city,sla_target_hours")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_flat_export_reads_back(spark, data_root):
    t = ModelTables(spark, os.path.join(data_root, "odd"))
    flat = flatten_orders(t.orders, t.customers, t.companies, t.technicians)
    assert [display_header(c) for c in flat.columns][-5:] == [
        "Quoted Amount (BRL)", "Approved Revenue (BRL)", "Technician Name", "City", "SLA Target Hours"]
    number = F.monotonically_increasing_id()
    parsed = export_value_parsing(flat.withColumn("export_seq", number).withColumn("export_file", F.lit("x")))
    minute = lambda c: F.date_trunc("minute", c).cast("timestamp_ntz")
    want = t.orders.select(minute("opened_at"), minute("closed_at"), *[F.col(c).cast("double") for c in (
        "quoted_amount", "approved_revenue", "sla_target_hours")])
    assert rows(parsed.drop("export_seq")) == rows(want)


def test_csv_exports_load_with_their_position(spark, scratch_dir):
    # Made-up files: other column order and header style, quotes, a line break, outer spaces, repeated records.
    os.makedirs(f"{scratch_dir}/in/week 1+")
    names = REQUIRED.split(",")
    with open(f"{scratch_dir}/in/week 1+/a.csv", "w") as out:
        out.write(REQUIRED + ",notes\n" + 'SO1, Ana ,,"x, ""y""",,,,,,,,,,48,"two\nlines"\n' + "SO2" + "," * 13 + ",NA\n" * 1 + "SO2" + "," * 13 + ",NA\n")
    with open(f"{scratch_dir}/in/b.csv", "w") as out:
        out.write(",".join(n.replace("_", " ").upper() for n in reversed(names)) + "\n" + "," * 13 + "SO3\n")
    got = {(r.export_file, r.row_no): r for r in load_order_exports(spark, f"{scratch_dir}/in").collect()}
    assert sorted(got) == [("b.csv", 1), ("week 1+/a.csv", 1), ("week 1+/a.csv", 2), ("week 1+/a.csv", 3)]
    first = got["week 1+/a.csv", 1]
    assert (first.customer_name, first.phone_number, first.company_name, first.notes) == (" Ana ", None, 'x, "y"', "two\nlines")
    assert got["b.csv", 1].order_id == "SO3" and got["week 1+/a.csv", 3].notes == "NA"
    with open(f"{scratch_dir}/in/c.csv", "w") as out:
        out.write("order_id\nSO4\n")
    with pytest.raises(MissingColumnsError, match="approved_revenue_brl, city, closed_at"):
        load_order_exports(spark, f"{scratch_dir}/in")


def test_a_large_file_is_read_in_ranges(spark, scratch_dir):
    # Made-up records whose notes hold line breaks, quotes, empty lines and text that looks like records.
    rng = random.Random(7)
    notes = ["", "plain", "two\nlines", 'say ""hi""\n\n""', "\n\n\n", "SO9,,,\nSO8,,,", "a\r\nb", "x" * 300 + "\n" + "y" * 300, "é\n🙂"]
    picked = [rng.choice(notes) for _ in range(400)]
    os.makedirs(f"{scratch_dir}/in")
    for name, end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        with open(f"{scratch_dir}/in/{name}", "w", newline="") as out:
            out.write(REQUIRED + ",notes" + end)
            for i, note in enumerate(picked):
                out.write(f'SO{i}' + "," * 14 + (f'"{note}"' if note else "") + end + (end if i % 50 == 0 else ""))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for some in ("700", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", some)
            assert spark.read.text(f"{scratch_dir}/in").rdd.getNumPartitions() > (20 if some == "700" else 0)
            got = {(r.export_file, r.row_no): (r.order_id, r.notes) for r in load_order_exports(spark, f"{scratch_dir}/in").collect()}
            want = {(name, i): (f"SO{i - 1}", note.replace('""', '"') or None)
                    for name in ("unix.csv", "windows.csv") for i, note in enumerate(picked, 1)}
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize(("job", "table"), [
    ("export_row_validation", "export_row_validation"), ("status_history_dedup", "order_status_history"),
    ("silver_service_orders", "silver_service_orders"), ("gold_daily_operations_kpis", "gold_daily_operations_kpis")])
def test_jobs_publish_their_table_again_and_again(spark, data_root, job, table):
    for _ in range(2):
        got = rows(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001")).drop("ingested_at"))
        assert got and got == rows(spark.table(f"service_ops.{table}").drop("ingested_at"))


def test_milestones_become_events_in_time_order(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    orders = spark.createDataFrame(
        [("A", at(1), at(3), at(2), None, at(9), "cancelled"), ("B", at(1), None, None, None, None, "in_repair")],
        "order_id string, opened_at timestamp_ntz, first_response_at timestamp_ntz, quoted_at timestamp_ntz,"
        "approved_at timestamp_ntz, closed_at timestamp_ntz, order_status string")
    assert rows(milestones_to_status_events(orders)) == [
        ("A", 1, "created", at(1)), ("A", 2, "quote_sent", at(2)), ("A", 3, "diagnosis_started", at(3)),
        ("A", 4, "cancelled", at(9)), ("B", 1, "created", at(1))]


def test_every_due_customer_gets_a_contact(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    orders = spark.createDataFrame([
        ("new", "SO1", "CO1", day(90), day(91), day(91), day(95), "delivered"),
        ("idle", "SO2", "CO1", day(1), day(2), day(2), day(5), "delivered"),
        ("quoted", "SO3", "CO1", day(97), day(98), None, None, "quote_sent"),
        ("firm", "SO4", "CO2", day(50), day(51), day(52), day(60), "delivered"),
        ("firm", "SO5", "CO2", day(70), day(71), day(72), day(130), "delivered"),
        ("later", "SO6", "CO1", day(101), day(102), day(102), day(103), "delivered"),
    ], "customer_id string, order_id string, company_id string, opened_at timestamp_ntz, quoted_at timestamp_ntz,"
       "approved_at timestamp_ntz, closed_at timestamp_ntz, order_status string")
    customers = spark.createDataFrame([(c, "CO1", "B2B" if c == "firm" else "Retail") for c in ("new", "idle", "quoted", "firm", "later")],
                                      "customer_id string, company_id string, customer_type string")
    today = day(100).date()
    got = {(r.customer_id, r.contact_type): (r.planned_on, r.order_id) for r in schedule_follow_ups(customers, orders, today).collect()}
    assert got == {
        ("new", "satisfaction_check"): (day(102).date(), "SO1"),
        ("idle", "recall_campaign"): (today, "SO2"),
        ("quoted", "quote_follow_up"): (day(101).date(), "SO3"),
        ("firm", "b2b_account_review"): (day(150).date(), "SO4"),
    }
