"""Export cleaning rules on hand-written rows."""

import datetime as dt

import pytest

from repairlens.operators.export import (
    MissingColumnsError,
    clean_header,
    export_row_validation,
    header_report,
)

FIELDS = ["order_id", "customer_name", "phone_number", "company_name", "service_line", "device_type",
          "current_status", "opened_at", "closed_at", "quoted_amount_brl", "approved_revenue_brl",
          "technician_name", "city", "sla_target_hours", "notes"]


def export(spark, rows):
    schema = "export_seq bigint, export_file string, " + ", ".join(f"{c} string" for c in FIELDS)
    return spark.createDataFrame(rows, schema)


def row(seq, order="SO01", status="delivered", opened="2026-04-01T10:00", closed="2026-04-02T10:00",
        quoted="100.00", approved="90.00", sla="24", company=" Retail Direct ", name="ana"):
    return (seq, "f1", order, name, "(40) 9000-0000", company, "computer repair", "notebook", status,
            opened, closed, quoted, approved, "tec", "city", sla, None)


def test_clean_header():
    assert clean_header(" Quoted Amount (BRL)") == "quoted_amount_brl"
    assert clean_header("__Order ID__") == "order_id"


def test_missing_and_colliding_headers():
    with pytest.raises(MissingColumnsError, match="city, order_id"):
        header_report([c for c in FIELDS if c not in ("order_id", "city")])
    with pytest.raises(MissingColumnsError, match="order_id"):
        header_report(FIELDS + ["Order ID"])
    assert len(header_report(["export_seq", "export_file"] + FIELDS)) == 15


def test_row_validation_reasons_and_keep_last(spark):
    df = export(spark, [
        row(1), row(2),                                  # superseded by 2, 2 kept
        row(3, order="SO02", quoted="-5"),               # negative amount
        row(4, order="SO03", sla="0"),                   # bad SLA
        row(5, order="SO04", opened="TBD"),              # missing opening time
        row(6, order="SO05"), row(7, order="SO05", sla="-48"),  # valid row stays kept
        row(8, order="NA"),                              # null token id
    ])
    got = {r.export_seq: (r.reject_reason, r.kept) for r in export_row_validation(df).collect()}
    assert got == {1: ("superseded", False), 2: (None, True), 3: ("negative_amount", False),
                   4: ("bad_sla", False), 5: ("missing_field", False), 6: (None, True),
                   7: ("bad_sla", False), 8: ("missing_field", False)}
