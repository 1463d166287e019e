"""Every job keeps its columns and types, and reports come in their promised order."""

import os

import pytest

from repairlens import jobs

with open(os.path.join(os.path.dirname(__file__), "job_schemas.txt"), encoding="utf-8") as lines:
    SCHEMAS = dict(line.strip().split(": ", 1) for line in lines)


@pytest.mark.parametrize("name", SCHEMAS)
def test_columns_and_types(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert ", ".join(f"{c} {kind}" for c, kind in df.dtypes) == SCHEMAS[name]


@pytest.mark.parametrize(("name", "key"), [
    ("profitability_report", lambda r: r.profitability_rank),
    ("sla_backlog_scorecard", lambda r: (r.efficiency_rank, r.technician_name)),
    ("gold_daily_operations_kpis", lambda r: r.opened_date),
    ("gold_company_profitability", lambda r: -r.approved_revenue_brl),
    ("weakest_margins", lambda r: r.rank_no),
])
def test_reports_come_in_order(spark, data_root, name, key):
    keys = [key(r) for r in getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).collect()]
    assert keys and keys == sorted(keys)
