"""Physical plans stay JVM-side, avoid Cartesian products and push filters into the scan."""

import os
import re

import pytest

from repairlens import jobs
from repairlens.operators.export import typed_export
from repairlens.sources.tables import read_table

PLANNED = ["linked_order_costs", "company_monthly_unlinked_costs", "monthly_allocated_margins",
           "recent_order_durations", "customer_order_rollup", "export_value_parsing", "orphan_key_report",
           "backlog_by_status", "price_orders"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_filters_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.linked_order_costs(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(linked_status), EqualTo(linked_status,linked)" in plan
    assert "ReadSchema: struct<order_id:string,cost_amount:decimal(18,2),linked_status:string>" in plan


def test_cleaning_compiles_to_methods_the_jvm_optimises(spark, data_root, capsys):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "service_orders_raw")
    typed_export(raw).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes of code; the JVM only interprets longer methods


def test_child_rows_are_not_sorted_to_find_orphans(spark, data_root):
    plan = plan_text(jobs.orphan_key_report(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("ShuffledHashJoin [order_id") == 2
    assert plan.count("ShuffledHashJoin [customer_id") == 2
