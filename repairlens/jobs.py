"""Ready-to-run jobs: each takes a session and the folder of model tables.

A job reads the Parquet tables it needs from ``data_dir`` and returns the
result as a DataFrame.  Most jobs compute nothing until the caller writes or
collects it.  Jobs that publish a table or write a folder do so at once and
return what they wrote; global ranks and numbers also take a first pass over
the data.  Parameters that the business sets per run (reference dates,
``k``) take the defaults below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.operators import costs as cost_ops
from repairlens.operators import customers as customer_ops
from repairlens.operators import allocation, derive, follow_ups, milestones, name_matching, quality, working_time
from repairlens.operators import export as export_ops
from repairlens.operators import status_log
from repairlens.plans import as_of, cleaning, management, medallion, profitability, recall, sla
from repairlens.sources import exports
from repairlens.sources.sinks import published_from, replace_table
from repairlens.sources.tables import MODEL_TABLES, ModelTables
from repairlens.workspace import file_state, run_folder

# Default reference date of a cleaning run, and the as-of time used to flag
# model orders (the reference date at 23:59).
DEFAULT_REFERENCE_DATE = dt.date(2026, 4, 15)
DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 23, 59)


def _tables(spark: SparkSession, data_dir: str) -> ModelTables:
    return ModelTables(spark, data_dir)


# Profitability -------------------------------------------------------------

def linked_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_ops.linked_order_costs(_tables(spark, data_dir).costs)


def order_gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cost_ops.order_gross_profit(t.orders, t.costs)


def company_monthly_unlinked_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_ops.company_monthly_unlinked_costs(_tables(spark, data_dir).costs)


def company_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_ops.company_monthly_revenue(_tables(spark, data_dir).orders)


def monthly_allocated_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return profitability.monthly_allocated_margins(t.orders, t.costs, t.companies)


def profitability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return profitability.profitability_report(t.orders, t.costs, t.companies)


def unallocated_overhead_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return profitability.unallocated_overhead_pools(t.orders, t.costs, t.companies)


def unlinked_cost_leakage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return profitability.unlinked_cost_leakage_share(t.orders, t.costs, t.companies)


def weakest_margins(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    t = _tables(spark, data_dir)
    return profitability.weakest_margins(t.orders, t.costs, t.companies, k)


def report_as_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return as_of.report_as_of_dates(t.orders, t.status_history, t.contacts)


def overhead_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return allocation.overhead_postings(t.orders, t.costs)


def margin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.margin_totals(t.orders, t.costs, t.companies)


# Status log and SLA ---------------------------------------------------------


def order_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    iv = status_log.status_intervals(_tables(spark, data_dir).status_history)
    return iv.select("status_id", "order_id", "status_name", "status_at", "next_status_at", "hours")


def order_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_log.time_in_status(status_log.status_intervals(_tables(spark, data_dir).status_history))


def status_dwell_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_log.status_dwell(status_log.status_intervals(_tables(spark, data_dir).status_history))


def order_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_log.event_sequence(_tables(spark, data_dir).status_history)


def assign_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_log.sequential_ids(_tables(spark, data_dir).status_history)


def recent_order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.recent_order_durations(t.orders, t.status_history, t.technicians)


def closed_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.closed_order_kpis(t.orders, t.status_history, t.technicians)


def active_backlog_by_technician(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.active_backlog_by_technician(t.orders, t.status_history, t.technicians)


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.stage_summary(t.orders, t.status_history, t.technicians)


def sla_backlog_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.sla_backlog_scorecard(t.orders, t.status_history, t.technicians)


def working_hours_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return working_time.working_hours_sla(_tables(spark, data_dir).orders)


def backlog_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sla.backlog_by_status(t.orders, t.status_history)


# Management reports ---------------------------------------------------------

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.executive_kpis(t.orders, t.costs)


def account_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.account_leakage_report(t.companies, t.orders, t.costs, t.status_history)


def recall_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.recall_recovery(t.contacts, t.orders)


def daily_backlog_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.daily_backlog_stock(t.status_history, t.orders)


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.status_transition_times(t.status_history, t.orders)


def backlog_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.backlog_aging_buckets(t.orders, t.status_history)


def quote_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return management.quote_approval_rate(t.orders, t.companies)


# Customer recall -------------------------------------------------------------

def customer_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_order_rollup(_tables(spark, data_dir).orders)


def previous_completed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.previous_completed_order(_tables(spark, data_dir).orders)


def repeat_device_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.repeat_device_issues(_tables(spark, data_dir).orders)


def customer_quote_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_quote_and_backlog(_tables(spark, data_dir).orders)


def latest_customer_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.latest_customer_contact(_tables(spark, data_dir).contacts)


def customer_recall_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return recall.customer_recall_snapshot(t.customers, t.companies, t.orders, t.contacts)


def recall_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return recall.recall_scores(customer_recall_snapshot(spark, data_dir))


def recall_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return recall.recall_priority_list(recall_scores(spark, data_dir))


def recall_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return recall.recall_action_summary(recall_scores(spark, data_dir))


def service_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return customer_ops.service_episodes(t.orders, t.costs)


def customers_served_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers of every span of months, answered from the sketches published as ``monthly_customers``."""
    sketches = customer_ops.monthly_customer_sketches(_tables(spark, data_dir).orders)
    return customer_ops.customers_served(replace_table(spark, sketches, "monthly_customers"))


# Export cleaning ---------------------------------------------------------------

def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ops.export_header_check(spark, _tables(spark, data_dir).raw_export)


def export_field_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ops.export_field_cleaning(_tables(spark, data_dir).raw_export)


def export_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return name_matching.export_name_matching(export_ops.export_field_cleaning(t.raw_export), t.companies, t.customers)


def export_value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ops.export_value_parsing(_tables(spark, data_dir).raw_export)


def export_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row's fate; also publishes the rejected rows as ``export_quarantine``."""
    judged = replace_table(spark, export_ops.export_row_validation(_tables(spark, data_dir).raw_export),
                           "export_row_validation")
    replace_table(spark, judged.filter(~F.col("kept")), "export_quarantine")
    return judged


def clean_service_orders(spark: SparkSession, data_dir: str, reference_date: dt.date = DEFAULT_REFERENCE_DATE,
                         output: str | None = None) -> DataFrame:
    """The clean orders, also written as a CSV folder to ``output`` (default: a new folder in the work area)."""
    clean = cleaning.clean_service_orders(_tables(spark, data_dir).raw_export, reference_date)
    rows = replace_table(spark, clean, "clean_service_orders")
    cleaning.write_clean_export(rows, output or run_folder(spark, "clean-export"))
    return cleaning.sort_clean_export(rows)


def flatten_orders(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All orders as flat text, also written as a CSV folder to ``output`` (default: a new folder in the work area)."""
    t = _tables(spark, data_dir)
    flat = exports.flatten_orders(t.orders, t.customers, t.companies, t.technicians)
    exports.write_flat_export(flat, output or run_folder(spark, "flat-orders"))
    return flat


def export_health_summary(spark: SparkSession, data_dir: str,
                          reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    clean = cleaning.clean_service_orders(_tables(spark, data_dir).raw_export, reference_date)
    return cleaning.export_health_summary(clean)


def order_health_flags(spark: SparkSession, data_dir: str, as_of_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    return cleaning.order_health_flags(t.orders, t.companies, as_of_time)


def export_to_model_reconciliation(spark: SparkSession, data_dir: str,
                                   reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    t = _tables(spark, data_dir)
    return cleaning.export_to_model_reconciliation(cleaning.clean_service_orders(t.raw_export, reference_date),
                                                   t.orders)


# Derived tables ------------------------------------------------------------------

def assign_service_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.assign_service_terms(_tables(spark, data_dir).orders)


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return derive.price_orders(t.orders, t.price_list)


def milestones_to_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return milestones.milestones_to_status_events(_tables(spark, data_dir).orders)


def split_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.split_order_costs(_tables(spark, data_dir).orders)


def conditional_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.conditional_charges(_tables(spark, data_dir).orders)


def first_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.first_orders_per_customer(_tables(spark, data_dir).orders)


def schedule_follow_ups(spark: SparkSession, data_dir: str,
                        as_of_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    t = _tables(spark, data_dir)
    return follow_ups.schedule_follow_ups(t.customers, t.orders, as_of_date)


def follow_up_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return follow_ups.plan_within_capacity(follow_ups.due_contacts(t.orders, t.customers))


# Data quality --------------------------------------------------------------------

def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, data_dir)
    return {name: t.table(name) for name in MODEL_TABLES}


def model_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.model_table_profile(_all_tables(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_key_report(_all_tables(spark, data_dir))


def status_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without repeats, published as ``order_status_history``; unknown orders go to ``status_quarantine``."""
    t = _tables(spark, data_dir)
    clean, unknown = quality.status_history_dedup(t.status_history, t.orders)
    replace_table(spark, unknown, "status_quarantine")
    return replace_table(spark, clean, "order_status_history")


def status_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.status_consistency_check(t.orders, t.status_history)


# Medallion -------------------------------------------------------------------------

# Each layer replaces its table and is read back from it.

def bronze_service_orders(spark: SparkSession, data_dir: str,
                          reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    """The cleaned export as text. The file that ``source_file`` names stays as long as this version of the table."""
    file = run_folder(spark, "clean-export")
    clean = cleaning.clean_service_orders(_tables(spark, data_dir).raw_export, reference_date)
    cleaning.write_clean_export(clean, file)
    return replace_table(spark, medallion.bronze_service_orders(spark, file), "bronze_service_orders", sources=[file])


def silver_service_orders(spark: SparkSession, data_dir: str,
                          reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    state = f"{reference_date} {file_state(spark, f'{data_dir}/service_orders_raw.parquet')}"
    bronze = bronze_service_orders(spark, data_dir, reference_date)
    return replace_table(spark, medallion.silver_service_orders(bronze), "silver_service_orders", made_from=state)


def _current_silver(spark: SparkSession, data_dir: str, reference_date: dt.date) -> DataFrame:
    """The published silver table if it was made from the export as it is now and for this date, else a new one."""
    state = f"{reference_date} {file_state(spark, f'{data_dir}/service_orders_raw.parquet')}"
    current = published_from(spark, "service_ops.silver_service_orders", state)
    return silver_service_orders(spark, data_dir, reference_date) if current is None else current


def gold_daily_operations_kpis(spark: SparkSession, data_dir: str,
                               reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    daily = medallion.gold_daily_operations_kpis(_current_silver(spark, data_dir, reference_date))
    return replace_table(spark, daily, "gold_daily_operations_kpis").orderBy("opened_date")


def gold_company_profitability(spark: SparkSession, data_dir: str,
                               reference_date: dt.date = DEFAULT_REFERENCE_DATE) -> DataFrame:
    companies = medallion.gold_company_profitability(_current_silver(spark, data_dir, reference_date))
    return replace_table(spark, companies, "gold_company_profitability").orderBy(
        F.col("approved_revenue_brl").desc_nulls_last())


def medallion_publish(spark: SparkSession, data_dir: str, reference_date: dt.date = DEFAULT_REFERENCE_DATE,
                      namespace: str = "service_ops", table_format: str = "parquet") -> DataFrame:
    folder = run_folder(spark, "medallion")
    return medallion.medallion_publish(
        spark, _tables(spark, data_dir).raw_export, reference_date, namespace,
        clean_csv_path=f"{folder}/clean_export", table_format=table_format,
        namespace_location=f"{folder}/warehouse",
    )
