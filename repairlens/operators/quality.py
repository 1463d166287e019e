"""Data-quality checks run before the reports: profiles, orphans, duplicates, consistency."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.operators.status_log import distinct_events, latest_event

# Foreign keys of the model: (table, column) -> (parent table, parent key).
FOREIGN_KEYS = (
    ("dim_customer", "company_id", "dim_company", "company_id"),
    ("fact_service_order", "customer_id", "dim_customer", "customer_id"),
    ("fact_service_order", "company_id", "dim_company", "company_id"),
    ("fact_service_order", "technician_id", "dim_technician", "technician_id"),
    ("fact_order_status_history", "order_id", "fact_service_order", "order_id"),
    ("fact_cost_entry", "order_id", "fact_service_order", "order_id"),
    ("fact_cost_entry", "company_id", "dim_company", "company_id"),
    ("fact_customer_contact", "company_id", "dim_company", "company_id"),
    ("fact_customer_contact", "customer_id", "dim_customer", "customer_id"),
)
# Parent tables that grow with the business.
GROWING_PARENTS = ("dim_customer", "fact_service_order")


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: row count, null and distinct first-column ids, and exact repeated rows."""
    first = F.col(df.columns[0])
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))  # equal rows once, in one pass over the table
    return counted.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(first.isNull(), F.col("_copies"))), F.lit(0)).alias("null_ids"),
        F.count_distinct(first).alias("distinct_ids"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("exact_repeats"),
    ).select(F.lit(name).alias("table_name"), "rows", "null_ids", "distinct_ids", "exact_repeats")


def model_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile of every table, one row each."""
    return reduce(DataFrame.unionByName, [table_profile(n, df) for n, df in tables.items()])


def orphan_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row whose non-null foreign key matches no row of the parent table.

    Each reference is a left anti join, so the parent keys are shuffled once
    and no row fans out; exact repeated child rows report once.  Keys of large
    parents are hashed, so that a task holds its share of them and not its
    share of the child rows, which are many more and would have to be sorted.
    """
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        rows = tables[child]
        keys = tables[parent].select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
        if parent in GROWING_PARENTS:
            keys = keys.hint("shuffle_hash")
        orphans = (
            rows.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.col(rows.columns[0]).cast("string").alias("row_id"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("missing_value"),
            )
        )
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts).distinct()


def status_history_dedup(history: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log without re-sent duplicates, split into known orders and a quarantine.

    Returns ``(clean, quarantine)``: distinct events of orders in the order
    table, and distinct events of unknown orders.
    """
    events = distinct_events(history)
    known = orders.select("order_id")
    cols = ["status_id", "order_id", "status_name", "status_at"]
    return (events.join(known, "order_id", "left_semi").select(*cols),
            events.join(known, "order_id", "left_anti").select(*cols))


def status_consistency_check(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders whose status disagrees with their last logged event, or that have no log."""
    last = latest_event(history).select(
        "order_id", F.col("current_status").alias("last_event_status"), F.col("status_since").alias("last_event_at"))
    joined = orders.select("order_id", "order_status").join(last, "order_id", "left")
    issue = (
        F.when(F.col("last_event_status").isNull(), F.lit("no_history"))
        .when(F.col("last_event_status") != F.col("order_status"), F.lit("differs"))
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "order_id", "order_status", "last_event_status", "last_event_at", "issue")
