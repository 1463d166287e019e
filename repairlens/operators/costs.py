"""Ledger aggregations: linked cost per order, overhead pools, recognised revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.functions import month_start


def linked_order_costs(costs: DataFrame) -> DataFrame:
    """Sum of linked ledger cost per order over all time.

    Keeps entries marked ``linked`` with an order id, whatever their date,
    including ids unknown to the order table and negative credits.
    Columns: ``order_id, linked_cost decimal(28,2), entries``.
    """
    return (
        costs.filter((F.col("linked_status") == "linked") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("cost_amount").alias("linked_cost"), F.count(F.lit(1)).alias("entries"))
    )


def company_monthly_unlinked_costs(costs: DataFrame) -> DataFrame:
    """Overhead pool per company and calendar month of ``recorded_at``.

    Keeps every ``unlinked`` entry, with or without an order id.
    Columns: ``company_id, cost_month, unlinked_cost decimal(28,2), entries``.
    """
    return (
        costs.filter(F.col("linked_status") == "unlinked")
        .groupBy("company_id", month_start("recorded_at").alias("cost_month"))
        .agg(F.sum("cost_amount").alias("unlinked_cost"), F.count(F.lit(1)).alias("entries"))
    )


def company_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Recognised revenue per company and closing month, any status.

    Columns: ``company_id, closed_month, closed_orders, revenue decimal(28,2)``.
    """
    return (
        orders.filter(F.col("closed_at").isNotNull())
        .groupBy("company_id", month_start("closed_at").alias("closed_month"))
        .agg(F.count(F.lit(1)).alias("closed_orders"), F.sum("approved_revenue").alias("revenue"))
    )


def order_gross_profit(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Approved revenue minus linked cost for every order.

    Costs are aggregated per order before the join, so an order never fans out.
    Columns: ``order_id, revenue, linked_cost, gross_profit, is_loss``.
    """
    per_order = linked_order_costs(costs).select("order_id", "linked_cost")
    joined = orders.select("order_id", F.col("approved_revenue").alias("revenue")).join(per_order, "order_id", "left")
    linked = F.coalesce(F.col("linked_cost"), F.lit(0).cast("decimal(28,2)"))
    return joined.select(
        "order_id",
        "revenue",
        linked.alias("linked_cost"),
        (F.col("revenue") - linked).alias("gross_profit"),
        ((F.col("revenue") - linked) < 0).alias("is_loss"),
    )
