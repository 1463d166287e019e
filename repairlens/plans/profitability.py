"""Profitability after overhead: margins per account, service line and month.

Linked ledger lines are charged to their order; unlinked purchases form a
monthly overhead pool per account that is spread over the account's service
lines by revenue share.  Costs are aggregated before any join, so orders
never fan out, and every window runs over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import month_start
from repairlens.operators.allocation import allocate_pro_rata
from repairlens.operators.costs import company_monthly_unlinked_costs, linked_order_costs
from repairlens.operators.sequence import dense_rank_within_key
from repairlens.plans.as_of import profitability_as_of

MARGIN_COLUMNS = [
    "company_id", "company_name", "account_type", "region", "service_line", "closed_month",
    "closed_orders", "recognized_revenue", "linked_cost_amount", "allocated_unlinked_cost",
    "net_profit_after_unlinked", "net_margin_pct", "negative_margin_orders", "avg_ticket",
    "margin_delta_vs_previous_month",
]


def _round2(c):
    return F.round(c, 2).cast("double")


def window_start(orders: DataFrame, months: int = 6) -> DataFrame:
    """One row: first day of the as-of month minus ``months - 1`` months."""
    return profitability_as_of(orders).select(
        F.add_months(F.trunc("as_of", "month"), 1 - months).alias("window_start")
    )


def active_companies(companies: DataFrame) -> DataFrame:
    return companies.filter(F.col("contract_status") == "active")


def _order_costs(orders: DataFrame, costs: DataFrame) -> DataFrame:
    per_order = linked_order_costs(costs).select("order_id", "linked_cost")
    return orders.join(per_order, "order_id", "left").withColumn(
        "order_cost", F.coalesce(F.col("linked_cost"), F.lit(0).cast("decimal(28,2)"))
    )


def monthly_allocated_margins(orders: DataFrame, costs: DataFrame, companies: DataFrame,
                              months: int = 6) -> DataFrame:
    """Margin per active account, service line and closing month over the trailing window.

    Orders closed from the first day of the as-of month minus ``months - 1``
    months on (no upper bound) are charged their linked cost (any date) and
    aggregated per company, line and month.  Each company-month overhead pool
    is spread over the month's lines by revenue.  Net profit, margin and the
    allocation are rounded to cents only at the end; the month-over-month
    delta compares rounded margins.
    """
    start = window_start(orders, months)
    recent = (
        orders.filter(F.col("closed_at").isNotNull())
        .select("order_id", "company_id", "service_line", "closed_at", "approved_revenue")
        .crossJoin(F.broadcast(start))  # one row
        .filter(F.to_date("closed_at") >= F.col("window_start"))
        .drop("window_start")
        .join(active_companies(companies).select("company_id"), "company_id", "left_semi")
    )
    costed = _order_costs(recent, costs)
    profit = F.col("approved_revenue") - F.col("order_cost")
    lines = costed.groupBy("company_id", "service_line", month_start("closed_at").alias("closed_month")).agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.sum("approved_revenue").alias("recognized_revenue"),
        F.sum("order_cost").alias("linked_cost_amount"),
        F.count_if(profit < 0).alias("negative_margin_orders"),
        F.avg("approved_revenue").alias("_avg_revenue"),
    )
    pools = company_monthly_unlinked_costs(costs).withColumnRenamed("cost_month", "closed_month")
    allocated = allocate_pro_rata(lines, pools, ["company_id", "closed_month"], "recognized_revenue",
                                  "unlinked_cost", out="_allocated")
    net = F.col("recognized_revenue") - F.col("linked_cost_amount") - F.col("_allocated")
    scored = allocated.withColumn("_net", net).withColumn(
        "_margin", F.try_divide(F.lit(100) * F.col("_net"), F.col("recognized_revenue"))
    )
    # Rounded margins stay decimal so the month-over-month delta is exact.
    rounded_margin = F.round(F.col("_margin"), 2)
    prev = F.lag(rounded_margin).over(Window.partitionBy("company_id", "service_line").orderBy("closed_month"))
    delta = F.coalesce((rounded_margin - prev).cast("double"), F.lit(0.0))
    info = companies.select("company_id", "company_name", "account_type", "region")
    return (
        scored.select(
            "company_id", "service_line", "closed_month", "closed_orders",
            F.col("recognized_revenue").cast("double").alias("recognized_revenue"),
            F.col("linked_cost_amount").cast("double").alias("linked_cost_amount"),
            _round2(F.col("_allocated")).alias("allocated_unlinked_cost"),
            _round2(F.col("_net")).alias("net_profit_after_unlinked"),
            rounded_margin.cast("double").alias("net_margin_pct"),
            "negative_margin_orders",
            _round2(F.col("_avg_revenue")).alias("avg_ticket"),
            delta.cast("double").alias("margin_delta_vs_previous_month"),
        )
        .join(info, "company_id", "left")
        .select(*MARGIN_COLUMNS)
    )


def profitability_report(orders: DataFrame, costs: DataFrame, companies: DataFrame,
                         months: int = 6) -> DataFrame:
    """Latest month per active account and service line, ranked by net profit.

    Each (company, line) keeps its own latest month, so rows may show
    different months.  ``profitability_rank`` is a dense rank by net profit,
    then revenue, both descending with nulls last.  Rows come sorted by rank,
    company name and line.
    """
    margins = monthly_allocated_margins(orders, costs, companies, months)
    # A window over aggregated rows; a null service line is its own group.
    newest = F.max("closed_month").over(Window.partitionBy("company_id", "service_line"))
    kept = margins.withColumn("_newest", newest).filter(F.col("closed_month") == F.col("_newest")).drop("_newest")
    ranked = dense_rank_within_key(
        kept, [], [("net_profit_after_unlinked", True), ("recognized_revenue", True)], name="profitability_rank"
    )
    return ranked.select(*MARGIN_COLUMNS, "profitability_rank").orderBy(
        "profitability_rank", "company_name", F.col("service_line").asc_nulls_last()
    )


def unallocated_overhead_pools(orders: DataFrame, costs: DataFrame, companies: DataFrame,
                               months: int = 6) -> DataFrame:
    """Overhead pools in the margin window that the monthly report never allocates.

    Reason, first match: the company is unknown, its contract is not active,
    it closed no order that month, or that month's revenue sums to 0 or null.
    Together with the allocated amounts of :func:`monthly_allocated_margins`
    these pools add up to all overhead from the window start on.
    """
    start = window_start(orders, months)
    pools = (
        company_monthly_unlinked_costs(costs)
        .crossJoin(F.broadcast(start))  # one row
        .filter(F.col("cost_month") >= F.col("window_start"))
        .select("company_id", "cost_month", "unlinked_cost")
    )
    monthly = (
        orders.filter(F.col("closed_at").isNotNull())
        .groupBy("company_id", month_start("closed_at").alias("cost_month"))
        .agg(F.count(F.lit(1)).alias("_closed"), F.sum("approved_revenue").alias("_revenue"))
    )
    status = companies.select("company_id", F.col("contract_status"), F.lit(True).alias("_known"))
    joined = pools.join(status, "company_id", "left").join(monthly, ["company_id", "cost_month"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_company"))
        .when(F.coalesce(F.col("contract_status") != "active", F.lit(True)), F.lit("inactive_company"))
        .when(F.col("_closed").isNull(), F.lit("no_closed_orders"))
        .when(F.coalesce(F.col("_revenue") == 0, F.lit(True)), F.lit("zero_revenue"))
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "company_id", "cost_month", "unlinked_cost", "reason"
    )


def _whole_period_lines(orders: DataFrame, costs: DataFrame, companies: DataFrame) -> DataFrame:
    """Per active company and line over all time: revenue, linked cost and allocated overhead."""
    closed = (
        orders.filter(F.col("closed_at").isNotNull())
        .select("order_id", "company_id", "service_line", "approved_revenue")
        .join(active_companies(companies).select("company_id"), "company_id", "left_semi")
    )
    costed = _order_costs(closed, costs)
    lines = costed.groupBy("company_id", "service_line").agg(
        F.sum("approved_revenue").alias("revenue"), F.sum("order_cost").alias("linked_cost")
    )
    pools = (
        costs.filter(F.col("linked_status") == "unlinked")
        .groupBy("company_id")
        .agg(F.sum("cost_amount").alias("pool"))
    )
    return allocate_pro_rata(lines, pools, ["company_id"], "revenue", "pool", out="allocated")


def unlinked_cost_leakage_share(orders: DataFrame, costs: DataFrame, companies: DataFrame) -> DataFrame:
    """Each service line's share of overhead when each account's whole-period pool follows revenue."""
    lines = _whole_period_lines(orders, costs, companies)
    per_line = lines.groupBy("service_line").agg(F.sum("allocated").alias("_line_total"))
    grand = F.sum("_line_total").over(Window.partitionBy())  # one row per service line
    return per_line.select(
        "service_line",
        _round2(F.col("_line_total")).alias("allocated_cost"),
        _round2(F.try_divide(F.lit(100) * F.col("_line_total"), grand)).alias("share_pct"),
    )


def weakest_margins(orders: DataFrame, costs: DataFrame, companies: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` account and line pairs with the lowest whole-period net margin.

    Net profit is revenue minus linked cost minus the whole-period overhead
    allocated by revenue.  A pair has no margin, and is skipped, if its own revenue
    or its company's sums to 0 or is missing.  Ties break on
    company id, then line.  ``orderBy().limit(k)`` runs as a distributed top-k.
    """
    lines = _whole_period_lines(orders, costs, companies)
    net = F.col("revenue") - F.col("linked_cost") - F.coalesce(F.col("allocated"), F.lit(0))
    of_company = F.sum("revenue").over(Window.partitionBy("company_id"))  # one row per service line
    scored = lines.withColumn("_net", net).withColumn(
        "_margin",
        F.when((F.col("revenue") != 0) & (of_company != 0), F.lit(100) * F.col("_net") / F.col("revenue")),
    )
    top = (
        scored.filter(F.col("_margin").isNotNull())
        .orderBy(F.col("_margin").asc(), F.col("company_id").asc(), F.col("service_line").asc_nulls_last())
        .limit(k)
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("_margin").asc(), F.col("company_id").asc(), F.col("service_line").asc_nulls_last())
    )  # at most k rows
    return top.join(companies.select("company_id", "company_name"), "company_id", "left").select(
        rank.cast("int").alias("rank_no"),
        "company_id",
        "company_name",
        "service_line",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("_net").cast("double").alias("net_profit"),
        _round2(F.col("_margin")).alias("net_margin_pct"),
    )
