"""Reports for managers: monthly headline figures, leaking accounts, recall results, backlog over time, bottlenecks.

Every report reduces its fact tables to the report's own grain before it joins them, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import BACKLOG_STATUSES, is_backlog, micros_between, month_start
from repairlens.functions.timecalc import MICROS_PER_HOUR
from repairlens.operators.costs import linked_order_costs
from repairlens.operators.sequence import dense_rank_within_key
from repairlens.operators.status_log import latest_event_time, status_intervals

MONEY = "decimal(28,2)"


def _total(value: Column) -> Column:
    """Sum that skips nulls and is 0 where there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def _percent(part: Column, whole: Column) -> Column:
    """Percentage in exact decimals, rounded half away from zero; null when the divisor is 0."""
    exact = F.lit(100).cast("decimal(3,0)") * part.cast(MONEY) / F.nullif(whole.cast(MONEY), F.lit(0))
    return F.round(exact, 2).cast("double")


def executive_kpis(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Demand, quote approval, revenue, cost, margin, SLA attainment and blocked value per month and service line.

    Orders count in the month of the event a figure is about: opening, quote or close. Each order is therefore repeated
    for its events, and one aggregation gives all figures.
    """
    priced = orders.join(linked_order_costs(costs), "order_id", "left")
    event = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), month_start(at).alias("month")) for kind, at in (
        ("opened", "opened_at"), ("quoted", "quoted_at"), ("closed", "closed_at"))]))
    dated = priced.withColumn("_event", event).select("*", "_event.*").filter(F.col("month").isNotNull())
    opened, quoted, closed = (F.col("kind") == kind for kind in ("opened", "quoted", "closed"))
    hours = F.round(micros_between("opened_at", "closed_at") / F.lit(float(MICROS_PER_HOUR)), 2)
    summed = dated.groupBy("month", "service_line").agg(
        F.count_if(opened).alias("opened_orders"),
        _total(F.when(opened & is_backlog("order_status"), F.col("approved_revenue"))).alias("blocked_value"),
        F.count_if(quoted).alias("quoted_orders"),
        F.count_if(quoted & F.col("approved_at").isNotNull()).alias("_approved"),
        F.count_if(closed).alias("closed_orders"),
        _total(F.when(closed, F.col("approved_revenue"))).alias("revenue"),
        _total(F.when(closed, F.col("linked_cost"))).alias("linked_cost"),
        F.count_if(closed & (hours <= F.col("sla_target_hours"))).alias("_in_time"),
    )
    return summed.select(
        "month", "service_line", "opened_orders", "blocked_value", "quoted_orders",
        _percent(F.col("_approved"), F.col("quoted_orders")).alias("quote_approval_pct"),
        "closed_orders", "revenue", "linked_cost",
        _percent(F.col("revenue") - F.col("linked_cost"), F.col("revenue")).alias("gross_margin_pct"),
        _percent(F.col("_in_time"), F.col("closed_orders")).alias("sla_attainment_pct"),
    )


def account_leakage_report(companies: DataFrame, orders: DataFrame, costs: DataFrame, history: DataFrame,
                           stalled_hours: int = 72) -> DataFrame:
    """Accounts ranked by the value of stalled orders and of costs that belong to no order."""
    age = micros_between("opened_at", "as_of")
    stalled = is_backlog("order_status") & (age > F.lit(stalled_hours * MICROS_PER_HOUR))
    worked = orders.crossJoin(F.broadcast(latest_event_time(history))).groupBy("company_id").agg(  # one row
        F.count_if(stalled).alias("stalled_orders"),
        _total(F.when(stalled, F.col("approved_revenue"))).alias("stalled_value"),
        _total(F.when(F.col("closed_at").isNotNull(), F.col("approved_revenue"))).alias("revenue"),
    )
    spent = costs.filter(F.col("linked_status") == "unlinked").groupBy("company_id").agg(
        _total(F.col("cost_amount")).alias("unlinked_cost"))
    joined = companies.select("company_id", "company_name", "contract_status").join(worked, "company_id", "left").join(
        spent, "company_id", "left").fillna(0)
    leaked = joined.withColumn("leakage", (F.col("stalled_value") + F.col("unlinked_cost")).cast("decimal(29,2)"))
    ranked = dense_rank_within_key(leaked, [], [("leakage", True)], name="leakage_rank")
    return ranked.select(
        "company_id", "company_name", "contract_status", "stalled_orders", "stalled_value", "unlinked_cost", "revenue",
        "leakage", _percent(F.col("leakage"), F.col("revenue")).alias("leakage_pct"), "leakage_rank")


def recall_recovery(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and channel: recall contacts, how many brought an order, and the revenue of these orders.

    An order is credited to the customer's last recall contact before it was opened. Contacts and orders of a customer are
    put in one line of time, where an order at the very minute of a contact comes first.
    """
    recalls = contacts.filter(F.col("contact_type") == "recall_campaign").select(
        "contact_id", "customer_id", "contact_channel", "contact_at").distinct()
    none = F.lit(None).cast("string")
    line = recalls.select("customer_id", F.col("contact_at").alias("at"), F.lit(1).alias("kind"), "contact_id",
                          none.alias("order_id"), F.lit(None).cast("decimal(18,2)").alias("approved_revenue")).unionByName(
        orders.select("customer_id", F.col("opened_at").alias("at"), F.lit(0).alias("kind"), none.alias("contact_id"),
                      "order_id", "approved_revenue"))
    before = Window.partitionBy("customer_id").orderBy("at", "kind", "contact_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (
        line.withColumn("contact_id", F.last("contact_id", ignorenulls=True).over(before))
        .filter(F.col("order_id").isNotNull() & F.col("contact_id").isNotNull())
        .groupBy("contact_id").agg(F.count(F.lit(1)).alias("_orders"), _total(F.col("approved_revenue")).alias("_revenue"))
    )
    per_contact = recalls.join(credited, "contact_id", "left")
    return per_contact.groupBy(month_start("contact_at").alias("contact_month"), "contact_channel").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("_orders").alias("recovered_contacts"),
        _percent(F.count("_orders"), F.count(F.lit(1))).alias("recovery_pct"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("recovered_orders"),
        _total(F.col("_revenue")).alias("recovered_revenue"),
    )


def daily_backlog_stock(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders in each backlog status at the end of every day, and their value.

    An event adds its order to a status on its day and takes it out on the day of the order's next event. These changes
    are summed per day first; the running totals then go over days, not orders.
    """
    known = history.join(orders.select("order_id"), "order_id", "left_semi")
    values = orders.select("order_id", F.coalesce("approved_revenue", F.lit(0)).alias("value"))
    spells = status_intervals(known).filter(is_backlog("status_name")).join(values, "order_id")
    change = F.explode(F.array(
        F.struct(F.to_date("status_at").alias("day"), F.lit(1).alias("by")),
        F.struct(F.to_date("next_status_at").alias("day"), F.lit(-1).alias("by"))))
    changes = spells.withColumn("_change", change).groupBy("_change.day", "status_name").agg(
        F.sum("_change.by").alias("orders"), F.sum(F.col("value") * F.col("_change.by")).alias("blocked_value"))
    span = known.agg(F.to_date(F.min("status_at")).alias("first"), F.to_date(F.max("status_at")).alias("last"))
    days = span.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*map(F.lit, BACKLOG_STATUSES))).alias("status_name"))
    so_far = Window.partitionBy("status_name").orderBy("day")  # one row per calendar day
    running = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("orders", "blocked_value")}
    return days.join(changes, ["day", "status_name"], "left").select(
        "day", "status_name", running["orders"].alias("orders"), running["blocked_value"].cast(MONEY).alias("blocked_value"))


def status_transition_times(history: DataFrame, orders: DataFrame) -> DataFrame:
    """How often orders of a service line move from one status to the next, and how long they wait before it."""
    moves = status_intervals(history).filter(F.col("next_status_at").isNotNull())
    lines = moves.join(orders.select("order_id", "service_line"), "order_id", "left")
    exact = "percentile_disc({}) WITHIN GROUP (ORDER BY hours)"
    return lines.groupBy("service_line", F.col("status_name").alias("from_status"),
                         F.col("next_status_name").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        (F.sum("micros") / F.count(F.lit(1)) / F.lit(float(MICROS_PER_HOUR))).alias("avg_hours"),
        F.expr(exact.format("0.5")).alias("median_hours"),
        F.expr(exact.format("0.9")).alias("p90_hours"),
    )


def backlog_aging_buckets(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Backlog orders and their value per status and age in days."""
    age, day = micros_between("opened_at", "as_of"), 24 * MICROS_PER_HOUR
    bucket = (F.when(age <= F.lit(3 * day), "0-3").when(age <= F.lit(7 * day), "3-7")
              .when(age <= F.lit(30 * day), "7-30").otherwise("30+"))
    backlog = orders.filter(is_backlog("order_status")).crossJoin(F.broadcast(latest_event_time(history)))  # one row
    return backlog.groupBy("order_status", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("orders"), _total(F.col("approved_revenue")).alias("blocked_value"))


def quote_approval_rate(orders: DataFrame, companies: DataFrame) -> DataFrame:
    """Quoted, approved and pending orders per account and month of the quote."""
    quoted = orders.filter(F.col("quoted_at").isNotNull()).groupBy(
        "company_id", month_start("quoted_at").alias("quote_month")).agg(
        F.count(F.lit(1)).alias("quoted_orders"),
        F.count("approved_at").alias("approved_orders"),
        F.count_if(F.col("order_status") == "quote_sent").alias("pending_orders"),
    )
    return quoted.join(companies.select("company_id", "company_name"), "company_id", "left").select(
        "company_id", "company_name", "quote_month", "quoted_orders", "approved_orders", "pending_orders",
        _percent(F.col("approved_orders"), F.col("quoted_orders")).alias("approval_rate_pct"))


#: Columns of each level of the margin totals.
MARGIN_LEVELS = {
    "total": [], "month": ["month"], "region": ["region"], "service_line": ["service_line"],
    "account": ["region", "company_id"], "detail": ["month", "region", "company_id", "service_line"],
}


def margin_totals(orders: DataFrame, costs: DataFrame, companies: DataFrame) -> DataFrame:
    """Closed orders, customers, revenue, linked cost and margin at every level, in one pass.

    Columns outside a row's level are null, and null values within it are a group of their own.
    """
    columns = MARGIN_LEVELS["detail"]
    closed = orders.filter(F.col("closed_at").isNotNull()).join(linked_order_costs(costs).select("order_id", "linked_cost"), "order_id", "left")
    # Totals per customer first, so that fewer rows are repeated for the levels.
    lines = closed.groupBy("company_id", "service_line", month_start("closed_at").alias("month"), "customer_id").agg(
        F.count("*").alias("orders"), F.sum("approved_revenue").alias("revenue"), F.sum("linked_cost").alias("linked_cost"),
    ).join(companies.select("company_id", "region"), "company_id", "left")
    # grouping_id has a bit for each column that a level leaves out, the first column's being the highest.
    ids = {sum(1 << (3 - k) for k, c in enumerate(columns) if c not in level): name for name, level in MARGIN_LEVELS.items()}
    level = F.element_at(F.create_map(*(F.lit(x) for pair in ids.items() for x in pair)), F.grouping_id().cast("int"))
    sets = [[F.col(c) for c in level_columns] for level_columns in MARGIN_LEVELS.values()]
    totals = lines.groupingSets(sets, *columns).agg(
        level.alias("level"), F.sum("orders").alias("closed_orders"), F.count_distinct("customer_id").alias("customers"),
        _total(F.col("revenue")).alias("revenue"), _total(F.col("linked_cost")).alias("linked_cost"))
    margin = 100.0 * (F.col("revenue") - F.col("linked_cost")).cast("double") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0))
    return totals.select("level", *columns, "closed_orders", "customers", "revenue", "linked_cost", margin.alias("margin_pct"))
