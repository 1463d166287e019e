"""Customer history features: completed work, repeat visits, rejections, backlog, contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import is_backlog, micros_between
from repairlens.functions.timecalc import MICROS_PER_HOUR
from repairlens.operators.costs import linked_order_costs

REPEAT_WINDOW_DAYS = 90


def completed_orders(orders: DataFrame) -> DataFrame:
    """Closed orders with positive revenue, whatever their status."""
    return orders.filter(F.col("closed_at").isNotNull() & (F.col("approved_revenue") > 0))


def customer_order_rollup(orders: DataFrame) -> DataFrame:
    """Completed-order totals per customer and billing company.

    Columns: ``customer_id, company_id, completed_orders, service_lines_used,
    total_revenue, last_closed_at``.
    """
    return completed_orders(orders).groupBy("customer_id", "company_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_distinct("service_line").alias("service_lines_used"),
        F.sum("approved_revenue").alias("total_revenue"),
        F.max("closed_at").alias("last_closed_at"),
    )


def previous_completed_order(orders: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Each completed order with the customer's preceding completed order's device and close time.

    Completed orders of a customer (across companies) sort by close time,
    then order id.  ``is_repeat`` is true when the device type equals the
    previous one exactly and the close is at most ``days`` x 24 hours later.
    """
    done = completed_orders(orders).select("order_id", "customer_id", "device_type", "closed_at")
    of_customer = Window.partitionBy("customer_id").orderBy("closed_at", "order_id")
    linked = done.select("*", *[F.lag(c).over(of_customer).alias(f"previous_{c}") for c in ("device_type", "closed_at")])
    within = micros_between("previous_closed_at", "closed_at") <= F.lit(days * 24 * 3_600_000_000)
    repeat = (F.col("device_type") == F.col("previous_device_type")) & within
    return linked.select(
        "order_id", "customer_id", "device_type", "closed_at", "previous_device_type", "previous_closed_at",
        F.coalesce(repeat, F.lit(False)).alias("is_repeat"),
    )


def repeat_device_issues(orders: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Repeat visits per customer with at least one completed order."""
    return previous_completed_order(orders, days).groupBy("customer_id").agg(
        F.count_if("is_repeat").alias("repeat_device_issue_count")
    )


def customer_quote_and_backlog(orders: DataFrame) -> DataFrame:
    """Per customer over all time: rejected quotes and orders still in backlog."""
    return orders.groupBy("customer_id").agg(
        F.count_if(F.col("order_status") == "quote_rejected").alias("quote_rejections"),
        F.count_if(is_backlog("order_status")).alias("open_orders"),
    )


def latest_customer_contact(contacts: DataFrame) -> DataFrame:
    """Each customer's most recent contact (greatest time, then greatest id).

    A ``max_by`` aggregation: partial aggregation keeps a customer with very
    many contacts from skewing the shuffle, and repeated rows are harmless.
    """
    payload = F.struct("contact_id", "contact_type", "contact_channel", "contact_outcome", "contact_at")
    return contacts.groupBy("customer_id").agg(
        F.max_by(payload, F.struct("contact_at", "contact_id")).alias("_c")
    ).select("customer_id", "_c.*")


def service_episodes(orders: DataFrame, costs: DataFrame, gap_days: int = 90) -> DataFrame:
    """Each customer's orders in episodes: an order opened at most ``gap_days`` after the one before belongs to the same.

    All orders count, across companies and devices.  Revenue and linked cost are 0 where there is nothing to add.
    """
    in_order = Window.partitionBy("customer_id").orderBy("opened_at", "order_id")
    gap = micros_between(F.lag("opened_at").over(in_order), "opened_at")
    begins = F.when(gap <= gap_days * 24 * MICROS_PER_HOUR, 0).otherwise(1)
    rows = orders.join(linked_order_costs(costs).select("order_id", "linked_cost"), "order_id", "left")
    rows = rows.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(in_order))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)
    return rows.withColumnRenamed("approved_revenue", "revenue").groupBy("customer_id", "_episode").agg(
        F.min("opened_at").alias("started_at"), F.max("opened_at").alias("last_opened_at"), F.max("closed_at").alias("ended_at"),
        F.count("*").alias("orders"), F.count("closed_at").alias("closed_orders"), total("revenue"), total("linked_cost"),
    ).drop("_episode")


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """A sketch of the customers served in each month (16 KB at most), for every month from the first to the last."""
    served = completed_orders(orders).groupBy(F.trunc(F.to_date("closed_at"), "month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(14)).alias("customers"))
    months = served.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a is not null").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    return months.join(served, "month", "left")


def customers_served(sketches: DataFrame) -> DataFrame:
    """How many different customers were served in each span of months, from the months' sketches alone.

    The number is within 1 % in two thirds of all cases; few customers are counted exactly.
    """
    since = Window.partitionBy("first_month").orderBy("month")
    first = F.min("month").over(Window.partitionBy(F.lit(1)))  # a row for each month
    spans = sketches.withColumn("_first", first).withColumn("first_month", F.explode(F.expr("sequence(_first, month, interval 1 month)")))
    spans = spans.withColumn("_all", F.hll_union_agg("customers").over(since))
    return spans.select("first_month", F.col("month").alias("last_month"),
                        F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("double").alias("customers"))
