"""Plan the next contacts with customers as of a date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.operators.derive import first_orders_per_customer


@dataclass(frozen=True)
class FollowUpRules:
    """When contacts fall due, in days, and through which channel."""

    early_closes: int = 2  # a new customer's first closes are followed by a satisfaction check
    satisfaction_after: int = 7
    quote_after: int = 3
    idle_after: int = 60  # without any order since the last close, a customer is called back
    review_every: int = 90
    overdue_for: int = 30  # a check or quote reminder that fell due longer ago than this is no longer of use
    channels: tuple[str, str, str, str] = ("WhatsApp", "Phone", "WhatsApp", "Email")


def schedule_follow_ups(customers: DataFrame, orders: DataFrame, as_of: dt.date,
                        rules: FollowUpRules = FollowUpRules()) -> DataFrame:
    """Contacts to make from ``as_of`` on: customer, company, type, channel, day and the order that gives the reason.

    * ``satisfaction_check`` after each of a customer's first closes;
    * ``quote_follow_up`` for the latest quote that the customer has not approved;
    * ``recall_campaign`` for every customer whose last order closed long ago;
    * ``b2b_account_review`` for every business customer with closed orders, a fixed time after the last close.

    What happened after ``as_of`` is not known yet and is ignored.  A contact that is already due is planned for ``as_of``.
    """
    today, end = F.lit(as_of), F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    known = orders.filter(F.col("opened_at") < end)
    for column in ("quoted_at", "approved_at", "closed_at"):
        known = known.withColumn(column, F.when(F.col(column) < end, F.col(column)))
    satisfaction, quote, recall, review = rules.channels

    def contacts(found: DataFrame, kind: str, channel: str, since: Column, days: int) -> DataFrame:
        due = F.date_add(F.to_date(since), days)
        return found.select("customer_id", "company_id", F.lit(kind).alias("contact_type"), F.lit(channel).alias("contact_channel"),
                            F.greatest(due, today).alias("planned_on"), "order_id", due.alias("_due"))

    first = Window.partitionBy("customer_id").orderBy("closed_at", "order_id")
    closes = known.filter(F.col("closed_at").isNotNull() & (F.col("order_status") == "delivered"))
    early = closes.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= rules.early_closes)
    newest = Window.partitionBy("customer_id").orderBy(F.desc("quoted_at"), F.desc("order_id"))
    waiting = (known.filter(F.col("quoted_at").isNotNull() & F.col("approved_at").isNull())
               .withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1))
    reminders = contacts(early, "satisfaction_check", satisfaction, F.col("closed_at"), rules.satisfaction_after).unionByName(
        contacts(waiting, "quote_follow_up", quote, F.col("quoted_at"), rules.quote_after)
    ).filter(F.col("_due") >= F.date_sub(today, rules.overdue_for))

    past = known.groupBy("customer_id").agg(
        F.max("opened_at").alias("_opened"),
        F.max(F.when(F.col("closed_at").isNotNull(), F.struct("closed_at", "order_id"))).alias("_last"))
    people = customers.select("customer_id", "company_id", "customer_type").join(past, "customer_id").select("*", "_last.*").filter(
        F.col("closed_at").isNotNull())
    idle = people.filter((F.col("_opened") <= F.col("closed_at")) & (F.datediff(today, F.to_date("closed_at")) >= rules.idle_after))
    business = people.filter(F.col("customer_type") == "B2B")
    return (
        reminders
        .unionByName(contacts(idle, "recall_campaign", recall, F.col("closed_at"), rules.idle_after))
        .unionByName(contacts(business, "b2b_account_review", review, F.col("closed_at"), rules.review_every))
        .drop("_due")
    )


def due_contacts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Contacts that orders give rise to, with the day on which they fall due.

    A satisfaction check after each of a customer's first two closes, a reminder of the first rejected quote, and after the last
    close a recall and, for business customers, an account review.
    """
    def contacts(rows: DataFrame, kind: str, channel: str, since: str, days: int) -> DataFrame:
        return rows.select("order_id", F.lit(kind).alias("contact_type"), F.lit(channel).alias("channel"), "customer_id",
                           F.date_add(F.to_date(since), days).alias("due_date"))

    first = first_orders_per_customer(orders).select("order_id", "kind")
    early = orders.join(first, "order_id")
    last = orders.filter(F.col("closed_at").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("closed_at", "order_id")).alias("_last")).select("customer_id", "_last.*")
    business = last.join(customers.filter("customer_type = 'B2B'"), "customer_id", "left_semi")
    return (
        contacts(early.filter("kind = 'closed'"), "satisfaction_check", "WhatsApp", "closed_at", 5)
        .unionByName(contacts(early.filter("kind = 'rejected'"), "quote_follow_up", "Phone", "quoted_at", 2))
        .unionByName(contacts(last, "recall_campaign", "WhatsApp", "closed_at", 45))
        .unionByName(contacts(business, "b2b_account_review", "Email", "closed_at", 45))
    )


def plan_within_capacity(contacts: DataFrame, per_day: dict[str, int] | None = None) -> DataFrame:
    """Give each contact the first day, not before it is due, on which its channel has room; adds ``planned_date``.

    Contacts of a channel queue by due date, then order.  ``per_day`` limits a channel's contacts a day; other channels get one
    and a half times their mean.  Counting places over all days, contact number i takes place max(due day's first place, place
    before + 1), which is i plus the running maximum of (first place - number) over the due dates.  So there is no loop, and the
    maximum runs over days and not over contacts.
    """
    days = contacts.groupBy("channel", "due_date").agg(F.count("*").alias("_n"))
    channel = Window.partitionBy("channel")
    span = F.datediff(F.max("due_date").over(channel), F.min("due_date").over(channel)) + 1
    limit = F.expr("(3 * _all + 2 * _span - 1) div (2 * _span)")
    for name, most in (per_day or {}).items():
        limit = F.when(F.col("channel") == name, F.lit(most)).otherwise(limit)
    days = days.withColumn("_all", F.sum("_n").over(channel)).withColumn("_span", span).withColumn("_limit", limit.cast("bigint"))
    queue = channel.orderBy("due_date")
    days = days.withColumn("_before", F.sum("_n").over(queue) - F.col("_n"))
    place = F.datediff("due_date", F.lit("1970-01-01").cast("date")) * F.col("_limit")
    days = days.withColumn("_ahead", F.max(place - F.col("_before")).over(queue)).select("channel", "due_date", "_limit", "_before", "_ahead")
    of_day = Window.partitionBy("channel", "due_date").orderBy("order_id", "contact_type")
    numbered = contacts.withColumn("_at", F.row_number().over(of_day) - 1).join(days, ["channel", "due_date"])
    day = F.floor((F.col("_ahead") + F.col("_before") + F.col("_at")) / F.col("_limit")).cast("int")
    return numbered.withColumn("planned_date", F.date_add(F.lit("1970-01-01").cast("date"), day)).select(*contacts.columns, "planned_date")
