"""Customer recall: who to win back, with a score, a next action and a rank per account.

The clock is the later of the latest close and the latest contact.  All
customer features are aggregated per customer before they are joined, so the
joins are one-to-one and cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.operators.customers import (
    customer_order_rollup,
    customer_quote_and_backlog,
    latest_customer_contact,
    repeat_device_issues,
)
from repairlens.operators.sequence import dense_rank_within_key
from repairlens.plans.as_of import recall_as_of

NEVER_CONTACTED_DAYS = 999

SNAPSHOT_COLUMNS = [
    "customer_id", "rollup_company_id", "customer_name", "company_name", "account_type", "city",
    "completed_orders", "service_lines_used", "total_revenue", "last_closed_at", "days_since_last_order",
    "days_since_last_contact", "quote_rejections", "open_orders", "repeat_device_issue_count",
    "latest_contact_type", "latest_contact_channel", "latest_contact_outcome",
]

# Recommended next actions, first match wins.
WAIT_FOR_OPEN_ORDER = "Wait until active service order is resolved"
RECOVER_LOST_QUOTE = "Recover lost quote with targeted follow-up"
ACCOUNT_REVIEW = "Schedule account review and upsell conversation"
WHATSAPP_RECALL = "Launch recall contact via WhatsApp"
OBSERVE = "Keep under observation"


def customer_recall_snapshot(customers: DataFrame, companies: DataFrame, orders: DataFrame,
                             contacts: DataFrame) -> DataFrame:
    """Per customer with completed work: recency, frequency, revenue, rejections, backlog, contacts.

    The rollup is per customer and billing company but joined on the
    customer alone, so a customer billed under two companies appears twice.
    Company name and type are those of the customer's own company.
    """
    as_of = recall_as_of(orders, contacts)
    people = customers.select("customer_id", "company_id", "customer_name", "city").join(
        companies.select("company_id", "company_name", "account_type"), "company_id", "inner"
    )
    rollup = customer_order_rollup(orders).withColumnRenamed("company_id", "rollup_company_id")
    latest = latest_customer_contact(contacts).select(
        "customer_id",
        F.col("contact_type").alias("latest_contact_type"),
        F.col("contact_channel").alias("latest_contact_channel"),
        F.col("contact_outcome").alias("latest_contact_outcome"),
        F.col("contact_at").alias("_contact_at"),
    )
    joined = (
        people.join(rollup, "customer_id", "inner")
        .join(repeat_device_issues(orders), "customer_id", "left")
        .join(customer_quote_and_backlog(orders), "customer_id", "left")
        .join(latest, "customer_id", "left")
        .crossJoin(F.broadcast(as_of))  # one row
    )
    today = F.to_date("as_of")
    return joined.select(
        *[c for c in SNAPSHOT_COLUMNS[:10]],
        F.datediff(today, F.to_date("last_closed_at")).alias("days_since_last_order"),
        F.coalesce(F.datediff(today, F.to_date("_contact_at")), F.lit(NEVER_CONTACTED_DAYS)).alias(
            "days_since_last_contact"
        ),
        F.coalesce(F.col("quote_rejections"), F.lit(0)).cast("bigint").alias("quote_rejections"),
        F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.col("repeat_device_issue_count"), F.lit(0)).cast("bigint").alias("repeat_device_issue_count"),
        "latest_contact_type", "latest_contact_channel", "latest_contact_outcome",
    )


def recall_score():
    """Reactivation points, -20 to 100, as a column over a snapshot row."""
    b2b = F.coalesce(F.col("account_type") == "B2B", F.lit(False))
    points = [
        F.when(F.col("days_since_last_order").between(45, 120), 30).otherwise(0),
        F.when(F.col("completed_orders") >= 2, 15).otherwise(0),
        F.when(F.col("days_since_last_contact") > 21, 15).otherwise(0),
        F.when(F.col("quote_rejections") > 0, 15).otherwise(0),
        F.when(F.col("repeat_device_issue_count") > 0, 10).otherwise(0),
        F.when(b2b, 10).otherwise(0),
        F.when(F.col("open_orders") == 0, 5).otherwise(-20),
    ]
    total = points[0]
    for p in points[1:]:
        total = total + p
    return total.cast("int")


def recommended_action(score: str = "recall_priority_score"):
    """The first matching next action for a scored snapshot row."""
    b2b = F.coalesce(F.col("account_type") == "B2B", F.lit(False))
    return (
        F.when(F.col("open_orders") > 0, F.lit(WAIT_FOR_OPEN_ORDER))
        .when(F.col("quote_rejections") > 0, F.lit(RECOVER_LOST_QUOTE))
        .when(b2b & (F.col(score) >= 50), F.lit(ACCOUNT_REVIEW))
        .when(F.col(score) >= 40, F.lit(WHATSAPP_RECALL))
        .otherwise(F.lit(OBSERVE))
    )


def recall_scores(snapshot: DataFrame) -> DataFrame:
    """Add ``recall_priority_score`` and ``recommended_action`` to each snapshot row."""
    return snapshot.withColumn("recall_priority_score", recall_score()).withColumn(
        "recommended_action", recommended_action()
    )


def recall_priority_list(scores: DataFrame) -> DataFrame:
    """Customers with a positive score, ranked within their account name.

    ``company_priority_rank`` is a dense rank among rows sharing a company
    name by score, revenue and last close, all descending.  Positive scores
    are kept before ranking, which is safe because the score is the leading
    rank key.  Rows come sorted by score descending, company and customer name.
    """
    positive = scores.filter(F.col("recall_priority_score") > 0).drop("open_orders")
    ranked = dense_rank_within_key(
        positive, ["company_name"],
        [("recall_priority_score", True), ("total_revenue", True), ("last_closed_at", True)],
        name="company_priority_rank",
    )
    return ranked.orderBy(F.col("recall_priority_score").desc(), "company_name", "customer_name")


def recall_action_summary(scores: DataFrame) -> DataFrame:
    """Customers, mean score and positive scores per account type and recommended action."""
    return scores.groupBy("account_type", "recommended_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg(F.col("recall_priority_score").cast("decimal(10,0)")), 2).cast("double").alias("avg_score"),
        F.count_if(F.col("recall_priority_score") > 0).alias("positive_score_customers"),
    )
