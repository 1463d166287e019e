"""A status log from the milestone times that each order carries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Milestone columns of the order table and the status that each one starts.
MILESTONES = {
    "opened_at": "created",
    "first_response_at": "diagnosis_started",
    "quoted_at": "quote_sent",
    "approved_at": "approved",
}


def milestones_to_status_events(orders: DataFrame, milestones: Mapping[str, str] = MILESTONES,
                                closed_column: str = "closed_at") -> DataFrame:
    """One event for each milestone an order has reached, numbered in time order.

    Closing starts the order's final status (``order_status``).  A milestone without a time gives no event, and no time is
    made up.  Milestones at the same minute keep the order in which they are listed.
    """
    names = [F.lit(status) for status in milestones.values()] + [F.col("order_status")]
    reached = F.array(*[
        F.struct(F.col(column).alias("status_at"), F.lit(position).alias("position"), name.alias("status_name"))
        for position, (column, name) in enumerate(zip([*milestones, closed_column], names, strict=True))
    ])
    in_time = F.array_sort(F.filter(reached, lambda event: event["status_at"].isNotNull()))
    events = orders.select("order_id", F.posexplode(in_time).alias("_at", "event"))
    return events.select("order_id", (F.col("_at") + 1).alias("event_no"), "event.status_name", "event.status_at")
