"""The as-of values each report derives from the data.

The three reports deliberately use different clocks; they must not be unified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profitability_as_of(orders: DataFrame) -> DataFrame:
    """One row: ``as_of`` = latest ``date(coalesce(closed_at, opened_at))``."""
    return orders.agg(F.max(F.to_date(F.coalesce("closed_at", "opened_at"))).alias("as_of"))


def sla_as_of(history: DataFrame) -> DataFrame:
    """One row: ``as_of`` = latest status event time."""
    return history.agg(F.max("status_at").alias("as_of"))


def recall_as_of(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row: ``as_of`` = later of the latest close and the latest contact; a missing side is ignored."""
    closes = orders.agg(F.max("closed_at").alias("t"))
    touches = contacts.agg(F.max("contact_at").alias("t"))
    return closes.unionByName(touches).agg(F.max("t").alias("as_of"))


def report_as_of_dates(orders: DataFrame, history: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row with the three report clocks side by side."""
    return (
        profitability_as_of(orders).withColumnRenamed("as_of", "profitability_as_of")
        .crossJoin(sla_as_of(history).withColumnRenamed("as_of", "sla_as_of"))
        .crossJoin(recall_as_of(orders, contacts).withColumnRenamed("as_of", "recall_as_of"))
    )
