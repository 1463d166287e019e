"""The order status log: deduplication, intervals, time in status, current status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import micros_between
from repairlens.functions.timecalc import MICROS_PER_HOUR, hours_decimal
from repairlens.operators.sequence import number_rows

# Statuses whose dwell time the SLA scorecard reports, with their output names.
WAITING_STAGES = (
    ("awaiting_part", "hours_waiting_parts"),
    ("in_repair", "hours_in_repair"),
    ("ready_for_pickup", "hours_ready_for_pickup"),
)

# Lifecycle position of each status, used to order events that share a time.
LIFECYCLE = (
    "created", "diagnosis_started", "quote_sent", "quote_rejected", "cancelled", "approved",
    "awaiting_part", "in_repair", "quality_check", "ready_for_pickup", "delivered",
)


def distinct_events(history: DataFrame) -> DataFrame:
    """The log without exact repeated rows (re-sent events).

    Map-side partial aggregation collapses repeats before the shuffle, so a
    heavily repeated event does not skew the exchange.
    """
    return history.select("status_id", "order_id", "status_name", "status_at").distinct()


def latest_event_time(history: DataFrame) -> DataFrame:
    """One row: ``as_of`` = the greatest ``status_at`` of the log."""
    return history.agg(F.max("status_at").alias("as_of"))


def status_intervals(history: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    """How long each status event lasted, until the order's next event or the as-of time.

    Events of an order sort by ``status_at`` then ``status_id``; the last one
    runs to the as-of time (by default the latest event of the log).  Adds
    ``next_status_at``, ``next_status_name``, exact ``micros`` and ``hours``.  Events sharing a
    minute with a later-id event get zero hours.
    """
    as_of = as_of if as_of is not None else latest_event_time(history)
    of_order = Window.partitionBy("order_id").orderBy("status_at", "status_id")
    with_next = distinct_events(history).withColumn("next_status_at", F.lead("status_at").over(of_order)).withColumn(
        "next_status_name", F.lead("status_name").over(of_order))
    micros = micros_between(F.col("status_at"), F.coalesce(F.col("next_status_at"), F.col("as_of")))
    return (
        with_next.crossJoin(F.broadcast(as_of))  # one row
        .withColumn("micros", micros)
        .withColumn("hours", F.col("micros") / F.lit(float(MICROS_PER_HOUR)))
        .drop("as_of")
    )


def time_in_status(intervals: DataFrame, stages: Sequence[tuple[str, str]] = WAITING_STAGES) -> DataFrame:
    """Hours per order in each listed status, repeat visits summed, rounded to cents.

    One row per order with at least one event; a status never visited gives 0.
    Sums run over exact microseconds, so the result does not depend on the
    order of summation.
    """
    aggs = [
        F.sum(F.when(F.col("status_name") == status, F.col("micros")).otherwise(F.lit(0))).alias(out)
        for status, out in stages
    ]
    per_order = intervals.groupBy("order_id").agg(*aggs)
    return per_order.select(
        "order_id", *[F.round(hours_decimal(F.col(out)), 2).cast("double").alias(out) for _, out in stages]
    )


def status_dwell(intervals: DataFrame) -> DataFrame:
    """Visits and total unrounded hours per order and status name."""
    return intervals.groupBy("order_id", "status_name").agg(
        F.count(F.lit(1)).alias("visits"),
        (F.sum("micros") / F.lit(float(MICROS_PER_HOUR))).alias("hours"),
    )


def latest_event(history: DataFrame) -> DataFrame:
    """Per order, its latest event by ``status_at`` then ``status_id``, and its event count.

    A ``max_by`` aggregation, so partial aggregation keeps a hot order from
    skewing the shuffle.
    """
    ordering = F.struct("status_at", "status_id")
    return history.groupBy("order_id").agg(
        F.max_by(F.struct("status_name", "status_at", "status_id"), ordering).alias("_last"),
        F.count_distinct("status_id").alias("events"),
    ).select(
        "order_id",
        F.col("_last.status_name").alias("current_status"),
        F.col("_last.status_at").alias("status_since"),
        F.col("_last.status_id").alias("last_status_id"),
        "events",
    )


def lifecycle_position(status: str = "status_name") -> F.Column:
    """Position of a status in the normal lifecycle; unknown names sort after all known ones."""
    pos = F.array_position(F.array(*[F.lit(s) for s in LIFECYCLE]), F.col(status))
    return F.when(pos > 0, pos).otherwise(F.lit(len(LIFECYCLE) + 1))


def event_sequence(history: DataFrame) -> DataFrame:
    """Number each order's distinct events by time, lifecycle position, then id; flag the last."""
    of_order = Window.partitionBy("order_id").orderBy("status_at", "_stage", "status_id")
    events = distinct_events(history).withColumn("_stage", lifecycle_position())
    return events.select(
        "status_id", "order_id", F.row_number().over(of_order).alias("sequence_no"),
        F.lead("status_id").over(of_order).isNull().alias("is_last"),
    )


def sequential_ids(history: DataFrame, prefix: str = "ST", width: int = 5) -> DataFrame:
    """New gap-free ids in log order (order, time, old id), repeats included.

    ``ST00001``...; numbers wider than ``width`` are written in full.
    """
    numbered = number_rows(history, ["order_id", "status_at", "status_id"], "_seq")
    return numbered.select(
        F.format_string(f"{prefix}%0{width}d", F.col("_seq")).alias("new_status_id"),
        "status_id", "order_id", "status_name", "status_at",
    )
