"""Working time between two moments, from a table of the working time before each day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import hours_between, micros_between, round2
from repairlens.functions.timecalc import MICROS_PER_HOUR


@dataclass(frozen=True)
class WorkingHours:
    """When the shop works: days of the week (1 is Monday), hours of the day, and days of every year without work."""

    weekdays: Sequence[int] = (1, 2, 3, 4, 5)
    start: float = 8
    end: float = 18
    holidays: Sequence[str] = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "12-25")


def working_days(first: Column, last: Column, times: DataFrame, hours: WorkingHours) -> DataFrame:
    """Each ``day`` from the first to the last of ``times``, its working time and that of all days before, in microseconds."""
    days = times.agg(first.alias("first"), last.alias("last")).select(
        F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    works = (F.weekday("day") + 1).isin(*hours.weekdays) & ~F.date_format("day", "MM-dd").isin(*hours.holidays)
    length = F.when(works, int((hours.end - hours.start) * MICROS_PER_HOUR)).otherwise(0).cast("bigint")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day of the calendar
    return days.select("day", length.alias("length")).withColumn("before", F.coalesce(F.sum("length").over(before), F.lit(0)))


def working_hours_between(rows: DataFrame, spans: dict[str, tuple[str, str]], hours: WorkingHours = WorkingHours()) -> DataFrame:
    """Add the working hours of each span ``name: (start column, end column)``: null without an end, 0 if it precedes the start.

    Any span is the difference of two lookups, so its length doesn't matter.
    """
    columns = sorted({column for span in spans.values() for column in span})
    days = working_days(F.least(*map(F.min, columns)) if len(columns) > 1 else F.min(columns[0]),
                        F.greatest(*map(F.max, columns)) if len(columns) > 1 else F.max(columns[0]), rows, hours)
    out = rows
    for column in columns:
        into_day = micros_between(F.date_trunc("day", column).cast("timestamp_ntz"), column) - int(hours.start * MICROS_PER_HOUR)
        worked = F.col("_before") + F.greatest(F.lit(0), F.least(into_day, F.col("_length")))
        lookup = days.select(F.col("day").alias("_day"), F.col("before").alias("_before"), F.col("length").alias("_length"))
        out = out.join(F.broadcast(lookup), F.to_date(column) == F.col("_day"), "left").withColumn(
            f"_worked_{column}", F.when(F.col(column).isNotNull(), worked)).drop("_day", "_before", "_length")
    for name, (start, end) in spans.items():
        micros = F.col(f"_worked_{end}") - F.col(f"_worked_{start}")
        out = out.withColumn(name, F.when(micros.isNotNull(), F.greatest(micros, F.lit(0))) / float(MICROS_PER_HOUR))
    return out.drop(*(f"_worked_{column}" for column in columns))


def working_hours_sla(orders: DataFrame, hours: WorkingHours = WorkingHours()) -> DataFrame:
    """Closed orders with their response and resolution in working hours, and what kind of SLA breach they are.

    ``real`` breaches took too many working hours; ``calendar`` ones only count as such with nights and free days.
    """
    closed = orders.filter(F.col("closed_at").isNotNull()).select(
        "order_id", "opened_at", "first_response_at", "closed_at", "sla_target_hours")
    timed = working_hours_between(closed, {"response_hours": ("opened_at", "first_response_at"),
                                           "resolution_hours": ("opened_at", "closed_at")}, hours)
    target = F.col("sla_target_hours")
    breach = (F.when(target.isNull(), None).when(F.col("resolution_hours") > target, "real")
              .when(round2(hours_between("opened_at", "closed_at")) > target, "calendar").otherwise("none"))
    return timed.select("order_id", "response_hours", "resolution_hours", breach.alias("breach"))
