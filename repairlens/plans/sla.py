"""SLA and backlog: technician scorecard over the last 90 days.

The clock is the latest status event.  Recent orders are those of known
technicians opened on or after the clock's date minus 90 days, so older
backlog is invisible to the scorecard; :func:`backlog_by_status` shows all of
it.  The three per-group aggregates are fused into one aggregation over the
recent orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import BACKLOG_STATUSES, hours_between, is_backlog, micros_between
from repairlens.functions.timecalc import hours_decimal
from repairlens.operators.sequence import dense_rank_within_key
from repairlens.operators.status_log import WAITING_STAGES, latest_event_time, status_intervals, time_in_status

GROUP = ["technician_id", "service_line"]


def _r2(c):
    return F.round(c, 2).cast("double")


def recent_orders(orders: DataFrame, technicians: DataFrame, as_of: DataFrame, days: int = 90) -> DataFrame:
    """Orders of known technicians opened on or after ``date(as_of) - days`` (no upper bound)."""
    return (
        orders.join(technicians.select("technician_id"), "technician_id", "left_semi")
        .crossJoin(F.broadcast(as_of))  # one row
        .filter(F.to_date("opened_at") >= F.date_sub(F.to_date("as_of"), days))
    )


def recent_order_durations(orders: DataFrame, history: DataFrame, technicians: DataFrame,
                           days: int = 90) -> DataFrame:
    """Per recent order: response and resolution hours rounded to cents, and whether the SLA was met."""
    recent = recent_orders(orders, technicians, latest_event_time(history), days)
    return _durations(recent).select("order_id", *GROUP, "response_hours", "resolution_hours", "sla_met")


def _durations(recent: DataFrame) -> DataFrame:
    response = F.round(hours_between("opened_at", "first_response_at"), 2)
    resolution = F.round(hours_between("opened_at", "closed_at"), 2)
    return (
        recent.withColumn("response_hours", response)
        .withColumn("resolution_hours", resolution)
        .withColumn("sla_met", F.col("resolution_hours") <= F.col("sla_target_hours"))
    )


def _closed_kpi_aggs():
    closed = F.col("closed_at").isNotNull()
    n_closed = F.count_if(closed)
    return [
        n_closed.alias("closed_orders"),
        _r2(F.avg(F.when(closed, F.col("response_hours").cast("decimal(18,2)")))).alias("avg_first_response_hours"),
        _r2(F.avg(F.when(closed, F.col("resolution_hours").cast("decimal(18,2)")))).alias("avg_resolution_hours"),
        _r2(F.try_divide(F.lit(100).cast("decimal(20,0)") * F.count_if(closed & F.col("sla_met")),
                         n_closed.cast("decimal(20,0)"))).alias("sla_attainment_pct"),
    ]


def closed_order_kpis(orders: DataFrame, history: DataFrame, technicians: DataFrame, days: int = 90) -> DataFrame:
    """Per technician and line: closed orders, mean response and resolution hours, SLA attainment."""
    recent = _durations(recent_orders(orders, technicians, latest_event_time(history), days))
    return recent.groupBy(*GROUP).agg(*_closed_kpi_aggs())


def _backlog_aggs():
    backlog = is_backlog("order_status")
    age_micros = micros_between("opened_at", "as_of")
    n_backlog = F.count_if(backlog)
    return [
        n_backlog.alias("open_backlog_orders"),
        F.count_if(backlog & (age_micros > F.lit(72 * 3_600_000_000))).alias("backlog_over_72h"),
        _r2(F.try_divide(hours_decimal(F.sum(F.when(backlog, age_micros))), n_backlog.cast("decimal(20,0)")))
        .alias("avg_open_hours"),
    ]


def active_backlog_by_technician(orders: DataFrame, history: DataFrame, technicians: DataFrame,
                                 days: int = 90) -> DataFrame:
    """Per technician and line with recent backlog: count, count older than 72 hours, mean age."""
    recent = recent_orders(orders, technicians, latest_event_time(history), days)
    return recent.filter(is_backlog("order_status")).groupBy(*GROUP).agg(*_backlog_aggs())


def _stage_aggs():
    return [
        _r2(F.avg(F.coalesce(F.col(out), F.lit(0.0)).cast("decimal(18,2)"))).alias(f"avg_{out}")
        for _, out in WAITING_STAGES
    ]


def _with_stage_hours(recent: DataFrame, history: DataFrame) -> DataFrame:
    """Add the hours in each waiting status, from the events of these orders up to the whole log's latest event."""
    own = history.join(recent.select("order_id"), "order_id", "left_semi")
    per_order = time_in_status(status_intervals(own, latest_event_time(history)))
    return recent.join(per_order, "order_id", "left")


def stage_summary(orders: DataFrame, history: DataFrame, technicians: DataFrame, days: int = 90) -> DataFrame:
    """Per technician and line: mean rounded hours recent orders spent in each waiting status."""
    recent = recent_orders(orders, technicians, latest_event_time(history), days)
    return _with_stage_hours(recent, history).groupBy(*GROUP).agg(*_stage_aggs())


SCORECARD_COLUMNS = [
    "technician_id", "technician_name", "squad_name", "specialty", "service_line", "closed_orders",
    "avg_first_response_hours", "avg_resolution_hours", "sla_attainment_pct", "open_backlog_orders",
    "backlog_over_72h", "avg_open_hours", "avg_hours_waiting_parts", "avg_hours_in_repair",
    "avg_hours_ready_for_pickup", "efficiency_rank",
]


def sla_backlog_scorecard(orders: DataFrame, history: DataFrame, technicians: DataFrame,
                          days: int = 90) -> DataFrame:
    """Technician and line scorecard ranked by efficiency.

    One aggregation computes the closed-order KPIs, the backlog figures and
    the stage means per group.  Backlog and stage figures of a null service
    line are reported as 0, as they would be by an equality join on the line.
    ``efficiency_rank`` is a dense rank by SLA attainment descending, backlog
    ascending and mean resolution ascending, nulls last.
    """
    as_of = latest_event_time(history)
    recent = _durations(recent_orders(orders, technicians, as_of, days))
    fused = _with_stage_hours(recent, history).groupBy(*GROUP).agg(
        *_closed_kpi_aggs(), *_backlog_aggs(), *_stage_aggs()
    )
    line_known = F.col("service_line").isNotNull()
    zeroed = fused
    for c in ("open_backlog_orders", "backlog_over_72h"):
        zeroed = zeroed.withColumn(c, F.when(line_known, F.col(c)).otherwise(F.lit(0)).cast("bigint"))
    for c in ("avg_open_hours", "avg_hours_waiting_parts", "avg_hours_in_repair", "avg_hours_ready_for_pickup"):
        zeroed = zeroed.withColumn(c, F.when(line_known, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)))
    named = zeroed.join(technicians.select("technician_id", "technician_name", "squad_name", "specialty"),
                        "technician_id", "left")
    ranked = dense_rank_within_key(
        named, [], [("sla_attainment_pct", True), ("open_backlog_orders", False), ("avg_resolution_hours", False)],
        name="efficiency_rank",
    )
    return ranked.select(*SCORECARD_COLUMNS).orderBy("efficiency_rank", "technician_name",
                                                     F.col("service_line").asc_nulls_last())


def backlog_by_status(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Backlog size per backlog status over all orders, with counts older than 72 hours."""
    as_of = latest_event_time(history)
    age = micros_between("opened_at", "as_of")
    per_status = (
        orders.filter(F.col("order_status").isin(*BACKLOG_STATUSES))
        .crossJoin(F.broadcast(as_of))  # one row
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(age > F.lit(72 * 3_600_000_000)).alias("over_72h"),
            F.max(age).alias("_oldest"),
        )
    )
    total = F.sum("orders").over(Window.partitionBy())  # at most three rows
    return per_status.select(
        "order_status", "orders", "over_72h",
        _r2(hours_decimal(F.col("_oldest"))).alias("oldest_open_hours"),
        _r2(F.lit(100).cast("decimal(20,0)") * F.col("orders") / total.cast("decimal(20,0)")).alias("share_pct"),
    )
