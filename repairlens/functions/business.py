"""Business vocabulary of a repair and support operation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that mean the work is still in the shop.
BACKLOG_STATUSES = ("awaiting_part", "in_repair", "ready_for_pickup")
# Order statuses that mean the revenue was lost.
LOST_STATUSES = ("quote_rejected", "cancelled")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_backlog(status: Column | str) -> Column:
    return _col(status).isin(*BACKLOG_STATUSES)


def is_lost(status: Column | str) -> Column:
    return _col(status).isin(*LOST_STATUSES)


def order_number(order_id: Column | str, prefix: str = "SO") -> Column:
    """The integer after an id's prefix: ``SO000000001450`` gives 1450."""
    c = _col(order_id)
    digits = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 20))
    return F.when(digits.rlike(r"^[0-9]+$"), digits).try_cast("bigint")


def health_flag(closed_at: Column | str, hours_open: Column | str, hours_to_close: Column | str,
                sla_hours: Column | str, status: Column | str, critical_factor: float = 1.5) -> Column:
    """One of five health classes, first match wins; a null comparison fails.

    ``critical_delay`` and ``attention_required`` are open orders past 1.5x and
    1x their SLA, ``sla_breached`` a closed order that took longer than its
    SLA, ``lost_revenue`` a lost order, else ``on_track``.
    """
    closed, opened_h, close_h = _col(closed_at), _col(hours_open), _col(hours_to_close)
    sla = _col(sla_hours)
    return (
        F.when(closed.isNull() & (opened_h > sla * F.lit(critical_factor)), F.lit("critical_delay"))
        .when(closed.isNull() & (opened_h > sla), F.lit("attention_required"))
        .when(closed.isNotNull() & (close_h > sla), F.lit("sla_breached"))
        .when(is_lost(status), F.lit("lost_revenue"))
        .otherwise(F.lit("on_track"))
    )
