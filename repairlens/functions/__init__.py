"""Column expressions shared by the operators: text, parsing, time and business rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation.
"""
from repairlens.functions.timecalc import (
    days_between,
    hours_between,
    micros_between,
    month_start,
    round2,
    round2_even,
)
from repairlens.functions.business import (
    BACKLOG_STATUSES,
    LOST_STATUSES,
    health_flag,
    is_backlog,
    is_lost,
    order_number,
)

__all__ = [
    "BACKLOG_STATUSES",
    "LOST_STATUSES",
    "days_between",
    "health_flag",
    "hours_between",
    "is_backlog",
    "is_lost",
    "micros_between",
    "month_start",
    "order_number",
    "round2",
    "round2_even",
]
