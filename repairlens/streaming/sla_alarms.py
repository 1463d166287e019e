"""Alarms for orders that are not finished within their SLA, raised while status events stream in.

Event time is the greatest event time seen so far.  An order is judged once, when event time passes its due time; until then
only its earliest closing event is kept.  Closing events that arrive after that complete or withdraw the order's alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.functions import hours_between
from repairlens.streaming.event_streams import event_stream
from repairlens.streaming.versions import DELETED, KeyedTable, run_available

CLOSING = ("delivered", "quote_rejected", "cancelled")


def due_times(orders: DataFrame) -> DataFrame:
    """When each order with a positive SLA target is due."""
    return orders.filter("sla_target_hours > 0").select(
        "order_id", "technician_id", F.expr("opened_at + make_dt_interval(0, sla_target_hours)").alias("due_at"))


def _or_none(rows: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if rows is None else rows


def track_sla_alarms(spark: SparkSession, landing: str, schema: StructType, orders: DataFrame, path: str, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """Raise an alarm for each order whose due time has passed without a closing event, and keep alarms right.

    Arrival order, batches and re-sent events make no difference in the end.  A stop loses and repeats nothing.
    """
    due = due_times(orders)
    alarms, waiting, clock = (KeyedTable(spark, f"{path}/{name}", [key]) for name, key in (
        ("alarms", "order_id"), ("waiting", "order_id"), ("clock", "name")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest, before = batch.agg(F.max("status_at")).first()[0], clock.read(before=batch_id)
        before = before.first().status_at if before is not None else None
        if latest is None or (before is not None and before > latest):
            latest = before
        if latest is None:
            return
        closed = batch.filter(F.col("status_name").isin(*CLOSING)).groupBy("order_id").agg(F.min("status_at").alias("closed_at"))
        known = _or_none(waiting.read(before=batch_id), spark, "order_id string, finished_at timestamp_ntz")
        first = F.least("closed_at", "finished_at")

        passed = F.col("due_at") < F.lit(latest)
        judged = due.filter(passed if before is None else passed & (F.col("due_at") >= F.lit(before)))
        judged = judged.join(closed, "order_id", "left").join(known, "order_id", "left").withColumn("finished_at", first)
        raised = judged.filter("finished_at is null or finished_at > due_at").withColumn(DELETED, F.lit(False))
        standing = alarms.read(before=batch_id, touched=closed)
        if standing is not None:
            changed = standing.join(closed, "order_id").withColumn("finished_at", first).withColumn(
                DELETED, F.col("finished_at") <= F.col("due_at"))
            raised = raised.unionByName(changed)
        alarms.write(raised.drop("closed_at"), batch_id)

        early = closed.join(due.filter(~passed), "order_id", "left_semi").join(known, "order_id", "left")
        early = early.select("order_id", first.alias("finished_at"), F.lit(False).alias(DELETED))
        done = known.join(due.filter(passed), "order_id", "left_semi").withColumn(DELETED, F.lit(True))
        waiting.write(early.unionByName(done), batch_id)
        clock.write(spark.createDataFrame([("events", latest)], "name string, status_at timestamp_ntz"), batch_id)

    run_available(event_stream(spark, landing, schema, files_per_batch), handle, checkpoint)


def read_sla_alarms(spark: SparkSession, path: str) -> DataFrame:
    """All standing alarms; ``hours_late`` runs to the closing event, or else to the latest event of the stream."""
    alarms = KeyedTable(spark, f"{path}/alarms", ["order_id"]).read()
    alarms = _or_none(alarms, spark, "order_id string, technician_id string, due_at timestamp_ntz, finished_at timestamp_ntz")
    clock = KeyedTable(spark, f"{path}/clock", ["name"]).read()
    latest = clock.first().status_at if clock is not None else None
    until = F.coalesce("finished_at", F.lit(latest).cast("timestamp_ntz"))
    return alarms.select("order_id", "technician_id", "due_at", "finished_at", hours_between("due_at", until).alias("hours_late"))
