"""Event streams: current order status, live backlog, latest contact, overhead pools.

Each batch is reduced per key first (``max_by`` or sums, with partial
aggregation), then merged with the key's stored row, so the merge touches
one row per changed key however many events arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.functions import BACKLOG_STATUSES, month_start
from repairlens.streaming.versions import DELETED, KeyedTable, run_available

GROUP = ["technician_id", "service_line"]
POOL = ["company_id", "cost_month"]


def event_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _later(a: str, b: str, order: list[str]) -> F.Column:
    """True when the row prefixed ``a`` sorts after the row prefixed ``b`` on ``order`` (nulls lose)."""
    return F.struct(*[F.col(a + c) for c in order]) > F.struct(*[F.col(b + c) for c in order])


def _status_updates(batch: DataFrame) -> DataFrame:
    ordering = F.struct("status_at", "status_id")
    return batch.groupBy("order_id").agg(
        F.max_by(F.struct("status_name", "status_at", "status_id"), ordering).alias("_e"),
        F.collect_set("status_id").alias("seen"),
    ).select("order_id", F.col("_e.status_name").alias("current_status"),
             F.col("_e.status_at").alias("status_since"), F.col("_e.status_id").alias("last_status_id"), "seen")


def _merge_status(updates: DataFrame, current: DataFrame | None) -> DataFrame:
    """Keep the later event, and the ids of all events seen, by which a re-sent event is known."""
    if current is None:
        return updates
    cols = ["current_status", "status_since", "last_status_id"]
    old = current.select("order_id", *[F.col(c).alias("old_" + c) for c in [*cols, "seen"]])
    j = updates.join(old, "order_id", "left")
    newer = F.col("old_status_since").isNull() | _later("", "old_", ["status_since", "last_status_id"])
    return j.select(
        "order_id",
        *[F.when(newer, F.col(c)).otherwise(F.col("old_" + c)).alias(c) for c in cols],
        F.array_union("seen", F.coalesce("old_seen", F.array().cast("array<string>"))).alias("seen"),
    )


def track_order_status(spark: SparkSession, landing: str, schema: StructType, status_path: str, checkpoint: str,
                       orders: DataFrame | None = None, backlog_path: str | None = None,
                       files_per_batch: int = 1) -> None:
    """Keep each order's latest event (greatest time, then id) and its distinct event count.

    Re-sent events change nothing, however late they come.  With ``orders`` and ``backlog_path``, the backlog count of
    every (technician, line) group touched by the batch is recomputed and
    replaced; groups left with none are deleted.
    """
    stream = event_stream(spark, landing, schema, files_per_batch)
    statuses = KeyedTable(spark, status_path, ["order_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        statuses.merge(_status_updates(batch), batch_id, _merge_status)
        if backlog_path is None or orders is None:
            return
        lookup = orders.select("order_id", F.struct("technician_id", "service_line").alias("_grp"))
        touched = batch.select("order_id").distinct().join(lookup, "order_id").select("_grp").distinct()
        status = statuses.read(before=batch_id + 1)
        counts = (
            status.filter(F.col("current_status").isin(*BACKLOG_STATUSES))
            .join(lookup, "order_id")
            .join(touched, "_grp", "left_semi")
            .groupBy("_grp").agg(F.count(F.lit(1)).alias("backlog_orders"))
        )
        gone = touched.join(counts.select("_grp"), "_grp", "left_anti")
        rows = counts.withColumn(DELETED, F.lit(False)).unionByName(
            gone.select("_grp", F.lit(0).cast("bigint").alias("backlog_orders"), F.lit(True).alias(DELETED)))
        KeyedTable(spark, backlog_path, GROUP).write(rows.select("_grp.*", "backlog_orders", DELETED), batch_id)

    run_available(stream, handle, checkpoint)


def read_order_status(spark: SparkSession, status_path: str) -> DataFrame:
    return KeyedTable(spark, status_path, ["order_id"]).read().select(
        "order_id", "current_status", "status_since", F.size("seen").cast("bigint").alias("events"))


def read_backlog(spark: SparkSession, backlog_path: str) -> DataFrame:
    return KeyedTable(spark, backlog_path, GROUP).read()


CONTACT_COLUMNS = ["contact_id", "contact_type", "contact_channel", "contact_outcome", "contact_at"]


def _contact_updates(batch: DataFrame) -> DataFrame:
    return batch.groupBy("customer_id").agg(
        F.max_by(F.struct(*CONTACT_COLUMNS), F.struct("contact_at", "contact_id")).alias("_c")
    ).select("customer_id", "_c.*")


def _merge_contacts(updates: DataFrame, current: DataFrame | None) -> DataFrame:
    if current is None:
        return updates
    old = current.select("customer_id", *[F.col(c).alias("old_" + c) for c in CONTACT_COLUMNS])
    j = updates.join(old, "customer_id", "left")
    newer = F.col("old_contact_id").isNull() | _later("", "old_", ["contact_at", "contact_id"])
    return j.select("customer_id", *[F.when(newer, F.col(c)).otherwise(F.col("old_" + c)).alias(c)
                                     for c in CONTACT_COLUMNS])


def track_latest_contact(spark: SparkSession, landing: str, schema: StructType, contact_path: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep each customer's latest contact; late older contacts and repeats change nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(spark, contact_path, ["customer_id"]).merge(_contact_updates(batch), batch_id, _merge_contacts)

    run_available(event_stream(spark, landing, schema, files_per_batch), handle, checkpoint)


def read_latest_contact(spark: SparkSession, contact_path: str) -> DataFrame:
    return KeyedTable(spark, contact_path, ["customer_id"]).read().select("customer_id", *CONTACT_COLUMNS)


def _pool_updates(batch: DataFrame) -> DataFrame:
    return (
        batch.filter(F.col("linked_status") == "unlinked")
        .groupBy("company_id", month_start("recorded_at").alias("cost_month"))
        .agg(F.sum("cost_amount").alias("unlinked_cost"), F.count(F.lit(1)).alias("entries"))
    )


def _merge_pools(updates: DataFrame, current: DataFrame | None) -> DataFrame:
    if current is None:
        return updates
    old = current.select("company_id", "cost_month", F.col("unlinked_cost").alias("_old_cost"),
                         F.col("entries").alias("_old_entries"))
    j = updates.join(old, ["company_id", "cost_month"], "left")
    cost = F.when(F.col("unlinked_cost").isNull() & F.col("_old_cost").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("unlinked_cost"), F.lit(0)) + F.coalesce(F.col("_old_cost"), F.lit(0)))
    return j.select("company_id", "cost_month", cost.cast("decimal(28,2)").alias("unlinked_cost"),
                    (F.col("entries") + F.coalesce(F.col("_old_entries"), F.lit(0))).alias("entries"))


def track_overhead_pools(spark: SparkSession, landing: str, schema: StructType, pool_path: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Add each batch of unlinked ledger entries to its company-month pool, however late it is posted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(spark, pool_path, POOL).merge(_pool_updates(batch), batch_id, _merge_pools)

    run_available(event_stream(spark, landing, schema, files_per_batch), handle, checkpoint)


def read_pools(spark: SparkSession, pool_path: str) -> DataFrame:
    return KeyedTable(spark, pool_path, POOL).read()
