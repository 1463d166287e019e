"""Landed export files: bronze append, silver merge by order, incremental daily KPIs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.operators.export import header_report, latest_valid_rows, standardize_columns, typed_export
from repairlens.plans.cleaning import add_order_measures, as_of_time, finalize_clean
from repairlens.plans.medallion import gold_daily_operations_kpis
from repairlens.streaming.versions import DELETED, KeyedTable, run_available, write_version

FILE = "_landed_file"
# What the daily KPIs need of an order.
DAILY_INPUT = ("opened_at", "closed_at", "approved_revenue_brl", "current_status", "sla_target_hours")


def landed_files(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet files landing in ``landing``, a few files per micro-batch, with each row's file."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return files.select("*", F.col("_metadata.file_path").alias(FILE))


def checked_rows(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """The batch's rows, once the header of each of its files has passed the check.

    The stream reads every file by one schema, in which a column that a file lacks would just be null; so the files are
    asked themselves.
    """
    for (file,) in batch.select(FILE).distinct().collect():  # as many as a batch has files
        header_report(spark.read.parquet(file).columns)
    return batch.drop(FILE)


def ingest_bronze(spark: SparkSession, landing: str, schema: StructType, bronze_path: str, checkpoint: str,
                  files_per_batch: int = 1) -> None:
    """Append landed export rows to bronze, renamed to clean names, kept as raw text.

    A batch whose header lacks a required column stops the stream with
    :class:`~repairlens.operators.export.MissingColumnsError`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = standardize_columns(checked_rows(spark, batch)).withColumn("ingested_at", F.current_timestamp())
        write_version(rows, bronze_path, batch_id)

    run_available(landed_files(spark, landing, schema, files_per_batch), handle, checkpoint)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path).drop("batch_id")


def _newer(updates: DataFrame, current: DataFrame | None) -> DataFrame:
    """Rows of ``updates`` whose order is new or carries a later ``export_seq``."""
    if current is None:
        return updates
    seen = current.select("order_id", F.col("export_seq").alias("_seen_seq"))
    return (
        updates.join(seen, "order_id", "left")
        .filter(F.col("_seen_seq").isNull() | (F.col("export_seq") > F.col("_seen_seq")))
        .drop("_seen_seq")
    )


def merge_export(spark: SparkSession, landing: str, schema: StructType, reference_date: dt.date | str,
                 silver_path: str, quarantine_path: str, checkpoint: str, daily_path: str | None = None,
                 files_per_batch: int = 1) -> None:
    """Clean each batch and merge its valid rows into the silver order table by ``order_id``.

    A later valid row (by ``export_seq``) replaces the stored one; an invalid
    row never inserts, replaces or deletes and goes to the quarantine with
    its reason.  With ``daily_path``, the daily KPI rows of every opening date
    an inserted or changed order lands on or leaves are recomputed from the
    merged table and replaced; a date left without orders is deleted.  A file whose
    header lacks a required column stops the stream.
    """
    silver = KeyedTable(spark, silver_path, ["order_id"])

    def merge(typed: DataFrame, batch_id: int, keep: Callable[[DataFrame], DataFrame]) -> None:
        write_version(typed.filter(F.col("reject_reason").isNotNull()), quarantine_path, batch_id)
        latest = latest_valid_rows(typed)
        current = silver.read(before=batch_id, touched=latest, columns=["export_seq", "opened_at"])
        winners = keep(_newer(latest, current))
        silver.write(winners, batch_id)
        if daily_path is None:
            return
        touched = winners.select(F.to_date("opened_at").alias("opened_date"))
        if current is not None:
            left = current.join(winners.select("order_id"), "order_id", "left_semi")
            touched = touched.unionByName(left.select(F.to_date("opened_at").alias("opened_date")))
        touched = keep(touched.distinct())
        merged = silver.read(before=batch_id + 1, columns=DAILY_INPUT)
        if merged is None:
            return
        measured = add_order_measures(merged, as_of_time(reference_date)).withColumn(
            "approved_revenue_brl", F.col("approved_revenue_brl").cast("double"))
        fresh = keep(_daily_rows(measured.join(touched, F.to_date("opened_at").eqNullSafe(
            F.col("opened_date")), "left_semi")))
        gone = touched.join(fresh.select("opened_date"), "opened_date", "left_anti")
        deletions = gone.select(
            "opened_date", *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in fresh.columns[1:]])
        KeyedTable(spark, daily_path, ["opened_date"]).write(
            fresh.withColumn(DELETED, F.lit(False)).unionByName(deletions.withColumn(DELETED, F.lit(True))), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []  # what several steps of a batch read is computed once

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist())
            return rows

        try:
            # Cleaning takes far longer than reading, and a file may be read by one task; so its rows are dealt out first.
            rows = checked_rows(spark, batch).repartition("export_seq")
            merge(keep(typed_export(rows)), batch_id, keep)
        finally:
            for rows in kept:
                rows.unpersist()

    run_available(landed_files(spark, landing, schema, files_per_batch), handle, checkpoint)


def _daily_rows(clean: DataFrame) -> DataFrame:
    flag = F.col("order_health_flag")
    silver_like = clean.select(
        F.to_date("opened_at").alias("opened_date"), "approved_revenue_brl", "current_status",
        F.when(flag == "sla_breached", 1).otherwise(0).alias("sla_breached_flag"),
        F.when(flag == "critical_delay", 1).otherwise(0).alias("critical_delay_flag"),
    )
    return gold_daily_operations_kpis(silver_like)


def read_silver(spark: SparkSession, silver_path: str, reference_date: dt.date | str) -> DataFrame:
    """The merged clean order table."""
    return finalize_clean(KeyedTable(spark, silver_path, ["order_id"]).read(), reference_date)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """The incrementally maintained daily KPI table."""
    return KeyedTable(spark, daily_path, ["opened_date"]).read()
