"""The service business's model tables, one Parquet dataset each."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

MODEL_TABLES = (
    "dim_company",
    "dim_customer",
    "dim_technician",
    "fact_service_order",
    "fact_order_status_history",
    "fact_cost_entry",
    "fact_customer_contact",
    "service_orders_raw",
    "price_list",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class ModelTables:
    """Lazy handles on the model tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("dim_company")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @cached_property
    def technicians(self) -> DataFrame:
        return self.table("dim_technician")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("fact_service_order")

    @cached_property
    def status_history(self) -> DataFrame:
        return self.table("fact_order_status_history")

    @cached_property
    def costs(self) -> DataFrame:
        return self.table("fact_cost_entry")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.table("fact_customer_contact")

    @cached_property
    def raw_export(self) -> DataFrame:
        return self.table("service_orders_raw")

    @cached_property
    def price_list(self) -> DataFrame:
        return self.table("price_list")
