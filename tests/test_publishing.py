"""Tables are published in versions: readers of an older one are not disturbed."""

import os

import pytest

from repairlens import jobs


def ids(df):
    return sorted(r.id for r in df.collect())


def test_gold_follows_the_export(spark, data_root, scratch_dir):
    export = spark.read.parquet(os.path.join(data_root, "sf0.001", "service_orders_raw.parquet"))
    landed = f"{scratch_dir}/service_orders_raw.parquet"
    count = lambda: sum(r.orders_opened for r in jobs.gold_daily_operations_kpis(spark, scratch_dir).collect())
    export.write.parquet(landed)
    silver = jobs.silver_service_orders(spark, scratch_dir)
    all_orders = silver.count()
    assert count() == all_orders == count()
    export.filter("export_seq % 3 = 0").write.mode("overwrite").parquet(landed)
    assert 0 < count() < all_orders == silver.count()


def test_bronze_names_files_that_are_there(spark, data_root):
    bronze = jobs.bronze_service_orders(spark, os.path.join(data_root, "sf0.001"))
    files = [r.source_file for r in bronze.select("source_file").distinct().collect()]
    assert files and all(os.path.exists(f.removeprefix("file://").removeprefix("file:")) for f in files)
