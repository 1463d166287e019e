"""Order exports as users have them: flat CSV files, written from the model and loaded with each row's position."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repairlens.operators.export import REQUIRED_COLUMNS, clean_header, header_report
from repairlens.sources.sinks import write_csv_folder

# Headers of the flat export, by column; every other name is just put in words.
ABBREVIATIONS = {"Id": "ID", "Brl": "(BRL)", "Sla": "SLA"}


def money_text(amount: Column) -> Column:
    """An amount as people read it: ``R$ 1,180.00``."""
    return F.concat(F.lit("R$ "), F.format_number(amount, 2))


def minute_text(time: Column) -> Column:
    """A time to the minute: ``2026-01-07T09:15``."""
    return F.date_format(time, "yyyy-MM-dd'T'HH:mm")


def flatten_orders(orders: DataFrame, customers: DataFrame, companies: DataFrame, technicians: DataFrame) -> DataFrame:
    """One row of text per order, with the names that its keys stand for.

    An order whose key is null or unknown stays, without the name.  Reading
    the export back gives the same amounts to the cent and times to the minute.
    """
    people = customers.select("customer_id", "customer_name", "phone_number", "city")
    named = (
        orders.join(people, "customer_id", "left")
        .join(companies.select("company_id", "company_name"), "company_id", "left")
        .join(technicians.select("technician_id", "technician_name"), "technician_id", "left")
    )
    return named.select(
        "order_id", "customer_name", "phone_number", "company_name", "service_line", "device_type",
        F.col("order_status").alias("current_status"),
        minute_text(F.col("opened_at")).alias("opened_at"), minute_text(F.col("closed_at")).alias("closed_at"),
        money_text(F.col("quoted_amount")).alias("quoted_amount_brl"),
        money_text(F.col("approved_revenue")).alias("approved_revenue_brl"),
        "technician_name", "city", F.col("sla_target_hours").cast("string").alias("sla_target_hours"),
    )


def display_header(name: str) -> str:
    """A column name in words: ``quoted_amount_brl`` is ``Quoted Amount (BRL)``."""
    return " ".join(ABBREVIATIONS.get(word, word) for word in name.replace("_", " ").title().split())


def write_flat_export(flat: DataFrame, path: str) -> None:
    """Write a flat export as a CSV folder under display headers."""
    write_csv_folder(flat.toDF(*map(display_header, flat.columns)), path)


def first_lines(spark: SparkSession, folder: str) -> dict[str, str]:
    """The first line of every file below a folder, by path. Only the start of each file is read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(root):
        raise FileNotFoundError(f"no order exports below {folder}")
    files, paths = system.listFiles(root, True), []
    while files.hasNext():
        path = files.next().getPath()
        below = path.toString().removeprefix(system.makeQualified(root).toString())
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            paths.append(path)

    def read(path: JavaObject) -> str:
        stream = system.open(path)
        try:
            return (stream.readLine() or "").encode("latin-1").decode("utf-8-sig")  # a character for each byte
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip([path.toString() for path in paths], pool.map(read, paths), strict=True))


def csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The records of CSV files as they are written there: ``file``, ``number`` (from 0, the header) and ``record``.

    A large file is read by many tasks, though a quoted value may hold line breaks. Whether a range of a file starts within
    quotes is known once the quotes of all earlier ranges are counted, so each range counts its records for both cases
    first. Lines without any character are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"))
    in_range = Window.partitionBy("file", "range").orderBy("at")
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    filled = ~F.col("value").isin("", "\r")
    lines = lines.withColumn("odd", F.coalesce(F.sum(quotes).over(before), F.lit(0)) % 2)
    for state in (0, 1):  # records that start up to this line, if the range starts outside or inside quotes
        lines = lines.withColumn(f"records{state}", F.count_if((F.col("odd") == state) & filled).over(in_range))

    ranges = lines.groupBy("file", "range").agg(
        F.sum(quotes).alias("quotes"), *(F.max(f"records{state}").alias(f"records{state}") for state in (0, 1)))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    own = F.when(F.col("inside") == 0, F.col("records0")).otherwise(F.col("records1"))
    ranges = ranges.withColumn("earlier", F.coalesce(F.sum(own).over(earlier), F.lit(0))).select("file", "range", "inside", "earlier")

    placed = lines.join(F.broadcast(ranges), ["file", "range"])  # a row for each range of 128 MB or so
    kept = placed.filter((F.col("odd") != F.col("inside")) | filled)
    number = F.col("earlier") + F.when(F.col("inside") == 0, F.col("records0")).otherwise(F.col("records1")) - 1
    parts = F.array_sort(F.collect_list(F.struct("range", "at", "value")))
    text = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    return kept.groupBy("file", number.alias("number")).agg(F.regexp_replace(text, "\r$", "").alias("record"))


def load_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of all CSV files below a folder as text, with ``export_file`` and ``row_no`` (from 1 in each file).

    Columns go by their cleaned headers, so files may differ in order, case and
    spacing of their headers.  Values keep their exact text, and an empty field
    is null.  A missing folder, or a file that lacks a required column, is an error.
    """
    layouts: dict[str, list[str]] = {}
    for file, header in first_lines(spark, folder).items():
        layouts.setdefault(header, []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no order exports below {folder}")

    fields = [*REQUIRED_COLUMNS, "notes"]
    options = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parts = []
    for header, paths in layouts.items():
        names = next(csv.reader([header]))
        header_report(names)
        columns = [clean_header(name) for name in names]
        schema = ", ".join(f"`{name}` string" for name in columns)
        records = csv_records(spark, paths).filter("number > 0").withColumn("fields", F.from_csv("record", schema, options))
        kept = [F.nullif(F.col(f"fields.`{c}`"), F.lit("")).alias(c) if c in columns else F.lit(None).cast("string").alias(c)
                for c in fields]
        parts.append(records.select("file", F.col("number").cast("bigint").alias("row_no"), *kept))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    below = F.substring_index(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), f"{root}/", -1)
    return rows.select(below.alias("export_file"), "row_no", *fields)


def in_landing_order(loaded: DataFrame) -> DataFrame:
    """Loaded exports with ``export_seq``, by which cleaning keeps an order's last row: by file name, then position."""
    files = loaded.select("export_file").distinct()  # one row per file
    numbered = files.withColumn("_file_no", F.row_number().over(Window.orderBy("export_file")).cast("bigint"))
    return loaded.join(numbered, "export_file").select(
        (F.shiftleft("_file_no", 40) + F.col("row_no")).alias("export_seq"), "export_file", *loaded.columns[2:])
