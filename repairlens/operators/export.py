"""Cleaning the weekly order export: headers, text fields, values, row validation.

The export lands as text with inconsistent case, padding, spellings, time
and number formats.  Every step is a column expression evaluated row by row,
so a value never depends on other rows, and the whole cleaning is a single
projection over the scan.  Only the choice of the kept row per order needs a
shuffle, done as one ``max_by`` aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repairlens.functions import (
    digits_only,
    lookup_key,
    null_if_token,
    parse_amount,
    parse_number,
    parse_timestamp,
    strip_text,
    title_case,
)

# Columns every export must carry, by their normalised names.
REQUIRED_COLUMNS = (
    "order_id", "customer_name", "phone_number", "company_name", "service_line", "device_type",
    "current_status", "opened_at", "closed_at", "quoted_amount_brl", "approved_revenue_brl",
    "technician_name", "city", "sla_target_hours",
)
# Lineage columns added when files land; they are not export fields.
LINEAGE_COLUMNS = ("export_seq", "export_file")

NAME_COLUMNS = ("customer_name", "company_name", "device_type", "technician_name", "city")
VALUE_COLUMNS = ("opened_at", "closed_at", "quoted_amount_brl", "approved_revenue_brl", "sla_target_hours")

# Canonical service lines by lookup key.
SERVICE_LINES = {
    "computer repair": "Computer Repair",
    "mobile repair": "Mobile Repair",
    "b2b support": "B2B Support",
    "onsite visit": "Onsite Visit",
}
# Canonical statuses by lookup key.
STATUSES = {
    "delivered": "delivered",
    "ready for pickup": "ready_for_pickup",
    "ready for pick up": "ready_for_pickup",
    "in repair": "in_repair",
    "awaiting part": "awaiting_part",
    "quote rejected": "quote_rejected",
    "cancelled": "cancelled",
}

CLEAN_FIELDS = (
    "order_id", "customer_name", "phone_number", "company_name", "service_line", "device_type",
    "current_status", "technician_name", "city",
)


class MissingColumnsError(ValueError):
    """An export lacks required columns, or two headers normalise to the same name."""


def clean_header(name: str) -> str:
    """Trim, lower-case, turn runs outside a-z0-9 into '_' and strip outer '_'."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def header_report(columns: Sequence[str]) -> list[tuple[int, str, str, bool]]:
    """``(position, raw_name, clean_name, is_required)`` per export column.

    Raises :class:`MissingColumnsError` naming all missing required columns
    (sorted), or the colliding names when two headers normalise alike.
    """
    fields = [c for c in columns if c not in LINEAGE_COLUMNS]
    rows = [(i + 1, raw, clean_header(raw), clean_header(raw) in REQUIRED_COLUMNS) for i, raw in enumerate(fields)]
    seen: dict[str, int] = {}
    for _, _, clean, _ in rows:
        seen[clean] = seen.get(clean, 0) + 1
    collisions = sorted(n for n, k in seen.items() if k > 1)
    if collisions:
        raise MissingColumnsError(f"columns normalise to the same name: {', '.join(collisions)}")
    missing = sorted(set(REQUIRED_COLUMNS) - set(seen))
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return rows


def export_header_check(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The header check as a table: one row per export column (lineage excluded)."""
    rows = header_report(raw.columns)
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string, is_required boolean")


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename export columns to their clean names after checking the header."""
    header_report(raw.columns)
    return raw.toDF(*[c if c in LINEAGE_COLUMNS else clean_header(c) for c in raw.columns])


def _field(name: str) -> Column:
    return null_if_token(F.col(name))


def _each(names: Sequence[str], clean: Callable[[Column], Column]) -> dict[str, Column]:
    """``clean`` applied to the value of each field, as one function over an array of them.

    Written out field by field, the cleaning compiles to a single method that
    is too long for the JVM to optimise, and takes several times as long.
    """
    values = F.transform(F.array(*names), lambda value: clean(null_if_token(value)))
    return {name: values[i] for i, name in enumerate(names)}


def _canonical_line(c: Column) -> Column:
    known = F.create_map(*[F.lit(x) for kv in SERVICE_LINES.items() for x in kv])
    return F.coalesce(F.try_element_at(known, lookup_key(c)), title_case(strip_text(c)))


def _canonical_status(c: Column) -> Column:
    known = F.create_map(*[F.lit(x) for kv in STATUSES.items() for x in kv])
    key = lookup_key(c)
    return F.coalesce(F.try_element_at(known, key), F.translate(key, " ", "_"))


def cleaned_fields() -> dict[str, Column]:
    """Clean text expressions per field, over a frame with standardised column names."""
    out = {"order_id": _field("order_id"), **_each(NAME_COLUMNS, lambda name: title_case(strip_text(name)))}
    out["phone_number"] = digits_only(_field("phone_number"))
    out["service_line"] = _canonical_line(_field("service_line"))
    out["current_status"] = _canonical_status(_field("current_status"))
    return out


def parsed_values() -> dict[str, Column]:
    """Parsed time and number expressions per field; unreadable values are null."""
    text = _each(VALUE_COLUMNS, strip_text)
    return {
        "opened_at": parse_timestamp(text["opened_at"]),
        "closed_at": parse_timestamp(text["closed_at"]),
        "quoted_amount_brl": parse_amount(text["quoted_amount_brl"]),
        "approved_revenue_brl": parse_amount(text["approved_revenue_brl"]),
        "sla_target_hours": parse_number(text["sla_target_hours"]),
    }


def export_field_cleaning(export: DataFrame) -> DataFrame:
    """Clean text fields of every export row, keyed by ``export_seq``."""
    f = cleaned_fields()
    return standardize_columns(export).select("export_seq", *[f[c].alias(c) for c in CLEAN_FIELDS])


def export_value_parsing(export: DataFrame) -> DataFrame:
    """Parse time and number fields of every export row, keyed by ``export_seq``."""
    v = parsed_values()
    return standardize_columns(export).select(
        "export_seq",
        v["opened_at"].alias("opened_at"),
        v["closed_at"].alias("closed_at"),
        v["quoted_amount_brl"].cast("double").alias("quoted_amount_brl"),
        v["approved_revenue_brl"].cast("double").alias("approved_revenue_brl"),
        v["sla_target_hours"].alias("sla_target_hours"),
    )


def reject_reason() -> Column:
    """Why a row is dropped (null if it is valid), over a frame with the text fields and the parsed values.

    The first of ``missing_field``, ``negative_amount`` and ``bad_sla`` that
    applies, before deduplication.  Cleaning never turns text into null, so
    the text fields may be clean or not.
    """
    missing = F.col("opened_at").isNull()
    for c in ("order_id", "customer_name", "current_status", "company_name"):
        missing = missing | F.col(c).isNull()
    negative = F.coalesce(F.col("quoted_amount_brl") < 0, F.lit(False)) | F.coalesce(
        F.col("approved_revenue_brl") < 0, F.lit(False)
    )
    bad_sla = F.coalesce(F.col("sla_target_hours") <= 0, F.lit(True))
    return (
        F.when(missing, F.lit("missing_field"))
        .when(negative, F.lit("negative_amount"))
        .when(bad_sla, F.lit("bad_sla"))
    )


def typed_export(export: DataFrame) -> DataFrame:
    """Every export row with clean text, parsed values (amounts as decimals), ``notes`` and the reject reason."""
    f, v = cleaned_fields(), parsed_values()
    std = standardize_columns(export)
    notes = F.col("notes") if "notes" in std.columns else F.lit(None).cast("string")
    return std.select(
        "export_seq", "export_file",
        *[f[c].alias(c) for c in ("order_id", "customer_name", "phone_number", "company_name", "service_line",
                                  "device_type", "current_status")],
        v["opened_at"].alias("opened_at"), v["closed_at"].alias("closed_at"),
        v["quoted_amount_brl"].alias("quoted_amount_brl"), v["approved_revenue_brl"].alias("approved_revenue_brl"),
        f["technician_name"].alias("technician_name"), f["city"].alias("city"),
        v["sla_target_hours"].alias("sla_target_hours"),
        notes.alias("notes"),
    ).withColumn("reject_reason", reject_reason())


def _judged(export: DataFrame) -> DataFrame:
    """Order id and reject reason of every export row, without its other fields."""
    texts = [_field(c).alias(c) for c in ("order_id", "customer_name", "current_status", "company_name")]
    values = [value.alias(c) for c, value in parsed_values().items()]
    return standardize_columns(export).select("export_seq", "export_file", *texts, *values).select(
        "export_seq", "export_file", "order_id", reject_reason().alias("reject_reason"))


def export_row_validation(export: DataFrame) -> DataFrame:
    """Every export row's fate: dropped with a reason, superseded, or kept.

    The kept row of an order is its last valid row in landing order
    (``export_seq``); a valid row followed by an invalid one stays kept.
    Invalid rows are each a group of their own, so missing ids do not meet in
    one task.
    """
    valid = F.col("reject_reason").isNull()
    of_order = Window.partitionBy(F.when(valid, F.col("order_id")), F.when(~valid, F.col("export_seq")))
    superseded = valid & (F.col("export_seq") < F.max("export_seq").over(of_order))
    reason = F.when(superseded, F.lit("superseded")).otherwise(F.col("reject_reason"))
    return _judged(export).withColumn("reject_reason", reason).withColumn("kept", F.col("reject_reason").isNull())


def last_valid_rows(export: DataFrame) -> DataFrame:
    """The export rows that stay, one per order: its last valid row in landing order, still as text.

    They are found on narrow columns, so that only they need cleaning.
    """
    last = _judged(export).filter(F.col("reject_reason").isNull()).groupBy("order_id").agg(F.max("export_seq").alias("export_seq"))
    return export.join(last.select("export_seq"), "export_seq", "left_semi")


def latest_valid_rows(typed: DataFrame) -> DataFrame:
    """One row per order id: its valid row with the greatest ``export_seq``.

    A single ``max_by`` aggregation; partial aggregation keeps an order that
    is exported very often from skewing the shuffle.
    """
    valid = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    payload = [c for c in valid.columns if c != "order_id"]
    return (
        valid.groupBy("order_id")
        .agg(F.max_by(F.struct(*payload), F.col("export_seq")).alias("_row"))
        .select("order_id", "_row.*")
    )
