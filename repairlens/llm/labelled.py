"""Labelled documents to learn a classifier from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, most_rows: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """id, label and text of at most most_rows labelled documents, chosen by a hash of their ids.

    Null ids and labels are left out, and of several labels for one id the largest counts.
    """
    known = labels.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    known = known.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(label_column).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most_rows)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
