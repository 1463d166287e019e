"""Prepare a corpus for training: keep good documents, drop copies and benchmark passages, and pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm.decontamination import find_contamination
from repairlens.llm.jobs import tokenizer
from repairlens.llm.neardup import near_duplicates
from repairlens.llm.packing import pack_documents
from repairlens.llm.quality import fit_quality, keep_good
from repairlens.llm.repeats import repeated_spans
from repairlens.llm.spans import cut_spans, text_without
from repairlens.operators.sequence import number_rows
from repairlens.session import ensure_checkpoint_dir
from repairlens.workspace import remove_folder, run_folder


#: Rows that Python workers take at once. Each holds a whole text, so Spark's own 10,000 would need much memory on both sides.
BATCH_ROWS = 1000


def beside_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that a stage's helper columns can't clash with any name.

    Also sets the session to pass texts to Python workers in small batches.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("_row"))


def as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, with `text` as it is now."""
    return changed.select(*("text" if x == "text" else F.col(f"_row.`{x}`") for x in docs.columns))


def recounted(docs: DataFrame) -> DataFrame:
    """n_chars of texts that were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, takes for poor.

    Null texts and texts of white space alone go too, since they hold nothing to train on. Repeated rows are judged alike.
    """
    written = beside_text(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return as_before(keep_good(written, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))), docs)


def with_keys(docs: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Add a number for each distinct pair of doc_id and text, and say whether any pair stands in several rows.

    The first text of an id has the id itself. Further texts of an id, and texts without an id, have numbers above all ids.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest = F.xxhash64("text")
    pairs = docs.select(F.col("doc_id").cast("long").alias("_id"), digest.alias("_digest")).groupBy("_id", "_digest").count().checkpoint()
    most, last = pairs.agg(F.max("count"), F.max("_id")).first()
    several = pairs.groupBy("_id").agg(F.min("_digest").alias("_first"), F.count("*").alias("_n")).filter("_n > 1 and _id is not null")
    further = pairs.join(several, "_id").filter("_digest > _first").select("_id", "_digest")
    further = further.unionByName(pairs.filter("_id is null").select("_id", "_digest"))
    keyed = docs.withColumn(name, F.col("doc_id").cast("long"))
    if not further.isEmpty():
        numbers = number_rows(further, [F.col("_id").asc_nulls_last(), "_digest"], "_number")
        same = keyed[name].eqNullSafe(numbers["_id"]) & (digest == numbers["_digest"])
        above = F.col("_number") + F.lit(last or 0)
        keyed = keyed.join(numbers, same, "left").withColumn(name, F.coalesce(above, name)).select(*docs.columns, name)
    return keyed, (most or 0) > 1


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of rows whose texts are the same or nearly so, keep one: that with the smallest id.

    This is decided for each row by its id and text. Of rows that repeat both, one stays. If an id has several texts, each
    is judged by itself; all but one of them, and texts without an id, count as later than every other document. Null and
    empty texts are like no other, so one stays for each id.
    """
    keyed, repeated = with_keys(beside_text(docs), "_key")
    if repeated:
        keyed = keyed.dropDuplicates(["_key"])
    copies = near_duplicates(keyed, id_column="_key").filter(~F.col("kept")).select(F.col("id").alias("_key"))
    return as_before(keyed.join(copies, "_key", "left_anti"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that stand in an earlier document. Texts that share an id are documents of their own.

    All rows stay: a text of which all is cut is empty then, and null and empty texts stay as they are. Rows that repeat
    both id and text are cut alike.
    """
    named, _ = with_keys(beside_text(docs), "id")
    return recounted(as_before(cut_spans(named, repeated_spans(named), id_column="id"), docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that benchmark items hold too, in each row by itself: repeated ids and null ids make no difference.

    All rows stay, and null and empty texts stay as they are.
    """
    found = find_contamination(beside_text(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"), carry=["_row"])
    left = found.select(text_without("text", "spans").alias("text"), F.col("carried._row").alias("_row"))
    return recounted(as_before(left, docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 4096 tokens.

    A null or empty text is a lone end token. Repeated rows are packed as often as they stand there.
    """
    return pack_documents(docs, tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each one's result is written to the shared checkpoint folder and read by the next.

    A result is removed as soon as that of the next stage is written; the last one stays, since packing reads it.
    """
    docs, earlier = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = stage(spark, docs, data_dir)
        if stage is not STAGES[-1][1]:
            folder = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
            if earlier:
                remove_folder(spark, earlier)
            earlier = folder
    return docs
