"""Ready-to-run corpus jobs: each takes (spark, data_dir) and returns a DataFrame over the whole table it names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairlens.llm.chat import rotate_perspectives
from repairlens.llm.collocations import mine_collocations
from repairlens.llm.decontamination import find_contamination
from repairlens.llm.neardup import near_duplicates
from repairlens.llm.neighbours import nearest_neighbours
from repairlens.llm.packing import pack_documents
from repairlens.llm.quality import fit_quality, score_quality
from repairlens.llm.repeats import remove_repeats
from repairlens.llm.setjoin import similar_documents
from repairlens.llm.sharding import shuffle_into_shards
from repairlens.llm.tokencount import count_tokens
from repairlens.llm.toxicity import fit_toxicity, score_toxicity


def tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, to measure a classifier on: one part of several by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into sequences of 4096 tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer())
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of two words."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group that each document belongs to if all pairs with 85 % of their four-word shingles in common are linked."""
    groups = similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that stand in an earlier one."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def classified(scores: DataFrame, kept_out: Column, least: float) -> DataFrame:
    """Scores with the decision at a threshold."""
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic. Labels of a third of all ids are held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    weights = fit_toxicity(docs, labels.filter(~held_out(3, 1)))
    return classified(score_toxicity(docs, weights), held_out(3, 1), 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good. Labels of a fifth of all ids are held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.filter(~held_out(5, 0)))
    return classified(score_quality(docs, model), held_out(5, 0), 0.3)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from the view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_contamination(*tables)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 24 shards, texts included, and tell what lies in each slot."""

    def size_and_digest() -> list[Column]:
        text = F.coalesce("text", F.lit(""))
        return [(F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")]

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *size_and_digest())
    shards = shuffle_into_shards(docs, ["doc_id", "size", "text_crc32"], 24)
    return shards.select(
        "doc_id", *size_and_digest(), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer("piece_bpe_32k.model"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
