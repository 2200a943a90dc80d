"""Prepares a document table for language-model training.

Toxic documents go, one document of each near-duplicate group stays, personal
data is masked, sources are interleaved at target weights, and the result is
packed into training sequences. Each stage works on the table the one before it
wrote, so a failed run can be taken up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, packing, pii, queries, simhash, toxicity
from tillroll.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; the classifier learns from the labelled ones.

    Null and empty texts are scored like any other. Columns of any name pass through.
    """
    score = "_" * max(map(len, docs.columns)) + "toxicity"
    scored = toxicity.add_scores(docs, queries.toxicity_model(spark, sf_dir, docs), score)
    return scored.where(F.col(score) < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; documents without an id all stay."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.select(F.col("component_id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with emails, addresses, card and phone numbers replaced by their kind.

    ``n_chars`` is brought up to date where there is such a column; null texts stay null.
    """
    masked = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with ``mix_slot``, its place in the order in which training should read them."""
    return mixing.interleave(docs, queries.source_weights).drop("mix_block")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, which follow the mix."""
    # Files are read back in any order, so the slots decide.
    in_order = docs.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "doc_id")
    return packing.pack_documents(in_order, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's table lies in a new folder until the next is written."""
    docs, before = queries.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = storage.new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            storage.delete_path(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
