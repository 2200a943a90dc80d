"""The training-data operators applied to whole tables, as ``query(spark, source_folder)``.

``source_folder`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``. Each query hands a table to its operator and derives
identifiers and checksums from the operator's full output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    code_search,
    conversations,
    exact_search,
    infilling,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    shards,
    simhash,
    tokenfiles,
    toxicity,
)
from tillroll.sources import storage

TOXIC_FROM = 0.3
TOXIC_SAMPLE, OTHER_SAMPLE = 1_500, 4_500
RATED_SAMPLE = 8_000


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def largest_products(spark: SparkSession, source: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product of components in 1024ths."""
    is_query = F.col("vec_id") % 100 == 0
    return exact_search.top_products(table(spark, source, "embeddings"), is_query, 10, "floor(1024D * x)")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """For every fiftieth vector, the five others found nearest by cosine."""
    return code_search.nearest_by_cosine(table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most two bits."""
    found = simhash.near_duplicates(table(spark, source, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Where each document holds emails, IP addresses, payment cards and phone numbers."""
    rows, learned = pii.find_spans(table(spark, source, "documents"))
    counts = [
        F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
        for i, kind in enumerate(pii.KINDS)
    ]
    return pii.with_learned(rows, learned).select(
        "doc_id",
        *counts,
        F.sha2(pii.span_text("found"), 256).alias("base_sha256"),
        pii.span_text("spans").alias("spans"),
    )


def without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How much of each text is left once passages that earlier documents hold are removed."""
    left = repeats.remove_repeats(table(spark, source, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_weights(sizes: dict) -> dict:
    """Target weight of each source: its size to the power 0.7, which lifts small sources."""
    return mixing.tempered(0.7)(sizes)


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """Each document's block within its source and that block's slot in the training mix."""
    mixed = mixing.interleave(table(spark, source, "documents"), source_weights)
    return mixed.select("doc_id", "source", F.col("mix_block").alias("block"), F.col("mix_slot").alias("slot"))


def _held_out() -> Column:
    """A quarter of all documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, source: str, documents: DataFrame) -> toxicity.ToxicityModel:
    """The classifier trained on a bounded sample of the labelled ``documents`` that are not held out."""
    labels = table(spark, source, "labels").where(~_held_out())
    return toxicity.train(toxicity.training_sample(documents, labels, TOXIC_SAMPLE, OTHER_SAMPLE))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    scored = toxicity.add_scores(documents, toxicity_model(spark, source, documents), "score")
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Store all documents as Huffman-coded token files, and list the documents read back from them."""
    folder = storage.new_run_folder(spark, "tokens")
    tokenfiles.write_tokens(table(spark, source, "documents"), folder, tokenizer_file())
    return tokenfiles.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(table(spark, source, "documents"), tokenizer_file())


def graded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's expected grade: 0 poor, 1 readable but toxic, 2 good.

    ``selected`` marks documents that are more likely poor than not poor as
    false. The model learns from a bounded sample of the rated documents.
    """
    documents = table(spark, source, "documents").select("doc_id", "text")
    rated = table(spark, source, "labels").where(~_held_out())
    rated = rated.where("doc_id is not null and quality is not null and toxic is not null")
    rated = rated.groupBy("doc_id").agg(F.min(F.expr("if(quality = 0, 0, if(toxic > 0, 1, 2))")).alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(RATED_SAMPLE)
    model = quality.train(documents.join(F.broadcast(rated), "doc_id"), top_grade=2)
    graded = quality.add_grades(documents, model)
    return graded.select("doc_id", "expected_grade", "top_probability", (F.col("expected_grade") >= 1).alias("selected"))


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Store all documents as 24 shards of equal row counts, and list what their files hold."""
    documents, folder = table(spark, source, "documents"), storage.new_run_folder(spark, "shards")
    shards.write_shards(documents, ["lang", "source", "n_chars"], 24, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    return shards.read_shards(spark, folder, documents.schema).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filled_in_middle(spark: SparkSession, source: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    moved = infilling.fill_in_middle(table(spark, source, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        F.col("fim_words").alias("n"),
        F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"),
        F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infilling.original_text().cast("binary"), 256).alias("restored_sha256"),
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation in ``turns``."""
    audits = storage.cut_lineage(turns.sparkSession, conversations.audit(turns))
    found = conversations.digests(conversations.repaired_turns(turns, audits))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        audits.drop("signs")
        .join(found, audits.conv_id.eqNullSafe(found.conv_id), "left")
        .select(*[audits[c] for c in audits.columns if c != "signs"], F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
    )
