from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tillroll.llm import mixing, queries
from tillroll.sources import storage


def test_sequences_follow_the_mix_however_files_are_read(spark):
    """Every made-up text fills a sequence of its own, so its first piece shows when it was packed."""
    rows = [(i, prose(i, 2100), f"s{i % 6}") for i in range(42)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slots = {r.doc_id: r.mix_slot for r in mixing.interleave(documents, queries.source_weights).collect()}
    reread = corpus_pipeline.mix_sources(spark, documents, "").repartition(7)
    packed = corpus_pipeline.pack_sequences(spark, reread, "").where("start = 0").orderBy("sequence_id").collect()
    order = [slots[r.doc_id] for r in packed]
    assert len(order) == 42 and len(set(order)) == 6 and order == sorted(order)


def written(spark, documents):
    """A folder with ``documents`` and made-up labels for some of them."""
    folder = storage.new_run_folder(spark, "test-pipeline")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = documents.where("doc_id >= 100").select("doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("toxic"))
    labels.distinct().write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_rows_pass_through_all_stages(spark, odd_documents):
    documents = odd_documents.withColumn("toxicity_score", F.lit("as it was")).withColumn("n_chars", F.lit(0))
    folder = written(spark, documents)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.cut_lineage(spark, stage(spark, docs, folder))
        assert docs.columns[: len(documents.columns)] == documents.columns
    assert docs.where("toxicity_score <> 'as it was' or n_chars <> length(text)").count() == 0
    kept = {r.doc_id for r in docs.collect()}
    assert None in kept and len(kept) > 50
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept


def test_an_empty_table_gives_no_sequences(spark, odd_documents):
    assert corpus_pipeline.run(spark, written(spark, odd_documents.where("false"))).count() == 0
