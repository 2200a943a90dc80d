"""Alarms for stores whose orders stop arriving in the daily batches.

Each micro-batch of the stream leaves three small tables, in folders of its
own: the landing batches it brought, when each store was last seen, and the
alarms it raised or cleared. It only reads those of earlier micro-batches, so
one that runs again after a failure writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import storage
from tillroll.streaming.jobs import _start, feed_stream

#: A store is silent when this many batches in a row lack it.
QUIET_BATCHES = 7
_SEEN = "store_id string, number long, batch_id int, alarmed boolean"


def _last_epoch(spark: SparkSession, folder: str, epoch: int) -> str | None:
    held = [int(name.split("=")[1]) for name in storage.list_dirs(spark, folder) if name.startswith("epoch=")]
    return f"{folder}/epoch={max(e for e in held if e < epoch)}" if min(held, default=epoch) < epoch else None


def watch_stores(rows: DataFrame, table: str, epoch: int, quiet: int = QUIET_BATCHES) -> None:
    """Take feed rows of whole landing batches; rows of a batch older than the last one change nothing.

    Only landing days reach the driver.
    """
    spark = rows.sparkSession
    earlier = _last_epoch(spark, f"{table}/batches", epoch)
    newest, last = (0, -1)
    if earlier:
        newest, last = spark.read.schema("number long, batch_id int").parquet(earlier).agg(F.max(F.struct("number", "batch_id"))).first()[0]
    fresh = sorted(r.batch_id for r in rows.where(F.col("batch_id") > last).select("batch_id").distinct().collect())
    numbered = [(newest, last)] * (earlier is not None) + [(newest + i, b) for i, b in enumerate(fresh, 1)]
    newest += len(fresh)
    batches = spark.createDataFrame(numbered, "number long, batch_id int")
    seen = rows.where(F.col("store_id").isNotNull()).select("store_id", "batch_id").distinct().join(F.broadcast(batches), "batch_id")
    seen = seen.select("store_id", "number", "batch_id", F.lit(False).alias("alarmed"))
    held = _last_epoch(spark, f"{table}/stores", epoch)
    if held:
        seen = seen.unionByName(spark.read.schema(_SEEN).parquet(held))
    in_turn = Window.partitionBy("store_id").orderBy("number", "alarmed")
    seen = seen.withColumns({"next_number": F.lead("number").over(in_turn), "back_batch": F.lead("batch_id").over(in_turn)})
    silent = F.coalesce("next_number", F.lit(newest + 1)) - F.col("number") > quiet
    seen = storage.cut_lineage(spark, seen.withColumn("silent", silent))
    alarm = batches.select((F.col("number") - quiet).alias("number"), F.col("batch_id").alias("alarm_batch"))
    # An alarm raised before has its batch in an earlier folder and is only cleared here.
    raised = seen.where("silent and (not alarmed or back_batch is not null)").join(F.broadcast(alarm), "number", "left")
    raised.select(
        "store_id",
        F.col("batch_id").alias("last_batch"),
        F.when(~F.col("alarmed"), F.col("alarm_batch")).alias("alarm_batch"),
        "back_batch",
    ).write.mode("overwrite").parquet(f"{table}/alarms/epoch={epoch}")
    batches.write.mode("overwrite").parquet(f"{table}/batches/epoch={epoch}")
    latest = seen.where("next_number is null").select("store_id", "number", "batch_id", F.col("silent").alias("alarmed"))
    latest.write.mode("overwrite").parquet(f"{table}/stores/epoch={epoch}")


def start_silent_stores(
    spark: SparkSession, landing: str, table: str, checkpoint: str, quiet: int = QUIET_BATCHES, once: bool = True
) -> StreamingQuery:
    """Watch the feed rows that land in ``landing``, whole batches in their order."""
    watched = feed_stream(spark, landing).select("store_id", "batch_id")
    writer = watched.writeStream.foreachBatch(lambda rows, epoch: watch_stores(rows, table, epoch, quiet))
    return _start(writer, checkpoint, once)


def silences(spark: SparkSession, table: str) -> DataFrame:
    """One row per silence; ``back_batch`` is null while it lasts."""
    alarms = spark.read.schema("store_id string, last_batch int, alarm_batch int, back_batch int").parquet(f"{table}/alarms")
    return alarms.groupBy("store_id", "last_batch").agg(F.max("alarm_batch").alias("alarm_batch"), F.max("back_batch").alias("back_batch"))
