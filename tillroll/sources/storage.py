"""Where jobs write, and the few file operations Spark's writers do not cover.

Output of the packaged jobs goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and a lost executor
loses nothing. Deleting and renaming go through Hadoop's ``FileSystem`` on the
JVM side, which works for any filesystem Spark itself can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root if it is not set yet."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; callers pass only folders they wrote themselves."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return bool(fs.delete(hpath, True))
    return False


def empty_folders(spark: SparkSession, paths: Iterable[str]) -> None:
    """Leave partition folders without data, each by overwriting it with a table of no rows."""
    no_rows = spark.createDataFrame([], "value int, part int")

    def empty(path: str) -> None:
        writer = no_rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("part").parquet(path)

    with ThreadPool(8) as pool:
        pool.map(empty, paths)


def run_together(writes: list[Callable[[], None]]) -> None:
    """Run independent writes at the same time, so that one computes while another puts its files in place."""
    with ThreadPool(max(1, len(writes))) as pool:
        pool.map(lambda write: write(), writes, chunksize=1)


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` in one task, and the tasks as many as the session shuffles to.

    For tables of many small folders: making the files takes longer than
    filling them, so adaptive execution should not merge these tasks. They are
    dealt by a hash of ``columns``: dealing by the columns themselves is left out for
    rows just grouped by it, and those tasks are merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.hash(*columns))


def place_partition_files(spark: SparkSession, source: str, dest: str, name: str) -> None:
    """Move the one data file of every partition folder of ``source`` to the same folder of ``dest``.

    It is called ``name`` there and replaces a file of that name in one step.
    """
    fs, _ = _fs(spark, source)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE

    def place(partition: str) -> None:
        written = [s.getPath() for s in fs.listStatus(hadoop.Path(f"{source}/{partition}"))]
        (data,) = [path for path in written if path.getName().startswith("part-")]
        fs.mkdirs(hadoop.Path(f"{dest}/{partition}"))
        target = fs.makeQualified(hadoop.Path(f"{dest}/{partition}/{name}"))
        # Only a file that is there already needs the slower call that replaces it.
        if fs.exists(target) or not fs.rename(data, target):
            files.rename(fs.makeQualified(data), target, replace)

    with ThreadPool(8) as pool:
        pool.map(place, list_dirs(spark, source))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (partition folders), or [] if absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
