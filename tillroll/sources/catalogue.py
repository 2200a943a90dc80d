"""Loading catalogue CSV files into one-row-per-key Parquet tables.

CSV is read with the declared schema and a header, never inferred. Keys whose
rows repeat identically load once; keys whose rows disagree are rejected into
a quarantine folder, because a repeated key would multiply revenue in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dimensions import conflicting_rows, conform


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Quoted fields may hold doubled quotes and line breaks; a header in another order is an error."""
    options = {"header": True, "mode": "FAILFAST", "enforceSchema": False, "escape": '"', "multiLine": True}
    return spark.read.schema(schema).options(**options).csv(path)


def load_dimension_csv(spark: SparkSession, path: str, schema: T.StructType, key: str, dest: str) -> DataFrame:
    """Write ``dest`` (one row per agreeing key) and ``dest``_quarantine; return the loaded table."""
    raw = read_csv(spark, path, schema)
    conform(raw, key).select(*schema.fieldNames()).write.mode("overwrite").parquet(dest)
    conflicting_rows(raw, key).write.mode("overwrite").parquet(f"{dest}_quarantine")
    return spark.read.schema(schema).parquet(dest)


#: A line of CSV text; line breaks within quotes belong to it.
CSV_LINE = r'(?:"(?:[^"]++|"")*+"|[^\r\n])++'


def parse_landings(files: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """The entries that raw catalogue files list, with the ``reason`` why an entry can't be used.

    ``files`` has ``file_name``, ``landed_at`` and ``body``, CSV text whose
    header may name the columns of ``schema`` in any order. Text is kept as
    written, and an empty field is null. Whole numbers may be padded. Reasons
    are ``columns`` (another header), ``fields`` (too many or too few),
    ``key`` (blank) and ``number``; null marks a good entry.
    """
    names = schema.fieldNames()
    fields = ", ".join(f"_{i} string" for i in range(len(names)))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "escape": '"'}
    lines = F.regexp_extract_all("body", F.lit(CSV_LINE), F.lit(0))
    header = F.transform(F.split(F.translate(F.element_at("_lines", 1), '"', ""), ","), lambda name: F.trim(name))
    listed = (
        files.select("file_name", "landed_at", lines.alias("_lines"))
        .select("file_name", "landed_at", header.alias("_header"), F.explode(F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1)))).alias("_line"))
        .withColumn("_entry", F.from_csv("_line", f"{fields}, _bad string", options))
    )
    values = F.array(*[F.col(f"_entry._{i}") for i in range(len(names))])
    known = F.sort_array("_header") == F.array(*map(F.lit, sorted(names)))
    raw = {n: F.when(known, F.get(values, (F.array_position("_header", n) - 1).cast("int"))) for n in names}
    whole = {f.name for f in schema if isinstance(f.dataType, T.LongType)}
    typed = {n: F.trim(c).try_cast("long") if n in whole else c for n, c in raw.items()}
    bad_number = [(F.trim(raw[n]) != "") & ~F.trim(raw[n]).rlike(r"^[+-]?[0-9]{1,18}$") for n in whole]
    reason = (
        F.when(~known, "columns")
        .when(F.col("_entry._bad").isNotNull(), "fields")
        .when(F.coalesce(F.trim(raw[key]), F.lit("")) == "", "key")
    )
    for bad in bad_number:
        reason = reason.when(bad, "number")
    return listed.select("file_name", "landed_at", *[c.alias(n) for n, c in typed.items()], reason.alias("reason"))
