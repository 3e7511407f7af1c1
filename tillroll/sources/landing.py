"""Landing raw exports in the raw zone, whole or file by file.

The raw zone keeps every value exactly as delivered (text, no trimming, no
conversion between ``''`` and NULL) together with the file and line it came
from, so any later typing decision can be replayed against the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.sources.sinks import CSV_EXACT_OPTIONS, CSV_READ_NULL_MARKER, write_table


RAW_SCHEMA = S.TEXT_EXPORT_SCHEMA
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headered CSV files with every column read as text, plus ``source_file`` and ``line_no``.

    No inference pass and no trimming. CSV cannot tell an empty field from
    a missing one; as in Spark's reader, an unquoted empty field is NULL and
    a quoted ``""`` is ``''``, while the text ``NULL`` stays text. Quotes
    inside a value are doubled. ``line_no`` is the line on which a record
    begins; the header is line 1.

    Quoted values may hold line breaks, so each file is read by one task.
    Where every record is known to be one line, ``line_breaks=False`` lets
    several tasks share a large file.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in S.TRANSACTION_COLUMNS])
    options = CSV_EXACT_OPTIONS | {"nullValue": CSV_READ_NULL_MARKER, "emptyValue": "", "multiLine": str(line_breaks).lower()}
    rows = (
        spark.read.schema(text_schema)
        .options(**options)
        .csv(path)
        .select(
            *S.TRANSACTION_COLUMNS,
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    line = _first_lines(rows) if line_breaks else _lines_by_split(rows)
    return line.select(*S.TRANSACTION_COLUMNS, "source_file", F.col("_line").cast("int").alias("line_no"))


def _first_lines(rows: DataFrame) -> DataFrame:
    """Add ``_line``, counting the lines of all records before, for files read by one task each."""
    lines = 1 + F.regexp_count(F.concat_ws(",", *S.TRANSACTION_COLUMNS), F.lit(r"\r\n|\r|\n"))
    before = Window.partitionBy("source_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_lines", lines).withColumn("_line", 2 + F.coalesce(F.sum("_lines").over(before), F.lit(0)))


def _lines_by_split(rows: DataFrame) -> DataFrame:
    """Add ``_line`` for records of one line each, without gathering a file into one task.

    Each file split counts its own rows, the (few) per-split counts give each
    split its offset in the file, and a row's line is its split's offset plus
    its position within the split.
    """
    splits = rows.groupBy("source_file", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    line = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + 2
    return rows.join(splits, ["source_file", "_split"]).withColumn("_line", line)


def land_raw(df: DataFrame, raw_zone: str) -> None:
    """Replace the raw zone with ``df``: the zone never holds two loads.

    The write is an overwrite committed by Spark's file committer, so a
    rerun after a stop leaves exactly one copy of the input.
    """
    write_table(df.select(*RAW_COLUMNS), raw_zone, mode="overwrite")


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The raw zone, with its declared text schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_zone).select(*RAW_COLUMNS)


def _landed_files(spark: SparkSession, manifest: str) -> DataFrame:
    schema = T.StructType([T.StructField("source_file", T.StringType())])
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(manifest)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(manifest)


def land_new_files(spark: SparkSession, incoming: DataFrame, raw_zone: str, manifest: str) -> int:
    """Land the files of ``incoming`` that are not landed yet; return how many were new.

    ``incoming`` holds rows of arriving files, identified by
    ``source_file``. Files named in the ``manifest`` are skipped; rows
    repeated within a file (the same file delivered twice) are kept once per
    (``source_file``, ``line_no``). New files are written as their own
    partitions with dynamic partition overwrite, and only then added to the
    manifest. A run that stops before its manifest commit is simply redone:
    the rerun rewrites the same partitions, so no file is lost or doubled,
    however the files are spread over runs.
    """
    landed = _landed_files(spark, manifest)
    new_rows = incoming.select(*RAW_COLUMNS).join(landed, "source_file", "left_anti")
    new_rows = new_rows.dropDuplicates(["source_file", "line_no"]).persist()
    try:
        new_files = new_rows.select("source_file").distinct()
        n_new = new_files.count()
        if n_new == 0:
            return 0
        (
            new_rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(raw_zone)
        )
        new_files.write.mode("append").parquet(manifest)
        return n_new
    finally:
        new_rows.unpersist()


def read_landed_files(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The file-by-file raw zone, with ``source_file`` back as an ordinary text column."""
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("basePath", raw_zone)
        .parquet(raw_zone)
        .select(*RAW_COLUMNS)
    )
