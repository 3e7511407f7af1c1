"""Writing tables (Parquet or CSV) and reading CSV back with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# CSV options that keep every value through a write and a read: a header line, no
# trimming of padded text, '' quoted apart from NULL, quotes doubled so that backslashes
# are ordinary text, and microsecond timestamps.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


# Marker for NULL when reading CSV. Spark's reader maps an unquoted empty field to
# the marker (hence NULL) and a quoted "" to ''; the default marker '' would merge them.
CSV_READ_NULL_MARKER = "\u0000<null>\u0000"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``, replacing what was there by default.

    Parquet is the default: columnar, compressed, with statistics that let
    later scans skip row groups. CSV is written with a header line and
    :data:`CSV_EXACT_OPTIONS`, so reading it back with the declared schema
    returns the same values. Spark's
    file committer publishes the output only when every task succeeded, so
    a lost executor makes the task rerun instead of leaving half a table.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_EXACT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV files typed by a declared ``schema`` (no inference pass).

    Read with the options :func:`write_table` writes with; an unquoted empty
    field is NULL and a quoted one ``''``. Values may hold line breaks, so
    each file is read by one task.
    """
    options = dict(CSV_EXACT_OPTIONS)
    options.update(emptyValue="", nullValue=CSV_READ_NULL_MARKER, multiLine="true")
    return spark.read.schema(schema).options(**options).csv(path)
