"""Reading the input tables and resolving the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schema as S

# Declared schemas of the tables this library reads, by table name.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "txn_feed": S.TRANSACTION_SCHEMA,
    "txn_text": S.TEXT_EXPORT_SCHEMA,
    "txn_arrivals": S.ARRIVAL_SCHEMA,
    "dashboard_requests": S.REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table, with its declared schema when it has one.

    A declared schema skips footer-based inference and makes a wrongly typed
    file fail at the scan instead of deep inside a report. Filters and column
    selections applied later are pushed into this scan by Catalyst.
    """
    reader = spark.read
    declared = DECLARED_SCHEMAS.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables: ``spark.checkpoint.dir``.

    Every executor must see this folder, so it is taken from the session
    (or the context's checkpoint directory) and never chosen locally.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the shared work folder for one run's output."""
    return f"{shared_work_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def published_path(spark: SparkSession, name: str) -> str:
    """The fixed place of the published table or model ``name``, the same for every run of a session's work folder."""
    return f"{shared_work_dir(spark)}/tillroll/published/{name}"


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern for streaming table ``name``: matches a single Parquet file or a folder of them.

    Spark's file stream source needs a folder or a glob; the glob covers both layouts.
    """
    return table_path(data_dir, name) + "*"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, lineage cut.

    Used where a small derived table (one row per customer) is read several
    times: later passes read the checkpoint instead of replaying the whole
    transaction pipeline, and a lost executor costs a re-read, not a
    recomputation. The folder is the session's ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def committed_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of sub-folders ``<prefix>=<n>`` of ``folder`` that hold a success marker.

    Spark's file committer writes the marker last, so a folder without it
    is a write that did not finish and is ignored.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version of the versioned table at ``root`` (``version=<n>`` folders)."""
    versions = committed_numbers(spark, root, "version")
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int, schema) -> DataFrame:
    """One version of a versioned table."""
    return spark.read.schema(schema).parquet(f"{root}/version={version}")


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder of the version after the newest committed one at ``root``. One writer at a time may use it."""
    newest = latest_version(spark, root)
    return f"{root}/version={0 if newest is None else newest + 1}"


def write_next_version(df: DataFrame, root: str, previous: int | None) -> int:
    """Write ``df`` as the version after ``previous``, in one job commit; return its number.

    Readers keep seeing ``previous`` until the new folder's success marker
    exists. A run that stops before that leaves no marker, and its rerun
    rewrites the same version.
    """
    version = 0 if previous is None else previous + 1
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    return version
