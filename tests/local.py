"""The folder of test tables and the Spark session that tests share."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``: ``TEST_DATA_DIR``, without a default."""
    return os.environ["TEST_DATA_DIR"]


def local_session() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        work = tempfile.mkdtemp(prefix="tillroll-tests-")
        session.conf.set("spark.checkpoint.dir", work)
        session.sparkContext.setCheckpointDir(work)
    return session
