"""Where jobs put the folders they write: stores, quarantines, topics and stream checkpoints.

Everything goes under the session's checkpoint directory, which on a cluster
names a shared folder that survives the loss of any executor. Each run takes
a fresh, uniquely named subfolder and never removes anything it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    When none is configured and Spark runs in local mode (tests, a laptop), a
    fresh local folder is made and set. On a cluster a missing setting is an
    error: a machine-local folder would not survive losing that machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:  # a Spark Connect session: the server's setting applies
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plateline-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to a new run folder and read back, for results used more than once."""
    path = run_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_if_any(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of one job (created by whoever writes to it)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
