"""Where jobs write their tables, models and stream progress.

Every write goes below the shared folder the cluster names in ``spark.checkpoint.dir``
(or the folder set with ``SparkContext.setCheckpointDir``), so that the files survive the
loss of any executor and every node can read them back. Only a local-mode session
without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    On a cluster the setting is required. A local-mode session (one machine) without it
    gets a new scratch folder, registered as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write tables need a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Let DataFrame.checkpoint write to the shared folder, unless the context has one set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/blotter/{name}-{uuid.uuid4().hex[:12]}"


def kept(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that later steps don't repeat it."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
