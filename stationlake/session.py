"""Session helpers: the shared work folder and Hadoop file-system access."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, as the session names it.

    Taken from the SparkContext's checkpoint directory, else from
    ``spark.checkpoint.dir``. There is no fallback to a machine-local folder: on a
    cluster every executor must see the same path.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder all executors can reach"
        )
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one job's tables or stream state."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/stationlake-work/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of the JVM Hadoop API for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Iterative jobs call this between rounds so that plans stay short and a lost
    executor recomputes from the checkpoint, not from the first round.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def partitions_for(spark: SparkSession, path: str, bytes_per_partition: int = 256 << 20) -> int:
    """How many partitions keep each near ``bytes_per_partition`` of the data stored
    at ``path`` (its size on storage, from one file-system summary call)."""
    fs, p = hadoop_path(spark, path)
    size = fs.getContentSummary(p).getLength()
    return max(1, -(-int(size) // bytes_per_partition))
