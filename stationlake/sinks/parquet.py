"""Parquet tables that readers never see half written.

Spark writes every load into a new folder inside the table's folder. Which folders make up
the table is said by one small pointer file, ``_current``: it is written beside and then
renamed into place once the data is complete. Readers (``sources.tables.read_table``) see
the old table or the new one, and a run that fails leaves the old pointer. Several tables
can be written first and published together.

Data folders start with ``_``, which Spark's file listing skips. Earlier data stays on
storage. One job at a time may write a table.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlake.session import hadoop_path

POINTER = "_current"


@dataclass
class WriteReport:
    """What a write did: the table path, the folder its rows went to and their number."""

    path: str
    folder: str
    rows_written: int


def table_folders(spark: SparkSession, target: str) -> list[str] | None:
    """The data folders of the table at ``target``, or None if nothing was published there."""
    fs, p = hadoop_path(spark, f"{target}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def publish(spark: SparkSession, target: str, folders: list[str]) -> None:
    """Make ``folders`` the content of the table at ``target``, in one rename."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, aside = hadoop_path(spark, f"{target}/{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(aside, False)
    try:
        out.write(bytearray("\n".join(folders).encode()))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(aside, hadoop_path(spark, f"{target}/{POINTER}")[1], options)


def observed_rows(obs: Observation, name: str = "rows") -> int:
    """A count that an ``Observation`` collected; 0 when the plan ran no task at all (an
    empty input can leave no partitions, and then no metrics are sent)."""
    try:
        value = obs.get.get(name)
    except Exception:
        return 0
    return int(value or 0)


def new_folder(label: str = "d") -> str:
    """A fresh name for a data folder."""
    return f"_{label}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a data folder that the calling job has made in this run."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_data(df: DataFrame, target: str, sort_by=None, cluster_by=None, partitions: int | None = None,
               label: str = "d") -> WriteReport:
    """Write ``df`` into a new data folder of ``target`` that no reader sees until it is
    published. A failed write removes its folder.

    ``cluster_by`` range-partitions the rows on those keys, so each file has a narrow key
    range and a hot key spreads over several files; ``sort_by`` sorts within files.
    """
    folder, out = new_folder(label), df
    if cluster_by:
        out = out.repartitionByRange(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    seen = Observation(f"write_{uuid.uuid4().hex[:8]}")
    try:
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/{folder}")
    except Exception:
        remove_folder(df.sparkSession, f"{target}/{folder}")
        raise
    return WriteReport(target, folder, observed_rows(seen))


def _has_plain_files(spark: SparkSession, target: str) -> bool:
    fs, p = hadoop_path(spark, target)
    return bool(fs.exists(p)) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def replace_table(df: DataFrame, target: str, sort_by=None, cluster_by=None, partitions: int | None = None) -> WriteReport:
    """Make ``df`` the whole content of the table at ``target``; see ``write_data``."""
    if _has_plain_files(df.sparkSession, target):
        raise ValueError(f"{target} is a plain Parquet table: its files would stay visible to "
                         "other readers; write to a new path")
    report = write_data(df, target, sort_by, cluster_by, partitions)
    publish(df.sparkSession, target, [report.folder])
    return report


def append_table(df: DataFrame, target: str, txn: tuple[str, int] | None = None) -> WriteReport:
    """Add ``df``'s rows to the table at ``target``; existing rows and duplicates stay. The
    files of a plain Parquet table become part of it.

    ``txn`` = (writer, batch number) names the data folder after the batch; a batch the table
    already has is skipped, so a replayed stream batch is not applied twice.
    """
    spark = df.sparkSession
    folders = table_folders(spark, target)
    if folders is None:
        folders = ["."] if _has_plain_files(spark, target) else []
    label = f"{txn[0]}-{txn[1]}" if txn else "d"
    done = [f for f in folders if txn and f.startswith(f"_{label}-")]
    if done:
        return WriteReport(target, done[0], 0)
    report = write_data(df, target, label=label)
    publish(spark, target, [*folders, report.folder])
    return report
