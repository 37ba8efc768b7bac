"""Tables a job writes for itself in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage: what follows reads the files, which survive lost executors, and
    the plan above runs once however often its result is used.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
