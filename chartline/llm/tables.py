"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartline.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the cluster's shared storage and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
