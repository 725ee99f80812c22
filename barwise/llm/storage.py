"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.session import fresh_state_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from the files.

    The plan restarts at the files, with their true size, and lost executors read
    them again instead of recomputing what came before.
    """
    path = fresh_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
