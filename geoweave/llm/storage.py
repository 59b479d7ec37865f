"""Intermediate tables on the storage that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geoweave.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files, so a lost executor costs at most the tasks it
    was running, and nothing upstream is computed twice.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
