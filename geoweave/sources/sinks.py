"""Parquet outputs partitioned by geohash cell.

Two ways to publish:

* :func:`write_by_cell` replaces the target folder in place (static overwrite).
  Cells absent from the new rows disappear.
* :func:`publish_snapshot` writes each run into its own folder and then adds a
  commit record. :func:`read_published` only ever reads the newest committed
  run, so readers never see a half-written output, and a run that stopped part
  way is simply never committed; rerunning publishes a complete new snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("cutoff", T.TimestampType()),
    ]
)


def write_by_cell(df: DataFrame, path: str, cell: str | list[str] = "geohash", lying_by_cell: bool = False) -> None:
    """Replace ``path`` with ``df`` as Parquet, one folder per cell (or per value of other columns).

    Rows with a null cell go to the default partition folder. Rows are
    rebalanced by cell first so each cell is written by few tasks, while
    adaptive execution still splits a crowded cell across several tasks.
    Rows ``lying_by_cell`` already are written where they are.
    """
    rows = df if lying_by_cell else df.hint("rebalance", *([cell] if isinstance(cell, str) else cell))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(cell)
        .parquet(path)
    )


def append_by_cell(df: DataFrame, path: str, cell: str = "geohash") -> None:
    """Append ``df`` under ``path`` without touching files already there."""
    df.hint("rebalance", cell).write.mode("append").partitionBy(cell).parquet(path)


def read_by_cell(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a cell-partitioned output with an explicit schema.

    The schema keeps the cell as text: without it, a folder like
    ``geohash=0123`` would be inferred as the integer 123.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, target: str, partition_by: str | list[str] | None = None, run_id: str | None = None) -> str:
    """Write ``df`` as a new snapshot under ``target`` and commit it; returns the run id.

    The data goes to ``target/runs/<run_id>``; only after that write has
    finished is a commit record added under ``target/commits``. Readers pick
    the newest committed run, so a write that stops part way is never seen.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    target = target.rstrip("/")
    data = f"{target}/runs/{run_id}"
    if partition_by:
        write_by_cell(df, data, partition_by)
    else:
        df.write.mode("overwrite").parquet(data)
    commit_run(spark, target, run_id)
    return run_id


def commit_run(spark: SparkSession, target: str, run_id: str, cutoff: dt.datetime | None = None) -> None:
    """Make a finished run the one that readers of ``target`` see.

    ``cutoff`` says up to when the run's inputs count as taken in.
    """
    commit = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), cutoff)], COMMIT_SCHEMA
    )
    commit.coalesce(1).write.mode("overwrite").json(f"{target.rstrip('/')}/commits/run_id={run_id}")


def publish_snapshot(df: DataFrame, target: str, cell: str = "geohash", run_id: str | None = None) -> str:
    """Publish ``df`` partitioned by cell as a new committed snapshot (see :func:`publish_table`)."""
    return publish_table(df, target, cell, run_id)


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its path does not exist.

    Any other failure is raised: a storage error must never pass for an empty table.
    """
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_commit(spark: SparkSession, target: str) -> str | None:
    """Run id of the newest committed snapshot, or None when nothing is committed."""
    target = target.rstrip("/")
    commits = if_present(lambda: spark.read.schema(COMMIT_SCHEMA).json(f"{target}/commits"))
    if commits is None:
        return None
    row = commits.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def last_cutoff(spark: SparkSession, target: str) -> dt.datetime | None:
    """The latest cutoff that a committed run recorded, if any."""
    commits = if_present(lambda: spark.read.schema(COMMIT_SCHEMA).json(f"{target.rstrip('/')}/commits"))
    return None if commits is None else commits.agg(F.max("cutoff")).first()[0]


def read_published(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot under ``target``."""
    run_id = latest_commit(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return read_by_cell(spark, f"{target.rstrip('/')}/runs/{run_id}", schema)


def read_published_table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of an unpartitioned table."""
    run_id = latest_commit(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/runs/{run_id}")
