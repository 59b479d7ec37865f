"""Access to the job's input tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir/name.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant rows as delivered in CSV drops (coordinates still text)."""
    return read_table(spark, tables_dir, "restaurants")


def weather_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather readings with the year, month and day of their folder."""
    return read_table(spark, tables_dir, "weather_obs")


def geocoder_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of forward-geocoding requests and their raw replies."""
    return read_table(spark, tables_dir, "geocoder_responses")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of ZIP archives with their content."""
    return read_table(spark, tables_dir, "archive_members")


def weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File listing (path, size, modified_at) of a merged weather tree."""
    return read_table(spark, tables_dir, "weather_files")
