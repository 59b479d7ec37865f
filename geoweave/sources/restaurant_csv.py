"""Restaurant CSV drops: reading by header name, parsing coordinates, quarantine.

Drops arrive as ``<root>/batch=YYYY-MM-DD/part-NNNNN.csv``, each file with its own
header line. Headers may list the columns in any order, so the reader never
trusts positions: executors read the first line of each file, files with the same header
are read together by Spark's CSV source, and values are picked by name. Types are then applied with
``try_cast`` from an explicit schema; nothing is inferred, and each file is parsed once.

A header must name ``REQUIRED_COLUMNS``. Other expected columns that it lacks are
null, and further columns are left out. A file without such a header stops the
job with an error that names it. Quoted values may hold line breaks and doubled quotes.
"""

from __future__ import annotations

import csv
import functools
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.coordinates import coordinate_status, parse_coordinate
from geoweave.sources.stores import file_system

# Columns of a restaurant drop with their types; lat and lng stay text until parsed.
RESTAURANT_COLUMNS = [
    ("id", T.LongType()),
    ("franchise_id", T.IntegerType()),
    ("franchise_name", T.StringType()),
    ("restaurant_franchise_id", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.StringType()),
    ("lng", T.StringType()),
]
RESTAURANT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RESTAURANT_COLUMNS])

REQUIRED_COLUMNS = ("city", "country", "lat", "lng")
# Unquoted empty fields are nulls; a quoted "" stays an empty string.
_NULL_SENTINEL = "\u0000"


def _options(multiline: bool) -> dict[str, str]:
    return {
        "header": "true",
        "enforceSchema": "true",
        "nullValue": _NULL_SENTINEL,
        "multiLine": str(multiline).lower(),
        "escape": '"',
        "mode": "PERMISSIVE",
    }


def file_headers(files: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """The files (column ``path``) by their header, read from the first line of each.

    The driver gets one path for each file, as it does for any read of files.
    """

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, headers = batch.column("path").to_pylist(), []
            for path in paths:
                store, name = file_system(path)
                with store.open_input_stream(name) as stream, io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as text:
                    headers.append(next(filter(None, csv.reader(text)), []))
            yield pa.record_batch({"path": paths, "header": pa.array(headers, pa.list_(pa.string()))})

    found = files.select("path").mapInArrow(first_lines, "path string, header array<string>")
    groups = found.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    headless = [p for g in groups if not set(REQUIRED_COLUMNS) <= set(g.header) for p in g.paths]
    if headless:
        raise ValueError(f"no header with the columns {', '.join(REQUIRED_COLUMNS)} in: {', '.join(headless[:10])}")
    return {tuple(g.header): g.paths for g in groups}


def read_drop_files(files: DataFrame, base: str, multiline: bool = True, all_columns: bool = False) -> DataFrame:
    """The rows of the CSV files that ``files`` lists in its column ``path``.

    ``source_file`` is a file's path relative to ``base``. With ``all_columns``, the columns are
    those that the headers name, unknown ones as text.
    """
    spark = files.sparkSession
    by_header = file_headers(files)
    columns = RESTAURANT_COLUMNS
    if all_columns:
        named = {name for header in by_header for name in header} - {""}
        known = [c for c in RESTAURANT_COLUMNS if c[0] in named]
        columns = known + [(n, T.StringType()) for n in sorted(named - {n for n, _ in known})]
    base = base.rstrip("/")
    path = F.col("_metadata.file_path")
    local = F.regexp_replace(path, r"^file:(//)?", "")
    source = F.when(local.startswith(base + "/"), F.substr(local, F.lit(len(base) + 2))).otherwise(path)

    groups = []
    for header, paths in sorted(by_header.items()):
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]  # no name is a pattern
        rows = spark.read.schema(schema).options(**_options(multiline)).csv(literal)
        picked = []
        for name, kind in columns:
            value = F.col(f"_c{header.index(name)}") if name in header else F.lit(None).cast("string")
            picked.append((value if kind == T.StringType() else F.trim(value).try_cast(kind)).alias(name))
        groups.append(rows.select(*picked, source.alias("source_file")))
    if not groups:
        schema = T.StructType([T.StructField(n, t) for n, t in columns] + [T.StructField("source_file", T.StringType())])
        return spark.createDataFrame([], schema)
    return functools.reduce(DataFrame.union, groups)


def read_restaurant_drops(
    spark: SparkSession,
    root: str,
    relative_to: str | None = None,
    multiline: bool = True,
    all_columns: bool = False,
) -> DataFrame:
    """Read every ``*.csv`` file under ``root`` into the restaurant schema plus ``source_file``.

    ``all_columns`` keeps the columns that the files have instead.

    ``source_file`` is the file path relative to ``relative_to`` (default: the
    parent folder of ``root``), e.g. ``restaurant_csv/batch=2023-05-02/part-00000.csv``. With
    ``multiline`` off, no value may hold a line break, and large files are split over tasks.
    """
    root = root.rstrip("/")
    listed = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.csv").load(root)
    return read_drop_files(listed.select("path"), relative_to or root.rsplit("/", 1)[0], multiline, all_columns)


def with_parsed_coordinates(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse lat/lng text into doubles and add ``coord_status``.

    'ok' when both parse; 'unparsable' when any non-empty text fails; else
    'missing'. Values are kept even when out of range. With ``keep_text`` the
    original texts stay as ``lat_text`` and ``lng_text``.
    """
    out = df.withColumns(
        {
            "coord_status": coordinate_status("lat", "lng"),
            "__lat": parse_coordinate("lat"),
            "__lng": parse_coordinate("lng"),
        }
    )
    if keep_text:
        out = out.withColumnsRenamed({"lat": "lat_text", "lng": "lng_text"})
    else:
        out = out.drop("lat", "lng")
    out = out.withColumnsRenamed({"__lat": "lat", "__lng": "lng"})
    order = [c for c in df.columns] + ["coord_status"]
    if keep_text:
        order += ["lat_text", "lng_text"]
    return out.select(*order)


def ingest_restaurants(df: DataFrame) -> DataFrame:
    """Rows with parsed coordinates and ``coord_status``, columns in drop order."""
    return with_parsed_coordinates(df)


def write_unparsable(df: DataFrame, quarantine: str) -> str:
    """Publish rows whose coordinate text cannot be read, with that original text,
    as a new snapshot of the quarantine table ``quarantine``; returns its run id."""
    from geoweave.sources.sinks import publish_table

    rows = with_parsed_coordinates(df, keep_text=True).where(
        F.col("coord_status") == "unparsable"
    )
    return publish_table(rows, quarantine)
