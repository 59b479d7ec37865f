"""Address resolution: judging logged replies, one answer per address, attaching it to rows,
and running live lookups on executors.

Only rows missing a coordinate need an answer, and an address shared by many
rows is resolved once: the lookup table has one row per distinct address and
is joined back to the rows. A live lookup therefore costs one request per
distinct needed address (plus retries), never one per row.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.coordinates import missing_coordinate
from geoweave.functions.geocode import with_judged_reply


def judged_replies(log: DataFrame) -> DataFrame:
    """Every log row with its parsed fields and ``status``."""
    return with_judged_reply(log)


def resolve_addresses(log: DataFrame) -> DataFrame:
    """One row per distinct logged address: status, lat, lng, resolved_at, attempts.

    If any reply for the address is 'ok', the latest 'ok' reply (by requested_at,
    then request_id) gives the coordinates. Otherwise the status of the latest
    reply is kept and the coordinates are null, so failures are remembered too.
    """
    judged = judged_replies(log)
    ok = F.col("status") == "ok"
    order = F.struct("requested_at", "request_id")
    best_ok = F.max_by(
        F.when(ok, F.struct("lat", "lng", F.col("requested_at").alias("resolved_at"))),
        F.when(ok, order),
    )
    latest_status = F.max_by(F.col("status"), order)
    return (
        judged.groupBy("address")
        .agg(
            best_ok.alias("__ok"),
            latest_status.alias("__latest"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .select(
            "address",
            F.when(F.col("__ok").isNotNull(), F.lit("ok")).otherwise(F.col("__latest")).alias("status"),
            F.col("__ok.lat").alias("lat"),
            F.col("__ok.lng").alias("lng"),
            F.col("__ok.resolved_at").alias("resolved_at"),
            "attempts",
        )
    )


def attach_geocoded(
    rows: DataFrame,
    resolved: DataFrame,
    address: str = "address",
    lat: str = "lat",
    lng: str = "lng",
    verify_unique: bool = False,
) -> DataFrame:
    """Add ``geocoded``: null when both coordinates are present, else [lat, lng] of the
    resolved address, or [null, null] when the address is empty or unresolved.

    Rows with both coordinates skip the lookup entirely; only the rows that
    need an answer are joined to the one-row-per-address table, by exact text.
    A table from :func:`resolve_addresses` is unique by construction; pass
    ``verify_unique`` for a table from elsewhere, since a repeated address would
    multiply rows.
    """
    if verify_unique:
        check_unique_addresses(resolved)
    answers = resolved.where(F.col("status") == "ok").select(
        F.col("address").alias("__addr"),
        F.array(F.col("lat").cast("double"), F.col("lng").cast("double")).alias("__pair"),
    )
    need = missing_coordinate(lat, lng)
    complete = rows.where(~need).withColumn(
        "geocoded", F.lit(None).cast(T.ArrayType(T.DoubleType()))
    )
    incomplete = rows.where(need).join(
        answers, (F.col(address) == F.col("__addr")) & (F.col(address) != ""), "left"
    )
    incomplete = incomplete.withColumn(
        "geocoded",
        F.coalesce(F.col("__pair"), F.array(F.lit(None).cast("double"), F.lit(None).cast("double"))),
    ).drop("__addr", "__pair")
    return complete.unionByName(incomplete)


def check_unique_addresses(resolved: DataFrame) -> None:
    """Fail when a lookup table holds an address twice (it would multiply rows)."""
    dup = resolved.groupBy("address").count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"lookup table holds address {dup[0]['address']!r} more than once")


# ---------------------------------------------------------------------------
# Live lookups
# ---------------------------------------------------------------------------

LOOKUP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TOO_MANY_REQUESTS = 429


class HttpTransport:
    """Forward-geocoding GET request; returns (http_status or None, body or None).

    ``endpoint`` is the service's JSON forward-geocoding URL; the request sends
    ``q``, ``key``, ``limit=1``, ``no_annotations=1`` and ``no_record=1``. The key
    is sent as a query parameter and never logged or returned.
    """

    def __init__(self, api_key: str, endpoint: str, timeout_s: float = 10.0):
        self.api_key = api_key
        self.endpoint = endpoint
        self.timeout_s = timeout_s

    def __call__(self, address: str) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode(
            {"q": address, "key": self.api_key, "limit": 1, "no_annotations": 1, "no_record": 1}
        )
        try:
            with urllib.request.urlopen(f"{self.endpoint}?{query}", timeout=self.timeout_s) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, _error_text(e)
        except Exception:
            return None, None


def _error_text(error: urllib.error.HTTPError) -> str | None:
    """What an error reply says, or None if it breaks off or times out."""
    try:
        return error.read().decode("utf-8", "replace")
    except Exception:
        return None


def _needs_retry(http_status: int | None, body: str | None) -> bool:
    """Whether another attempt may help: after no reply, rate limiting, server errors and bodies that are not JSON."""
    if http_status is None or http_status == TOO_MANY_REQUESTS or http_status >= 500:
        return True
    if 200 <= http_status < 300:
        try:
            return not isinstance(json.loads(body or ""), dict)
        except ValueError:
            return True
    return False


def lookup_with_retry(
    address: str,
    transport: Callable[[str], tuple[int | None, str | None]],
    max_attempts: int = 3,
    backoff_s: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple]:
    """Call ``transport`` up to ``max_attempts`` times, waiting backoff_s * attempt between
    tries; returns one log tuple per attempt. Only transient failures are retried:
    a definite answer (even a low-confidence one) ends the lookup. A transport that
    raises counts as no reply, so that no address can stop the job."""
    log = []
    for attempt in range(1, max_attempts + 1):
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = transport(address)
        except Exception:
            status, body = None, None
        log.append((address, attempt, at, status, body))
        if not _needs_retry(status, body) or attempt == max_attempts:
            break
        sleep(backoff_s * attempt)
    return log


def geocode_addresses(
    addresses: DataFrame,
    transport: Callable[[str], tuple[int | None, str | None]],
    max_attempts: int = 3,
    backoff_s: float = 1.0,
    parallelism: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Look up each distinct address once on the executors and log every reply.

    ``transport`` must be picklable; it runs inside ``mapInArrow`` tasks. The
    number of partitions bounds the number of concurrent requests. Because a
    lazy plan reruns on every action and on task retries, persist or write
    the returned log before using it more than once; delivery is at least once.
    """
    todo = addresses.select("address").where(F.col("address").isNotNull() & (F.col("address") != "")).distinct()
    if parallelism:
        todo = todo.repartition(parallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for address in batch.column("address").to_pylist():
                rows.extend(lookup_with_retry(address, transport, max_attempts, backoff_s, sleep))
            if rows:
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().int >> 65 for _ in rows], pa.int64()),
                        pa.array(cols[0], pa.string()),
                        pa.array(cols[1], pa.int32()),
                        pa.array(cols[2], pa.timestamp("us")),
                        pa.array(cols[3], pa.int32()),
                        pa.array(cols[4], pa.string()),
                    ],
                    names=[f.name for f in LOOKUP_LOG_SCHEMA.fields],
                )

    return todo.mapInArrow(run, LOOKUP_LOG_SCHEMA)


# ---------------------------------------------------------------------------
# Lookup runs in a log
# ---------------------------------------------------------------------------


def attempt_stats(log: DataFrame) -> DataFrame:
    """Per address: runs, requests, retries, runs_ok, runs_exhausted, first_ok_attempt.

    A run is an attempt-1 row plus the following attempt-2/3 rows of the same
    address up to its next attempt-1 row, in (requested_at, request_id) order.

    The run number of a row is a running count of attempt-1 rows. It is
    computed as a two-level prefix sum so that no task sorts the whole log of
    one address: running counts within each hour slice of an address, plus
    the attempt-1 total of that address's earlier slices.
    """
    from pyspark.sql import Window

    judged = judged_replies(log).select("address", "request_id", "requested_at", "attempt", "status")
    # Rows without a time sort first, as they do in (requested_at, request_id) order.
    hour = F.coalesce(F.floor(F.unix_micros("requested_at") / F.lit(3_600_000_000)), F.lit(-(1 << 62)))
    sliced = judged.withColumns({"__s": hour, "__first": F.when(F.col("attempt") == 1, 1).otherwise(0)})
    within = Window.partitionBy("address", "__s").orderBy("requested_at", "request_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy("address").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("address", "__s")
        .agg(F.sum("__first").alias("__t"))
        .withColumn("__off", F.coalesce(F.sum("__t").over(earlier), F.lit(0)))
        .drop("__t")
    )
    runs = (
        sliced.withColumn("__local", F.sum("__first").over(within))
        .join(offsets, ["address", "__s"])
        .withColumn("run", F.col("__off") + F.col("__local"))
    )
    per_run = (
        runs.where(F.col("run") > 0)
        .groupBy("address", "run")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.col("status") == "ok").alias("ok"),
            F.min(F.when(F.col("status") == "ok", F.col("attempt"))).alias("first_ok"),
        )
    )
    run_stats = per_run.groupBy("address").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("ok")).alias("runs_ok"),
        F.count_if((F.col("rows") == 3) & ~F.col("ok")).alias("runs_exhausted"),
        F.min("first_ok").alias("first_ok_attempt"),
    )
    requests = judged.groupBy("address").agg(F.count(F.lit(1)).alias("requests"))
    return (
        requests.join(run_stats, "address", "left")
        .select(
            "address",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            "requests",
            (F.col("requests") - F.coalesce("runs", F.lit(0))).alias("retries"),
            F.coalesce("runs_ok", F.lit(0)).cast("bigint").alias("runs_ok"),
            F.coalesce("runs_exhausted", F.lit(0)).cast("bigint").alias("runs_exhausted"),
            F.col("first_ok_attempt").cast("int").alias("first_ok_attempt"),
        )
    )
