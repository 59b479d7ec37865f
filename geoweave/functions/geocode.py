"""Parsing and judging forward-geocoding replies as native JSON expressions.

A reply body is JSON shaped like
``{"status": {"code", "message"}, "results": [{"confidence", "geometry": {"lat", "lng"}}, ...]}``.
Only the first candidate counts; later ones are ignored even when they score better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a reply that the job reads; everything else in the body is ignored.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "status",
            T.StructType(
                [
                    T.StructField("code", T.IntegerType()),
                    T.StructField("message", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("confidence", T.DoubleType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("lat", T.DoubleType()),
                                    T.StructField("lng", T.DoubleType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

MIN_CONFIDENCE = 5.0

PARSED_COLUMNS = ("status_code", "status_message", "result_count", "confidence", "lat", "lng")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body) -> Column:
    """True when the text is one JSON object (not an array, scalar or junk)."""
    return F.json_object_keys(_col(body)).isNotNull()


def with_parsed_reply(df: DataFrame, body: str = "body") -> DataFrame:
    """Add status_code, status_message, result_count and the first candidate's
    confidence, lat and lng. All are null when the body is not a JSON object."""
    tmp = "__reply"
    obj = is_json_object(body)
    parsed = df.withColumn(tmp, F.when(obj, F.from_json(F.col(body), REPLY_SCHEMA)))
    first = F.get(F.col(f"{tmp}.results"), 0)
    return parsed.withColumns(
        {
            "status_code": F.col(f"{tmp}.status.code"),
            "status_message": F.col(f"{tmp}.status.message"),
            "result_count": F.when(
                F.col(f"{tmp}.results").isNotNull(), F.size(F.col(f"{tmp}.results"))
            ),
            "confidence": first.getField("confidence"),
            "lat": first.getField("geometry").getField("lat"),
            "lng": first.getField("geometry").getField("lng"),
        }
    ).drop(tmp)


def reply_status(http_status, body, status_code, result_count, confidence, lat, lng) -> Column:
    """Judge one reply; the first rule that applies wins.

    request_error: no reply or an HTTP status outside 200-299;
    malformed: the body is not a JSON object;
    api_error: the API status code is absent or not 200;
    no_results: no candidates;
    low_confidence: the first candidate's confidence is below 5 (absent counts as 0);
    malformed: the first candidate lacks a coordinate;
    ok: otherwise, including confidence of exactly 5.
    """
    http = _col(http_status)
    return (
        F.when(http.isNull() | ~http.between(200, 299), F.lit("request_error"))
        .when(~is_json_object(body) | _col(body).isNull(), F.lit("malformed"))
        .when(_col(status_code).isNull() | (_col(status_code) != 200), F.lit("api_error"))
        .when(F.coalesce(_col(result_count), F.lit(0)) == 0, F.lit("no_results"))
        .when(F.coalesce(_col(confidence), F.lit(0.0)) < MIN_CONFIDENCE, F.lit("low_confidence"))
        .when(_col(lat).isNull() | _col(lng).isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def with_judged_reply(df: DataFrame, http_status: str = "http_status", body: str = "body") -> DataFrame:
    """Parse a reply and add ``status``; lat and lng stay set only for 'ok'."""
    parsed = with_parsed_reply(df, body)
    status = reply_status(
        http_status, body, "status_code", "result_count", "confidence", "lat", "lng"
    )
    return parsed.withColumn("status", status).withColumns(
        {
            "lat": F.when(F.col("status") == "ok", F.col("lat")),
            "lng": F.when(F.col("status") == "ok", F.col("lng")),
        }
    )
