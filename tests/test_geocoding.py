import datetime as dt
import json

from pyspark.sql import functions as F

from geoweave.operators.geocoding import (
    HttpTransport,
    attach_geocoded,
    geocode_addresses,
    judged_replies,
    lookup_with_retry,
    resolve_addresses,
)

LOG_SCHEMA = "request_id bigint, address string, attempt int, requested_at timestamp, http_status int, body string"
T0 = dt.datetime(2023, 6, 1, 8, 0, 0)


def reply(confidence=None, lat=None, lng=None, code=200, results=True, extra=None):
    cand = {}
    if confidence is not None:
        cand["confidence"] = confidence
    if lat is not None or lng is not None:
        cand["geometry"] = {k: v for k, v in (("lat", lat), ("lng", lng)) if v is not None}
    body = {"status": {"code": code, "message": "x"}}
    if results:
        body["results"] = [cand] + (extra or [])
    return json.dumps(body)


def test_reply_rules(spark):
    better_second = [{"confidence": 10, "geometry": {"lat": 1.5, "lng": 2.5}}]
    rows = [
        (1, "a", 1, T0, 200, reply(8, 40.7128, -74.006), "ok"),
        (2, "b", 1, T0, 200, reply(3, 1.0, 2.0), "low_confidence"),
        (3, "c", 1, T0, 200, json.dumps({"status": {"code": 200}, "results": []}), "no_results"),
        (4, "d", 1, T0, 500, reply(9, 1.0, 2.0), "request_error"),
        (5, "e", 1, T0, None, None, "request_error"),
        (6, "f", 1, T0, 200, "not json", "malformed"),
        (7, "g", 1, T0, 200, json.dumps({"status": {"code": 402}}), "api_error"),
        (8, "h", 1, T0, 200, json.dumps({"results": [{"confidence": 9}]}), "api_error"),
        (9, "i", 1, T0, 200, reply(9), "malformed"),
        (10, "j", 1, T0, 200, reply(None, 1.0, 2.0), "low_confidence"),
        (11, "k", 1, T0, 200, reply(5, 0, 0), "ok"),
        (12, "l", 1, T0, 200, reply(4, 9.0, 9.0, extra=better_second), "low_confidence"),
        (13, "m", 1, T0, 200, json.dumps([1, 2]), "malformed"),
        (14, "n", 1, T0, 200, json.dumps({"status": {"code": 200}}), "no_results"),
    ]
    df = spark.createDataFrame([r[:6] for r in rows], LOG_SCHEMA)
    got = {r["request_id"]: (r["status"], r["lat"], r["lng"]) for r in judged_replies(df).collect()}
    for r in rows:
        assert got[r[0]][0] == r[6], r
    assert got[1][1:] == (40.7128, -74.006)
    assert got[11][1:] == (0.0, 0.0)
    assert got[2][1:] == (None, None)


def test_resolve_prefers_latest_ok_and_remembers_failures(spark):
    rows = [
        (1, "A", 1, T0, 200, reply(8, 1.0, 1.0)),
        (2, "A", 1, T0 + dt.timedelta(days=1), 200, reply(9, 2.0, 2.0)),
        (3, "A", 1, T0 + dt.timedelta(days=2), 500, None),
        (4, "B", 1, T0, 200, reply(2, 1.0, 1.0)),
        (5, "B", 2, T0 + dt.timedelta(hours=1), 429, None),
    ]
    out = {r["address"]: r for r in resolve_addresses(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert (out["A"]["status"], out["A"]["lat"], out["A"]["attempts"]) == ("ok", 2.0, 3)
    assert (out["B"]["status"], out["B"]["lat"], out["B"]["attempts"]) == ("request_error", None, 2)


def test_attach_geocoded_three_null_states(spark):
    resolved = spark.createDataFrame(
        [("X, US", "ok", 10.0, 20.0), ("Y, US", "no_results", None, None)], "address string, status string, lat double, lng double"
    )
    rows = spark.createDataFrame(
        [(1, 1.0, 2.0, "X, US"), (2, None, None, "X, US"), (3, 5.0, None, "X, US"), (4, None, None, "Y, US"), (5, None, None, "")],
        "id int, lat double, lng double, address string",
    )
    got = {r["id"]: r["geocoded"] for r in attach_geocoded(rows, resolved).collect()}
    assert got[1] is None
    assert got[2] == [10.0, 20.0] and got[3] == [10.0, 20.0]
    assert got[4] == [None, None] and got[5] == [None, None]


class FlakyTransport:
    """Fails the first ``k`` calls per address (made-up replies for the test)."""

    def __init__(self, failures):
        self.failures = failures
        self.calls = {}

    def __call__(self, address):
        n = self.calls.get(address, 0)
        self.calls[address] = n + 1
        if n < self.failures.get(address, 0):
            return 503, None
        return 200, reply(9, 1.0, 2.0)


def test_retry_counts_and_waits():
    waits = []
    t = FlakyTransport({"a": 0, "b": 1, "c": 2, "d": 5})
    logs = {a: lookup_with_retry(a, t, sleep=waits.append) for a in "abcd"}
    assert [len(logs[a]) for a in "abcd"] == [1, 2, 3, 3]
    assert logs["d"][-1][3] == 503
    assert waits == [1.0, 1.0, 2.0, 1.0, 2.0]


def test_low_confidence_is_not_retried():
    calls = []

    def transport(address):
        calls.append(address)
        return 200, reply(2, 1.0, 1.0)

    assert len(lookup_with_retry("x", transport, sleep=lambda s: None)) == 1


def test_one_request_per_distinct_address(spark):
    # Repeated addresses must be looked up once each on the executors.
    addresses = spark.createDataFrame([("A",), ("A",), ("B",), ("",), (None,)], "address string")
    log = geocode_addresses(addresses, FlakyTransport({"B": 1}), backoff_s=0.0, sleep=lambda s: None).collect()
    per = {}
    for r in log:
        per.setdefault(r["address"], []).append(r["attempt"])
    assert per == {"A": [1], "B": [1, 2]}


def test_repeated_address_in_lookup_table_is_rejected(spark):
    import pytest

    resolved = spark.createDataFrame(
        [("X, US", "ok", 1.0, 2.0), ("X, US", "ok", 3.0, 4.0)], "address string, status string, lat double, lng double"
    )
    rows = spark.createDataFrame([(1, None, None, "X, US")], "id int, lat double, lng double, address string")
    with pytest.raises(ValueError, match="X, US"):
        attach_geocoded(rows, resolved, verify_unique=True)


def _runs_by_hand(rows):
    """Brute force: walk each address's log in order, starting a run at every attempt-1 row."""
    out = {}
    order = sorted(rows, key=lambda r: (r[1], r[3] is not None, r[3] or T0, r[0]))
    runs = {}
    for rid, addr, attempt, _, code, body in order:
        st = out.setdefault(addr, {"requests": 0})
        st["requests"] += 1
        if attempt == 1:
            runs.setdefault(addr, []).append([])
        if runs.get(addr):
            runs[addr][-1].append((attempt, code == 200 and body is not None and '"confidence": 9' in body))
    for addr, st in out.items():
        rs = runs.get(addr, [])
        st["runs"] = len(rs)
        st["runs_ok"] = sum(any(ok for _, ok in r) for r in rs)
        st["runs_exhausted"] = sum(len(r) == 3 and not any(ok for _, ok in r) for r in rs)
    return out


def test_attempt_stats_runs_cross_hour_slices(spark):
    from geoweave.operators.geocoding import attempt_stats

    hit = reply(9, 1.0, 2.0)
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    rows = [
        # A run that starts at 08:59 and retries after the hour changes.
        (1, "a", 1, T0 + 59 * m, 500, None),
        (2, "a", 2, T0 + h, 500, None),
        (3, "a", 3, T0 + h + m, 200, hit),
        # Three failed attempts spread over three hours: exhausted.
        (4, "a", 1, T0 + 3 * h, 500, None),
        (5, "a", 2, T0 + 4 * h, 500, None),
        (6, "a", 3, T0 + 5 * h, 500, None),
        # Retries without a first attempt before them belong to no run.
        (7, "b", 2, T0, 500, None),
        (8, "b", 1, T0 + 2 * h, 200, hit),
        # A row without a time sorts before every timed row of its address.
        (9, "c", 1, None, 500, None),
        (10, "c", 2, T0 + 10 * h, 200, hit),
        (11, "c", 1, T0 + 10 * h, 200, hit),
    ]
    got = {
        r["address"]: {k: r[k] for k in ("requests", "runs", "runs_ok", "runs_exhausted")}
        for r in attempt_stats(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    }
    assert got == _runs_by_hand(rows)
    assert got["a"] == {"requests": 6, "runs": 2, "runs_ok": 1, "runs_exhausted": 1}


def test_a_broken_error_reply_is_no_body(monkeypatch):
    import urllib.error
    import urllib.request

    class Hanging:
        def read(self, *args):
            raise TimeoutError("the service stopped sending")

        def close(self):
            pass

    def refuse(*args, **kwargs):
        raise urllib.error.HTTPError("http://geocoder.invalid", 520, "unknown", None, Hanging())

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    waits = []
    log = lookup_with_retry("Paris, FR", HttpTransport("key", "http://geocoder.invalid"), sleep=waits.append)
    assert [(r[1], r[3], r[4]) for r in log] == [(i, 520, None) for i in (1, 2, 3)] and waits == [1.0, 2.0]


def test_which_replies_are_tried_again():
    def attempts(reply):
        def transport(address):
            if isinstance(reply, Exception):
                raise reply
            return reply

        return len(lookup_with_retry("Paris, FR", transport, sleep=lambda s: None))

    assert [attempts((status, "{}")) for status in (429, 500, 501, 505, 520, 524, 599, None)] == [3] * 8
    assert [attempts((status, "{}")) for status in (200, 400, 401, 402, 403, 404)] == [1] * 6
    assert attempts(ConnectionResetError()) == 3
