"""Column expressions for restaurant coordinates and geocoding addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, as Java regular expressions see it.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_text(text) -> Column:
    """The text with surrounding white space removed (null stays null)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def parse_coordinate(text) -> Column:
    """Coordinate text to a double; null for null, empty or unreadable text.

    Comma decimals, ``N/A``, ``null`` and other words are unreadable. Values are
    not range-checked here: an implausible number is still a number.
    """
    t = trimmed_text(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coordinate_text_state(text) -> Column:
    """'empty' for null or blank text, 'number' when it parses, else 'junk'."""
    t = trimmed_text(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("empty"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def coordinate_status(lat_text, lng_text) -> Column:
    """'ok' when both texts parse, 'unparsable' when any non-empty text fails,
    else 'missing'."""
    a, b = coordinate_text_state(lat_text), coordinate_text_state(lng_text)
    return (
        F.when((a == "junk") | (b == "junk"), F.lit("unparsable"))
        .when((a == "number") & (b == "number"), F.lit("ok"))
        .otherwise(F.lit("missing"))
    )


def coordinate_quality(status, lat, lng) -> Column:
    """Quality of one row: its parse status when not 'ok', then 'out_of_range',
    'zero' for exactly (0, 0), else 'ok'."""
    status, lat, lng = _col(status), _col(lat), _col(lng)
    return (
        F.when(status != "ok", status)
        .when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lng == 0.0), F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def in_world(lat, lng) -> Column:
    """Latitude within [-90, 90] and longitude within [-180, 180]."""
    return _col(lat).between(-90.0, 90.0) & _col(lng).between(-180.0, 180.0)


def build_address(city, country) -> Column:
    """``city, country`` with a null part skipped; both null give ''.

    The parts are used exactly as given: no trimming, case folding or Unicode
    normalisation, because the address is the key of the geocoding lookup.
    """
    return F.concat_ws(", ", _col(city), _col(country))


def missing_coordinate(lat, lng) -> Column:
    """True when either coordinate is null."""
    return _col(lat).isNull() | _col(lng).isNull()


def backfill(value, geocoded, index: int) -> Column:
    """Keep a present coordinate; fill a null one from element ``index`` of ``geocoded``."""
    return F.coalesce(_col(value), F.get(_col(geocoded), index))
