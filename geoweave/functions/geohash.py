"""Geohash cells as native Spark expressions.

A geohash of precision ``p`` holds ``5p`` bits: ``ceil(5p/2)`` longitude bits from
halving [-180, 180) and ``floor(5p/2)`` latitude bits from halving [-90, 90),
interleaved starting with longitude. Each group of five bits is one character.

Everything here is built from ``floor``, shifts and masks so it stays inside
whole-stage code generation; no Python runs per row. The grid index of a point
is computed as ``floor(deg / cell_size) + half`` (never ``floor((deg + 180) / ...)``,
which rounds differently next to cell edges), so a point on an edge belongs to the
cell to its east or north.

The helpers that add several columns work on DataFrames and stage the grid
indices and the interleaved code as hidden columns: the optimizer then computes
each once instead of inlining a large expression tree several times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 digits, in value order (0..31).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits that conv() uses for base 32, in the same value order.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

MAX_PRECISION = 12


def axis_bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a geohash of ``precision`` characters."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"precision must be within 1..{MAX_PRECISION}, got {precision}")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def cell_size(precision: int) -> tuple[float, float]:
    """(width in degrees of longitude, height in degrees of latitude) of one cell."""
    lng_bits, lat_bits = axis_bits(precision)
    return 360.0 / (1 << lng_bits), 180.0 / (1 << lat_bits)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_name(c) -> str:
    if not isinstance(c, str):
        raise TypeError("pass column names to the geohash helpers")
    return "`" + c.replace("`", "``") + "`"


def valid_point(lat, lng) -> Column:
    """True when a point can be hashed: -90 <= lat < 90 and |lng| <= 180.

    Spark orders NaN above every number, so NaN and infinities fail these tests
    without a separate check; nulls give null, which callers treat as false.
    """
    lat, lng = _col(lat), _col(lng)
    return (lat >= -90.0) & (lat < 90.0) & (F.abs(lng) <= 180.0)


def grid_x_sql(lng: str, precision: int = 4) -> str:
    """SQL for the longitude column index of the cell; wraps, so 180 lands in the cell of -180."""
    lng_bits, _ = axis_bits(precision)
    width, _ = cell_size(precision)
    return f"((floor({lng} / {width!r}D) + {1 << (lng_bits - 1)}) & {(1 << lng_bits) - 1})"


def grid_y_sql(lat: str, precision: int = 4) -> str:
    """SQL for the latitude row index of the cell (0 at the south pole)."""
    _, lat_bits = axis_bits(precision)
    _, height = cell_size(precision)
    return f"(floor({lat} / {height!r}D) + {1 << (lat_bits - 1)})"


def interleave_sql(x: str, y: str, precision: int = 4) -> str:
    """SQL for the 5p-bit geohash code from column index ``x`` and row index ``y``.

    Bit k from the top is a longitude bit when k is even, a latitude bit when odd.
    """
    lng_bits, lat_bits = axis_bits(precision)
    total = 5 * precision
    terms = []
    for k in range(total):
        pos = total - 1 - k
        src, bit = (x, lng_bits - 1 - k // 2) if k % 2 == 0 else (y, lat_bits - 1 - k // 2)
        terms.append(f"shiftleft(shiftright(CAST({src} AS BIGINT), {bit}) & 1, {pos})")
    return "(" + " | ".join(terms) + ")"


def deinterleave_sql(code: str, precision: int = 4) -> tuple[str, str]:
    """SQL for the (x, y) grid indices of a 5p-bit geohash code."""
    lng_bits, lat_bits = axis_bits(precision)
    total = 5 * precision
    xs, ys = [], []
    for k in range(total):
        pos = total - 1 - k
        bit = f"(shiftright(CAST({code} AS BIGINT), {pos}) & 1)"
        if k % 2 == 0:
            xs.append(f"shiftleft({bit}, {lng_bits - 1 - k // 2})")
        else:
            ys.append(f"shiftleft({bit}, {lat_bits - 1 - k // 2})")
    return "(" + " | ".join(xs) + ")", "(" + " | ".join(ys) + ")"


def grid_x(lng, precision: int = 4) -> Column:
    """Longitude column index of the cell of a named column."""
    return F.expr(grid_x_sql(_sql_name(lng), precision))


def grid_y(lat, precision: int = 4) -> Column:
    """Latitude row index of the cell of a named column."""
    return F.expr(grid_y_sql(_sql_name(lat), precision))


def interleave(x, y, precision: int = 4) -> Column:
    """The 5p-bit geohash code of named grid-index columns."""
    return F.expr(interleave_sql(_sql_name(x), _sql_name(y), precision))


def deinterleave(code, precision: int = 4) -> tuple[Column, Column]:
    """(x, y) grid indices of a named code column."""
    x, y = deinterleave_sql(_sql_name(code), precision)
    return F.expr(x), F.expr(y)


def code_to_geohash(code, precision: int = 4) -> Column:
    """Geohash text of a code: its base-32 digits mapped onto the geohash alphabet."""
    digits = F.lpad(F.conv(_col(code).cast("string"), 10, 32), precision, "0")
    return F.translate(digits, _CONV_DIGITS, GEOHASH_ALPHABET)


def geohash_to_code(geohash) -> Column:
    """Numeric code of a geohash text (inverse of :func:`code_to_geohash`)."""
    return F.conv(F.translate(_col(geohash), GEOHASH_ALPHABET, _CONV_DIGITS), 32, 10).cast(
        "bigint"
    )


def _tmp(name: str) -> str:
    return f"__{name}_{uuid.uuid4().hex[:8]}"


def with_grid_xy(df: DataFrame, lat: str, lng: str, x_out: str, y_out: str, precision: int = 4) -> DataFrame:
    """Add the cell's grid indices; both null when the point cannot be hashed."""
    la, ln = _sql_name(lat), _sql_name(lng)
    ok = f"({la} >= -90D AND {la} < 90D AND abs({ln}) <= 180D)"
    return df.withColumns(
        {
            x_out: F.expr(f"CASE WHEN {ok} THEN {grid_x_sql(ln, precision)} END"),
            y_out: F.expr(f"CASE WHEN {ok} THEN {grid_y_sql(la, precision)} END"),
        }
    )


def with_geohash_from_xy(df: DataFrame, x, y, out: str, precision: int = 4) -> DataFrame:
    """Add the geohash of grid cell (x, y); null when either index is null."""
    code = _tmp("ghcode")
    return (
        df.withColumn(code, interleave(x, y, precision))
        .withColumn(out, code_to_geohash(code, precision))
        .drop(code)
    )


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """SQL for the geohash of two named columns (null when the point cannot be hashed).

    The grid indices appear several times in the interleaving; whole-stage code
    generation evaluates such repeated subexpressions once per row.
    """
    la, ln = _sql_name(lat), _sql_name(lng)
    code = interleave_sql(grid_x_sql(ln, precision), grid_y_sql(la, precision), precision)
    text = f"translate(lpad(conv(CAST({code} AS STRING), 10, 32), {precision}, '0'), '{_CONV_DIGITS}', '{GEOHASH_ALPHABET}')"
    # The coalesce never applies to a valid point; it marks the text as non-null, so a
    # not-null test on the cell (which joins on it infer) reduces to the range test
    # instead of computing the geohash a second time.
    return f"CASE WHEN {la} >= -90D AND {la} < 90D AND abs({ln}) <= 180D THEN coalesce({text}, '') END"


def geohash(lat: str, lng: str, precision: int = 4) -> Column:
    """Geohash of (lat, lng) given as column names.

    Null when either coordinate is null, NaN or infinite, when lat < -90 or
    lat >= 90, or when |lng| > 180. Longitude 180 gives the cell of -180.
    """
    return F.expr(geohash_sql(lat, lng, precision))


def with_geohash(
    df: DataFrame, lat: str, lng: str, out: str = "geohash", precision: int = 4
) -> DataFrame:
    """Add the geohash of (lat, lng) as ``out`` (see :func:`geohash`)."""
    return df.withColumn(out, geohash(lat, lng, precision))


def with_xy_of_cell(df: DataFrame, geohash, x_out: str, y_out: str, precision: int = 4) -> DataFrame:
    """Add the grid indices of precision-``precision`` geohash values."""
    code = _tmp("ghcode")
    staged = df.withColumn(code, geohash_to_code(geohash))
    x, y = deinterleave(code, precision)
    return staged.withColumns({x_out: x, y_out: y}).drop(code)


def with_cell_bounds(df: DataFrame, geohash, precision: int = 4, prefix: str = "") -> DataFrame:
    """Add min/max/center latitude and longitude of each cell."""
    width, height = cell_size(precision)
    lng_bits, lat_bits = axis_bits(precision)
    x, y = _tmp("bx"), _tmp("by")
    staged = with_xy_of_cell(df, geohash, x, y, precision)
    min_lng = (F.col(x) - (1 << (lng_bits - 1))) * F.lit(width)
    min_lat = (F.col(y) - (1 << (lat_bits - 1))) * F.lit(height)
    return staged.withColumns(
        {
            f"{prefix}min_lat": min_lat,
            f"{prefix}max_lat": min_lat + F.lit(height),
            f"{prefix}min_lng": min_lng,
            f"{prefix}max_lng": min_lng + F.lit(width),
            f"{prefix}center_lat": min_lat + F.lit(height / 2),
            f"{prefix}center_lng": min_lng + F.lit(width / 2),
        }
    ).drop(x, y)


def neighbor_offsets(include_self: bool = True) -> list[tuple[int, int]]:
    """The (dx, dy) steps to a cell's eight neighbours, optionally with (0, 0)."""
    return [
        (dx, dy)
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
        if include_self or (dx, dy) != (0, 0)
    ]


def explode_neighbors(
    df: DataFrame, x, y, x_out: str, y_out: str, precision: int = 4, include_self: bool = True
) -> DataFrame:
    """One row per input row and neighbouring cell, with ``is_self`` marking its own cell.

    Longitude wraps around the antimeridian; there is nothing beyond the poles.
    The offsets are a fixed literal array, so this is a per-row explode, not a join.
    """
    lng_bits, lat_bits = axis_bits(precision)
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx, dy in neighbor_offsets(include_self)
        ]
    )
    step = _tmp("step")
    out = (
        df.withColumn(step, F.explode(offsets))
        .withColumn(x_out, (_col(x) + F.col(f"{step}.dx")).bitwiseAND(F.lit((1 << lng_bits) - 1)))
        .withColumn(y_out, _col(y) + F.col(f"{step}.dy"))
        .withColumn("is_self", (F.col(f"{step}.dx") == 0) & (F.col(f"{step}.dy") == 0))
        .where((F.col(y_out) >= 0) & (F.col(y_out) < (1 << lat_bits)))
    )
    return out.drop(step)
