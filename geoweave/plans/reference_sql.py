"""Reference statements of the jobs in plain SQL (DuckDB dialect).

Each ``*_SQL`` constant states, over the input tables registered as views
(``restaurants``, ``weather_obs``, ``geocoder_responses``, ``archive_members``,
``weather_files``), what the job of the same name returns. They are written
independently of the Spark plans and serve as test oracles on small data;
they are not meant to run at scale.
"""

from __future__ import annotations

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
EARTH_KM = 6371.0088


def _num(t: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({t}), '{NUMBER_RE}') THEN CAST(trim({t}) AS DOUBLE) END)"


def _state(t: str) -> str:
    return (
        f"(CASE WHEN {t} IS NULL OR trim({t}) = '' THEN 'empty' "
        f"WHEN regexp_full_match(trim({t}), '{NUMBER_RE}') THEN 'number' ELSE 'junk' END)"
    )


def _geohash(lat: str, lng: str) -> str:
    x = f"((CAST(floor({lng} / 0.3515625) AS BIGINT) + 512) & 1023)"
    y = f"(CAST(floor({lat} / 0.17578125) AS BIGINT) + 512)"
    bits = []
    for i in range(10):
        bits.append(f"(((({x}) >> {i}) & 1) << {2 * i + 1})")
        bits.append(f"(((({y}) >> {i}) & 1) << {2 * i})")
    code = "(" + " | ".join(bits) + ")"
    chars = " || ".join(f"substr('{ALPHABET}', CAST((({code}) >> {5 * k}) & 31 AS INTEGER) + 1, 1)" for k in (3, 2, 1, 0))
    return f"(CASE WHEN {lat} >= -90 AND {lat} < 90 AND abs({lng}) <= 180 THEN {chars} END)"


def _dist(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    return (
        f"(2 * {EARTH_KM} * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)))))"
    )


PARSED_RESTAURANTS = f"""
parsed AS (
  SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
         {_num('lat')} AS lat, {_num('lng')} AS lng, source_file,
         CASE WHEN {_state('lat')} = 'junk' OR {_state('lng')} = 'junk' THEN 'unparsable'
              WHEN {_state('lat')} = 'number' AND {_state('lng')} = 'number' THEN 'ok'
              ELSE 'missing' END AS coord_status
  FROM restaurants
)"""

QUALITY = """
quality AS (
  SELECT *, CASE WHEN coord_status <> 'ok' THEN coord_status
                 WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lng BETWEEN -180 AND 180) THEN 'out_of_range'
                 WHEN lat = 0 AND lng = 0 THEN 'zero' ELSE 'ok' END AS quality
  FROM parsed
)"""

JUDGED = """
j0 AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS jbody FROM geocoder_responses
),
j1 AS (
  SELECT *, coalesce(json_type(jbody) = 'OBJECT', false) AS obj FROM j0
),
parsed_replies AS (
  SELECT request_id, address, attempt, requested_at, http_status, body, obj,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(jbody, '$.status.code') AS INTEGER) END AS status_code,
         CASE WHEN obj THEN json_extract_string(jbody, '$.status.message') END AS status_message,
         CASE WHEN obj AND json_type(jbody, '$.results') = 'ARRAY' THEN CAST(json_array_length(jbody, '$.results') AS INTEGER) END AS result_count,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(jbody, '$.results[0].confidence') AS DOUBLE) END AS confidence,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(jbody, '$.results[0].geometry.lat') AS DOUBLE) END AS plat,
         CASE WHEN obj THEN TRY_CAST(json_extract_string(jbody, '$.results[0].geometry.lng') AS DOUBLE) END AS plng
  FROM j1
),
judged AS (
  SELECT *, CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'request_error'
                 WHEN NOT obj THEN 'malformed'
                 WHEN status_code IS NULL OR status_code <> 200 THEN 'api_error'
                 WHEN coalesce(result_count, 0) = 0 THEN 'no_results'
                 WHEN coalesce(confidence, 0) < 5 THEN 'low_confidence'
                 WHEN plat IS NULL OR plng IS NULL THEN 'malformed'
                 ELSE 'ok' END AS status
  FROM parsed_replies
)"""

RESOLVED = """
resolved AS (
  SELECT address,
         CASE WHEN count(*) FILTER (WHERE status = 'ok') > 0 THEN 'ok'
              ELSE arg_max(status, (requested_at, request_id)) END AS status,
         arg_max(plat, (requested_at, request_id)) FILTER (WHERE status = 'ok') AS lat,
         arg_max(plng, (requested_at, request_id)) FILTER (WHERE status = 'ok') AS lng,
         max(requested_at) FILTER (WHERE status = 'ok') AS resolved_at,
         count(*) AS attempts
  FROM judged GROUP BY address
)"""

PREPARED_RESTAURANTS = f"""
addressed AS (
  SELECT *, concat_ws(', ', city, country) AS address FROM parsed
),
geo AS (
  SELECT a.*, CASE WHEN a.lat IS NOT NULL AND a.lng IS NOT NULL THEN NULL
                   WHEN a.address <> '' AND r.status = 'ok' THEN [r.lat, r.lng]
                   ELSE [CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)] END AS geocoded
  FROM addressed a LEFT JOIN resolved r ON a.address = r.address
),
filled AS (
  SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
         coalesce(lat, geocoded[1]) AS lat, coalesce(lng, geocoded[2]) AS lng,
         source_file, address, geocoded
  FROM geo
),
prepared AS (
  SELECT *, {_geohash('lat', 'lng')} AS geohash FROM filled
)"""

WEATHER_PREPARED = f"""
wprep AS (
  SELECT station, lat AS weather_lat, lng AS weather_lng, wthr_date, avg_tmpr_c, avg_tmpr_f, precip_mm,
         loaded_at, year, month, day, {_geohash('lat', 'lng')} AS geohash
  FROM weather_obs
)"""

LATEST_VERSIONS = """
versions AS (
  SELECT *, regexp_extract(source_file, 'batch=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS batch FROM restaurants
),
latest AS (
  SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC, source_file DESC,
               franchise_id DESC, franchise_name DESC, restaurant_franchise_id DESC, country DESC, city DESC,
               lat DESC, lng DESC) AS rn FROM versions)
  WHERE rn = 1
)"""

LATEST_READINGS = """
latest_readings AS (
  SELECT station, lat, lng, wthr_date, avg_tmpr_c, avg_tmpr_f, precip_mm, loaded_at, year, month, day
  FROM (SELECT *, row_number() OVER (PARTITION BY station, wthr_date, lat, lng
               ORDER BY loaded_at DESC, avg_tmpr_c DESC, avg_tmpr_f DESC, precip_mm DESC, year DESC, month DESC, day DESC) AS rn
        FROM weather_obs WHERE wthr_date IS NOT NULL)
  WHERE rn = 1
)"""

CELL_DAILY = f"""
cell_daily AS (
  SELECT geohash, wthr_date, count(*) AS readings, count(DISTINCT station) AS stations,
         avg(avg_tmpr_c) AS avg_tmpr_c, min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c,
         sum(precip_mm) AS total_precip_mm
  FROM (SELECT *, {_geohash('lat', 'lng')} AS geohash FROM latest_readings)
  WHERE geohash IS NOT NULL
  GROUP BY geohash, wthr_date
)"""


def _current(extra: str = "") -> str:
    """CTEs: prepared current restaurants (restaurant_latest_version rows through prepare)."""
    prepared = PREPARED_RESTAURANTS.replace("FROM parsed\n)", "FROM parsed_latest\n)")
    return f"""
{LATEST_VERSIONS.strip()},
parsed_latest AS (
  SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
         {_num('lat')} AS lat, {_num('lng')} AS lng, source_file
  FROM latest
),
{JUDGED.strip()},
{RESOLVED.strip()},
{prepared.strip()},
current AS (SELECT * FROM prepared WHERE geohash IS NOT NULL){extra}"""


# --- restaurants -----------------------------------------------------------

RESTAURANT_ADDRESS_SQL = """
SELECT id, source_file, city, country, concat_ws(', ', city, country) AS address FROM restaurants
"""

MISSING_COORDINATES_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}
SELECT id, source_file, lat, lng, concat_ws(', ', city, country) AS address
FROM parsed WHERE lat IS NULL OR lng IS NULL
"""

ADDRESSES_TO_GEOCODE_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}
SELECT concat_ws(', ', city, country) AS address, count(*) AS rows
FROM parsed WHERE (lat IS NULL OR lng IS NULL) AND concat_ws(', ', city, country) <> ''
GROUP BY 1
"""

RESTAURANT_CELLS_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}
SELECT id, source_file, city, country, lat, lng, {_geohash('lat', 'lng')} AS geohash FROM parsed
"""

RESTAURANT_COORDINATE_QUALITY_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {QUALITY.strip()}
SELECT source_file, quality, count(*) AS rows FROM quality GROUP BY 1, 2
"""

RESTAURANT_DUPLICATE_ROWS_SQL = """
SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, source_file,
       count(*) AS copies
FROM restaurants GROUP BY ALL HAVING count(*) >= 2
"""

RESTAURANT_ID_CONFLICTS_SQL = """
SELECT id, count(DISTINCT (franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng)) AS versions,
       count(*) AS rows, count(DISTINCT source_file) AS files
FROM restaurants GROUP BY id
HAVING count(DISTINCT (franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng)) >= 2
"""

RESTAURANT_LATEST_VERSION_SQL = f"""
WITH {LATEST_VERSIONS.strip()}
SELECT * FROM latest
"""

FRANCHISE_NAME_VARIANTS_SQL = """
WITH r AS (
  SELECT franchise_id, franchise_name,
         lower(regexp_replace(trim(nfc_normalize(franchise_name)), '\\s+', ' ', 'g')) AS norm
  FROM restaurants WHERE franchise_id IS NOT NULL
),
names AS (
  SELECT franchise_id, franchise_name, count(*) AS n FROM r WHERE franchise_name IS NOT NULL GROUP BY 1, 2
)
SELECT franchise_id, count(*) AS rows, count(DISTINCT franchise_name) AS raw_names,
       count(DISTINCT norm) AS normal_names,
       (SELECT franchise_name FROM names n WHERE n.franchise_id = r.franchise_id
        ORDER BY n DESC, franchise_name ASC LIMIT 1) AS top_name
FROM r GROUP BY franchise_id
"""

CITY_NAME_VARIANTS_SQL = """
WITH k AS (
  SELECT city, upper(trim(country)) AS country_key,
         lower(regexp_replace(trim(nfc_normalize(city)), '\\s+', ' ', 'g')) AS city_key
  FROM restaurants
)
SELECT country_key, city_key, count(DISTINCT city) AS spellings, count(*) AS rows
FROM k WHERE country_key IS NOT NULL AND country_key <> '' AND city_key IS NOT NULL AND city_key <> ''
GROUP BY 1, 2 HAVING count(DISTINCT city) >= 2
"""

RESTAURANT_LOCATION_OUTLIERS_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {QUALITY.strip()},
k AS (
  SELECT *, upper(trim(country)) AS country_key,
         lower(regexp_replace(trim(nfc_normalize(city)), '\\s+', ' ', 'g')) AS city_key
  FROM quality WHERE quality = 'ok'
),
kk AS (SELECT * FROM k WHERE country_key IS NOT NULL AND country_key <> '' AND city_key IS NOT NULL AND city_key <> ''),
c AS (
  SELECT country_key, city_key, median(lat) AS clat, median(lng) AS clng FROM kk
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT id, source_file, kk.country_key, kk.city_key, lat, lng, {_dist('lat', 'lng', 'clat', 'clng')} AS distance_km
FROM kk JOIN c USING (country_key, city_key)
WHERE {_dist('lat', 'lng', 'clat', 'clng')} > 100
"""

RESTAURANT_CELL_MOVES_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()},
c AS (
  SELECT id, source_file, regexp_extract(source_file, 'batch=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS batch,
         {_geohash('lat', 'lng')} AS geohash FROM parsed
),
m AS (
  SELECT id, arg_min_null(geohash, (batch, source_file, coalesce(geohash, ''))) AS old_cell,
         arg_max_null(geohash, (batch, source_file, coalesce(geohash, ''))) AS new_cell
  FROM c GROUP BY id
)
SELECT * FROM m WHERE old_cell IS DISTINCT FROM new_cell
"""

NEAR_DUPLICATE_RESTAURANTS_SQL = f"""
WITH {LATEST_VERSIONS.strip()},
cur AS (
  SELECT id, franchise_id, {_num('lat')} AS lat, {_num('lng')} AS lng FROM latest
),
ok AS (SELECT * FROM cur WHERE franchise_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)
SELECT a.id AS id_a, b.id AS id_b, a.franchise_id, {_dist('a.lat', 'a.lng', 'b.lat', 'b.lng')} * 1000 AS distance_m
FROM ok a JOIN ok b ON a.franchise_id = b.franchise_id AND a.id < b.id
WHERE {_dist('a.lat', 'a.lng', 'b.lat', 'b.lng')} <= 0.05
"""

# --- geocoding -------------------------------------------------------------

PARSE_GEOCODER_RESPONSES_SQL = f"""
WITH {JUDGED.strip()}
SELECT request_id, address, http_status, status_code, status_message, result_count, confidence,
       plat AS lat, plng AS lng
FROM judged
"""

GEOCODE_REPLY_STATUS_SQL = f"""
WITH {JUDGED.strip()}
SELECT request_id, address, requested_at, status,
       CASE WHEN status = 'ok' THEN plat END AS lat, CASE WHEN status = 'ok' THEN plng END AS lng
FROM judged
"""

RESOLVE_ADDRESSES_SQL = f"""
WITH {JUDGED.strip()}, {RESOLVED.strip()}
SELECT address, status, lat, lng, resolved_at, attempts FROM resolved
"""

GEOCODE_ATTEMPT_STATS_SQL = f"""
WITH {JUDGED.strip()},
runs AS (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY address ORDER BY requested_at, request_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM judged
),
per_run AS (
  SELECT address, run, count(*) AS n, bool_or(status = 'ok') AS ok,
         min(attempt) FILTER (WHERE status = 'ok') AS first_ok
  FROM runs WHERE run > 0 GROUP BY 1, 2
),
agg AS (
  SELECT address, count(*) AS runs, count(*) FILTER (WHERE ok) AS runs_ok,
         count(*) FILTER (WHERE n = 3 AND NOT ok) AS runs_exhausted, min(first_ok) AS first_ok_attempt
  FROM per_run GROUP BY 1
),
req AS (SELECT address, count(*) AS requests FROM judged GROUP BY 1)
SELECT req.address, coalesce(runs, 0) AS runs, requests, requests - coalesce(runs, 0) AS retries,
       coalesce(runs_ok, 0) AS runs_ok, coalesce(runs_exhausted, 0) AS runs_exhausted,
       CAST(first_ok_attempt AS INTEGER) AS first_ok_attempt
FROM req LEFT JOIN agg USING (address)
"""

ADDRESSES_NEEDING_LOOKUP_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()},
todo AS (
  SELECT concat_ws(', ', city, country) AS address, count(*) AS rows
  FROM parsed WHERE (lat IS NULL OR lng IS NULL) AND concat_ws(', ', city, country) <> '' GROUP BY 1
)
SELECT t.address, t.rows, r.status AS last_status, coalesce(r.attempts, 0) AS attempts
FROM todo t LEFT JOIN resolved r ON t.address = r.address
WHERE r.status IS NULL OR r.status <> 'ok'
"""

GEOCODE_VS_KNOWN_COORDINATES_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {QUALITY.strip()}, {JUDGED.strip()}, {RESOLVED.strip()},
known AS (
  SELECT concat_ws(', ', city, country) AS address, lat, lng FROM quality WHERE quality = 'ok'
),
m AS (
  SELECT r.address, r.lat AS geo_lat, r.lng AS geo_lng, median(k.lat) AS median_lat, median(k.lng) AS median_lng,
         count(*) AS known_rows
  FROM resolved r JOIN known k ON r.address = k.address
  WHERE r.status = 'ok' GROUP BY 1, 2, 3
)
SELECT *, {_dist('geo_lat', 'geo_lng', 'median_lat', 'median_lng')} AS distance_km FROM m
"""

# --- weather ---------------------------------------------------------------

WEATHER_CELLS_SQL = f"""
SELECT station, lat, lng, wthr_date, {_geohash('lat', 'lng')} AS geohash FROM weather_obs
"""

PREPARE_WEATHER_OBSERVATIONS_SQL = f"""
WITH {WEATHER_PREPARED.strip()}
SELECT * FROM wprep
"""

WEATHER_COORDINATE_QUARANTINE_SQL = f"""
SELECT station, lat, lng, wthr_date, loaded_at, year, month, day,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'null'
            WHEN isnan(lat) OR isnan(lng) OR isinf(lat) OR isinf(lng) THEN 'not_finite'
            ELSE 'out_of_range' END AS reason
FROM weather_obs WHERE {_geohash('lat', 'lng')} IS NULL
"""

WEATHER_FOLDER_DATE_MISMATCH_SQL = """
SELECT station, wthr_date, year, month, day, loaded_at,
       CASE WHEN wthr_date IS NULL THEN 'no_date' ELSE 'other_day' END AS reason
FROM weather_obs
WHERE wthr_date IS NULL OR wthr_date <> printf('%04d-%02d-%02d', year, month, day)
"""

WEATHER_UNIT_MISMATCH_SQL = """
SELECT station, wthr_date, avg_tmpr_c, avg_tmpr_f, avg_tmpr_c * 9 / 5 + 32 AS expected_f, loaded_at
FROM weather_obs
WHERE avg_tmpr_c IS NOT NULL AND avg_tmpr_f IS NOT NULL AND abs(avg_tmpr_f - (avg_tmpr_c * 9 / 5 + 32)) > 0.15
"""

WEATHER_DUPLICATE_READINGS_SQL = """
SELECT station, lat, lng, wthr_date, avg_tmpr_c, avg_tmpr_f, precip_mm, loaded_at, year, month, day,
       count(*) AS copies
FROM weather_obs GROUP BY ALL HAVING count(*) >= 2
"""

WEATHER_LATEST_READING_SQL = f"""
WITH {LATEST_READINGS.strip()}
SELECT * FROM latest_readings
"""

LATE_WEATHER_ROWS_SQL = """
WITH d AS (
  SELECT year, month, day,
         epoch_us(loaded_at) - epoch_us(make_timestamptz(year, month, day, 0, 0, 0, 'UTC')) AS delay_us
  FROM weather_obs
)
SELECT year, month, day, count(*) AS rows,
       count(*) FILTER (WHERE delay_us >= 172800000000) AS late_rows,
       count(*) FILTER (WHERE delay_us >= 172800000000) / count(*) AS late_share,
       max(delay_us) / 3.6e9 AS max_delay_hours
FROM d GROUP BY 1, 2, 3
"""

STATION_DAILY_COMPLETENESS_SQL = """
WITH d AS (
  SELECT DISTINCT station, TRY_CAST(wthr_date AS DATE) AS d FROM weather_obs
  WHERE station IS NOT NULL AND station <> 'MOBILE-0000'
    AND TRY_CAST(wthr_date AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'
),
g AS (SELECT *, d - lag(d) OVER (PARTITION BY station ORDER BY d) - 1 AS gap FROM d)
SELECT station, count(*) AS days_reported, 92 - count(*) AS days_missing, min(d) AS first_date, max(d) AS last_date,
       greatest(coalesce(max(gap), 0), min(d) - DATE '2023-06-01', DATE '2023-08-31' - max(d)) AS longest_gap
FROM g GROUP BY station
"""

STATION_GAP_FILL_SQL = f"""
WITH {LATEST_READINGS.strip()},
v AS (
  SELECT station, TRY_CAST(wthr_date AS DATE) AS obs_date, avg(avg_tmpr_c) AS value
  FROM latest_readings
  WHERE station IS NOT NULL AND station <> 'MOBILE-0000' AND avg_tmpr_c IS NOT NULL
  GROUP BY 1, 2
),
cal AS (
  SELECT s.station, CAST(g.generate_series AS DATE) AS obs_date
  FROM (SELECT DISTINCT station FROM v) s,
       generate_series(DATE '2023-06-01', DATE '2023-08-31', INTERVAL 1 DAY) g
),
j AS (
  SELECT cal.station, cal.obs_date, v.value FROM cal LEFT JOIN v USING (station, obs_date)
  UNION ALL SELECT station, obs_date, value FROM v WHERE obs_date < DATE '2023-06-01'
)
SELECT * FROM (SELECT station, obs_date,
       last_value(value IGNORE NULLS) OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_tmpr_c,
       value IS NULL AND last_value(value IGNORE NULLS) OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL AS filled
FROM j) WHERE obs_date >= DATE '2023-06-01'
"""

STATION_READING_ANOMALIES_SQL = f"""
WITH {LATEST_READINGS.strip()},
r AS (SELECT * FROM latest_readings WHERE station IS NOT NULL AND station <> 'MOBILE-0000' AND avg_tmpr_c IS NOT NULL),
s AS (
  SELECT station, avg(avg_tmpr_c) AS mean_c, stddev_pop(avg_tmpr_c) AS sd FROM r
  GROUP BY 1 HAVING count(*) >= 10 AND stddev_pop(avg_tmpr_c) > 0
)
SELECT station, wthr_date, avg_tmpr_c, mean_c, (avg_tmpr_c - mean_c) / sd AS z
FROM r JOIN s USING (station) WHERE abs((avg_tmpr_c - mean_c) / sd) > 3
"""

STATION_DIMENSION_SQL = f"""
WITH f AS (SELECT * FROM weather_obs WHERE station IS NOT NULL AND station <> 'MOBILE-0000'),
c AS (SELECT *, {_geohash('lat', 'lng')} AS geohash FROM f),
p AS (SELECT station, lat, lng, geohash, count(*) AS n FROM c WHERE geohash IS NOT NULL GROUP BY ALL),
b AS (
  SELECT station, arg_min((lat, lng, geohash), (-n, lat, lng)) AS b, count(*) AS points FROM p GROUP BY 1
),
r AS (SELECT station, count(*) AS rows FROM f GROUP BY 1)
SELECT station, b.b[1] AS lat, b.b[2] AS lng, b.b[3] AS geohash, points, rows FROM b JOIN r USING (station)
"""

CELL_DAILY_WEATHER_SQL = f"""
WITH {LATEST_READINGS.strip()}, {CELL_DAILY.strip()}
SELECT * FROM cell_daily
"""

CELL_ROLLING_7DAY_TEMPERATURE_SQL = f"""
WITH {LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
d AS (SELECT geohash, wthr_date, avg_tmpr_c, TRY_CAST(wthr_date AS DATE) AS d FROM cell_daily
      WHERE avg_tmpr_c IS NOT NULL AND TRY_CAST(wthr_date AS DATE) IS NOT NULL)
SELECT geohash, wthr_date,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window, avg(avg_tmpr_c) OVER w AS rolling_avg_c
FROM d WINDOW w AS (PARTITION BY geohash ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

CELL_DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
d AS (SELECT geohash, wthr_date, avg_tmpr_c, TRY_CAST(wthr_date AS DATE) AS d FROM cell_daily
      WHERE avg_tmpr_c IS NOT NULL AND TRY_CAST(wthr_date AS DATE) IS NOT NULL)
SELECT a.geohash, a.wthr_date, b.avg_tmpr_c AS prev_avg_c, a.avg_tmpr_c, a.avg_tmpr_c - b.avg_tmpr_c AS change_c
FROM d a JOIN d b ON a.geohash = b.geohash AND b.d = a.d - INTERVAL 1 DAY
"""

# --- restaurants joined to weather -----------------------------------------

PREPARE_RESTAURANTS_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()}, {PREPARED_RESTAURANTS.strip()}
SELECT * FROM prepared
"""

ENRICH_RESTAURANTS_WEATHER_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()}, {PREPARED_RESTAURANTS.strip()},
{WEATHER_PREPARED.strip()}
SELECT p.*, w.station, w.weather_lat, w.weather_lng, w.wthr_date, w.avg_tmpr_c, w.avg_tmpr_f, w.precip_mm,
       w.loaded_at, w.year, w.month, w.day
FROM prepared p LEFT JOIN wprep w ON p.geohash = w.geohash
"""

RESTAURANT_WEATHER_CELL_JOIN_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()},
l AS (SELECT id, source_file, {_geohash('lat', 'lng')} AS geohash FROM parsed),
r AS (SELECT {_geohash('lat', 'lng')} AS geohash, station, wthr_date, avg_tmpr_c, year, month, day FROM weather_obs)
SELECT l.id, l.source_file, l.geohash, r.station, r.wthr_date, r.avg_tmpr_c, r.year, r.month, r.day
FROM l LEFT JOIN r ON l.geohash = r.geohash
"""

RESTAURANT_DAILY_TEMPERATURE_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()}
SELECT c.id, c.geohash, d.wthr_date, d.readings, d.avg_tmpr_c, d.min_tmpr_c, d.max_tmpr_c
FROM current c JOIN cell_daily d ON c.geohash = d.geohash WHERE d.avg_tmpr_c IS NOT NULL
"""

RESTAURANT_HOT_DAYS_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
per AS (SELECT geohash, count(*) AS days_with_data, count(*) FILTER (WHERE avg_tmpr_c > 30) AS hot_days
        FROM cell_daily WHERE avg_tmpr_c IS NOT NULL GROUP BY 1)
SELECT c.id, c.geohash, coalesce(days_with_data, 0) AS days_with_data, coalesce(hot_days, 0) AS hot_days
FROM current c LEFT JOIN per USING (geohash)
"""

RESTAURANT_MONTHLY_WEATHER_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
daily AS (SELECT c.id, d.wthr_date, d.avg_tmpr_c, d.max_tmpr_c FROM current c JOIN cell_daily d USING (geohash)
          WHERE d.avg_tmpr_c IS NOT NULL)
SELECT id, substr(wthr_date, 1, 7) AS month, count(*) AS days, avg(avg_tmpr_c) AS avg_tmpr_c, max(max_tmpr_c) AS max_tmpr_c
FROM daily GROUP BY 1, 2
"""

FRANCHISE_TEMPERATURE_SUMMARY_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
daily AS (SELECT c.id, c.franchise_id, d.avg_tmpr_c FROM current c JOIN cell_daily d USING (geohash)
          WHERE d.avg_tmpr_c IS NOT NULL AND c.franchise_id IS NOT NULL)
SELECT franchise_id, count(DISTINCT id) AS restaurants, count(*) AS restaurant_days, avg(avg_tmpr_c) AS avg_tmpr_c,
       count(*) FILTER (WHERE avg_tmpr_c > 30) AS hot_days
FROM daily GROUP BY 1
"""

RESTAURANTS_PER_CELL_SQL = f"""
WITH {_current()}
SELECT geohash, count(*) AS restaurants, count(DISTINCT franchise_id) AS franchises,
       count(*) / (SELECT count(*) FROM current) AS share
FROM current GROUP BY 1
"""

FRANCHISE_PRESENCE_PER_CELL_SQL = f"""
WITH {_current(',')}
per AS (SELECT geohash, franchise_id, count(*) AS n FROM current WHERE franchise_id IS NOT NULL GROUP BY 1, 2)
SELECT geohash, sum(n) AS restaurants, count(*) AS franchises,
       arg_min(franchise_id, (-n, franchise_id)) AS top_franchise_id, max(n) AS top_restaurants
FROM per GROUP BY 1
"""

JOIN_FANOUT_BY_CELL_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()}, {PREPARED_RESTAURANTS.strip()},
{WEATHER_PREPARED.strip()},
r AS (SELECT geohash, count(*) AS restaurant_rows FROM prepared GROUP BY 1),
w AS (SELECT geohash, count(*) AS readings FROM wprep WHERE geohash IS NOT NULL GROUP BY 1)
SELECT r.geohash, restaurant_rows, coalesce(readings, 0) AS readings,
       CASE WHEN coalesce(readings, 0) > 0 THEN restaurant_rows * readings ELSE restaurant_rows END AS output_rows
FROM r LEFT JOIN w ON r.geohash = w.geohash
"""

TOP_CELLS_BY_FANOUT_SQL = JOIN_FANOUT_BY_CELL_SQL.replace(
    "SELECT r.geohash, restaurant_rows",
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY output_rows DESC, geohash) AS INTEGER) AS rank, * FROM ("
    "SELECT r.geohash, restaurant_rows",
) .rstrip() + " WHERE r.geohash IS NOT NULL)) WHERE rank <= 20\n"

UNMATCHED_RESTAURANTS_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()}, {PREPARED_RESTAURANTS.strip()},
{WEATHER_PREPARED.strip()}
SELECT id, source_file, address, geohash, CASE WHEN geohash IS NULL THEN 'no_cell' ELSE 'no_reading' END AS reason
FROM prepared p
WHERE geohash IS NULL OR NOT EXISTS (SELECT 1 FROM wprep w WHERE w.geohash = p.geohash)
"""

WEATHER_CELLS_WITHOUT_RESTAURANTS_SQL = f"""
WITH {PARSED_RESTAURANTS.strip()}, {JUDGED.strip()}, {RESOLVED.strip()}, {PREPARED_RESTAURANTS.strip()},
{WEATHER_PREPARED.strip()}
SELECT geohash, count(*) AS readings, count(DISTINCT station) AS stations
FROM wprep w WHERE geohash IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prepared p WHERE p.geohash = w.geohash)
GROUP BY 1
"""

ENRICHMENT_COVERAGE_BY_COUNTRY_SQL = f"""
WITH {_current(',')}
all_current AS (SELECT * FROM prepared),
{WEATHER_PREPARED.strip()},
wc AS (SELECT DISTINCT geohash FROM wprep WHERE geohash IS NOT NULL)
SELECT CASE WHEN trim(country) <> '' THEN upper(trim(country)) END AS country_key, count(*) AS restaurants,
       count(a.geohash) AS with_cell, count(wc.geohash) AS with_weather, count(wc.geohash) / count(*) AS coverage
FROM all_current a LEFT JOIN wc ON a.geohash = wc.geohash GROUP BY 1
"""

HOTTEST_RESTAURANT_CELLS_PER_DAY_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
cand AS (SELECT * FROM cell_daily WHERE avg_tmpr_c IS NOT NULL AND geohash IN (SELECT geohash FROM current)),
r AS (SELECT wthr_date, CAST(row_number() OVER (PARTITION BY wthr_date ORDER BY round(avg_tmpr_c, 9) DESC, geohash) AS INTEGER) AS rank,
             geohash, avg_tmpr_c FROM cand)
SELECT * FROM r WHERE rank <= 10
"""

GEOHASH_PREFIX_ROLLUP_SQL = f"""
WITH {_current(',')}
p AS (SELECT unnest([1, 2, 3, 4]) AS precision, geohash FROM current)
SELECT CAST(precision AS INTEGER) AS precision, substr(geohash, 1, precision) AS prefix, count(*) AS restaurants
FROM p GROUP BY 1, 2
"""

CELL_BOUNDS_SQL = f"""
WITH {_current(',')}
cells AS (SELECT DISTINCT geohash FROM current),
code AS (
  SELECT geohash,
         (instr('{ALPHABET}', substr(geohash, 1, 1)) - 1) * 32768 + (instr('{ALPHABET}', substr(geohash, 2, 1)) - 1) * 1024
         + (instr('{ALPHABET}', substr(geohash, 3, 1)) - 1) * 32 + (instr('{ALPHABET}', substr(geohash, 4, 1)) - 1) AS c
  FROM cells
),
xy AS (
  SELECT geohash,
         {' + '.join(f'(((c >> {2 * i + 1}) & 1) << {i})' for i in range(10))} AS x,
         {' + '.join(f'(((c >> {2 * i}) & 1) << {i})' for i in range(10))} AS y
  FROM code
)
SELECT geohash, (y - 512) * 0.17578125::DOUBLE AS min_lat, (y - 511) * 0.17578125::DOUBLE AS max_lat,
       (x - 512) * 0.3515625::DOUBLE AS min_lng, (x - 511) * 0.3515625::DOUBLE AS max_lng,
       (y - 512) * 0.17578125::DOUBLE + 0.087890625::DOUBLE AS center_lat,
       (x - 512) * 0.3515625::DOUBLE + 0.17578125::DOUBLE AS center_lng
FROM xy
"""

# --- archives and the file tree ---------------------------------------------

_DECIDED = """
top AS (SELECT * FROM archive_members WHERE archive NOT LIKE '%/%' AND archive LIKE '%.zip'),
decided AS (
  SELECT *, CASE WHEN member LIKE '%/' THEN 'directory'
                 WHEN NOT starts_with(member, 'weather/') THEN 'outside_prefix'
                 WHEN starts_with(substr(member, 9), '/')
                      OR list_contains(string_split(substr(member, 9), '/'), '')
                      OR list_contains(string_split(substr(member, 9), '/'), '..') THEN 'unsafe'
                 ELSE 'kept' END AS reason
  FROM top
),
paths AS (SELECT *, CASE WHEN reason = 'kept' THEN substr(member, 9) END AS relative_path FROM decided),
winners AS (
  SELECT relative_path, arg_max(archive, (archive, member_index)) AS archive,
         arg_max(member_index, (archive, member_index)) AS member_index
  FROM paths WHERE reason = 'kept' GROUP BY 1
)"""

ARCHIVE_TOP_LEVEL_MEMBERS_SQL = """
SELECT archive, member_index, member, size, modified_at FROM archive_members
WHERE archive NOT LIKE '%/%' AND archive LIKE '%.zip'
"""

ARCHIVE_MEMBER_PATHS_SQL = f"""
WITH {_DECIDED.strip()}
SELECT archive, member_index, member, reason, relative_path FROM paths
"""

ARCHIVE_MEMBER_SUMMARY_SQL = f"""
WITH {_DECIDED.strip()}
SELECT p.archive, count(*) AS members, count(*) FILTER (WHERE reason = 'kept') AS kept,
       count(*) FILTER (WHERE reason = 'directory') AS directories,
       count(*) FILTER (WHERE reason = 'outside_prefix') AS outside_prefix,
       count(*) FILTER (WHERE reason = 'unsafe') AS unsafe,
       coalesce(sum(size) FILTER (WHERE reason = 'kept'), 0) AS kept_bytes,
       count(w.relative_path) AS winners
FROM paths p LEFT JOIN winners w ON p.reason = 'kept' AND p.archive = w.archive AND p.member_index = w.member_index
GROUP BY 1
"""

ARCHIVE_PATH_CONFLICTS_SQL = f"""
WITH {_DECIDED.strip()}
SELECT p.relative_path, count(*) AS members, count(DISTINCT coalesce(content, ''::BLOB)) AS distinct_contents,
       any_value(w.archive) AS winner_archive, any_value(w.member_index) AS winner_member_index
FROM paths p JOIN winners w USING (relative_path)
WHERE p.reason = 'kept' GROUP BY 1 HAVING count(*) >= 2
"""

MERGE_WEATHER_ARCHIVES_SQL = f"""
WITH {_DECIDED.strip()}
SELECT w.relative_path, w.archive, w.member_index, p.size, p.content
FROM winners w JOIN paths p ON p.archive = w.archive AND p.member_index = w.member_index
  AND p.relative_path = w.relative_path
"""

_FILE_DAY = """
f AS (
  SELECT *, string_split(path, '/') AS segs FROM {table}
),
g AS (
  SELECT *, segs[1:len(segs) - 1] AS folders, segs[len(segs)] AS name,
         list_filter(segs, lambda s: starts_with(s, '.')) <> [] AS hidden FROM f
),
v AS (
  SELECT *,
    list_filter(folders, lambda s: starts_with(s, 'year='))[1][6:] AS yv,
    list_filter(folders, lambda s: starts_with(s, 'month='))[1][7:] AS mv,
    list_filter(folders, lambda s: starts_with(s, 'day='))[1][5:] AS dv
  FROM g
),
days AS (
  SELECT *, CASE WHEN regexp_full_match(yv, '[0-9]+') THEN TRY_CAST(yv AS INTEGER) END AS year,
            CASE WHEN regexp_full_match(mv, '[0-9]+') THEN TRY_CAST(mv AS INTEGER) END AS month,
            CASE WHEN regexp_full_match(dv, '[0-9]+') THEN TRY_CAST(dv AS INTEGER) END AS day,
            ends_with(name, '.parquet') AS is_parquet
  FROM v
)"""

WEATHER_DAY_INVENTORY_SQL = f"""
WITH {_FILE_DAY.format(table='weather_files').strip()}
SELECT DISTINCT year, month, day FROM days
WHERE NOT hidden AND is_parquet AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
ORDER BY 1, 2, 3
"""

WEATHER_FILE_ANOMALIES_SQL = f"""
WITH {_FILE_DAY.format(table='weather_files').strip()}
SELECT path, size, CASE WHEN hidden THEN 'hidden' WHEN NOT is_parquet THEN 'not_parquet' ELSE 'no_day' END AS reason
FROM days WHERE hidden OR NOT is_parquet OR year IS NULL OR month IS NULL OR day IS NULL
"""

WEATHER_SMALL_FILES_SQL = f"""
WITH {_FILE_DAY.format(table='weather_files').strip()}
SELECT year, month, day, count(*) AS files, sum(size) AS bytes,
       count(*) FILTER (WHERE size < 1048576) AS small_files, count(*) FILTER (WHERE size = 0) AS empty_files,
       greatest(1, CAST(ceil(sum(size) / 134217728) AS BIGINT)) AS target_files
FROM days WHERE NOT hidden AND is_parquet AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3
"""

ARCHIVE_DAYS_SQL = f"""
WITH {_DECIDED.strip()},
tree AS (
  SELECT w.relative_path AS path, p.size FROM winners w
  JOIN paths p ON p.archive = w.archive AND p.member_index = w.member_index AND p.relative_path = w.relative_path
),
{_FILE_DAY.format(table='tree').strip()}
SELECT year, month, day, count(*) AS files, sum(size) AS bytes FROM days
WHERE is_parquet AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3
"""


# --- distance searches and cell grids (brute force; small data only) -------


def _geohash_p(lat: str, lng: str, p: int) -> str:
    total = 5 * p
    lng_bits, lat_bits = (total + 1) // 2, total // 2
    w, h = 360.0 / (1 << lng_bits), 180.0 / (1 << lat_bits)
    x = f"((CAST(floor({lng} / {w!r}) AS BIGINT) + {1 << (lng_bits - 1)}) & {(1 << lng_bits) - 1})"
    y = f"(CAST(floor({lat} / {h!r}) AS BIGINT) + {1 << (lat_bits - 1)})"
    bits = []
    for k in range(total):
        pos = total - 1 - k
        src, bit = (x, lng_bits - 1 - k // 2) if k % 2 == 0 else (y, lat_bits - 1 - k // 2)
        bits.append(f"((({src} >> {bit}) & 1) << {pos})")
    code = "(" + " | ".join(bits) + ")"
    chars = " || ".join(
        f"substr('{ALPHABET}', CAST(({code} >> {5 * (p - 1 - c)}) & 31 AS INTEGER) + 1, 1)" for c in range(p)
    )
    return f"(CASE WHEN {lat} >= -90 AND {lat} < 90 AND abs({lng}) <= 180 THEN {chars} END)"


_STATIONS = f"""
fixed AS (SELECT * FROM weather_obs WHERE station IS NOT NULL AND station <> 'MOBILE-0000'),
pts AS (SELECT station, lat, lng, count(*) AS n FROM fixed WHERE {_geohash('lat', 'lng')} IS NOT NULL GROUP BY ALL),
stations AS (SELECT station, arg_min(lat, (-n, lat, lng)) AS s_lat, arg_min(lng, (-n, lat, lng)) AS s_lng FROM pts GROUP BY 1)"""

_PLACED = """
placed AS (SELECT id, lat, lng FROM current WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180)"""

NEAREST_STATION_SQL = f"""
WITH {_current(',')}
{_STATIONS.strip()}, {_PLACED.strip()},
d AS (SELECT p.id, s.station, {_dist('p.lat', 'p.lng', 's.s_lat', 's.s_lng')} AS distance_km FROM placed p, stations s)
SELECT id, arg_min(station, (distance_km, station)) AS station, min(distance_km) AS distance_km FROM d GROUP BY id
"""

STATIONS_WITHIN_RADIUS_SQL = f"""
WITH {_current(',')}
{_STATIONS.strip()}, {_PLACED.strip()}
SELECT * FROM (
  SELECT p.id, s.station, {_dist('p.lat', 'p.lng', 's.s_lat', 's.s_lng')} AS distance_km FROM placed p, stations s
) WHERE distance_km <= 10.0
"""

NEIGHBOR_CELL_WEATHER_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()},
r AS (
  SELECT ((CAST(floor(lng / 0.3515625) AS BIGINT) + 512) & 1023) AS x, CAST(floor(lat / 0.17578125) AS BIGINT) + 512 AS y,
         avg_tmpr_c
  FROM latest_readings WHERE {_geohash('lat', 'lng')} IS NOT NULL
),
c AS (
  SELECT id, geohash, ((CAST(floor(lng / 0.3515625) AS BIGINT) + 512) & 1023) AS x,
         CAST(floor(lat / 0.17578125) AS BIGINT) + 512 AS y
  FROM current
),
j AS (
  SELECT c.id, c.geohash, r.avg_tmpr_c, (r.x = c.x AND r.y = c.y) AS own
  FROM c JOIN r ON abs(r.y - c.y) <= 1 AND (((r.x - c.x) % 1024 + 1024) % 1024 IN (0, 1, 1023))
)
SELECT c.id, c.geohash, count(*) FILTER (WHERE j.own) AS own_readings,
       count(*) FILTER (WHERE NOT j.own) AS neighbor_readings, avg(j.avg_tmpr_c) AS avg_tmpr_c
FROM c LEFT JOIN j USING (id, geohash) GROUP BY 1, 2
"""

ADAPTIVE_CELL_SPLIT_SQL = f"""
WITH {_current(',')}
g AS (SELECT {_geohash_p('lat', 'lng', 8)} AS g8 FROM current),
p AS (SELECT unnest([4, 5, 6, 7, 8]) AS precision, g8 FROM g),
counts AS (SELECT precision, substr(g8, 1, precision) AS cell, count(*) AS restaurants FROM p GROUP BY 1, 2)
SELECT c.cell, CAST(c.precision AS INTEGER) AS precision, c.restaurants
FROM counts c LEFT JOIN counts par ON par.precision = c.precision - 1 AND par.cell = substr(c.cell, 1, c.precision - 1)
WHERE (c.restaurants <= 50 OR c.precision = 8) AND (c.precision = 4 OR par.restaurants > 50)
"""


RESTAURANT_RAIN_DAYS_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
per AS (SELECT geohash, count(*) AS days_with_precip, count(*) FILTER (WHERE total_precip_mm > 0) AS wet_days,
               sum(total_precip_mm) AS precip_mm
        FROM cell_daily WHERE total_precip_mm IS NOT NULL GROUP BY 1)
SELECT c.id, c.geohash, coalesce(days_with_precip, 0) AS days_with_precip, coalesce(wet_days, 0) AS wet_days,
       precip_mm
FROM current c LEFT JOIN per USING (geohash)
"""

_PAST = _current(",").replace("PARTITION BY id ORDER BY batch DESC,", "PARTITION BY id, batch ORDER BY")

WEATHER_AT_PAST_LOCATIONS_SQL = f"""
WITH {_PAST}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()},
dated AS (SELECT id, geohash, regexp_extract(source_file, 'batch=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS batch FROM prepared),
force AS (SELECT *, row_number() OVER w AS version, lead(batch) OVER w AS next_batch FROM dated WINDOW w AS (PARTITION BY id ORDER BY batch))
SELECT f.id, d.wthr_date, TRY_CAST(f.batch AS DATE) AS batch_date, f.geohash, d.readings, d.avg_tmpr_c
FROM force f JOIN cell_daily d ON f.geohash = d.geohash
WHERE d.avg_tmpr_c IS NOT NULL AND (version = 1 OR d.wthr_date >= batch) AND (next_batch IS NULL OR d.wthr_date < next_batch)
"""

_KNOWN = "TIMESTAMPTZ '2023-08-01 00:00:00+00'"
_OLD_READINGS = LATEST_READINGS.replace("latest_readings", "old_readings").replace(
    "wthr_date IS NOT NULL", f"wthr_date IS NOT NULL AND loaded_at <= {_KNOWN}"
)
_OLD_DAILY = CELL_DAILY.replace("latest_readings", "old_readings").replace("cell_daily", "old_daily")

WEATHER_REPORT_REVISIONS_SQL = f"""
WITH {_current(',')}
{LATEST_READINGS.strip()}, {CELL_DAILY.strip()}, {_OLD_READINGS.strip()}, {_OLD_DAILY.strip()},
here AS (SELECT geohash, count(*) AS restaurants FROM current GROUP BY 1)
SELECT n.geohash, n.wthr_date, CASE WHEN o.readings IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.readings AS old_readings, n.readings AS new_readings, o.avg_tmpr_c AS old_avg_c, n.avg_tmpr_c AS new_avg_c, restaurants
FROM cell_daily n JOIN here USING (geohash) LEFT JOIN old_daily o ON n.geohash = o.geohash AND n.wthr_date = o.wthr_date
WHERE n.wthr_date <= '2023-07-30'
  AND (o.readings IS NULL OR o.readings <> n.readings OR (o.avg_tmpr_c IS NULL) <> (n.avg_tmpr_c IS NULL)
       OR abs(o.avg_tmpr_c - n.avg_tmpr_c) > 0.000001)
"""

RESTAURANT_INTERPOLATED_TEMPERATURE_SQL = f"""
WITH {_current(',')}
{_STATIONS.strip()}, {_PLACED.strip()}, {LATEST_READINGS.strip()},
near AS (SELECT p.id, s.station, {_dist('p.lat', 'p.lng', 's.s_lat', 's.s_lng')} AS km FROM placed p, stations s),
used AS (SELECT *, 1 / pow(greatest(km, 0.1), 2) AS w FROM near WHERE km <= 100
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, station) <= 3),
v AS (SELECT station, wthr_date, avg(avg_tmpr_c) AS value FROM latest_readings WHERE avg_tmpr_c IS NOT NULL GROUP BY 1, 2)
SELECT id, wthr_date, CAST(count(*) AS INTEGER) AS stations, sum(w * value) / sum(w) AS avg_tmpr_c
FROM used JOIN v USING (station) GROUP BY 1, 2
"""

REBUILD_CLEAN_WEATHER_TREE_SQL = f"""
WITH dated AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(wthr_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(wthr_date AS DATE) END,
                     make_date(year, month, day)) AS d
  FROM weather_obs WHERE {_geohash('lat', 'lng')} IS NOT NULL
),
kept AS (
  SELECT *, coalesce(avg_tmpr_c, (avg_tmpr_f - 32) / 1.8) AS c FROM dated
  QUALIFY row_number() OVER (PARTITION BY station, d, lat, lng ORDER BY loaded_at DESC, avg_tmpr_c DESC, avg_tmpr_f DESC, precip_mm DESC) = 1
)
SELECT station, lat, lng, CAST(d AS VARCHAR) AS wthr_date, c AS avg_tmpr_c, c * 1.8 + 32 AS avg_tmpr_f, precip_mm, loaded_at,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM kept
"""
