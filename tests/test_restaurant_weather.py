"""Weather over time on small, made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from geoweave.plans import restaurant_weather as RW
from geoweave.sources import tables as T

LOADED = dt.datetime(2023, 7, 2)


def _reading(station, lat, lng, date, c, f=None, loaded=LOADED, folder=(2023, 7, 1)):
    return (station, lat, lng, date, c, f, None, loaded, *folder)


def test_forecast_is_close_and_ignores_later_readings(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    raw, obs, log = T.restaurants(spark, tables), T.weather_obs(spark, tables), T.geocoder_responses(spark, tables)
    last = dt.date(2023, 8, 17)
    full = RW.temperature_forecast(raw, obs, log, last).collect()
    errors = [abs(r.predicted_c - r.avg_tmpr_c) for r in full if r.avg_tmpr_c is not None]
    assert len(full) % 14 == 0 and errors and sum(errors) / len(errors) <= 2.2
    cut = RW.temperature_forecast(raw, obs.where(F.col("wthr_date") <= "2023-08-17"), log, last).collect()
    assert {(r.geohash, r.wthr_date): round(r.predicted_c, 6) for r in full} == {
        (r.geohash, r.wthr_date): round(r.predicted_c, 6) for r in cut
    }
    assert all(r.avg_tmpr_c is None for r in cut)
