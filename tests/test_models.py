import datetime as dt
import os

from pyspark.sql import functions as F

import geoweave.queries as Q
from geoweave.plans.models import holdout_mae, temperature_imputation


def test_imputation_holdout_error_and_range(spark, data_root):
    preds = Q.temperature_imputation(spark, os.path.join(data_root, "sf0.01")).cache()
    assert holdout_mae(preds) <= 2.5
    lo, hi = preds.agg(F.min("predicted_c"), F.max("predicted_c")).first()
    assert -60 <= lo and hi <= 60
    # Holdout rows carry their label; rows to fill do not.
    assert preds.where("is_holdout AND avg_tmpr_c IS NULL").count() == 0
    assert preds.where("NOT is_holdout AND avg_tmpr_c IS NOT NULL").count() == 0
    assert preds.where("predicted_c IS NULL").count() == 0


def test_holdout_is_fixed_before_training(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    a = {tuple(r) for r in Q.temperature_imputation(spark, tables).where("is_holdout").select("station", "wthr_date", "lat", "lng").collect()}
    b = {tuple(r) for r in Q.temperature_imputation(spark, tables).where("is_holdout").select("station", "wthr_date", "lat", "lng").collect()}
    assert a == b and a


def test_clusters_cover_every_current_restaurant(spark, sf0001):
    out = Q.restaurant_location_clusters(spark, sf0001)
    n = out.count()
    assert n == out.select("id").distinct().count() > 0
    assert out.select("cluster").distinct().count() <= 8
