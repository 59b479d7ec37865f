import pytest
from pyspark.sql import functions as F


def test_row_count_law_on_tables(spark, sf0001):
    import geoweave.queries as Q

    rows = Q.enrichment_rows(spark, sf0001).count()
    fan = Q.join_fanout_by_cell(spark, sf0001).agg(F.sum("output_rows")).first()[0]
    assert rows == fan
