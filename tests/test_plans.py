"""Physical plans: the hot paths stay in the JVM, joins avoid shuffling readings, scans read only needed columns."""

import datetime as dt

import geoweave.queries as Q
from geoweave.plans.weather import day_over_day

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_join_is_native_and_broadcast(spark, sf0001):
    plan = _plan(Q.enrichment_rows(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan and "Inner" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_weather_branch_is_native(spark, sf0001):
    plan = _plan(Q.prepare_weather_observations(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(Q.weather_cells(spark, sf0001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for unused in ("avg_tmpr_c", "precip_mm", "loaded_at"):
        assert unused not in schema


def test_bounded_cell_sides_broadcast_without_size_estimates(spark, sf0001):
    # With size-based broadcasting off, only the explicit bound on precision-4 cells can broadcast.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        for query in (Q.enrichment_coverage_by_country, Q.unmatched_restaurants, Q.weather_cells_without_restaurants):
            plan = _plan(query(spark, sf0001))
            assert "BroadcastHashJoin" in plan, query.__name__
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
