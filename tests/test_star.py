"""Star-schema models against their SQL statements, on the test tables."""

from __future__ import annotations

import pytest

from roadflow.plans import star as S
from tests.compare import check_against_sql

CASES = [
    (S.build_stg_trips, S.STG_TRIPS_SQL),
    (S.build_stg_routes, S.STG_ROUTES_SQL),
    (S.build_stg_junctions, S.STG_JUNCTIONS_SQL),
    (S.build_dim_routes, S.DIM_ROUTES_SQL),
    (S.build_dim_junctions, S.DIM_JUNCTIONS_SQL),
    (S.build_dim_time, S.DIM_TIME_SQL),
    (S.build_fact_trips, S.FACT_TRIPS_SQL),
    (S.route_attributes, S.ROUTE_ATTRIBUTES_SQL),
    (S.stamp_parts, S.STAMP_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, sf_mid, job, sql):
    check_against_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_the_fact_reads_the_observations_once(spark, sf_small):
    plan = S.star(spark, sf_small).fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [timestamp#") == 1
