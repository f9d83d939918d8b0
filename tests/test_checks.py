"""Quality checks and audits against their SQL statements."""

from __future__ import annotations

import pytest

from roadflow.plans import checks as K
from tests.compare import check_against_sql, spark_rows

CASES = [
    (K.quality_report, K.QUALITY_REPORT_SQL),
    (K.orphan_site_references, K.ORPHAN_SITE_REFERENCES_SQL),
    (K.wkt_rejected_values, K.WKT_REJECTED_VALUES_SQL),
    (K.stamp_parse_audit, K.STAMP_PARSE_AUDIT_SQL),
    (K.travel_time_outliers, K.TRAVEL_TIME_OUTLIERS_SQL),
    (K.duplicate_route_keys, K.DUPLICATE_ROUTE_KEYS_SQL),
    (K.duplicate_junction_ids, K.DUPLICATE_JUNCTION_IDS_SQL),
    (K.junction_namesakes, K.JUNCTION_NAMESAKES_SQL),
    (K.repeated_observations, K.REPEATED_OBSERVATIONS_SQL),
    (K.fact_reconciliation, K.FACT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_report_has_nineteen_checks_and_laws(spark, odd_dir):
    report = K.quality_report(spark, odd_dir)
    rows = {(r.table_name, r.column_name, r.check_name): r for r in report.collect()}
    assert len(rows) == 19
    orphans = K.orphan_site_references(spark, odd_dir).groupBy("table_name", "column_name").sum("rows").collect()
    for r in orphans:
        assert rows[(r.table_name, r.column_name, "relationships")].failures == r["sum(rows)"]
    wkt = K.wkt_rejected_values(spark, odd_dir).count()
    assert rows[("routes", "wkt", "accepted_values")].failures == wkt
    audit = dict(spark_rows(K.stamp_parse_audit(spark, odd_dir)))
    from roadflow.sources.tables import trips_raw
    assert sum(audit.values()) == trips_raw(spark, odd_dir).count()
