"""Snapshot jobs against DuckDB SQL over the same tables."""

import pytest

from pathpulse.plans import snapshot
from tests.oracle import assert_matches_sql

CASES = [
    (snapshot.payload_scan, snapshot.PAYLOAD_SCAN_SQL),
    (snapshot.snapshot_scan, snapshot.SNAPSHOT_SCAN_SQL),
    (snapshot.snapshot_write, snapshot.SNAPSHOT_SCAN_SQL),
    (snapshot.dedupe_by_id, snapshot.DEDUPE_BY_ID_SQL),
    (snapshot.dedupe_by_path, snapshot.DEDUPE_BY_PATH_SQL),
    (snapshot.union_by_name, snapshot.UNION_BY_NAME_SQL),
    (snapshot.payload_scan_inferred, snapshot.PAYLOAD_SCAN_SQL),
    (snapshot.merge_snapshot, snapshot.MERGE_SNAPSHOT_SQL),
    (snapshot.page_views_current, snapshot.PAGE_VIEWS_CURRENT_SQL),
    (snapshot.click_events_current, snapshot.CLICK_EVENTS_CURRENT_SQL),
    (snapshot.snapshot_versions, snapshot.SNAPSHOT_VERSIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    df = job(spark, tables)
    if job is snapshot.payload_scan_inferred:
        df = df.drop("max_daily")
    assert_matches_sql(df, tables, sql)
