"""Series, flatten and roll-up jobs against DuckDB SQL over the same tables."""

import pytest

from pathpulse.plans import daily, snapshot
from tests.oracle import assert_matches_sql

CASES = [
    (daily.explode_stats, daily.EXPLODE_STATS_SQL),
    (daily.explode_stats_outer, daily.EXPLODE_STATS_OUTER_SQL),
    (daily.drop_incomplete, daily.DROP_INCOMPLETE_SQL),
    (daily.project_daily, daily.PROJECT_DAILY_SQL),
    (daily.cast_stage, daily.CAST_STAGE_SQL),
    (daily.filter_positive_hits, daily.FILTER_POSITIVE_HITS_SQL),
    (daily.filter_since, daily.FILTER_SINCE_SQL),
    (daily.to_int_strict, daily.TO_INT_STRICT_SQL),
    (daily.event_label, daily.EVENT_LABEL_SQL),
    (daily.event_rows, daily.EVENT_ROWS_SQL),
    (daily.flatten_payload, daily.FLATTEN_PAYLOAD_SQL),
    (daily.daily_rollup, daily.DAILY_ROLLUP_SQL),
    (daily.positive_daily_totals, daily.POSITIVE_DAILY_TOTALS_SQL),
    (daily.flatten_for_export, daily.FLATTEN_FOR_EXPORT_SQL),
    (daily.daily_url_totals, daily.DAILY_URL_TOTALS_SQL),
    (daily.created_at_utc, daily.CREATED_AT_UTC_SQL),
    (daily.to_int_lenient, snapshot.TO_INT_LENIENT_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    if job is daily.flatten_payload and which == "odd":
        pytest.skip("the odd tables stage a fact without url; see test_null_url_fails")
    assert_matches_sql(job(spark, tables), tables, sql, ordered=job is daily.flatten_for_export)


def test_null_url_fails(spark, odd):
    """A positive daily value of a record without path cannot become a fact."""
    with pytest.raises(Exception, match="without url"):
        daily.flatten_payload(spark, odd).collect()
