"""Run-log, traffic and quality jobs against DuckDB SQL; approximate ones against their bounds."""

import math

import pytest

from pathpulse.plans import runlog, traffic
from tests.oracle import assert_matches_sql, duck

CASES = [
    (runlog.weeks_with_success, runlog.WEEKS_WITH_SUCCESS_SQL),
    (runlog.sites_due_for_ingest, runlog.SITES_DUE_FOR_INGEST_SQL),
    (runlog.latest_date, runlog.LATEST_DATE_SQL),
    (runlog.incremental_start, runlog.INCREMENTAL_START_SQL),
    (runlog.fetch_week, runlog.FETCH_WEEK_SQL),
    (runlog.run_log_append, runlog.RUN_LOG_APPEND_SQL),
    (runlog.ingest_gaps, runlog.INGEST_GAPS_SQL),
    (runlog.site_freshness, runlog.SITE_FRESHNESS_SQL),
    (traffic.weekly_site_views, traffic.WEEKLY_SITE_VIEWS_SQL),
    (traffic.top_paths_per_site, traffic.TOP_PATHS_PER_SITE_SQL),
    (traffic.view_share, traffic.VIEW_SHARE_SQL),
    (traffic.day_over_day, traffic.DAY_OVER_DAY_SQL),
    (traffic.approx_heavy_paths, traffic.APPROX_HEAVY_PATHS_SQL),
    (traffic.count_series_mismatch, traffic.COUNT_SERIES_MISMATCH_SQL),
    (traffic.path_id_conflicts, traffic.PATH_ID_CONFLICTS_SQL),
    (traffic.repeated_landings, traffic.REPEATED_LANDINGS_SQL),
    (traffic.late_elements, traffic.LATE_ELEMENTS_SQL),
    (traffic.title_changes, traffic.TITLE_CHANGES_SQL),
    (traffic.weekly_click_rates, traffic.WEEKLY_CLICK_RATES_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_paths_within_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r.site_id, r.month): r.distinct_paths
           for r in traffic.approx_distinct_paths(spark, tables).collect()}
    exact = dict(((s, m), n) for s, m, n in duck(tables).execute("""
        SELECT h.site_id, CAST(date_trunc('month', CAST(p.fetched_at AS DATE)) AS DATE), count(DISTINCT h.path)
        FROM hit_records h JOIN pulls p USING (pull_id) WHERE h.path IS NOT NULL GROUP BY 1, 2
    """).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_daily_quantiles_within_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    got = traffic.approx_daily_quantiles(spark, tables).collect()
    assert len(got) == con.execute(
        "SELECT count(DISTINCT site_id) FROM daily_hits WHERE event = FALSE").fetchone()[0]
    for r in got:
        values = sorted(v for (v,) in con.execute(
            "SELECT hits FROM (SELECT DISTINCT * FROM daily_hits WHERE event = FALSE) WHERE site_id = ?",
            [r.site_id]).fetchall())
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            lo = values.index(est) + 1
            hi = len(values) - values[::-1].index(est)
            assert lo - 0.01 * r.n <= target <= hi + 0.01 * r.n, (r.site_id, q)
