"""Jobs on single hits against DuckDB SQL, and visits with hand-written rows."""

import datetime as dt

import pytest

from pathpulse.operators import visits as operators
from pathpulse.plans import visits
from tests.oracle import assert_matches_sql

CASES = [
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    (visits.click_attribution, visits.CLICK_ATTRIBUTION_SQL),
    (visits.referrer_report, visits.REFERRER_REPORT_SQL),
    (visits.browser_report, visits.BROWSER_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", [
    (visits.refill_outage_days, visits.REFILL_OUTAGE_DAYS_SQL), (visits.compare_stores, visits.COMPARE_STORES_SQL),
], ids=["refill_outage_days", "compare_stores"])
def test_store_jobs_match_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def hits(spark, *rows):
    """Hits made up for the test: id, minutes after noon, path, event, visitor, referrer."""
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, 1, noon + dt.timedelta(minutes=m), p, e, None, v, r, None) for i, m, p, e, v, r in rows],
        "hit_id long, site_id long, seen_at timestamp, path string, event boolean, title string, "
        "visitor_id long, referrer string, bot boolean")


def test_a_visit_ends_after_half_an_hour_without_hits(spark):
    rows = hits(spark, (3, 0, "/a", False, 7, None), (2, 30, "click-x", True, 7, "r"), (2, 30, "click-x", True, 7, "r"),
                (4, 30, "/b", False, 7, "r"), (1, 60.5, "click-x", True, 7, "s"), (5, 0, None, None, None, None),
                (6, 0, "/c", False, None, "t"))
    got = {r.session_id: (r.page_views, r.clicks, r.entry_page, r.exit_page, r.referrer)
           for r in operators.visit_sessions(rows).collect()}
    assert got == {3: (2, 1, "/a", "/b", None), 1: (0, 1, None, None, "s"), 5: (0, 0, None, None, None),
                   6: (1, 0, "/c", "/c", "t")}
    clicks = {(r.event_label, r.page, r.clicks, r.share) for r in operators.click_attribution(rows).collect()}
    assert clicks == {("x", "/a", 1, 0.5), ("x", None, 1, 0.5)}


@pytest.mark.parametrize("sent,source", [
    ("https://WWW.Example.com:8080/a?b", "example.com"), ("android-app://com.mail", "com.mail"), ("  Spring News ", "Spring News"),
    ("http://www.www.a.b#x", "www.a.b"), ("https://", None), ("", None), ("   ", None), (None, None)])
def test_referring_source(spark, sent, source):
    df = spark.createDataFrame([(sent,)], "referrer string")
    assert df.select(operators.referring_source(df.referrer)).first()[0] == source
