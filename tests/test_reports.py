import pytest

from pathpulse.plans import reports
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_page_views_report_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    df = reports.page_views_report(spark, tables)
    assert_matches_sql(df, tables, reports.PAGE_VIEWS_REPORT_SQL, ordered=False)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_click_events_report_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    df = reports.click_events_report(spark, tables)
    assert_matches_sql(df, tables, reports.CLICK_EVENTS_REPORT_SQL, ordered=False)
