"""What is shuffled stays small: whole records at most, never their unnested series."""

import datetime as dt

import pytest

from pathpulse.operators import flatten, quality, upsert
from pathpulse.plans import daily, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_series_are_summed_before_copies_are_dropped(spark):
    records = spark.createDataFrame(
        [(1, 0, 1, "/a", 5, [("2025-03-01", "2"), ("2025-03-02", "3")])] + [(1, 1, 1, "/b", 5, [("2025-03-01", "4")])] * 2,
        "pull_id bigint, pos int, site_id bigint, path string, count bigint, stats array<struct<day:string,daily:string>>")
    found = quality.count_series_mismatch(records)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, "/b", 5, 4)]
    assert "first(stats" not in _plan(found)


def test_records_meet_their_pull_before_their_series_are_unnested(spark, sf001):
    plan = _plan(daily.filter_since(spark, sf001))
    assert plan.index("Generate") < plan.index("Join")


def _landed(spark):
    records = spark.createDataFrame(
        [(1, 0, 1, "/a", 7, False, "A", [("2025-03-01", "2"), ("2025-03-02", "3.9"), (None, "x")])] * 2
        + [(2, 0, 1, "/a", 7, False, None, [("2025-03-02", "5"), ("2025-02-01", "1")])],
        "pull_id bigint, pos int, site_id bigint, path string, path_id bigint, event boolean, title string, "
        "stats array<struct<day:string,daily:string>>")
    start = dt.date(2025, 3, 1)
    pulls = spark.createDataFrame([(1, 10, start), (2, 11, start)], "pull_id bigint, batch_seq bigint, requested_start date")
    return records, pulls


def _rows(df, *columns):
    """Rows of ``df``, whose series must not be unnested before its last shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan[:plan.index("Generate")]
    return sorted(tuple(str(value) for value in row) for row in df.select(*columns).collect())


def test_facts_of_a_pull_are_summed_where_its_records_are(spark):
    records, _ = _landed(spark)
    assert _rows(flatten.flatten_payload(records), "pull_id", "date", "hits", "title") == [
        ("1", "2025-03-01", "2", "A"), ("1", "2025-03-02", "3", "A"), ("2", "2025-02-01", "1", "None"), ("2", "2025-03-02", "5", "None")]


def test_pulls_are_compared_where_the_records_of_a_page_are(spark):
    records, pulls = _landed(spark)
    facts = flatten.flatten_payload(records, pulls, by_page=True)
    assert _rows(upsert.latest_pull_per_key(facts), "date", "hits", "batch_seq") == [
        ("2025-02-01", "1", "11"), ("2025-03-01", "2", "10"), ("2025-03-02", "5", "11")]
    assert _rows(flatten.daily_rollup(records, pulls), "date", "hits", "title") == [
        ("2025-02-01", "1", "None"), ("2025-03-01", "2", "A"), ("2025-03-02", "8", "A")]
    assert _rows(flatten.positive_daily_totals(records), "date", "hits") == [
        ("2025-02-01", "1"), ("2025-03-01", "2"), ("2025-03-02", "8")]


def test_late_elements_are_counted_where_the_records_of_their_pull_are(spark):
    records, pulls = _landed(spark)
    assert _rows(quality.late_elements(records, pulls), "pull_id", "late_elements", "late_hits", "earliest_day") == [
        ("2", "1", "1", "2025-02-01")]


@pytest.fixture
def shuffled_joins(spark):
    """Joins as large tables have them; small ones would be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _stays_by_page(df) -> bool:
    """Whether no fact is shuffled by its day: all rows of a page are in one place already."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any("Exchange" in line and "date#" in line and "url#" in line.partition("date#")[2] for line in plan.splitlines())


def test_replaced_facts_are_found_where_the_records_of_a_page_are(spark, sf001, shuffled_joins):
    assert _stays_by_page(ingest.delete_matching_keys(spark, sf001))


def test_appended_facts_are_compared_with_stored_ones_in_one_place(spark, shuffled_joins):
    day = dt.date(2025, 3, 1)
    columns = "site_id bigint, date date, url string, event boolean, hits bigint, path_id bigint, title string, loaded_at timestamp, batch_seq bigint"
    fact = lambda url, event, hits, seq: (1, day, url, event, hits, None, None, None, seq)
    stored = spark.createDataFrame([fact("/a", None, 1, None), fact("/a", None, 1, None), fact("/b", False, 2, 9), fact("/c", True, 3, None),
                                    fact("/d", False, 4, None), fact("/d", False, 4, None)], columns)
    appended = spark.createDataFrame([(*fact("/a", False, 5, 4), (4, 0)), (*fact("/a", False, 6, 5), (5, 0)), (*fact("/a", None, 7, 5), (5, 1)),
                                      (*fact("/b", False, 8, 8), (8, 1)), (*fact("/c", False, 9, 8), (8, 1))],
                                     columns + ", turn struct<batch_seq:bigint,epoch:bigint>")
    left = upsert.with_appended(stored, appended, "turn")
    assert _stays_by_page(left)
    assert sorted((r.url, str(r.event), r.hits) for r in left.collect()) == [
        ("/a", "None", 7), ("/b", "False", 2), ("/c", "False", 9), ("/c", "True", 3), ("/d", "False", 4), ("/d", "False", 4)]
