"""Identity groups against a union-find, flag prediction against held-out labels, forecasts on built rows."""

import datetime as dt

import pytest

from pathpulse.operators import flags, forecast
from pathpulse.operators.identity import identity_groups
from pathpulse.plans import export, insights
from pathpulse.session import new_run_dir
from pathpulse.sources.tables import read_table
from tests.oracle import assert_matches_sql, duck


def union_find_groups(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for site, path, pid in links:
        a, b = find(("p", site, path)), find(("i", site, pid))
        if a != b:
            parent[a] = b
    members = {}
    for site, path, pid in links:
        members.setdefault(find(("i", site, pid)), set()).add(pid)
    return {(s, p, i): (min(members[find(("i", s, i))]), len(members[find(("i", s, i))]))
            for s, p, i in links}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_identity_groups_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    links = duck(tables).execute("""
        SELECT DISTINCT site_id, path, path_id FROM (
          SELECT site_id, path, path_id FROM hit_records UNION ALL
          SELECT site_id, path, path_id FROM path_snapshot)
        WHERE path IS NOT NULL AND path_id IS NOT NULL""").fetchall()
    expected = union_find_groups(links)
    got = {(r.site_id, r.path, r.path_id): (r.group_id, r.group_size)
           for r in insights.path_identity_groups(spark, tables).collect()}
    assert got == expected


def test_identity_groups_follow_chains(spark):
    # Made-up links: /a-1, /a-2 share a path, 2 links /b, /b-3 links /c.
    links = spark.createDataFrame(
        [(1, "/a", 1), (1, "/a", 2), (1, "/b", 2), (1, "/b", 3), (1, "/c", 3), (1, "/d", 9), (2, "/a", 7)],
        "site_id bigint, path string, path_id bigint")
    import tempfile
    from pathpulse.operators.identity import identity_groups
    out = identity_groups(spark, links, tempfile.mkdtemp(prefix="ids-"))
    got = {(r.site_id, r.path, r.path_id): (r.group_id, r.group_size) for r in out.collect()}
    assert got[(1, "/c", 3)] == (1, 3)
    assert got[(1, "/d", 9)] == (9, 1)
    assert got[(2, "/a", 7)] == (7, 1)


def test_identity_groups_follow_a_long_chain(spark):
    # Made-up links: each path is shared by two neighbouring ids.
    links = spark.range(2000).selectExpr("1L AS site_id", "concat('/', id) AS path", "explode(array(id, id + 1)) AS path_id")
    out = identity_groups(spark, links, new_run_dir(spark, "ids"))
    assert [tuple(r) for r in out.select("group_id", "group_size").distinct().collect()] == [(0, 2001)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_flag_fill_holdout_accuracy(spark, request, which):
    records = read_table(spark, request.getfixturevalue(which), "hit_records")
    assert flags.holdout_accuracy(records) >= 0.95


def test_flag_fill_covers_every_unflagged_record(spark, sf01):
    got = insights.event_flag_fill(spark, sf01)
    n = duck(sf01).execute("""SELECT count(*) FROM (SELECT DISTINCT pull_id, pos FROM hit_records
                              WHERE event IS NULL AND path IS NOT NULL)""").fetchone()[0]
    assert got.count() == n == got.select("pull_id", "pos").distinct().count()


def _facts(spark, rows):
    return spark.createDataFrame(
        [(site, d, url, False, hits, 1, None, dt.datetime(2025, 1, 1)) for site, d, url, hits in rows],
        "site_id bigint, date date, url string, event boolean, hits bigint, path_id bigint, "
        "title string, loaded_at timestamp")


def test_forecast_of_a_flat_series_is_flat(spark):
    start = dt.date(2025, 1, 1)
    facts = _facts(spark, [(1, start + dt.timedelta(days=i), "/", 50) for i in range(35)])
    out = forecast.forecast_site_views(facts).orderBy("date").collect()
    assert [r.date for r in out] == [start + dt.timedelta(days=35 + i) for i in range(7)]
    assert all(abs(r.forecast_views - 50.0) < 1e-9 for r in out)


def test_anomaly_flags_a_spike_and_nothing_else(spark):
    start = dt.date(2025, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), "/", 100 if i != 40 else 900) for i in range(60)]
    out = forecast.traffic_anomalies(_facts(spark, rows)).collect()
    assert {(r.level, r.date, r.direction) for r in out} == {
        ("site", start + dt.timedelta(days=40), "spike"), ("path", start + dt.timedelta(days=40), "spike")}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_export_tables_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(export.export_tables(spark, tables), tables, export.EXPORT_TABLES_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_exports_come_back_unchanged(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(export.export_round_trip(spark, tables), tables, export.EXPORT_ROUND_TRIP_SQL)


def test_export_needs_tables(spark):
    from pathpulse.sources.export import NothingToExport, export_tables
    with pytest.raises(NothingToExport):
        export_tables(spark, {}, "/tmp/unused-export")
