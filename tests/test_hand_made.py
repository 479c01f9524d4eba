"""Small rows made up for the tests, with the results written out."""

import datetime as dt
from urllib.parse import unquote_to_bytes

import pytest

from pathpulse.functions.urls import canonical_page
from pathpulse.operators import flatten, upsert
from pathpulse.operators.reports import click_events, page_views
from pathpulse.plans.ingest import repair_dates
from pathpulse.session import join_path, new_run_dir
from pathpulse.sources.delimited import read_exact, write_exact
from pathpulse.sources.payload import payload_scan, payload_scan_inferred, stat_fields
from pathpulse.sources.snapshot_store import SnapshotStore
from pathpulse.sources.text_sink import read_tsv, write_tsv

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 3, 5, 8, tzinfo=UTC)
ODD_TEXT = [None, "", " ", " /a ", "\\N", "\\\\N", "a\\", 'q"uo"te', '"', '\\"', "a,b", "a\tb", "line\nend", "cr\rlf\r\n", "\n",
            "É", "É", "#x", "\x00", "null", "'"]

RECORDS = ("pull_id bigint, pos int, site_id bigint, path string, path_id bigint, event boolean, title string, "
           "count bigint, stats array<struct<day:string,daily:string>>")
PULLS = "pull_id bigint, site_id bigint, batch_seq bigint, requested_start date, landed_at timestamp"


def bodies(spark, *texts):
    return spark.createDataFrame([(i, 1, i, f"f{i}", t) for i, t in enumerate(texts)],
                                 "response_id bigint, site_id bigint, batch_seq bigint, file_name string, body string")


def fact(day, url, event, hits, site=1, loaded=dt.datetime(2025, 1, 1, tzinfo=UTC)):
    return (site, dt.date(2025, 3, day), url, event, hits, None, None, loaded)


def short(df):
    return sorted(((r.date.day, r.url, r.event, r.hits) for r in df.collect()), key=str)


@pytest.mark.parametrize("sep", [",", "\t"])
def test_text_files_give_back_what_was_written(spark, sep):
    rows = [(i, t, dt.datetime(2025, 1, 1, 1, 2, 3, 123456, tzinfo=UTC) if i % 2 else None) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id int, text string, at timestamp")
    path = new_run_dir(spark, "exact")
    write_exact(df.select("text", "id", "at"), path, sep)
    back = read_exact(spark, path, "text string, id int, at timestamp", sep).select("id", "text", "at")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_reports_keep_their_order_and_note_an_empty_result(spark):
    rows = spark.createDataFrame(
        [(1, "/b", False, 5), (1, "/a", False, 5), (1, "\\N", False, 9), (1, "/n", False, None), (1, "click-x", True, 3),
         (1, "x", True, 4), (1, "y", True, 1), (1, "/z", None, 50)],
        "site_id bigint, path string, event boolean, count bigint")
    views = page_views(rows)
    assert [(r.path, r.views) for r in views.collect()] == [("\\N", 9), ("/a", 5), ("/b", 5), ("/n", None)]
    assert [(r.event_label, r["count"]) for r in click_events(rows).collect()] == [("x", 2), ("y", 1)]
    path = new_run_dir(spark, "report")
    assert write_tsv(views, path)
    assert [r.path for r in read_tsv(spark, path, "site_id bigint, path string, views bigint").collect()] == ["\\N", "/a", "/b", "/n"]
    empty = new_run_dir(spark, "report")
    assert not write_tsv(views.where("views > 100"), empty)
    assert spark.read.text(join_path(empty, "_no_rows")).first()[0] == "no rows"


GOOD = '{"hits":[{"path":"/a","path_id":1,"event":false,"title":"A","count":2,"stats":[{"day":"2025-03-01","daily":2.0},{"day":"2025-03-02","daily":"x"},7]}]}'
# The scans take no series element that is not an object.
PLAIN = GOOD.replace(",7", "")


def test_both_scans_read_known_fields_alike(spark):
    responses = bodies(spark, PLAIN, PLAIN.replace('"count":2', '"count":2,"max_daily":4'))
    strict, inferred = payload_scan(responses), payload_scan_inferred(responses)
    assert inferred.columns == [*strict.columns, "max_daily"]
    assert sorted(map(str, inferred.drop("max_daily").collect())) == sorted(map(str, strict.collect()))
    assert [s.daily for s in strict.first().stats] == ["2.0", "x"]
    for wrong in ('"count":2.9', '"count":"two"'):
        for scan in (payload_scan, payload_scan_inferred):
            with pytest.raises(Exception):
                scan(bodies(spark, PLAIN.replace('"count":2', wrong))).collect()


def test_series_fields(spark):
    got = [(r.pos, r.elem, r.day, r.daily) for r in stat_fields(bodies(spark, GOOD, "{")).orderBy("elem").collect()]
    assert got == [(0, 0, "2025-03-01", "2"), (0, 1, "2025-03-02", "x"), (0, 2, None, None)]


def test_a_fact_without_url_fails_whatever_is_read(spark):
    def records(daily):
        return spark.createDataFrame([(1, 0, 1, None, 1, False, None, 1, [("2025-03-01", daily)])], RECORDS)
    with pytest.raises(Exception, match="without url"):
        flatten.flatten_payload(records("2")).groupBy("pull_id").count().collect()
    assert flatten.flatten_payload(records("0")).count() == 0


def test_canonical_pages(spark):
    urls = ["/a/", "/a?x=1", "/a#b?c", "/a%2F", "/a%2f%2F", "/%C3%A9", "/%c3", "/100%", "/%zz", "/a+b", "/%2525", "", "///", "?q",
            "/%EF%BF%BD", "/�", "/%C3%EF%BF%BD", "/é/%C3%A9", "/%+1", "/%ED%A0%80", " /A "]

    def expected(url):
        page = url.split("?")[0].split("#")[0]
        digits = "0123456789abcdefABCDEF"
        if all(len(p) >= 2 and p[0] in digits and p[1] in digits for p in page.split("%")[1:]):
            try:
                page = unquote_to_bytes(page).decode("utf-8")
            except UnicodeDecodeError:
                pass
        return page.rstrip("/") or "/"

    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.page for r in df.select("url", canonical_page(df.url).alias("page")).collect()} == {u: expected(u) for u in urls}


def test_a_failed_snapshot_write_is_followed_by_a_good_one(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "snapshot"))
    assert store.merge_responses(bodies(spark, PLAIN)) == 1
    with pytest.raises(Exception):
        store.write(store.read().selectExpr("raise_error('made-up failure') AS path"))
    assert store.merge_responses(bodies(spark, PLAIN.replace("/a", "/b").replace('"path_id":1', '"path_id":2'))) == 2
    assert store.merge_responses(bodies(spark, '{"hits":[]}')) == 0
    assert store.restore(1) == 3 and [r.path for r in store.read().collect()] == ["/a"]
    assert sorted((r.version, r.snapshot_rows, r.responses) for r in store.versions().collect()) == [(1, 1, 1), (2, 2, 1), (3, 1, 1)]


def test_numbers_read_as_text_stay_as_written(spark):
    body = (r'{"hits":[{"path":"/a\"daily\": 5, b","title":": 5, \"daily\": 1.50",'
            r'"stats":[{"day":"2025-01-01","daily":1.50},{"daily": 1e3 },{"daily":true},{"daily":"2.90"},{"daily":-0}]}]}')
    responses = spark.createDataFrame([(1, body)], "response_id long, body string")
    for scan in (payload_scan, payload_scan_inferred):
        row = scan(responses).first()
        assert (row.path, row.title) == ('/a"daily": 5, b', ': 5, "daily": 1.50')
        assert [stat.daily for stat in row.stats] == ["1.50", "1e3", "true", "2.90", "-0"]
