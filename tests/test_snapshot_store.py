"""Versions of the snapshot share the buckets that a merge does not touch."""

import json
import os

from pathpulse.operators.snapshot import merge_snapshot
from pathpulse.session import new_run_dir
from pathpulse.sources.payload import payload_scan_inferred
from pathpulse.sources.snapshot_store import BUCKET, SnapshotStore
from tests.oracle import assert_same_rows, spark_rows


def response(spark, number, *hits):
    """A response made up for the test, with one record per (path id, count) and fields of its own."""
    records = [{"path": f"/{path_id}", "path_id": path_id, "count": count, **more} for path_id, count, more in hits]
    return spark.createDataFrame([(number, 1, number, f"{number}.json", json.dumps({"hits": records}))],
                                 "response_id long, site_id long, batch_seq long, file_name string, body string")


def folders(store):
    return {b["bucket"]: b["folder"] for b in store._buckets_of(store._newest())}


def test_a_merge_writes_only_the_buckets_it_touches(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "snapshot-store"), buckets=8)
    assert store.merge_responses(response(spark, 1, *[(i, i, {}) for i in range(100)])) == 100
    first, before = store.read(), folders(store)
    assert len(before) == 8
    assert store.merge_responses(response(spark, 2)) == 0 and store.latest()[0] == 1

    second = response(spark, 3, (5, 500, {"max_daily": "9"}))
    assert store.merge_responses(second) == 100
    changed = {b for b, folder in folders(store).items() if folder != before[b]}
    written = [name for name in os.listdir(store.latest()[1].removeprefix("file:")) if name.startswith(BUCKET)]
    assert len(changed) == len(written) == 1
    expected = merge_snapshot(first, payload_scan_inferred(second).drop("response_id"))
    assert_same_rows(spark_rows(store.read().select(*expected.columns)), spark_rows(expected))
    assert_same_rows(spark_rows(store.read(1)), spark_rows(first))

    store.restore(1)
    assert_same_rows(spark_rows(store.read()), spark_rows(first))
    # An extra column that changes its type, here from text to number, changes it in every bucket.
    store.restore(2)
    store.merge_responses(response(spark, 4, (6, 600, {"max_daily": 7})))
    assert {(r.path_id, r.max_daily) for r in store.read().where("max_daily IS NOT NULL").collect()} == {(5, 9), (6, 7)}
