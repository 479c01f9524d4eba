"""Streamed hit counts: copies, late hits and repeated micro-batches."""

import datetime as dt

from pathpulse.session import new_run_dir
from pathpulse.streaming.common import LANDED_HIT
from pathpulse.streaming.hit_counts import HitCounts


def hits(spark, *rows):
    """Hits made up for the test: id, day of March, path, event, bot."""
    return spark.createDataFrame([(i, 1, dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc), path, event, bot)
                                  for i, day, path, event, bot in rows], LANDED_HIT)


def test_no_hit_counts_twice(spark):
    counts = HitCounts(spark, new_run_dir(spark, "hit-counts"))
    first = hits(spark, (1, 5, "/a", False, None), (1, 5, "/a", False, None), (2, 5, "/a", None, False),
                 (3, 5, "/a", False, True), (4, 5, None, False, None))
    second = hits(spark, (1, 5, "/a", False, None), (5, 5, "/a", False, None), (6, 1, "/a", False, None))
    for epoch, batch in ((0, first), (1, second), (1, second), (2, first)):
        counts.append(batch, epoch)
    assert {(r.date.day, r.url, r.event, r.hits, r.last_seen.day) for r in counts.read().collect()} == {
        (5, "/a", False, 2, 5), (5, "/a", None, 1, 5), (1, "/a", False, 1, 1)}
