"""Ingest jobs against DuckDB SQL over the same tables."""

import glob
import os

import pytest

from pathpulse.operators import upsert as up
from pathpulse.plans import ingest
from pathpulse.session import local_path
from tests.oracle import assert_matches_sql

CASES = [
    (ingest.latest_pull_per_key, ingest.LATEST_PULL_PER_KEY_SQL),
    (ingest.rebuild_daily_hits, ingest.REBUILD_DAILY_HITS_SQL),
    (ingest.delete_matching_keys, ingest.DELETE_MATCHING_KEYS_SQL),
    (ingest.upsert_daily_hits, ingest.UPSERT_DAILY_HITS_SQL),
    (ingest.insert_with_load_time, ingest.INSERT_WITH_LOAD_TIME_SQL),
    (ingest.enforce_not_null, ingest.ENFORCE_NOT_NULL_SQL),
    (ingest.pull_counts, ingest.PULL_COUNTS_SQL),
    (ingest.run_messages, ingest.RUN_MESSAGES_SQL),
    (ingest.pull_corrections, ingest.PULL_CORRECTIONS_SQL),
    (ingest.incremental_ingest, ingest.INCREMENTAL_INGEST_SQL),
    (ingest.forced_rerun, ingest.FORCED_RERUN_SQL),
    (ingest.backfill_from_snapshot, ingest.BACKFILL_FROM_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


def _file_times(root: str) -> dict[str, float]:
    base = local_path(root)
    return {os.path.relpath(p, base): os.path.getmtime(p)
            for p in glob.glob(os.path.join(base, "**", "*.parquet"), recursive=True)}
