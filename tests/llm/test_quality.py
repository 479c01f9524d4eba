"""The quality score: held-out accuracy, odd rows, and its parts against plain versions."""

import os
import random

import numpy as np
import pyarrow as pa

from pathpulse.llm import quality
from pathpulse.llm.queries import document_quality


def test_held_out_accuracy(spark, sf01):
    found = document_quality(spark, sf01)
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    assert found.count() == docs.count()
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and {r.quality for r in rows} == {0, 1}
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_statistics_depend_on_one_text_alone():
    rand = random.Random(2)
    texts = [None, "", "a", " \n", "A b. A b.\nA b. A b.", "ü ü ü", *("".join(rand.choice("aB1 \n.,|é") for _ in range(40)) for _ in range(60))]
    together = quality.statistics(pa.array(texts))
    alone = np.concatenate([quality.statistics(pa.array([t], pa.string())) for t in texts])
    np.testing.assert_allclose(together, alone, atol=1e-9)
    of = dict(zip(quality.NAMES, together[4], strict=True))
    assert (of["different_words"], of["different_lines"], of["repeated_pairs"], of["stops"]) == (2 / 8, 1 / 2, 1 - 3 / 8, 4 / 19)


def test_isotonic_pools_violators():
    at, shares = quality.isotonic(np.arange(5.0), np.array([0.0, 8, 4, 9, 10]), np.full(5, 10.0))
    assert at.tolist() == [0, 1.5, 3, 4] and np.allclose(shares, [1 / 12, 13 / 22, 10 / 12, 11 / 12])


def test_odd_rows(spark):
    rows = [(i, t, "other") for i, t in enumerate([None, "", "x" * 200_000, "a b", "a b", "¡!"])] + [(None, "a b", ""), (3, "a b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    described = quality.describe(docs)
    labels = spark.createDataFrame([(0, 0), (3, 1), (3, 1), (4, None), (99, 1)], "doc_id long, label int")
    for known, expected in ((labels, None), (labels.where("label = 1"), 1.0), (labels.limit(0), 0.5)):
        found = quality.score(described, quality.train(described, known)).collect()
        assert len(found) == len(rows)
        assert all(r.score == expected if expected is not None else 0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r.doc_id in (3, 4, None)}) == 1
    nothing = quality.describe(docs.limit(0))
    assert quality.score(nothing, quality.train(nothing, labels)).count() == 0
