"""Recall of changed passages, on texts made up for the test."""

import random

from pathpulse.llm import passages


def test_recall_of_passages_with_random_changes(spark):
    rand = random.Random(12)

    def words(n):
        return [f"w{rand.randrange(10 ** 6)}" for _ in range(n)]

    originals = [words(70) for _ in range(300)]
    copies = []
    for own in originals:
        changed = set(rand.sample(range(2, 68), 13))
        copies.append([f"new{i}" if i in changed else w for i, w in enumerate(own)])
    rows = [(i, " ".join(words(30) + part + words(30))) for i, part in enumerate(originals + copies)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert all(r.doc_id - 300 in r.source_ids and 30 <= r.begin_word and r.end_word <= 100 for r in found)
    assert len({r.doc_id for r in found}) >= 0.98 * 300


def test_loops_longer_than_in_the_source(spark):
    rows = [(0, " ".join(["start"] * 3 + ["again"] * 90 + ["end"] * 3)), (1, " ".join(["other"] * 3 + ["again"] * 700 + ["stop"] * 3)),
            (2, " ".join(["b"] * 5 + "one two three".split() * 200)), (3, " ".join("one two three".split() * 900 + ["c"] * 5))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.begin_word, r.end_word) for r in found} == {(1, 3, 703), (3, 0, 2700)}
