"""Runs of repeated words against a search over all places and periods, on texts made up for the test."""

import random
import re
from hashlib import sha256

from pathpulse.llm.periodic_runs import periodic_runs, runs_in


def plain(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - at >= max(6, 4 * q) and not any(
                    all(words[i] == words[i - p] for i in range(at + p, end)) for p in range(1, q)):
                found.append((at, end - at, q))
            at = end - q + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rand):
    """Words of few kinds, with loops of several periods, some inside each other."""
    words = []
    while len(words) < rand.randrange(200):
        part = [rand.choice("abcdefgh"[:rand.choice([1, 2, 8])]) for _ in range(rand.randrange(1, 12))]
        part = part * rand.choice([1, 1, 2, 4, 7]) + part[:rand.randrange(len(part) + 1)]
        words += part * rand.choice([1, 1, 4])
    return words


def test_automaton_equals_plain_search():
    rand = random.Random(3)
    for _ in range(1500):
        words = made_up(rand)
        assert sorted(runs_in(words), key=lambda run: (run[0], run[2])) == plain(words)


def test_table_equals_plain_search(spark):
    rand = random.Random(4)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "A a " * 4, "ü\x1c \x85 " * 9, "x" * 5000, *(" ".join(made_up(rand)) for _ in range(400))]
    texts += [f"{'long lead ' * 2}{' '.join(str(rand.random()) for _ in range(3000))} {'and so on ' * 3000}"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, start long")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain(words) if len(words) < 3000 else [(len(words) - 9000, 9000, 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        top = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        assert tuple(found[i])[1:] == (
            len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
            sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
            sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest())
