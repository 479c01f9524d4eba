"""A quality score for texts, learned from labels.

A text is described by a few statistics of its bytes, words and lines, so the
score depends on how it is written and not on what it says.  Random Fourier
features of these approximate a Gaussian kernel, and ridge regression on them
predicts the label.  Its normal equations are sums over the rows: each task adds
up its own, and the sums are added row by row of the matrix.  Labelled rows kept out of
the fit turn the predictions into shares of good texts by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices, text_bounds
from pathpulse.llm.shingles import word_hashes
from pathpulse.operators.components import written
from pathpulse.session import new_run_dir

#: Random features; the kernel's width is in standard deviations for each statistic.
FEATURES = 384
WIDTH = 1.0
RIDGE = 1e-4
#: One labelled text in five calibrates the scores, as sums over so many steps of the prediction.
CALIBRATES = 5
STEPS = 2000
SLICE = 1 << 20
#: Kinds of ASCII bytes whose shares in a text are statistics.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".?", b",;:'\"()-", b"!", b"#$%&*+/<=>@[]\\^_`{}~", b"|", b"\n")
NAMES = ("bytes", "words", "word_length", "length_spread", "different_words", "repeated_pairs", "line_words", "different_lines",
         "plain_words", "upper", "digits", "spaces", "stops", "marks", "calls", "symbols", "bars", "breaks")


def statistics(texts: pa.Array) -> np.ndarray:
    """(text, statistic), in the order of NAMES.  A null text is an empty one."""
    words, bounds, begins, ends = word_hashes(texts)
    offsets = text_bounds(texts).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    sizes, counts = np.diff(offsets), np.diff(bounds)
    per_byte, per_word = np.maximum(sizes, 1), np.maximum(counts, 1)

    def per_text(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
        return sums[places[1:]] - sums[places[:-1]]

    def different(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many different values each text has."""
        owner = np.repeat(np.arange(len(places) - 1, dtype=np.uint64), np.diff(places))
        bits = np.uint64(max(1, len(places).bit_length()))
        order = np.sort(owner << (np.uint64(64) - bits) | hashes >> bits)
        first = np.concatenate((np.ones(min(1, len(order)), bool), order[1:] != order[:-1]))
        return np.bincount((order[first] >> (np.uint64(64) - bits)).astype(np.int64), minlength=len(places) - 1)

    lengths = (ends - begins).astype(np.float64)
    mean = per_text(lengths, bounds) / per_word
    spread = np.sqrt(np.maximum(0, per_text(lengths ** 2, bounds) / per_word - mean ** 2))
    following = np.append(words[1:], np.zeros(min(1, len(words)), np.uint64))
    following[bounds[1:][counts > 0] - 1] = 0  # nothing follows a text's last word
    pairs = words * np.uint64(0x9E3779B97F4A7C15) + following
    kind = np.zeros(256, dtype=np.uint8)
    for i, chars in enumerate(KINDS, 1):
        kind[list(chars)] = i
    kinds = kind[data]
    shares = [per_text(kinds == i, offsets) / per_byte for i in range(1, len(KINDS) + 1)]

    # A line is known by the sum of its words' hashes, each taken with its place in the line.
    breaks = np.concatenate(([0], np.cumsum(kinds == len(KINDS))))
    at = np.repeat(offsets[:-1], counts) + begins
    owner = np.repeat(np.arange(len(counts)), counts)
    line = breaks[at] + owner
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(line)), bool), line[1:] != line[:-1])))
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    sums = np.add.reduceat(words * (2 * place.astype(np.uint64) + np.uint64(1)), starts) if len(starts) else words
    line_bounds = np.searchsorted(starts, bounds)
    lines = np.maximum(np.diff(line_bounds), 1)

    letter = np.ones(256, dtype=bool)
    letter[:128] = [chr(c).isalpha() for c in range(128)]
    inside = np.concatenate(([0], np.cumsum(letter[data])))
    plain = inside[np.repeat(offsets[:-1], counts) + ends] - inside[at] == ends - begins
    return np.stack([np.log1p(sizes), np.log1p(counts), mean, spread, different(words, bounds) / per_word,
                     1 - different(pairs, bounds) / per_word, np.log1p(counts / lines), different(sums, line_bounds) / lines,
                     per_text(plain, bounds) / per_word, *shares], axis=1)


@dataclass
class Quality:
    """A fitted score: statistics are scaled, projected, weighted and calibrated."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: Predictions in ascending order, and the share of good texts at each.
    points: np.ndarray
    shares: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        """Cosines of random projections; products of two texts' features average to the kernel."""
        rand = np.random.Generator(np.random.PCG64(20240717))
        directions = rand.normal(0, 1 / (WIDTH * np.sqrt(values.shape[1])), (values.shape[1], FEATURES))
        shifts = rand.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((values - self.mean) / self.scale, -5, 5)
        return np.hstack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))])

    def predict(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.predict(values), self.points, self.shares)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("statistics")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(NAMES))


def _equations(rows: DataFrame, model: Quality) -> np.ndarray:
    """[features' products | features x label], summed over all rows (statistics, label)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch))
            total += features.T @ np.hstack([features, batch.column("label").to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array([x.tobytes() for x in total])],
                                         ["place", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch.column("place").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[place] = total.get(place, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         ["place", "sums"])

    kind = "place int, sums binary"
    sums = rows.select("statistics", "label").mapInArrow(partial, kind).repartition("place").mapInArrow(added, kind)
    return np.stack([np.frombuffer(row.sums) for row in sorted(sums.collect(), key=lambda row: row.place)])


def isotonic(points: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring points are pooled until their shares ascend; returns each pool's mean point and share.

    One good and one bad text more are added to each pool, so no share is quite 0 or 1.
    """
    pools: list[list[float]] = []
    for pool in zip((points * sizes).tolist(), sums.tolist(), sizes.tolist(), strict=True):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    at = np.array([p / n for p, _, n in pools])
    shares = np.maximum.accumulate(np.array([(s + 1) / (n + 2) for _, s, n in pools]))
    return at, shares


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every row of ``docs`` (doc_id, text)."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            values = statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(NAMES), dtype=np.int32), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, statistics array<double>")


def train(described: DataFrame, labels: DataFrame) -> Quality:
    """Learn from ``labels`` (doc_id, label from 0 to 1) of texts that ``describe`` described.

    Several labels of one document count as their mean, null ones not at all.  Without any label, or with
    one kind alone, every text gets the same score: the labels' mean, or a half.
    """
    folder = new_run_dir(described.sparkSession, "quality")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("label").cast("double").alias("label"))
    rows = written(described.join(known.where("label is not null"), "doc_id"), folder, "labelled")
    columns = [F.element_at("statistics", i + 1) for i in range(len(NAMES))]
    first = rows.agg(F.count("*"), F.avg("label"), F.min("label"), F.max("label"), *(F.avg(c) for c in columns),
                     *(F.stddev_pop(c) for c in columns)).first()
    if not first[0] or first[2] == first[3]:
        share = 0.5 if not first[0] else float(first[1])
        return Quality(np.zeros(len(NAMES)), np.ones(len(NAMES)), np.zeros(FEATURES + 1), np.zeros(1), np.array([share]))
    mean, scale = np.array(first[4:4 + len(NAMES)]), np.array(first[4 + len(NAMES):])
    model = Quality(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATES)) == 0
    few = first[0] < 50 * CALIBRATES  # too few to set some aside: all of them do both
    sums = _equations(rows if few else rows.where(~calibrates), model)
    size = sums[-1, FEATURES]
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * size * np.eye(FEATURES + 1) / FEATURES, sums[:, -1])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.clip(np.rint(model.predict(_matrix(batch)) * STEPS), -STEPS, 2 * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

    held = (rows if few else rows.where(calibrates)).select("statistics", "label").mapInArrow(predicted, "step long, label double")
    steps = held.groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("size")).orderBy("step").collect()
    at, shares = isotonic(*(np.array([row[c] for row in steps], float) for c in ("step", "good", "size")))
    # Beyond the outer pools scores go on to 0 and 1, so that they still tell texts apart.
    model.points = np.concatenate(([-1.0], np.clip(at / STEPS, -0.99, 1.99), [2.0]))
    model.shares = np.concatenate(([0.0], shares, [1.0]))
    return model


def score(described: DataFrame, model: Quality) -> DataFrame:
    """(doc_id, score, predicted) for every row that ``describe`` gave; predicted is 1 from a score of a half."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return described.mapInArrow(scored, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is never learnt from: one in three, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
