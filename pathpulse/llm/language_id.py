"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character n-grams.  The
models lie in sorted arrays of n-gram hashes, with one column of log
probabilities for each language, so a whole batch of texts is scored by binary
search.  A text's language is the one with the lowest cross-entropy per
character; texts that even that one describes much worse than any text it was
calibrated on are rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices

ORDER = 4
DISCOUNT = 0.75
#: Different labelled texts of each language that the models are fitted on, about.  Each counts as a whole.
SAMPLE_DOCUMENTS = 1500
#: Languages with fewer texts have all of them fit the models; of others, one in five calibrates the limit.
CALIBRATE_FROM = 50
#: A text is rejected above this quantile of its language's cross-entropies, plus a margin in nats.
QUANTILE = 0.999
MARGIN = 0.5
#: Characters that score a text's certainty; neighbouring n-grams depend on each other, so longer texts add little.
CERTAIN_AFTER = 40
UNKNOWN = "und"
#: Bytes of text scored at once.
SLICE = 2 << 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, with one space (0) before each word, and where each text begins and ends.

    Further spaces between the texts keep n-grams from reaching into the text before.
    """
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), dtype="<u4")
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in lowered]))).astype(np.int64)
    letter = letters()[points]
    starts = np.zeros(len(points) + 1, dtype=bool)
    starts[bounds] = True
    begins = letter & (starts[:-1] | np.concatenate(([True], ~letter[:-1]))[:len(letter)])
    # A word's first letter takes two places, the first for the space.
    width = np.where(letter, 1 + begins, 0)
    places = np.concatenate(([0], np.cumsum(width)))
    apart = (ORDER - 1) * np.arange(1, len(lowered) + 1)
    out = np.zeros(places[-1] + (ORDER - 1) * len(lowered), dtype=np.uint64)
    out[places[1:][letter] - 1 + np.repeat(apart, np.diff(bounds))[letter]] = points[letter]
    return out, places[bounds[:-1]] + apart, places[bounds[1:]] + apart


def grams(points: np.ndarray, order: int) -> np.ndarray:
    """A hash of the n-gram that ends at each character; before the first there are spaces."""
    total = (points + np.uint64(1)) * FACTORS[0]
    for back in range(1, order):
        total += np.concatenate((np.zeros(min(back, len(points)), np.uint64), points[:-back])) * FACTORS[back] \
            + FACTORS[back]
    return total ^ (total >> np.uint64(29))


@dataclass
class Table:
    """Sorted hashes with one value for each language."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return rows, self.hashes[rows] == hashes


@dataclass
class Models:
    """log P of known n-grams by order, and the log weight that each context leaves to shorter ones."""

    languages: list[str]
    known: dict[int, Table]
    contexts: dict[int, Table]
    unseen: float
    #: The highest cross-entropy accepted, for each language.
    limits: np.ndarray | float = np.inf

    def log_probabilities(self, points: np.ndarray, order: int = ORDER, at: np.ndarray | None = None) -> np.ndarray:
        """(character, language): log P of each character after those before it."""
        at = np.arange(len(points)) if at is None else at
        if order == 0:
            return np.full((len(at), len(self.languages)), self.unseen, dtype=np.float32)
        rows, found = self.known[order].find(grams(points, order)[at])
        out = self.known[order].values[rows]
        missed = np.flatnonzero(~found)
        if len(missed):
            shorter = self.log_probabilities(points, order - 1, at[missed])
            before = at[missed] - 1
            context = grams(points, order - 1)[before] if order > 1 else np.zeros(len(missed), np.uint64)
            rows, found = self.contexts[order].find(context)
            out[missed] = shorter + np.where(found[:, None], self.contexts[order].values[rows], 0)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text, language): cross-entropy per character in nats; and each text's characters."""
        points, begins, ends = characters(texts)
        sums = np.zeros((len(points) + 1, len(self.languages)))
        if len(points):
            np.cumsum(self.log_probabilities(points), axis=0, dtype=float, out=sums[1:])
        counts = ends - begins
        return -(sums[ends] - sums[begins]) / np.maximum(counts, 1)[:, None], counts


def fit(counts: pd.DataFrame) -> Models:
    """Models from n-gram counts: columns lang, c0 (the last character) to c3, and n."""
    languages = sorted(counts["lang"].unique())
    known, contexts = {}, {}
    unseen = -float(np.log(max(2, counts["c0"].nunique() + 1)))
    lower: dict[str, pd.Series] = {}
    own = {lang: part.drop(columns="lang") for lang, part in counts.groupby("lang")}
    # Below the highest order, an n-gram counts as often as different characters stand before it.
    by_order = {ORDER: own}
    for order in range(ORDER - 1, 0, -1):
        names = [f"c{i}" for i in range(order)]
        by_order[order] = {lang: part.groupby(names, as_index=False).size().rename(columns={"size": "n"})
                           for lang, part in by_order[order + 1].items()}
    models = Models(languages, known, contexts, unseen)
    for order in range(1, ORDER + 1):
        names = [f"c{i}" for i in range(order)]
        union = pd.concat([by_order[order][lang][names] for lang in languages]).drop_duplicates()
        heads = union[names[1:]].drop_duplicates() if order > 1 else pd.DataFrame(index=[0])
        values = np.zeros((len(union), len(languages)), dtype=np.float64)
        left = np.zeros((len(heads), len(languages)), dtype=np.float64)
        # The same characters as points, to look up the shorter n-gram's probability.
        shorter = models_lower(models, union, order)
        for k, lang in enumerate(languages):
            part = by_order[order][lang]
            if order > 1:
                totals = part.groupby(names[1:]).agg(total=("n", "sum"), kinds=("n", "size")).reset_index()
                rows = union.merge(part, how="left", on=names).merge(totals, how="left", on=names[1:])
                head = heads.merge(totals, how="left", on=names[1:])
            else:
                rows = union.merge(part, how="left", on=names).assign(total=part["n"].sum(), kinds=len(part))
                head = pd.DataFrame({"total": [part["n"].sum()], "kinds": [len(part)]})
            weight = (DISCOUNT * rows["kinds"] / rows["total"]).fillna(1.0).to_numpy()
            direct = ((rows["n"] - DISCOUNT).clip(lower=0) / rows["total"]).fillna(0.0).to_numpy()
            values[:, k] = np.log(direct + weight * np.exp(shorter[:, k]))
            left[:, k] = np.log((DISCOUNT * head["kinds"] / head["total"]).fillna(1.0).to_numpy())
        known[order] = _sorted(_hash(union, names), values)
        contexts[order] = _sorted(_hash(heads, names[1:]) if order > 1 else np.zeros(1, np.uint64), left)
    return models


def _hash(rows: pd.DataFrame, names: list[str]) -> np.ndarray:
    """As grams() hashes them; the columns go back from the last character."""
    total = (rows[names[0]].to_numpy(np.uint64) + np.uint64(1)) * FACTORS[0]
    for back, name in enumerate(names[1:], 1):
        total += rows[name].to_numpy(np.uint64) * FACTORS[back] + FACTORS[back]
    return total ^ (total >> np.uint64(29))


def _sorted(hashes: np.ndarray, values: np.ndarray) -> Table:
    order = np.argsort(hashes)
    return Table(hashes[order], values[order].astype(np.float32))


def models_lower(models: Models, union: pd.DataFrame, order: int) -> np.ndarray:
    """log P of each n-gram's last character after a context that is one shorter."""
    if order == 1:
        return np.full((len(union), len(models.languages)), models.unseen)
    names = [f"c{i}" for i in range(order - 1)]
    rows, _ = models.known[order - 1].find(_hash(union, names))  # every shorter n-gram of a known one is known
    return models.known[order - 1].values[rows].astype(float)


def train(labelled: DataFrame) -> Models:
    """Fit and calibrate models on about SAMPLE_DOCUMENTS texts of each language of ``labelled`` (text, lang).

    A text counts once, however many copies it has, so the sample stays bounded.  Languages with fewer than
    CALIBRATE_FROM texts reject by the highest limit of the others.
    Rows without text or language are left out.  If no text with letters is left,
    the models know no language: all texts are 'und', and those with letters are accepted.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    different = F.approx_count_distinct(F.xxhash64("text"))
    sizes = {row.lang: row.texts for row in labelled.groupBy("lang").agg(different.alias("texts")).collect()}
    if not sizes:
        return Models([], {}, {}, 0.0)
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, SAMPLE_DOCUMENTS / n))) for lang, n in sizes.items()))
    chosen = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 50)) < share * (1 << 50)
    sample = labelled.where(chosen).select(F.xxhash64("text", F.lit(11)).alias("hash"), "lang", "text").distinct()
    large = [lang for lang, n in sizes.items() if n >= CALIBRATE_FROM]
    calibrates = (F.pmod("hash", F.lit(5)) == 0) & F.col("lang").isin(large)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches, "text"):
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                points, begins, ends = characters(texts.tolist())
                inside = np.repeat(begins - np.cumsum(ends - begins) + ends - begins, ends - begins) + np.arange((ends - begins).sum())
                columns = {f"c{i}": points[inside - i].astype(np.int64) for i in range(ORDER)}
                part = pd.DataFrame(columns).groupby(list(columns), as_index=False).size().rename(columns={"size": "n"})
                parts.append(part.assign(lang=lang))
        if parts:
            yield pa.RecordBatch.from_pandas(pd.concat(parts)[["lang", "c0", "c1", "c2", "c3", "n"]], preserve_index=False)

    names = ["lang", "c0", "c1", "c2", "c3"]
    counted = (sample.where(~calibrates).select("text", "lang").mapInArrow(count, "lang string, c0 long, c1 long, c2 long, c3 long, n long")
               .groupBy(*names).agg(F.sum("n").alias("n")))
    counts = counted.toPandas()  # bounded by the sample's characters
    if counts.empty:
        return Models([], {}, {}, 0.0)
    models = fit(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            entropies, sizes = shared.value.entropies(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(entropies[sizes > 0].tolist(), pa.list_(pa.float64()))], ["entropies"])

    held = sample.where(calibrates).select("text").mapInArrow(describe, "entropies array<double>").collect()
    models.limits = limits_of(np.array([row.entropies for row in held]).reshape(-1, len(models.languages)))
    return models


def limits_of(entropies: np.ndarray) -> np.ndarray:
    """The limit of each language, from the texts (text, language) that it describes best.

    A language that describes none, because it is too small to calibrate, has the
    highest limit of the others; if there are none, it accepts everything.
    """
    best, languages = entropies.min(axis=1), entropies.argmin(axis=1)
    limits = np.array([np.quantile(best[languages == k], QUANTILE) + MARGIN if (languages == k).any() else -np.inf
                       for k in range(entropies.shape[1])])
    return np.where(np.isfinite(limits), limits, limits.max() if len(best) else np.inf)


def predictions(models: Models, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, certainty and whether the text is accepted, for each text."""
    if not models.languages:
        return (np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)),
                np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool))
    entropies, sizes = models.entropies(texts)
    best, known = entropies.min(axis=1), sizes > 0
    against = np.exp(-(entropies - best[:, None]) * np.minimum(sizes, CERTAIN_AFTER)[:, None])
    # A few characters vary more around the mean than a long text.
    found = entropies.argmin(axis=1)
    limits = np.broadcast_to(models.limits, len(models.languages))[found]
    accepted = known & (best <= limits + 3 / np.sqrt(np.maximum(sizes, 1)))
    languages = np.array(models.languages, dtype=object)[found]
    return np.where(known, languages, UNKNOWN), np.where(known, 1 / against.sum(axis=1), 0.0), accepted


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of ``docs`` (doc_id, text), from the text alone.

    score is the certainty of the language against the others, from 0 to 1.
    accepted is false for texts that no language describes well.  A text that is
    null or has no letter is 'und', with score 0, and not accepted.  Of languages that describe a text equally
    well, the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            languages, scores, accepted = predictions(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def accepted_only(docs: DataFrame, models: Models) -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            yield batch.filter(pa.array(predictions(shared.value, batch.column("text").to_pylist())[2]))

    return docs.mapInArrow(choose, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is never learnt from: one in four, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
