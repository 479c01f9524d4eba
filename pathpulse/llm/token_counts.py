"""Token counts by a two-tier lookup on the map side.

Words repeat, so most texts can be counted without a tokenizer: a compact table
of the corpus's frequent words and their token counts goes to every worker, and
each worker encodes only what the table misses and keeps those counts in a cache
of its own.  Words themselves are never shuffled; only each task's short list of
frequent words is merged to build the table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices

#: Words in the table sent to workers, and in the list that one task adds to it.
FREQUENT_WORDS = 60_000
#: Words that a task counts at once, and whose lengths a worker caches.
HELD_WORDS = 400_000
#: Longer words are encoded each time, so that bounds on words also bound memory.
WORD_CHARS = 48


def words_of(text: str) -> list[str] | None:
    """The words between single spaces, or None if spaces adjoin each other or a text's end.

    A line's first word keeps its line break, which no vocabulary piece holds.
    """
    if "  " in text or " \n" in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return None
    return text.replace("\n", " \n").split(" ")


class PieceCounter:
    """Counts the pieces of texts as the sentencepiece library encodes them.

    Valid for models that put a word's space before it and join no other
    character with a following space; any other model counts whole texts.
    """

    def __init__(self, model: bytes, frequent: dict[str, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        space = "▁"
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.separable = (not any(space in p.lstrip(space) or "\n" in p for p in pieces)
                          and self.model.encode("a", out_type=str)[0].startswith(space)
                          and self.model.encode("a  b") != self.model.encode("a b"))
        self.lengths = _Lengths(self._word, frequent)

    def _word(self, word: str) -> int:
        # The library puts a space before the text; before a line break that is a piece of its own.
        return len(self.model.encode(word)) - (word[:1] == "\n") if word else 1

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.separable:
            return len(self.model.encode(text))
        words = words_of(text)
        if words is not None:
            return sum(map(self.lengths.__getitem__, words))
        runs = re.findall(" +[^ ]*", " " + text.replace("▁", " "))
        return sum(len(self.model.encode(run[1:])) if run != " " else 1 for run in runs)


class _Lengths(dict):
    """The frequent words' lengths, and those of the words met since."""

    def __init__(self, count, frequent: dict[str, int]):
        super().__init__(frequent)
        self.count, self.limit = count, len(frequent) + HELD_WORDS

    def __missing__(self, word: str) -> int:
        length = self.count(word)
        if len(self) < self.limit and len(word) <= WORD_CHARS:
            self[word] = length
        return length


_COUNTERS: dict[tuple[int, int], PieceCounter] = {}


def worker_counter(key: tuple[int, int], model: bytes, words: str, lengths: bytes) -> PieceCounter:
    """The counter of this worker process, kept from task to task."""
    if key not in _COUNTERS:
        _COUNTERS.clear()
        table = dict(zip(words.split(" "), lengths, strict=True)) if lengths else {}
        _COUNTERS[key] = PieceCounter(model, table)
    return _COUNTERS[key]


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> list[str]:
    """The words that occur most over all texts, by lists that each task keeps short.

    A word may be missed if no task has it among its most frequent; that costs
    time later, never a wrong count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                held.update(words_of(text) or ())
            if len(held) > HELD_WORDS:
                held = Counter(dict(held.most_common(HELD_WORDS // 2)))
        top = [(w, n) for w, n in held.most_common(limit) if len(w) <= WORD_CHARS and n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    lists = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    totals = lists.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [row.word for row in totals.collect()]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs`` (doc_id, text).

    ``model`` is the content of a sentencepiece model file.  A null or empty text
    has no bytes and no tokens.
    """
    context = docs.sparkSession.sparkContext
    frequent = frequent_words(docs)
    counter = PieceCounter(model, {})
    frequent = [w for w in frequent if counter.lengths[w] < 256]
    lengths = bytes(counter.lengths[w] for w in frequent)
    shared = context.broadcast((model, " ".join(frequent), lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, lengths = shared.value
        held = worker_counter((hash(model), hash(words)), model, words, lengths)
        for batch in slices(batches, "text"):
            counts = [held.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text",
                            "cast(coalesce(octet_length(text), 0) as long) n_bytes")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
