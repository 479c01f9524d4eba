"""License notices in documents, by an exact set-similarity join with notice templates.

A text block meets a template if it holds at least a given share of the
template's distinct words.  Template words are ordered by how often they occur in
the corpus, rarest first.  A block that lacks all words of a template's prefix
cannot reach the share, so only blocks around a prefix word are looked at
(prefix filter), only if they have enough distinct words (length filter), and
only if enough template words follow the first one found (positional filter).
The words of a phrase must moreover stand next to each other, and those of a
notice within little more than the notice's length.  Notices of related licenses
differ in a word or two, so where several fit one place, the best fit counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathpulse.llm.arrow import slices

#: Names of licenses, found wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of license notices, found wherever most of their words stand together.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with "
    "the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "affero general public license as published by the free software foundation": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike international "
    "license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives international "
    "license": "cc-by-nc-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: The share of a notice's distinct words that must stand together.
NOTICE_SHARE = 0.8
#: Blocks have at least this many words and overlap by half, so that any match lies in one.
BLOCK = 96

#: Maps bytes to lower case, and those that are no part of a word to a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(WORD_BYTES).split(b" ") if text else []


@dataclass(frozen=True)
class Template:
    """A template's distinct words, rarest first, of which ``needed`` must stand within ``width`` words."""

    label: str
    phrase: tuple[bytes, ...] | None
    words: tuple[bytes, ...]
    needed: int
    width: int

    @property
    def step(self) -> int:
        """Half a block."""
        return max(BLOCK // 2, self.width)

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.words[:len(self.words) - self.needed + 1]


def order_templates(phrases: dict[str, str], notices: dict[str, str], share: float,
                    frequency: dict[bytes, int]) -> list[Template]:
    templates = []
    for texts, phrase, least in ((phrases, True, 1.0), (notices, False, share)):
        for text, label in texts.items():
            words = tuple(text.encode().split())
            ordered = tuple(sorted(set(words), key=lambda w: (frequency.get(w, 0), w)))
            width = len(words) if phrase else len(words) * 5 // 4
            templates.append(Template(label, words if phrase else None, ordered, math.ceil(least * len(ordered)), width))
    return templates


class Scanner:
    """Finds all template matches in one text."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.by_prefix: dict[bytes, list[Template]] = {}
        for template in templates:
            for word in template.prefix:
                self.by_prefix.setdefault(word, []).append(template)

    def blocks(self, words: list[bytes]) -> Iterator[tuple[Template, int]]:
        """Templates with the first word of each block that may hold them."""
        candidates: dict[tuple[int, int], Template] = {}
        for i in [i for i, word in enumerate(words) if word in self.by_prefix]:
            for template in self.by_prefix[words[i]]:
                for block in {max(0, i // template.step - 1), i // template.step}:
                    candidates[block, id(template)] = template
        held: dict[tuple[int, int], set[bytes]] = {}
        for (block, _), template in candidates.items():
            step = template.step
            if (block, step) not in held:
                held[block, step] = set(words[block * step:(block + 2) * step])
            if self.meets(template, held[block, step]):
                yield template, block * step

    def scan(self, words: list[bytes]) -> tuple[dict[int, Template], dict[str, float]]:
        """Phrase matches by first word, and the best share of each label's notices."""
        places: dict[tuple[int, str], Template] = {}
        fits: set[tuple[float, int, int, int, str]] = set()
        for template, begin in self.blocks(words):
            if template.phrase is None:
                fits.update(self.fits(template, words, begin))
                continue
            first, size = template.phrase[0], len(template.phrase)
            for i in range(begin, min(begin + 2 * template.step, len(words) - size + 1)):
                if words[i] == first and tuple(words[i:i + size]) == template.phrase:
                    places[i, template.label] = template
        return places, self.best(fits)

    @staticmethod
    def fits(template: Template, words: list[bytes], begin: int) -> Iterator[tuple[float, int, int, int, str]]:
        """Every stretch of a block that holds enough of a notice: share, words found, end, width, label."""
        wanted, inside = frozenset(template.words), Counter()
        for end in range(begin, min(begin + 2 * template.step, len(words))):
            if end - begin >= template.width and (gone := words[end - template.width]) in wanted:
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
            if words[end] in wanted:
                inside[words[end]] += 1
            if len(inside) >= template.needed:
                yield len(inside) / len(wanted), len(inside), end + 1, template.width, template.label

    @staticmethod
    def best(fits: set[tuple[float, int, int, int, str]]) -> dict[str, float]:
        """The best share of each label, without stretches that share a third of their words with a better one."""
        widest = max((fit[3] for fit in fits), default=0)
        kept: list[tuple[int, int]] = []
        shares: dict[str, float] = {}
        for share, _, end, width, label in sorted(fits, key=lambda fit: (-fit[0], -fit[1], *fit[2:])):
            near = kept[bisect_left(kept, (end - widest, 0)):bisect_left(kept, (end + widest, 0))]
            if all(3 * (min(end, e) - max(end - width, e - w)) < max(width, w) for e, w in near):
                insort(kept, (end, width))
                shares.setdefault(label, share)
        return shares

    @staticmethod
    def meets(template: Template, block: set[bytes]) -> bool:
        """Whether the block holds enough of the template's words."""
        size, needed = len(template.words), template.needed
        if len(block) < needed:
            return False
        first = next((i for i, word in enumerate(template.prefix) if word in block), size)
        return size - first >= needed and sum(word in block for word in template.words[first:]) >= needed


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(filter(vocabulary.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}  # no more rows than the templates have words


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  share: float = NOTICE_SHARE) -> DataFrame:
    """License names and notices in every whole text of ``docs`` (doc_id, text).

    Returns doc_id; n_words; n_base, first_word and last_word: the number of
    places where a phrase stands and the smallest and largest of their first
    words, counted from 0 (null if there is none); base_labels of the phrases and
    labels of phrases and notices, each distinct, sorted and comma-joined; and
    score, the largest share of a template's words found together (0 if no
    template is met).  A null or empty text has no words.
    """
    vocabulary = frozenset(word for text in (*phrases, *notices) for word in text.encode().split())
    templates = order_templates(phrases, notices, share, word_frequencies(docs, vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = list(filter(None, words_of(text)))
                places, shares = scanner.scan(words)
                starts = [start for start, _ in places]
                base = {label for _, label in places}
                rows.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | set(shares))),
                             1.0 if places else max(shares.values(), default=0.0)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
