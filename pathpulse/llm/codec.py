"""Byte-level BPE encoding and decoding with forced fragment boundaries.

A merge can only join two neighbouring bytes if some vocabulary token holds
them side by side.  A byte pair that occurs inside no token is therefore a
certain cut: what lies left and right of it can be encoded independently and
concatenated.  The bytes around white space form such pairs, so a text falls
into short fragments that repeat often, and each worker keeps the ids of those
it has met.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer, models

#: Fragments whose ids one worker keeps; further ones are encoded each time they occur.
CACHE_ENTRIES = 700_000
#: Longer fragments are not kept, so that the bound on entries also bounds memory.
CACHE_CHARS = 48
#: Characters below this one have no other form under NFC and one lower-case character each.
SIMPLE_BELOW = "İ"
#: How byte-level tokenizers without a split pattern of their own cut a text into words.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word while its bytes are merged; texts that hold it take the library's way.
WORD_END = "\x7f"


def shown_bytes() -> dict[str, int]:
    """The byte behind each printable character that byte-level vocabularies use.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 in order.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes as the tokenizers library does with the given file.

    Equal to ``encode(text, add_special_tokens=False).ids`` without truncation
    and to ``decode(ids, skip_special_tokens=False)``.  Strings of special
    tokens inside a text become those tokens, as by the library's default.
    """

    def __init__(self, definition: bytes | str):
        text = definition.decode() if isinstance(definition, bytes) else definition
        spec = json.loads(text)
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = tuple(t["content"] for t in spec["added_tokens"])
        splits = [p for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        #: True if the tokenizer lower-cases, drops white space and marks where words end.
        self.by_word = bool(splits)
        self.pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN
        self.words = regex.compile(self.pattern)
        self.names = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]
        self._read_vocabulary(spec["model"])
        self.fragments = _Fragments(self.fragment)

    def _read_vocabulary(self, model: dict) -> None:
        """Merge ranks by bytes, and the byte pairs that stand side by side in some token."""
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        inner = models.BPE(vocab=model["vocab"], merges=merges)
        last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix) if suffix else inner
        shown, end = shown_bytes(), WORD_END.encode()
        ranks: dict[bytes, int] = {}
        self.joined: set[bytes] = set()
        for token, number in model["vocab"].items():
            ends = bool(suffix) and token.endswith(suffix)
            body = token.removesuffix(suffix) if ends else token
            # A token that its own bytes do not lead to is never made, and must not be a merge here.
            if all(c in shown for c in body) and [t.id for t in (last if ends else inner).tokenize(body)] == [number]:
                plain = bytes(shown[c] for c in body)
                ranks[plain + end * ends] = number
                self.joined.update(plain[i:i + 2] for i in range(len(plain) - 1))
            elif suffix and len(body) == 1 and not ends:
                ranks[bytes([shown[body]])] = number
        self.whole = tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        self.one = tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_bytes(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.by_word:
            return b"".join(map(self.fragments.__getitem__, text.replace("\n", " ").split(" ")))
        if any(s in text for s in self.special):
            return self._by_library(text)
        return self.whole.encode_to_numpy(text).astype("<u4", copy=False).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        if self.library.decoder is None:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)

    def fragment(self, fragment: str) -> bytes:
        """The ids of what stands between two white-space characters."""
        if not fragment.isascii() and max(fragment) >= SIMPLE_BELOW or WORD_END in fragment \
                or "<" in fragment and any(s in fragment for s in self.special):
            return self._by_library(fragment)
        ids: list[int] = []
        fragment = fragment.lower()
        for word in [fragment] if fragment.isalpha() else self.words.findall(fragment):
            *parts, last = self.split(word)
            for part in parts:
                ids += self.one.encode_ordinary(part)
            ids += self.one.encode_ordinary(last + WORD_END)
        return np.array(ids, dtype="<u4").tobytes()

    def split(self, word: str) -> list[str]:
        """``word`` cut wherever two neighbouring bytes stand together in no token."""
        data, joined = word.encode(), self.joined
        cuts = [i for i in range(1, len(data)) if data[i - 1:i + 1] not in joined]
        if not cuts or len(data) != len(word):  # a cut may fall inside a character: leave such words whole
            return [word]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class _Fragments(dict):
    """Ids by fragment, filled as fragments occur."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, fragment: str) -> bytes:
        ids = self.encode(fragment)
        if len(self) < CACHE_ENTRIES and len(fragment) <= CACHE_CHARS:
            self[fragment] = ids
        return ids


_CODECS: dict[int, Codec] = {}


def worker_codec(definition: bytes) -> Codec:
    """The codec of this worker process, kept from task to task."""
    key = hash(definition)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(definition)
    return _CODECS[key]
