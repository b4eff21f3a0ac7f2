"""Encoding whole texts by looking their words up, for byte-level BPE tokenizers.

A byte-level BPE tokenizer splits a text into pre-tokens before it merges bytes, and a
single space between two other characters always begins a new pre-token. So the ids of a
text are the ids of its space-separated words, each with the space before it, and a word
needs to be encoded only once per Python worker. Texts that hold one of the tokenizer's
added tokens, and tokenizers of other kinds, go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np

#: Words that one Python worker remembers beside the frequent ones; on reaching it, the
#: worker forgets them and goes on. At about 200 bytes each, some 200 MB.
REMEMBERED_WORDS = 1_000_000

#: Marks that end a word as a pre-token of their own.
MARKS = ".,;:!?"

#: The sign that byte-level vocabularies write for each byte: visible ones stand for
#: themselves, the others for the code points from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}

_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the tokenizer is a plain byte-level one, for which words can be encoded
    one by one."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    return (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True) and not spec.get("normalizer"))


def load_tokenizer(tokenizer_json: str):
    """The tokenizer of a ``tokenizers`` JSON text, without truncation or padding, on one
    thread (Spark runs the tasks side by side)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Turns texts into the values of their words, in order.

    ``value`` makes of a word's token ids what is kept for it, for example their count;
    values of neighbouring words can be added up.
    ``frequent`` holds words with known values; these are never forgotten."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], Any],
                 frequent: dict[str, Any] | None = None, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_word = splits_at_spaces(tokenizer_json)
        self.added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.value = value
        self.frequent = frequent or {}
        self.most = len(self.frequent) + remembered
        self.known = dict(self.frequent)
        self.marks: dict[str, Any] = {}

    def encode(self, texts: list[str]) -> list[Any]:
        """The values of whole texts, each encoded by the tokenizer itself."""
        return [self.value(e.ids) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> Any:
        """The value of a space and a word of letters only, which is a single pre-token."""
        return self.value([t.id for t in self.model.tokenize((b" " + word.encode()).decode("latin-1")
                                                             .translate(_BYTE_SIGNS))])

    def _learn(self, words: set[str]) -> None:
        """Adds the values of words that aren't known. Letters and the marks after them are
        separate pre-tokens, so a word that ends in marks takes the sum of both values."""
        whole = []
        for word in words:
            stem = word.rstrip(MARKS)
            if not stem.isalpha():
                whole.append(word)
                continue
            if stem not in self.known:
                self.known[stem] = self._letters(stem)
            if marks := word[len(stem):]:
                if marks not in self.marks:
                    self.marks[marks] = self.encode([marks])[0]
                self.known[word] = self.known[stem] + self.marks[marks]
        if whole:
            self.known.update(zip(whole, self.encode([" " + w for w in whole]), strict=True))

    def values(self, text: str) -> Iterable[Any]:
        """The values that make up ``text``; their sum or concatenation is that of the
        whole text's ids."""
        if not text:
            return []
        if not self.by_word or any(a in text for a in self.added):
            return self.encode([text])
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        if None in found or first[-1:].isspace():
            # A word that is empty or touches other white space is no pre-token boundary.
            if any(not w or w[0].isspace() or w[-1].isspace() for w in [first, *words]):
                first, *words = _PLAIN_SPACE.split(text)
            if len(self.known) > self.most:
                self.known = dict(self.frequent)
            self._learn({w for w in words if w not in self.known})
            found = list(map(self.known.get, words))
        return [*self.encode([first]), *found]


def ids_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


_OWN: dict[tuple[str, str], WordCache] = {}


def worker_cache(tokenizer_json: str, value: Callable[[list[int]], Any],
                 frequent: dict[str, Any] | None = None) -> WordCache:
    """This Python worker's cache for a tokenizer and kind of value; it outlives a task."""
    key = (tokenizer_json, value.__qualname__)
    if key not in _OWN:
        _OWN[key] = WordCache(tokenizer_json, value, frequent)
    return _OWN[key]
