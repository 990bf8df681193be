"""Token ids of whole texts, with each distinct word encoded once.

Made for tokenizers that split at white space and give it no ids of its own, so
the ids of a text are those of its words in a row. Running text repeats its
words, which makes looking them up many times faster than encoding every text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tollway.llm.text import slices

#: Distinct words whose ids a task keeps, at about 200 bytes each; beyond this it starts anew.
MAX_KNOWN_WORDS = 1_200_000
#: Characters encoded at a time.
CHUNK = 1 << 20


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(tokenizer_file)


class _Codes(dict):
    """Numbers words in the order they come and remembers the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


def _lowered(text: str) -> str:
    """Lower case where that changes no ids of a lower-casing tokenizer: no marks that combine, no special tokens."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


class WordEncoder:
    """Encodes texts through a memo of word ids; special tokens are not added."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        if len(self._tokenizer.encode(" \n ", add_special_tokens=False).ids):
            raise ValueError("the tokenizer gives ids to white space; its texts can't be encoded word by word")
        upper, lower = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("ÉA", "éa"))
        self._fold = _lowered if upper == lower else str
        self._forget()

    def _forget(self) -> None:
        self._known = _Codes()
        self._ids = np.empty(1 << 16, np.uint32)
        self._start = np.zeros(1 << 14, np.int64)
        self._used = 0

    def _learn(self, words: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, more = len(self._known) - len(words), int(lengths.sum())
        while len(self._ids) < self._used + more:
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        while len(self._start) < n + len(words) + 1:
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._ids[self._used : self._used + more] = np.fromiter(chain.from_iterable(encoded), np.uint32, more)
        self._start[n + 1 : n + len(words) + 1] = self._used + np.cumsum(lengths)
        self._used += more

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget()
        codes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        if self._known.new:
            new, self._known.new = self._known.new, []
            self._learn(new)
        return codes

    def _chunks(self, texts: list[str | None]):
        """Word codes of some texts at a time, with the number of the text of each word."""
        words, owner, size = [], [], 0
        for k, text in enumerate(texts):
            for piece in slices(text or "", CHUNK):
                # Only blanks and line feeds part the words here: what else the tokenizer takes for a break stays inside.
                new = self._fold(piece).replace("\n", " ").split(" ")
                words += new
                owner.append((k, len(new)))
                size += len(piece)
                if size >= CHUNK:
                    yield self._codes(words), np.repeat(*np.array(owner).T)
                    words, owner, size = [], [], 0
        if words:
            yield self._codes(words), np.repeat(*np.array(owner).T)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of ids of each text; null has none."""
        total = np.zeros(len(texts), np.int64)
        for codes, owner in self._chunks(texts):
            lengths = self._start[codes + 1] - self._start[codes]
            total += np.bincount(owner, lengths, len(texts)).astype(np.int64)
        return total

    def encode(self, texts: list[str | None]):
        """Yield ``(ids, counts)``: the ids of the texts in a row, in parts, and how many each text has in the part."""
        for codes, owner in self._chunks(texts):
            first = self._start[codes]
            lengths = self._start[codes + 1] - first
            ends = np.cumsum(lengths)
            where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)
            yield self._ids[where], np.bincount(owner, lengths, len(texts)).astype(np.int64)
