"""Token ids of texts by a tokenizer file, encoding every distinct word once.

The tokenizers served here split texts at white space before anything else, so
a text's ids are those of its words in order.  Words repeat far more often
than texts; looking up known words is many times faster than encoding them.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from itertools import count, islice
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

_CONTROL_GAPS = re.compile(r"[\x1c-\x1f]")
# Latin letters; the dotted capital I is left out, as its lower case is two characters
_PLAIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-\u012f\u0131-ɏ]+)([.,;:!?]*)")
_PROBES = ("water", "thon", "Größe,", "été", "niño.", "Straße!!", "reading;", "ça")
_MOST_WORDS = 600_000


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return dict(zip((b for b in range(256) if b not in shown), range(256, 512)))


class WordEncoder:
    """Encodes batches of texts; word ids are kept between batches."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.index: dict[str, int] = {}
        self.starts, self.sizes, self.pool = (np.zeros(0, np.int64) for _ in range(3))
        self._forget(0)
        # plain words may skip the normaliser if this tokenizer treats them alike
        self.direct = all(self._direct(w) == self._whole([w])[0] for w in _PROBES)

    def _forget(self, kept: int) -> None:
        """Keep the words learned first: frequent words come early."""
        words = list(islice(self.index, kept))
        # a word that is looked up for the first time gets the next number
        self.index = defaultdict(count(len(words)).__next__, zip(words, range(len(words))))
        self.starts, self.sizes = self.starts[:kept], self.sizes[:kept]
        self.pool = self.pool[:self.sizes.sum()]

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _direct(self, word: str) -> list[int] | None:
        """Ids of a Latin word with closing marks straight from the vocabulary; None for others."""
        if not (m := _PLAIN.fullmatch(word)):
            return None
        ids = []
        for part in m.groups():
            if part:
                ids += [t.id for t in self.tokenizer.model.tokenize(
                    part.lower().encode().decode("latin-1").translate(self.letters))]
        return ids

    def _learn(self, words: list[str]) -> None:
        ids = [self._direct(w) if self.direct else None for w in words]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self._whole([words[i] for i in rest])):
            ids[i] = x
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.pool = np.append(self.pool, np.fromiter((t for x in ids for t in x), np.int64, int(sizes.sum())))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and text i's range ``first[i]:first[i + 1]``; a null text has none."""
        if len(self.index) > _MOST_WORDS:
            self._forget(_MOST_WORDS // 2)
        words, counts = [], np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            text = text or ""
            if self.direct and text.isascii():
                text = text.lower()
            parts = re.split(r"[^\S\x1c-\x1f]+", text) if _CONTROL_GAPS.search(text) else text.split()
            words += parts
            counts[i + 1] = len(words)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if new := len(self.index) - len(self.sizes):
            self._learn(list(islice(reversed(self.index), new))[::-1])
        sizes = self.sizes[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.pool[source].astype(np.uint32), ends[counts]


def worker_encoder(path: str) -> WordEncoder:
    """The encoder that this Python worker keeps from task to task, with the words it has learned.

    Worker code arrives anew with each task, so the encoder is kept among the interpreter's modules.
    """
    kept = sys.modules.setdefault("lotwise_worker_encoders", ModuleType("lotwise_worker_encoders")).__dict__
    if path not in kept:
        kept[path] = WordEncoder(path)
    return kept[path]


def text_groups(texts: list[str | None], characters: int = 2_000_000):
    """Ranges of texts with about so many characters together, so that work arrays stay small."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
