"""Token ids of texts, encoding each distinct word once per Python worker.

A word is what stands between ASCII white space. The tokenizers this module is
for drop white space and never merge across it, so the ids of a text are those
of its words, one after another.
"""

from __future__ import annotations

import re
import sys
import types
from itertools import chain

import numpy as np

#: A worker's table of known words is started anew beyond this many.
MOST_WORDS = 600_000

_PLAIN = re.compile(rb"[a-z]{1,64}").fullmatch
#: A word of ASCII letters in any case, with or without marks behind it.
_MARKED = re.compile(rb"([A-Za-z]{1,64})([.,;:!?]*)").fullmatch


def worker_memo(name: str) -> dict:
    """A dict that outlives a task: Python workers are reused, functions sent to them are not."""
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


class WordEncoder:
    """Numbers words and keeps the token ids of each."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A lower-case ASCII word passes a normaliser and a word splitter unchanged; the model alone can encode it.
        probe = [w + v for w in "abcdefghijklmnopqrstuvwxyz" for v in ("", "ing", "qxzzyk", "thattheher")]
        self.direct = all([t.id for t in self.tokenizer.model.tokenize(w)] == e.ids
                          for w, e in zip(probe, self.tokenizer.encode_batch(probe, add_special_tokens=False)))
        # Where case is dropped and marks are split off, "The," has the ids of "the" and then those of ",".
        pairs = [(w, m) for w in probe for m in ("", ",", ".", ";:", "?!...")]
        self.by_parts = self.direct and all(
            self._encoded(w.capitalize() + m) == self._encoded(w.upper() + m) == self._encoded(w) + self._encoded(m)
            for w, m in pairs)
        self.forget()

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> WordEncoder:
        memo = worker_memo("tabforge_worker_words")
        if memo.get("source") != tokenizer_json:
            memo.update(source=tokenizer_json, encoder=cls(tokenizer_json))
        return memo["encoder"]

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.flat, self.begin = np.empty(0, np.int32), np.zeros(1, np.int64)

    def make_room(self) -> None:
        """Call between batches only: word numbers change."""
        if len(self.numbers) > MOST_WORDS:
            self.forget()

    def number(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; words not seen before are encoded together."""
        found = list(map(self.numbers.get, words))
        if None in found:
            self._learn(list(dict.fromkeys(w for w, n in zip(words, found) if n is None)))
            found = list(map(self.numbers.__getitem__, words))
        return np.array(found, np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts in a row, and how many words each text has."""
        import pyarrow as pa
        import pyarrow.compute as pc

        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.values.dictionary_encode()
        distinct, place = coded.dictionary, coded.indices.to_numpy()
        # White space at either end of a text leaves an empty word there.
        full = (pc.binary_length(distinct).to_numpy() > 0)[place]
        before = np.concatenate([[0], np.cumsum(full)])
        numbers = self.number(distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
        return numbers[place[full]], np.diff(before[split.offsets.to_numpy()])

    def _learn(self, words: list[bytes]) -> None:
        if self.by_parts and (built := [m for m in map(_MARKED, words) if m and not _PLAIN(m[0])]):
            parts = np.stack([self.number([m[1].lower() for m in built]), self.number([m[2] for m in built])], axis=1)
            ids, sizes = self.ids(parts.ravel())
            self._add([m[0] for m in built], ids, sizes.reshape(-1, 2).sum(axis=1))
            words = [w for w in words if w not in self.numbers]
        model = self.tokenizer.model
        found: list = [[t.id for t in model.tokenize(w.decode())] if self.direct and _PLAIN(w) else None for w in words]
        rest = [i for i, x in enumerate(found) if x is None]
        coded = self.tokenizer.encode_batch_fast([words[i].decode() for i in rest], add_special_tokens=False)
        for i, e in zip(rest, coded):
            found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._add(words, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes)

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.flat = np.concatenate([self.flat, ids])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of numbered words in a row, and how many each word has."""
        first, size = self.begin[numbers], self.begin[numbers + 1] - self.begin[numbers]
        before = np.cumsum(size) - size
        return self.flat[np.repeat(first - before, size) + np.arange(int(size.sum()))], size


def text_slices(column, most_bytes: int = 4 << 20):
    """``(first, last)`` row ranges of an Arrow text column with bounded text, one row at least."""
    import pyarrow.compute as pc

    total = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(total):
        limit = most_bytes + (total[first - 1] if first else 0)
        last = max(first + 1, int(np.searchsorted(total, limit, "right")))
        yield first, last
        first = last
