"""Stretches of a text that repeat themselves at a fixed distance, found as words arrive.

A stretch with period ``q`` begins with a square: ``q`` words that follow at once
a second time. Squares are caught as they are completed. Every completed block of
``2**k`` words, at a multiple of ``2**k``, gets a catcher for squares of periods from
``2**(k+1)`` to ``2**(k+2) - 1``. Each further word compares the last ``2**k`` words
with the two blocks of each size that lie in that distance. Any square of such a
period holds a whole block in its first half, so none slips through. A catch is
extended both ways by comparing ever shorter stretches; catches with the same ends
and period are one run.

Comparisons use polynomial hashes of all words so far. Every run is checked word by
word before it is reported.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.words import text_slices
from tabforge.shipping import ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Shorter runs are left alone.
LEAST_WORDS = 12
#: Text searched at a time; what is compared then stays in a core's own memory.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """A 64-bit value of each number that looks random."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
    for factor in _MIX:
        x = (x ^ x >> np.uint64(29)) * factor
    return x ^ x >> np.uint64(32)


class SquareCatcher:
    """Catches squares in a growing row of numbered words."""

    def __init__(self):
        self.words = np.empty(0, np.int64)
        self.powers, self.sums = np.ones(1, np.uint64), np.zeros(1, np.uint64)
        self.caught = np.empty((0, 2), np.int64)

    def _same(self, first: np.ndarray, second: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether ``size`` words from ``first`` and from ``second`` on have equal hashes; ``first`` comes first."""
        return (self.sums[first + size] - self.sums[first]) * self.powers[second - first] == self.sums[second + size] - self.sums[second]

    def append(self, new: np.ndarray, text_size: np.ndarray | None = None) -> None:
        """Take in words. ``text_size`` may give the length of each word's text, which bounds the periods looked for."""
        old, n = len(self.words), len(self.words) + len(new)
        self.words = np.concatenate([self.words, new])
        with np.errstate(over="ignore"):
            self.powers = np.concatenate([self.powers, self.powers[-1] * np.cumprod(np.full(len(new), _BASE, np.uint64))])
            self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(_scattered(new) * self.powers[old:n])])
        last, block, caught = np.arange(old, n), 1, [self.caught]
        again = last[(last > 0) & (self.words[last] == self.words[last - 1])]  # period 1
        again = again[(again < 2) | (self.words[again - 1] != self.words[again - 2])]
        caught.append(np.stack([again, np.ones_like(again)], axis=1))
        while 3 * block <= n:
            if text_size is not None:
                last = last[text_size[last - old] >= 4 * block]
            # Catchers whose blocks end 2 to 4 blocks before the end of the last words.
            newest = (last + 1 - 2 * block) // block * block
            for end in (newest, newest - block):
                ok = end >= block
                now, then = last[ok] + 1, end[ok]
                hit = self._same(then - block, now - block, block)
                now, then = now[hit], then[hit]
                # If the block before had a catch at this distance, that one leads to the same run.
                before = then >= 2 * block
                before[before] = self._same(then[before] - 2 * block, now[before] - 2 * block, block)
                caught.append(np.stack([now - 1, now - then], axis=1)[~before])
            block *= 2
        self.caught = np.concatenate(caught)

    def _shared(self, first: np.ndarray, second: np.ndarray, ahead: bool) -> np.ndarray:
        """Number of equal words from both places on, or before both of them."""
        most = len(self.words) - second if ahead else first
        size, failed = np.zeros_like(first), np.zeros_like(first)

        def add(some: np.ndarray, part: int) -> np.ndarray:
            """Lengthen those of ``some`` that have ``part`` further equal words; says which."""
            ok = size[some] + part <= most[some]
            fits = some[ok]
            a, b = ((x[fits] + size[fits] if ahead else x[fits] - size[fits] - part) for x in (first, second))
            ok[ok] = self._same(a, b, part)
            size[some[ok]] += part
            return ok

        growing, level = np.arange(len(first)), 0
        while len(growing):  # stretches of doubling length until one differs, then halves of it
            ok = add(growing, 1 << level)
            failed[growing[~ok]], growing = level, growing[ok]
            level += 1
        for level in range(level - 1, -1, -1):
            add(np.flatnonzero(failed > level), 1 << level)
        return size

    def runs(self, least: int = LEAST_WORDS) -> np.ndarray:
        """``start, length, period`` of each run of two periods and ``least`` words or more so far, in order."""
        last, period = self.caught.T
        second = last + 1
        first = second - period
        start, end = first - self._shared(first, second, False), second + self._shared(first, second, True)
        done = end - start >= np.maximum(2 * period, least)
        self.caught = self.caught[done | (end == len(self.words))]  # the others can't grow any more
        start, end, period = start[done], end[done], period[done]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # A run is also caught more than once, and with multiples of its period; the ends are the same.
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        return np.stack([start, end - start, period], axis=1)[new]


def runs_by_comparison(numbers: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """What :class:`SquareCatcher` finds, from comparing all words at every distance; slow for long texts."""
    found = {}
    for period in range(1, len(numbers) // 2 + 1):
        same = np.concatenate([[0], numbers[:-period] == numbers[period:], [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        for start, end in turns[turns[:, 1] - turns[:, 0] >= max(period, least - period)].tolist():
            found.setdefault((start, end + period - start), period)
    return np.array(sorted((*ends, period) for ends, period in found.items()), np.int64).reshape(-1, 3)


def find_runs(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """``start, length, period`` of the runs of each text, given as its words."""
    sizes = np.array([len(t) for t in texts])
    whole = list(chain.from_iterable(texts))
    numbers = {w: i for i, w in enumerate(dict.fromkeys(whole))}
    flat = np.fromiter(map(numbers.__getitem__, whole), np.int64, len(whole))
    # All texts in one row, with a word of its own behind each, so that no run crosses over.
    ends = np.cumsum(sizes)
    row = np.insert(flat, ends, len(numbers) + np.arange(len(texts)))
    catcher = SquareCatcher()
    catcher.append(row, np.repeat(sizes, sizes + 1))
    runs = catcher.runs(least)
    begins = ends - sizes + np.arange(len(texts))
    out = np.split(runs, np.searchsorted(runs[:, 0], begins[1:]))
    for i, (begin, own) in enumerate(zip(begins, out)):
        own[:, 0] -= begin
        mine = flat[ends[i] - sizes[i]:ends[i]]
        # Equal hashes of different words would show here.
        if not all((mine[s:s + n - q] == mine[s + q:s + n]).all() for s, n, q in own.tolist()):
            out[i] = runs_by_comparison(mine, least)
    return out


def _without_repeats(text: list[bytes], runs: np.ndarray) -> bytes:
    """The words of a text but for those of a run after its first period."""
    if not len(runs):
        return b" ".join(text)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(text, np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    Words are what stands between ASCII white space, numbered from 0. A run is a
    stretch of at least ``least`` words and two periods in which words one period
    apart are equal, as long as it can be; ``runs`` holds ``start``, ``length`` and
    smallest ``period`` of each, by start. ``collapsed`` is the text without the
    words that repeat earlier ones of their run, joined by one space.

    A null text counts as empty: no runs and an empty ``collapsed``. Repeated rows
    and ids need no care: each row is on its own. An empty table gives an empty result.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"

    def run(batches):
        for batch in batches:
            for first, last in text_slices(batch["text"], SLICE_BYTES):
                texts = [t.split() for t in batch["text"][first:last].cast(pa.binary()).to_pylist()]
                found = find_runs(texts, least)
                flat = np.concatenate(found)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
                yield pa.record_batch([
                    batch["doc_id"][first:last],
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), runs),
                    pa.array(map(_without_repeats, texts, found), pa.binary()),
                ], names=["doc_id", "runs", "collapsed"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the longest run's length in thousandths of its period.
    Without a run the four columns about the longest one are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    found = periodic_runs(docs).withColumn("best", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.expr(lines).cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
