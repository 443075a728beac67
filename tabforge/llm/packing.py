"""Hierarchical packing of documents into training sequences of several lengths.

Each document is routed to the tier of the shortest window that holds it; what
exceeds the longest window first fills such windows alone. A window opens with
the longest document of its tier. Its gap is filled with whole documents from
the shorter tiers, longest first, and at last with a piece cut to measure. Every
window but a task's last is full. The windows of all tiers are then dealt to
training steps so that steps hold nearly the same number of tokens.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import bpe, words
from tabforge.llm.bpe import encode_texts, read_tokenizer
from tabforge.llm.common import documents, tokenizer_folder
from tabforge.llm.words import WordEncoder, text_slices
from tabforge.shipping import ship_by_value

for module in (__name__, bpe.__name__, words.__name__):
    ship_by_value(module)

WINDOWS = (256, 512, 1024, 2048)
#: Tokens of one training step, a multiple of the longest window.
STEP_TOKENS = 16 * 2048
#: The id that ends each document.
END_ID = 1

SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long,
            window int, step_id long"""


class _Pool:
    """Pieces waiting for a window: ``(length, document, start)``, ascending in each tier."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows, self.tiers, self.tokens = windows, [[] for _ in windows], 0

    def add(self, piece: tuple[int, int, int]) -> None:
        insort(self.tiers[int(np.searchsorted(self.windows, piece[0]))], piece)
        self.tokens += piece[0]

    def take(self, tier: int, at: int = -1) -> tuple[int, int, int]:
        piece = self.tiers[tier].pop(at)
        self.tokens -= piece[0]
        return piece

    def fitting(self, gap: int, highest: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``gap`` tokens in the tiers up to ``highest``."""
        for tier in range(highest, -1, -1):
            if at := bisect_right(self.tiers[tier], (gap, np.inf)):
                return self.take(tier, at - 1)
        return None

    def cut(self, gap: int) -> tuple[int, int, int]:
        """A piece of ``gap`` tokens from the shortest document that is longer."""
        for tier, pieces in enumerate(self.tiers):
            if (at := bisect_right(pieces, (gap, np.inf))) < len(pieces):
                length, doc, start = self.take(tier, at)
                self.add((length - gap, doc, start + gap))
                return gap, doc, start
        raise ValueError("no piece is longer than the gap")


def fill_windows(pool: _Pool, last: bool = False):
    """Full windows as ``(window, pieces)``; with ``last``, also a short one of what is left."""
    for tier in range(len(pool.windows) - 1, -1, -1):
        window = pool.windows[tier]
        while pool.tiers[tier] and pool.tokens >= window:
            pieces = [pool.take(tier)]
            gap = window - pieces[0][0]
            while gap:
                piece = pool.fitting(gap, tier) or pool.cut(gap)
                pieces.append(piece)
                gap -= piece[0]
            yield window, pieces
    if last and pool.tokens:
        yield pool.windows[-1], [pool.take(t) for t, tier in enumerate(pool.tiers) for _ in range(len(tier))]


def balanced_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """A step for each window: the longest first, each to the step with the fewest tokens."""
    steps = [(0, s) for s in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[i], step))
        out[i] = step
    return out


def pack(docs: DataFrame, tokenizer_path: str, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    A document's ids are the tokenizer's, then ``end_id``. Each id lies in one
    piece: ``start`` and ``length`` within the document's ``doc_tokens``, ``ids``
    as little-endian unsigned 32-bit numbers, ``offset`` within ``sequence_id``.
    ``window`` is the sequence's full length, ``step_id`` its training step.

    Tasks pack on their own, so nothing is shuffled and each task leaves one
    sequence short at most. A null or empty text is its ``end_id`` alone.
    Repeated rows are packed as often as they occur. An empty table gives an
    empty result.
    """
    source = read_tokenizer(tokenizer_path)

    def run(batches):
        encoder, pool, tokens, ids_of = WordEncoder.of_worker(source), _Pool(windows), {}, {}
        first_id = TaskContext.get().partitionId() << 33
        sequence, step, doc = first_id, first_id, 0

        def flush(last: bool = False):
            nonlocal sequence, step, tokens, ids_of
            filled = list(fill_windows(pool, last))
            if not filled:
                return
            steps, rows = balanced_steps([w for w, _ in filled], step_tokens), []
            for (window, pieces), s in zip(filled, steps):
                offset = 0
                for length, d, start in pieces:
                    rows.append((ids_of[d], start, length, tokens[d][start:start + length].tobytes(), len(tokens[d]),
                                 sequence, offset, window, step + s))
                    offset += length
                sequence += 1
            step += max(steps) + 1
            waiting = {d for tier in pool.tiers for _, d, _ in tier}
            tokens, ids_of = {d: tokens[d] for d in waiting}, {d: ids_of[d] for d in waiting}
            for at in range(0, len(rows), 4096):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 4096]), types)], names=names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"]
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                encoder.make_room()
                flat, ends = encode_texts(encoder, batch["text"][a:b].cast(pa.binary()).to_pylist())
                for key, x, y in zip(batch["doc_id"][a:b].to_pylist(), ends, ends[1:]):
                    tokens[doc], ids_of[doc] = np.append(flat[x:y], end_id).astype("<u4"), key
                    left = len(tokens[doc])
                    for start in range(0, left, windows[-1]):
                        pool.add((min(windows[-1], left - start), doc, start))
                    doc += 1
                yield from flush()
        yield from flush(last=True)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SCHEMA)


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    return pack(documents(spark, folder), f"{tokenizer_folder()}/word_bpe_49k.json").select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_id")
