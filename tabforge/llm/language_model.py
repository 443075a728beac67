"""Probability of texts by online logistic mixing of hashed-context bit predictors.

Every word that occurs twice or more has a prefix code, shorter for more frequent
words. Three contexts predict each bit of the code: the text's class, the word
before, and the two words before. All other words follow an escape code and are
spelled byte by byte; there the last one, two and three bytes of the word and all
of it so far predict each bit. A text's class is the one of the most
common words that it has most of, which tells languages apart; naming it costs a
few bits.

Each context keeps counts of the zeros and ones that followed it, in a hashed
table, summed over the whole training corpus. The tables grow with the corpus up
to a bound set by the memory of a worker. A mixer adds up the contexts' opinions
with weights chosen by how much the two longest contexts have seen. It learns bit
after bit from the whole training corpus: each task learns from its own texts, and
their weights are averaged by the number of bits they come from. A last table
moves its answers to the shares of ones that did follow such answers.

A worker prices the spelling of each distinct word once.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.common import documents, settled
from tabforge.llm.histogram import BLOCK, summed_counts
from tabforge.llm.words import text_slices, worker_memo
from tabforge.shipping import broadcast_by_value, ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Contexts of a bit of a word's code, and of a bit of a spelled word.
CODE_CONTEXTS, CONTEXTS = 3, 4
#: Slots of a spelling context's table, and the most that a code context's table grows to.
SLOTS, MOST_SLOTS = 1 << 20, 1 << 22
#: Text that is read at once, in bytes, and words whose bits are looked at together.
SLICE, WORDS, SPELLED = 1 << 20, 1 << 14, 1 << 12
#: Most frequent words, which have codes and whose counts every task gets; the others' counts are joined.
CODED_WORDS = 1 << 17
LEVELS = 4
#: Most common words that tell classes of texts apart.
MARKERS = 12

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands for the end of a text among the words.
END = b"\n"


def tokens(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER).split(), END]


def code_lengths_and_paths(weights: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix codes by Huffman's rule: where each code begins, and the tree node and the bit of every step."""
    heap = [(w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    parent, side = [0] * (2 * len(weights) - 1), [0] * (2 * len(weights) - 1)
    for node in range(len(weights), 2 * len(weights) - 1):
        (w, zero), (v, one) = heapq.heappop(heap), heapq.heappop(heap)
        parent[zero] = parent[one] = node
        side[one] = 1
        heapq.heappush(heap, (w + v, node))
    begin, nodes, bits = [0], [], []
    for leaf in range(len(weights)):
        at = leaf
        while at != len(parent) - 1:
            nodes.append(parent[at])
            bits.append(side[at])
            at = parent[at]
        begin.append(len(nodes))
    return np.array(begin, np.int64), np.array(nodes, np.uint32), np.array(bits, np.int8)


class Vocabulary:
    """Words with codes, most frequent first, and the contexts that predict the codes."""

    def __init__(self, coded: list[bytes], counts: list[int], total: int, slots: int):
        self.numbers = dict(zip(coded, range(len(coded))))
        self.counts, self.escape = np.array(counts, np.float64), len(coded)
        self.markers = np.array([n for n, w in enumerate(coded[:MARKERS + 1]) if w != END][:MARKERS], np.int64)
        self.begin, self.nodes, self.ones = code_lengths_and_paths([*counts, max(1, total - sum(counts))])
        self.shift = np.uint64(65 - int(slots).bit_length())

    def read(self, texts: list[bytes]) -> Reading:
        split = [tokens(t) for t in texts]
        flat = [w for row in split for w in row]
        size = np.fromiter(map(len, split), np.int64, len(split))
        get, escape = self.numbers.get, self.escape
        number = np.fromiter((get(w, escape) for w in flat), np.int64, len(flat))
        text = np.repeat(np.arange(len(split)), size)
        seen = np.stack([np.bincount(text[number == m], minlength=len(split)) for m in self.markers] or [np.zeros(len(split), int)])
        kind = np.where(seen.any(axis=0), seen.argmax(axis=0), MARKERS) + 1
        rare = np.flatnonzero(number == escape)
        named = [bytes([k]) for k in range(MARKERS + 2)]
        return Reading(flat, size, number, text, kind, rare, [named[k] + flat[i] for i, k in zip(rare.tolist(), kind[text[rare]].tolist())])

    def code_bits(self, r: Reading, most: int = WORDS):
        """For every bit of the words' codes, in parts: its slot in each context's table, the bit, and its word's place."""
        before = np.zeros((2, len(r.number)), np.uint64)
        place = np.arange(len(r.number)) - np.repeat(np.cumsum(r.size) - r.size, r.size)
        for k in (1, 2):
            before[k - 1, k:] = np.where(place[k:] >= k, r.number[:-k] + 1, 0)
        context = np.stack([r.kind[r.text].astype(np.uint64), before[0], before[0] * np.uint64(1 << 20) + before[1]])
        context = (context + np.arange(1, 4, dtype=np.uint64)[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        context ^= context >> np.uint64(32)
        for a in range(0, len(r.number), most):
            part = r.number[a:a + most]
            size = self.begin[part + 1] - self.begin[part]
            word = np.repeat(np.arange(len(part)), size)
            step = np.arange(len(word)) + np.repeat(self.begin[part] - np.cumsum(size) + size, size)
            node = self.nodes[step].astype(np.uint64)
            slots = ((context[:, a:a + most].take(word, axis=1) + node) * np.uint64(0xFF51AFD7ED558CCD) >> self.shift).astype(np.int32)
            yield slots, self.ones[step], word + a


@dataclass
class Reading:
    """The words of some texts: their numbers, texts and classes; ``rare`` places have no code and are ``spelled``."""

    words: list[bytes]
    size: np.ndarray
    number: np.ndarray
    text: np.ndarray
    kind: np.ndarray
    rare: np.ndarray
    spelled: list[bytes]


def spelled_bits(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the words: its slot in each context's table, the bit, and its word's place in the list.

    The first byte of each word is its class, which is known and not spelled.
    """
    kind = np.frombuffer(b"".join(w[:1] for w in spelled), np.uint8).astype(np.uint64)
    spelled = [w[1:] for w in spelled]
    size = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1
    data = np.frombuffer(b" ".join(spelled) + b" ", np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(spelled)), size)
    at = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    last = np.zeros((4, len(data)), np.uint64)  # the bytes before each, 0 before the word
    for k in range(1, 4):
        last[k, k:] = np.where(at[k:] >= k, data[:-k] + np.uint64(1), 0)
    context = np.empty((CONTEXTS, len(data)), np.uint64)
    context[0] = last[1]
    for k in range(1, 3):
        context[k] = context[k - 1] * np.uint64(1 << 9) + last[k + 1]
    power = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[at])])
    context[3] = total[:-1] - total[np.arange(len(data)) - at]
    context[2:] ^= kind[word] << np.uint64(56)
    context = (context + np.arange(1, 5, dtype=np.uint64)[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    context ^= context >> np.uint64(32)
    slots, bits = np.empty((CONTEXTS, len(data), 8), np.int32), np.empty((len(data), 8), np.int8)
    for b in range(8):
        node = (np.uint64(1) << np.uint64(b)) | (data >> np.uint64(8 - b))
        slots[:, :, b] = ((context + node) * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(44)
        bits[:, b] = (data >> np.uint64(7 - b)) & np.uint64(1)
    return slots.reshape(CONTEXTS, -1), bits.ravel(), np.repeat(word, 8)


def _squash(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def _opinion(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32)


def _level(seen: np.ndarray) -> np.ndarray:
    """How often a context was seen, in few steps."""
    return (seen >= 1).astype(np.int8) + (seen >= 4) + (seen >= 64)


def _features(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Opinions of all contexts with a constant behind them, and the weights' row, from what each context has seen."""
    gate = _level(zeros[-2] + ones[-2]).astype(np.int64) * LEVELS + _level(zeros[-1] + ones[-1])
    return np.vstack([_opinion(zeros, ones), np.ones((1, zeros.shape[1]), np.float32)]), gate


def _cell(gate: np.ndarray, z: np.ndarray) -> np.ndarray:
    return gate * 33 + np.clip(np.rint(2 * z) + 16, 0, 32).astype(np.int64)


class Learner:
    """Gated weights that learn bit after bit, and how often ones followed each answer."""

    def __init__(self, contexts: int):
        self.weights = np.full((LEVELS * LEVELS, contexts + 1), 0.3, np.float32)
        self.weights[:, contexts] = 0
        self.slope = np.full(self.weights.shape, 1e-6, np.float32)
        self.bits = np.zeros(len(self.weights), np.int64)
        self.answers = np.zeros((2, len(self.weights) * 33), np.int64)

    def learn(self, counts: np.ndarray, slots: np.ndarray, ones: np.ndarray) -> None:
        """Learn from some bits in a row.

        ``counts`` are the short counts by context and slot. A bit's own occurrence
        is taken off before it is predicted, as if it were new.
        """
        zero, one = zeros_and_ones(np.stack([c.take(slot) for c, slot in zip(counts, slots)]))
        x, gate = _features(np.maximum(zero - (ones == 0), 0), np.maximum(one - (ones == 1), 0))
        gates, a = np.arange(len(self.weights))[:, None], 0
        while a < len(ones):
            # Few bits at a time at first, as every step counts there.
            b = a + min(4096, max(256, int(self.bits.sum()) // 16))
            part, g, bit = x[:, a:b], gate[a:b], ones[a:b]
            own = (g == gates).astype(np.float32)
            z = np.clip(((self.weights.T @ own) * part).sum(axis=0), -16, 16)
            self.answers += np.bincount(2 * _cell(g, z) + bit, minlength=self.answers.size).reshape(-1, 2).T
            seen = np.bincount(g, minlength=len(gates))
            pull = own @ ((bit - _squash(z)) * part).T / np.maximum(seen, 1).astype(np.float32)[:, None]
            self.slope += pull**2
            self.weights += np.float32(0.05) * pull / np.sqrt(self.slope)
            self.bits += seen
            a = b


@dataclass
class Mixer:
    """Tables of opinions and levels, gated weights, and the last correction."""

    opinion: np.ndarray
    level: np.ndarray
    weights: np.ndarray
    shares: np.ndarray

    def cost(self, slots: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """The cost of each bit in bits."""
        gate = (self.level[0].take(slots[-2]) * LEVELS + self.level[1].take(slots[-1])).astype(np.int64)
        weights = np.ascontiguousarray(self.weights.T, np.float32)
        z = weights[-1].take(gate)
        for k, slot in enumerate(slots):
            z += weights[k].take(gate) * self.opinion[k].take(slot)
        z = np.clip(z, -16, 16)
        p = np.clip((_squash(z) + self.shares.take(_cell(gate, z))) / 2, 1e-6, 1 - 1e-6)
        return -np.log2(np.where(ones == 1, p, 1 - p))

    @classmethod
    def of(cls, counts: np.ndarray, learners: list[Learner]) -> Mixer:
        """The mixer that learners of different texts make together."""
        first, bits = Learner(len(counts)), sum(m.bits for m in learners)
        weights = sum(m.weights * m.bits[:, None] for m in learners) / np.maximum(bits, 1)[:, None]
        zeros, ones = sum(m.answers for m in learners)
        middle = _squash((np.arange(len(ones)) % 33 - 16) / 2)
        levels = [_level(sum(zeros_and_ones(counts[k]))) for k in (-2, -1)]
        return cls(np.stack([_opinion(*zeros_and_ones(c)).astype(np.float16) for c in counts]), np.stack(levels),
                   np.where(bits[:, None] > 0, weights, first.weights), ((ones + 20 * middle) / (zeros + ones + 20)).astype(np.float32))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``c``, its occurrences in all texts; text ends count as words."""
    from collections import Counter

    def run(batches):
        seen: Counter = Counter()

        def counted():
            return pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "c"])

        for batch in batches:
            for a, b in text_slices(batch["text"]):
                for text in batch["text"][a:b].cast(pa.binary()).to_pylist():
                    seen.update(tokens(text))
                if len(seen) > 1_000_000:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def all_bits(batches, known: Vocabulary):
    """All bits of all texts, in parts: whether they spell words, their slots in each context's table, and the bits."""
    waiting: list[bytes] = []
    for batch in batches:
        for a, b in text_slices(batch["text"], SLICE):
            reading = known.read(batch["text"][a:b].cast(pa.binary()).to_pylist())
            for found, ones, _ in known.code_bits(reading):
                yield False, found, ones
            waiting += reading.spelled
            del reading
            for c in range(0, len(waiting) - SPELLED + 1, SPELLED):
                yield True, *spelled_bits(waiting[c:c + SPELLED])[:2]
            del waiting[:len(waiting) // SPELLED * SPELLED]
    if waiting:
        yield True, *spelled_bits(waiting)[:2]


def context_counts(docs: DataFrame, vocabulary, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones after every context, by context and slot, in the codes and in the spelled words of all texts."""
    coded, spelled = 2 * CODE_CONTEXTS * slots, 2 * CONTEXTS * SLOTS

    def tally(batches):
        total = np.zeros(coded + spelled, np.uint32)
        for spells, found, ones in all_bits(batches, pickle.loads(vocabulary.value)):
            table, size = (total[coded:], SLOTS) if spells else (total[:coded], slots)
            half = ones.astype(np.int64) * (len(table) // 2)
            for k, slot in enumerate(found):
                np.add.at(table, half + slot + k * size, np.uint32(1))
        return total

    out = summed_counts(docs.select("text"), tally, coded + spelled)
    return short_counts(out[:coded].reshape(2, CODE_CONTEXTS, slots)), short_counts(out[coded:].reshape(2, CONTEXTS, SLOTS))


def short_counts(counts: np.ndarray) -> np.ndarray:
    """Zeros and ones of each context's slots, in the lower and upper half of one number.

    Where either is too large for two bytes, both shrink in proportion.
    """
    out = np.empty(counts.shape[1:], np.uint32)
    for k in range(len(out)):
        zeros, ones = (counts[:, k] / np.maximum(counts[:, k].max(axis=0) / 65_535, 1)).astype(np.uint32)
        out[k] = zeros | ones << 16
    return out


def zeros_and_ones(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (short & 0xFFFF).astype(np.float32), (short >> 16).astype(np.float32)


def learned_mixers(docs: DataFrame, vocabulary, counts: tuple[np.ndarray, np.ndarray]) -> tuple[Mixer, Mixer]:
    """The mixers for codes and for spelled words, from all texts."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        learners = Learner(CODE_CONTEXTS), Learner(CONTEXTS)
        for spells, found, ones in all_bits(batches, pickle.loads(vocabulary.value)):
            learners[spells].learn(sent.value[spells], found, ones)
        yield pa.record_batch([pa.array([cloudpickle.dumps(learners)], pa.binary())], names=["learners"])

    # Each task hands back a few thousand numbers, and there are two tasks a core at most.
    texts = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    found = [pickle.loads(r["learners"]) for r in texts.mapInArrow(run, "learners binary").collect()]
    sent.unpersist()
    return tuple(Mixer.of(c, [pair[i] for pair in found] or [Learner(len(c))]) for i, c in enumerate(counts))


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of all texts under the mixed model and under word frequencies alone.

    ``held_out`` is a condition on ``doc_id``; the other texts are learned from.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    Null and empty texts are their end alone. Each row is scored on its own,
    repeated or not. A null id is never held out. Without training texts all
    words are unknown.
    """
    session = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    seen = rows.filter(~F.col("held_out"))
    counts = settled(word_counts(seen))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter("c > 1").orderBy(F.desc("c"), "word").limit(CODED_WORDS).toArrow()
    slots = min(MOST_SLOTS, max(BLOCK, 1 << (4 * total).bit_length()))
    vocabulary = Vocabulary(frequent["word"].to_pylist(), frequent["c"].to_pylist(), total, slots)
    sent = broadcast_by_value(session, vocabulary)
    model = broadcast_by_value(session, learned_mixers(seen, sent, context_counts(seen, sent, slots)))
    run_id = str(id(model)) + session.sparkContext.applicationId
    class_bits = float(np.log2(MARKERS + 1))
    below = np.log10(total + 0.5 * (distinct + 1))

    def run(batches):
        memo = worker_memo("tabforge_worker_bits")
        if memo.get("run") != run_id:
            memo.update(run=run_id, price={}, known=pickle.loads(sent.value), mixers=pickle.loads(model.value))
        price, known, (code, spell), row = memo["price"], memo["known"], memo["mixers"], TaskContext.get().partitionId() << 33
        base_of = np.append(np.log10(known.counts + 0.5), 0)
        names = ["row", "doc_id", "held_out", "word", "n", "n_known", "base", "bits", "n_bytes"]
        for batch in batches:
            for a, b in text_slices(batch["text"], SLICE):
                texts = batch["text"][a:b].cast(pa.binary()).to_pylist()
                r = known.read(texts)
                bits = np.zeros(len(r.number))
                for found, ones, word in known.code_bits(r):
                    bits += np.bincount(word, code.cost(found, ones), len(bits))
                if len(price) > 800_000:
                    price.clear()
                new = list({w for w in r.spelled if w not in price})
                for i in range(0, len(new), SPELLED):
                    part = new[i:i + SPELLED]
                    found, ones, word = spelled_bits(part)
                    price.update(zip(part, np.bincount(word, spell.cost(found, ones), len(part)).tolist()))
                bits[r.rare] += np.fromiter(map(price.__getitem__, r.spelled), np.float64, len(r.spelled))
                n, number = b - a, np.arange(row, row + b - a)
                yield pa.record_batch([
                    pa.array(number), batch["doc_id"][a:b].cast(pa.int64()), batch["held_out"][a:b],
                    # The row's own key stands in for a word, so that these rows are spread over all tasks.
                    pa.array([b" %d" % i for i in number.tolist()], pa.binary()), pa.array(r.size),
                    pa.array(r.size - np.bincount(r.text[r.rare], minlength=n)), pa.array(np.bincount(r.text, base_of[r.number], n)),
                    pa.array(class_bits + np.bincount(r.text, bits, n)), pa.array(list(map(len, texts)), pa.int64())], names=names)
                none = len(r.rare)
                yield pa.record_batch([
                    pa.array(number[r.text[r.rare]]), pa.nulls(none, pa.int64()), pa.nulls(none, pa.bool_()),
                    pa.array([w[1:] for w in r.spelled], pa.binary()), pa.nulls(none, pa.int64()), pa.nulls(none, pa.int64()),
                    pa.nulls(none, pa.float64()), pa.nulls(none, pa.float64()), pa.nulls(none, pa.int64())], names=names)
                row += n

    priced = rows.mapInArrow(run, """row long, doc_id long, held_out boolean, word binary, n long, n_known long,
                                     base double, bits double, n_bytes long""")
    rare = F.when(F.col("n").isNull(), 1).otherwise(0)
    joined = priced.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(F.col("c").isNotNull(), rare).otherwise(0))).alias("n_known"),
        (F.max("base") + F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5) * rare)).alias("base"),
        F.max("bits").alias("bits"), F.max("n_bytes").alias("n_bytes"))
    return joined.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.lit(float(below))).alias("base_score"),
                         (-F.col("bits") * float(np.log10(2))).alias("score"),
                         (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them."""
    return score_texts(documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
