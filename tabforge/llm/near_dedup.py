"""Near duplicates by consistent weighted sampling over weighted word shingles.

A text is the multiset of its runs of five words, each weighted by its number of
occurrences times its rarity among the different texts of the corpus. Improved consistent weighted sampling
draws the same shingle from two texts with a probability equal to their weighted
Jaccard similarity. Samples are joined to bands; texts that share a band are
candidates, and the similarity of candidates is computed in full. Linked texts,
directly or through others, form a class.

Equal texts are one node throughout, so copies cost nothing after the first
grouping. In each band's bucket all texts are compared with one of them, its
centre, rather than with each other. Buckets whose texts are still in different
classes are then divided by further samples, and each part gets a centre of its
own: texts that only share a passage part ways, and near copies among them meet.
The comparisons thus grow with the number of texts, not with its square.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.common import Scratch, documents, written
from tabforge.llm.histogram import summed_counts
from tabforge.llm.words import text_slices
from tabforge.shipping import ship_by_value
from tabforge.workspace import fresh_path

for module in (__name__, words.__name__):
    ship_by_value(module)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Each band is an order of the samples; its buckets hold texts that agree in the first 5, then 9, then 14 of them.
#: At a similarity of 0.8, two texts share no bucket of 5 samples about once in 200 times.
SAMPLES, BANDS, DEPTHS = 36, 24, (5, 9, 14)
#: Texts of similarity 0.8 agree in fewer than 20 of 36 samples about once in 5,000 times.
LEAST_AGREEING = 20
#: Shingles are counted by hash; all that occur in fewer than one text of ``RARE`` weigh the same.
DF_SLOTS, RARE = 1 << 20, 256

_random = np.random.default_rng(20_240_229)
#: Draws of Gamma(2, 1), of the logarithm of Gamma(2, 1) and of the unit interval, picked by hash.
_R = _random.gamma(2, 1, 4096).astype(np.float32)
_LN_C = np.log(_random.gamma(2, 1, 4096)).astype(np.float32)
_BETA = _random.random(4096).astype(np.float32)
_SEEDS = _random.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
_ORDERS = [_random.permutation(SAMPLES).tolist() for _ in range(BANDS)]
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingles(texts: list[bytes], memo: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, occurrences)`` of the distinct shingles, in order of text.

    Words are told apart without regard to ASCII case. A text of fewer than five
    words has one shingle of them all; a text without words has none.
    """
    flat, size = [], []
    for text in texts:
        found = text.lower().split()
        size.append(len(found))
        for w in found:
            if w not in memo:
                memo[w] = crc32(w) | crc32(w, 0x5EED) << 32
        flat.append(np.array(list(map(memo.__getitem__, found)), np.uint64))
        if len(memo) > 600_000:
            memo.clear()
    size = np.array(size)
    short = (size > 0) & (size < SHINGLE_WORDS)
    flat = np.concatenate([np.concatenate([f, np.zeros(SHINGLE_WORDS - len(f), np.uint64)]) if s else f
                           for f, s in zip(flat, short)] or [np.empty(0, np.uint64)])
    size = np.where(short, SHINGLE_WORDS, size)
    number = np.maximum(size - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(size)), number)
    at = np.arange(len(text)) + np.repeat(np.cumsum(size) - size - np.cumsum(number) + number, number)
    value = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        value = (value ^ flat[at + k]) * _MIX
        value ^= value >> np.uint64(29)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (value[1:] != value[:-1])])[:len(text)])
    return text[first], value[first], np.diff(np.append(first, len(text)))


def _slot(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(44)).astype(np.int64)


def rarity(texts: DataFrame) -> np.ndarray:
    """The weight of a shingle by its slot: the logarithm of how rare it is among the ``texts``."""

    def tally(batches):
        memo, total, waiting = {}, np.zeros(DF_SLOTS + (1 << 14)), []
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                waiting.append(_slot(shingles(batch["text"][a:b].cast(pa.binary()).to_pylist(), memo)[1]))
            total[DF_SLOTS] += batch.num_rows
            if sum(map(len, waiting)) > DF_SLOTS:
                total[:DF_SLOTS] += np.bincount(np.concatenate(waiting), minlength=DF_SLOTS)
                waiting = []
        if waiting:
            total[:DF_SLOTS] += np.bincount(np.concatenate(waiting), minlength=DF_SLOTS)
        return total

    seen = summed_counts(texts.select("text"), tally, DF_SLOTS + (1 << 14))
    share = seen[:DF_SLOTS] / max(1.0, float(seen[DF_SLOTS]))
    return (np.log(1 / np.clip(share, 1 / RARE, 1)) + 0.05).astype(np.float32)


def samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One row of 32-bit samples for each text that has shingles."""
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    place, ln_weight = np.cumsum(np.concatenate([[0], text[1:] != text[:-1]])), np.log(weight)
    drawn_of = np.zeros((len(begin), SAMPLES), np.int32)
    for k, seed in enumerate(_SEEDS):
        h = shingle * seed
        h ^= h >> np.uint64(32)
        r = _R[(h & np.uint64(4095)).astype(np.int32)]
        beta = _BETA[(h >> np.uint64(12) & np.uint64(4095)).astype(np.int32)]
        step = np.floor(ln_weight / r + beta)
        value = _LN_C[(h >> np.uint64(24) & np.uint64(4095)).astype(np.int32)] - r * (step - beta + 1)
        least = np.flatnonzero(value == np.minimum.reduceat(value, begin)[place])
        drawn = least[np.searchsorted(place[least], np.arange(len(begin)))]
        sample = (shingle[drawn] + step[drawn].astype(np.int64).astype(np.uint64)) * _MIX
        drawn_of[:, k] = (sample >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return drawn_of


def sampled(texts: DataFrame, weights) -> DataFrame:
    """``node`` and ``drawn``, the samples of every text that has words."""

    def run(batches):
        memo: dict[bytes, int] = {}
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                text, shingle, n = shingles(batch["text"][a:b].cast(pa.binary()).to_pylist(), memo)
                if len(text):
                    drawn = samples(text, shingle, n * weights.value[_slot(shingle)])
                    lists = pa.ListArray.from_arrays(np.arange(len(drawn) + 1, dtype=np.int32) * SAMPLES, drawn.ravel())
                    yield pa.record_batch([batch["node"][a:b].take(pa.array(np.unique(text))), lists], names=["node", "drawn"])

    return texts.select("node", "text").mapInArrow(run, "node binary, drawn array<int>")


def candidates(nodes: DataFrame, depth: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts to compare: every text with the centre of each of its buckets.

    ``nodes`` has ``node``, ``label`` (its class so far) and ``drawn``. A bucket holds
    the texts that agree in the first ``depth`` samples of a band. Its centre is the
    text with the smallest label; texts of the centre's class are left out.
    """
    drawn = F.col("drawn")
    keys = F.array(*[F.xxhash64(F.lit(band), *[drawn[k] for k in order[:depth]]) for band, order in enumerate(_ORDERS)])
    members = nodes.select("node", "label", F.explode(keys).alias("key"))
    centres = (members.groupBy("key").agg(F.min(F.struct("label", "node")).alias("centre"), F.max("label").alias("last"))
               .filter("centre.label < last").select("key", "centre"))
    pairs = members.join(centres, "key").filter("label > centre.label").select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("drawn").alias(f"drawn_{side}")), side)
    agreeing = sum(((F.col("drawn_a")[k] == F.col("drawn_b")[k]).cast("int") for k in range(SAMPLES)), F.lit(0))
    return pairs.filter(agreeing >= LEAST_AGREEING).select("a", "b")


def similar(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose weighted Jaccard similarity is ``least`` or more."""

    def run(batches):
        memo: dict[bytes, int] = {}
        for batch in batches:
            for i, j in text_slices(batch["text_a"], 1 << 20):
                both = [x for pair in zip(*(batch[c][i:j].cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))) for x in pair]
                text, shingle, n = shingles(both, memo)
                weight, pair = n * weights.value[_slot(shingle)], text // 2
                order = np.lexsort((shingle, pair))
                pair, shingle, weight = pair[order], shingle[order], weight[order]
                met = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
                shared = np.bincount(pair[met], np.minimum(weight[met], weight[met + 1]), j - i)
                total = np.bincount(pair, weight, j - i) - shared
                good = pa.array(shared >= least * total - 1e-6)
                yield pa.record_batch([batch["a"][i:j].filter(good), batch["b"][i:j].filter(good)], names=["a", "b"])

    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def linked_classes(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``label`` of all linked nodes; the label is the smallest node of the class.

    Each round hands labels to the neighbours and then follows them one step
    further, to the label of the node that they name, so long chains need few rounds.
    """
    both = scratch.keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label"))
    labels = scratch.keep(labels)
    while True:
        near = both.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("label").alias("near"))
        handed = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        named = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = scratch.keep(handed.join(named, "label").select("node", F.least("label", "further").alias("label"), "old"))
        labels = new.select("node", "label")
        if new.filter("label < old").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every document.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class), ``n_links``
    (links of its text that were used to build the class, not all similar texts),
    ``kept``, true for the document that gives the class its id, and ``text_md5``,
    which tells apart documents that share an id.

    Equal texts are always in one class, texts without words only with their equals.
    Null counts as empty. A null id is no class id unless the whole class has none.
    If different texts of a class share the smallest id, one of them is kept; rows
    that repeat both id and text are kept or dropped together. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("node", F.unhex(F.md5(F.col("text").cast("binary"))))
    with Scratch(spark) as scratch:
        # Copies must not make the shingles of their text common, or its near copies would no longer resemble it.
        texts = scratch.keep(docs.groupBy("node").agg(F.min("doc_id").alias("first"), F.any_value("text").alias("text")))
        weights = spark.sparkContext.broadcast(rarity(texts))
        nodes = scratch.keep(sampled(texts, weights))
        labels = links = compared = None
        for depth in DEPTHS:
            placed = nodes.withColumn("label", F.col("node")) if labels is None else (
                nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
            pairs = candidates(placed, depth)
            if compared is not None:
                pairs = pairs.join(compared, ["a", "b"], "left_anti")
            pairs = scratch.keep(pairs)
            found = scratch.keep(similar(pairs, texts, weights, least))
            compared = pairs if compared is None else compared.unionByName(pairs)
            if labels is None or not found.isEmpty():
                links = found if links is None else links.unionByName(found)
                labels = linked_classes(links, scratch)
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
        known = texts.select("node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        heads = known.groupBy("label").agg(F.min(F.struct(F.isnull("first").alias("none"), "first", "node")).alias("head"))
        classes = (known.join(heads, "label").join(degree, "node", "left")
                   .select("node", F.col("head.first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                           (F.col("head.node") == F.col("node")).alias("is_head")))
        classes = written(classes, fresh_path(spark, "near_duplicates"))
        weights.unpersist()
    return (docs.select("doc_id", "node").join(classes, "node")
            .select("doc_id", "class_id", "n_links", (F.col("is_head") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
                    F.lower(F.hex("node")).alias("text_md5")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(documents(spark, folder))
