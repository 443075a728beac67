"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a stretch of 400 bytes that also starts somewhere else.
Stretches are told apart by prefix polynomial hashes. The smallest hash of the
200-byte strings inside a stretch names its family: equal stretches are always in
one family, and neighbouring stretches mostly share theirs, so a family's run of
stretches travels as one piece of text, about a hundred bytes apart. Families met
once, nearly all, are done with; so are those whose runs are all equal. For the
others the stretches themselves are sorted by hash, and neighbours in that order
are compared again by a second hash and by their bytes. Families too large for one
task, such as those at the edges of a passage with thousands of surroundings, have
their stretches counted by two hashes all over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.common import documents, settled
from tabforge.llm.words import text_slices
from tabforge.shipping import ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Length of the strings whose repetition counts, and of those that name families.
STRETCH, GRAM = 400, 200
#: Bytes of a family that one task compares by itself.
MOST_TOGETHER = 1 << 18

_BYTE = np.random.default_rng(400).integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def string_hashes(data: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """The hash of each string of ``length`` bytes, wherever it starts in ``data``."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[which][data] * _powers(_BASE[which], len(data) - 1)[:len(data)])])
    h = (total[length:] - total[:-length]) * _powers(pow(_BASE[which], -1, 1 << 64), len(data) - length)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def families(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring stretches of one family: its name, first and last start, and whether the name recurs inside."""
    if len(data) < STRETCH:
        return np.empty(0, np.uint64), *np.empty((2, 0), np.int64), np.empty(0, bool)
    gram = string_hashes(data, GRAM)
    width = STRETCH - GRAM + 1
    least = _sliding(gram, width, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:] - 1, len(least) - 1)
    edge = np.zeros(width - 1, np.uint64)
    named = np.flatnonzero(gram == _sliding(np.concatenate([edge, least, edge]), width, np.maximum))
    again = np.cumsum(np.concatenate([[0, 0], gram[named[1:]] == gram[named[:-1]]]))
    inside = again[np.searchsorted(named, last + width - 1, "right")] > again[np.searchsorted(named, first, "left") + 1]
    return least[first], first, last, inside


def stretch_starts(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the stretches of the pieces ``begin:end`` start."""
    size = end - begin - STRETCH + 1
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def repeated_starts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The starts, within the pieces ``data[begin:end]``, of stretches that occur twice or more in them."""
    start = stretch_starts(begin, end)
    hashes = string_hashes(data, STRETCH)[start]
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = start[order[same]], start[order[same + 1]]
    check = string_hashes(data, STRETCH, 1)
    true = check[a] == check[b]
    for at in range(0, STRETCH, 57):  # bytes from all over the stretch
        true &= data[a + at] == data[b + at]
    return np.union1d(a[true], b[true])


def _signed(h: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(h).view(np.int64)


def family_runs(docs: DataFrame) -> DataFrame:
    """``key``, ``family``, ``first``, ``last``, ``run`` (a hash of the run's bytes) and ``inside`` for all texts."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch["data"][i].as_buffer(), np.uint8)
                name, first, last, inside = families(data)
                if len(name):
                    ends = string_hashes(data, STRETCH, 1)
                    whole = ends[first] * np.uint64(3) + ends[last] * np.uint64(5) + string_hashes(data, STRETCH)[(first + last) // 2] + (last - first).astype(np.uint64)
                    yield pa.record_batch([pa.array(np.full(len(name), batch["key"][i].as_py())), _signed(name), first, last, _signed(whole), pa.array(inside)],
                                          names=["key", "family", "first", "last", "run", "inside"])

    return docs.select("key", "data").mapInArrow(run, "key long, family long, first long, last long, run long, inside boolean")


def mixed_spans(pieces: DataFrame) -> DataFrame:
    """Spans of repeated stretches in ``pieces`` (``family``, ``key``, ``first``, ``data``), compared within families."""

    def run(batches):
        waiting: list[tuple[int, int, int, bytes]] = []

        def search():
            size = np.array([len(r[3]) for r in waiting])
            begin = np.cumsum(size) - size
            found = repeated_starts(np.frombuffer(b"".join(r[3] for r in waiting), np.uint8), begin, begin + size)
            piece = np.searchsorted(begin, found, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(piece) > 0)])[:len(found)])
            stop = np.append(new[1:], len(found)) - 1 if len(new) else new
            shift = np.array([r[2] for r in waiting])[piece] - begin[piece] if len(found) else found
            at = found + shift
            return pa.record_batch([pa.array([waiting[p][1] for p in piece[new]], pa.int64()), pa.array(at[new], pa.int64()),
                                    pa.array(at[stop] + STRETCH, pa.int64())], names=["key", "begin", "end"])

        total = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("family", "key", "first", "data"))):
                if total > 4 << 20 and row[0] != waiting[-1][0]:
                    yield search()
                    waiting, total = [], 0
                waiting.append(row)
                total += len(row[3])
        if waiting:
            yield search()

    return pieces.repartition("family").sortWithinPartitions("family").mapInArrow(run, "key long, begin long, end long")


def counted_spans(pieces: DataFrame) -> DataFrame:
    """Spans of repeated stretches in ``pieces`` (``family``, ``key``, ``first``, ``data``), however many share a family.

    Stretches that occur twice in what a task reads at a time are known to be
    repeated. Of these one row is counted; the others are counted with their places.
    """

    def run(batches):
        for batch in batches:
            for i, j in text_slices(batch["data"], 1 << 20):
                data = batch["data"][i:j].to_pylist()
                size = np.array(list(map(len, data)))
                begin = np.cumsum(size) - size
                start, flat = stretch_starts(begin, begin + size), np.frombuffer(b"".join(data), np.uint8)
                hashes, check = (string_hashes(flat, STRETCH, which)[start] for which in (0, 1))
                order = np.lexsort((check, hashes))
                new = np.concatenate([[True], (hashes[order[1:]] != hashes[order[:-1]]) | (check[order[1:]] != check[order[:-1]])])
                group = np.flatnonzero(new)
                n = np.diff(np.append(group, len(order)))
                again = np.zeros(len(start), bool)
                again[order] = np.repeat(n > 1, n)
                piece = np.searchsorted(begin, start, "right") - 1
                at = start + (batch["first"][i:j].to_numpy() - begin)[piece]
                # Known places, as spans of neighbours.
                known = np.flatnonzero(again)
                edge = np.flatnonzero(np.concatenate([[True], (np.diff(known) > 1) | (np.diff(piece[known]) > 0)])[:len(known)])
                low, high = known[edge], known[np.append(edge[1:], len(known)) - 1] if len(edge) else edge
                none = pa.nulls(len(low), pa.int64())
                yield pa.record_batch([batch["key"][i:j].take(pa.array(piece[low])), pa.array(at[low]), pa.array(at[high] + STRETCH), none, none, none], names=names)
                one = order[group]
                yield pa.record_batch([batch["key"][i:j].take(pa.array(piece[one])), pa.array(at[one]), pa.array(at[one] + STRETCH),
                                       pa.array(_signed(hashes[one])), pa.array(_signed(check[one])), pa.array(n)], names=names)

    names = ["key", "begin", "end", "hash", "check", "n"]
    # Pieces of a family lie side by side, but a large family spreads over many tasks.
    near = settled(pieces.repartitionByRange("family", "key", "first").sortWithinPartitions("family", "key", "first"))
    places = near.select("key", "first", "data").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    repeated = places.filter("n > 0").groupBy("hash", "check").agg(F.sum("n").alias("times")).filter("times > 1").select("hash", "check")
    # Neighbouring starts become one span, a few thousand at a time.
    starts = (places.filter("n = 1").select("key", "begin", "hash", "check").join(repeated, ["hash", "check"])
              .groupBy("key", F.expr("begin div 4096").alias("part")).agg(F.sort_array(F.collect_set("begin")).alias("s")))
    edges = starts.select("key", F.expr("filter(s, (x, i) -> i = 0 OR x - get(s, i - 1) > 1)").alias("low"),
                          F.expr("filter(s, (x, i) -> i = size(s) - 1 OR get(s, i + 1) - x > 1)").alias("high"))
    return places.filter("n IS NULL").select("key", "begin", "end").unionByName(
        edges.select("key", F.explode(F.arrays_zip("low", "high")).alias("e")).select(
            "key", F.col("e.low").alias("begin"), (F.col("e.high") + STRETCH).alias("end")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of passages that occur elsewhere.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes``,
    ``spans`` (what was removed, as byte ranges in order) and ``kept``, the
    remaining bytes put together. All occurrences of a passage go. Passages never
    reach from one text into the next. Null counts as empty. Rows that repeat a
    text lose all of it if it is long enough. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "data"))
    runs = family_runs(docs)
    met = settled(runs.groupBy("family").agg(
        F.count("*").alias("n"), (F.max("inside") | (F.min("run") != F.max("run"))).alias("mixed"),
        F.sum(F.col("last") - F.col("first") + STRETCH).alias("size"))
        .filter("n > 1 OR mixed").select(F.col("family").alias("f"), "mixed", (F.col("mixed") & (F.col("size") > MOST_TOGETHER)).alias("large")))
    hits = settled(runs.join(met, F.col("family") == F.col("f")).select("key", "family", "first", "last", "mixed", "large").distinct())

    def pieces(which):
        wanted = hits.filter(which).groupBy("key").agg(F.collect_list(F.struct("family", "first", "last")).alias("runs"))
        copies = docs.join(wanted, "key").select("key", F.explode("runs").alias("r"), "data")
        return copies.select("r.family", "key", "r.first", F.expr(f"substring(data, int(r.first + 1), int(r.last - r.first + {STRETCH}))").alias("data"))

    spans = (hits.filter("NOT mixed").select("key", F.col("first").alias("begin"), (F.col("last") + STRETCH).alias("end"))
             .unionByName(mixed_spans(pieces("mixed AND NOT large"))))
    if not met.filter("large").isEmpty():
        spans = spans.unionByName(counted_spans(pieces("large")))
    spans = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def cut(batches):
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for a, b in text_slices(batch["data"]):
                merged, kept = [], []
                for data, found in zip(batch["data"][a:b].to_pylist(), batch["spans"][a:b].to_pylist()):
                    out: list[dict] = []
                    for s in found or []:
                        if out and s["begin"] <= out[-1]["end"]:
                            out[-1]["end"] = max(out[-1]["end"], s["end"])
                        else:
                            out.append(s)
                    edges = [0, *[e for s in out for e in (s["begin"], s["end"])], len(data)]
                    kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2])))
                    merged.append(out)
                yield pa.record_batch([batch["doc_id"][a:b], pa.array([len(x) for x in batch["data"][a:b].to_pylist()], pa.int64()),
                                       pa.array(merged, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "key", "left").select("doc_id", "data", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages that occur elsewhere, with a digest of what it keeps."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
