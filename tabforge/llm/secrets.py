"""Secrets in texts: three patterns, and a linear-chain conditional random field.

The patterns find assignments to telling names, access keys and long hexadecimal
numbers. The random field learns from them what secrets look like and where they
stand, and adds those that no pattern covers. It tags a chain of tokens (long
runs of key characters with the words around them) as beginning a secret, inside
one or outside, from their shape, their neighbours and the kind of text, and the
best tags are found by Viterbi's method. Only runs of 16 or more characters that
hold a digit can belong to a secret it adds.
"""

from __future__ import annotations

import pickle
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.common import documents
from tabforge.llm.words import text_slices
from tabforge.shipping import broadcast_by_value, ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
WORD = re.compile(r"\w+")
DIGIT = re.compile(r"[0-9]")

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 1 << 14
#: Chains that the random field is fitted on, at most; a hash picks them.
MOST_CHAINS = 3_000


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the patterns find, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _shape(token: str) -> list[str]:
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    turns = len(re.findall(r"[A-Za-z][0-9]|[0-9][A-Za-z]", token))
    return [f"length {min(len(token) // 8, 8)}", f"digits {8 * digits // max(1, len(token))}",
            f"letters {8 * letters // max(1, len(token))}", f"turns {min(turns, 6)}",
            f"cases {token != token.lower() and token != token.upper()}"]


def chains(text: str) -> list[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Token places and hashed features of each chain around long runs that hold a digit."""
    groups: list[list[tuple[int, int]]] = []
    for m in RUN.finditer(text):
        if DIGIT.search(text, m.start(), m.end()):
            if groups and m.start() - groups[-1][-1][1] <= 2:
                groups[-1].append(m.span())
            else:
                groups.append([m.span()])
    if not groups:
        return []
    kind = [f"lines {min(text.count(chr(10)) * 400 // len(text), 4)}", f"signs {min(text.count('=') * 200 // len(text), 4)}"]
    out = []
    for group in groups:
        begin, end = max(0, group[0][0] - 40), group[-1][1]
        places = [(begin + m.start(), begin + m.end()) for m in WORD.finditer(text[begin:group[0][0]])][-2:] + group
        places += [(end + m.start(), end + m.end()) for m in WORD.finditer(text[end:end + 24])][:1]
        tokens = [text[a:b] for a, b in places]
        names = ["<", *[t.lower() if t.isalpha() else "#" for t in tokens], ">"]
        out.append((places, [[crc32(f.encode()) % FEATURES for f in (
            *_shape(t), *kind, f"before {names[i]}", f"after {names[i + 2]}", f"sign {text[places[i][0] - 1:places[i][0]]}",
            f"long {places[i] in group}")] for i, t in enumerate(tokens)]))
    return out


@dataclass
class Field:
    """Weights of each feature for each tag, and of each tag after another (last row: at the start)."""

    emit: np.ndarray
    follow: np.ndarray

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        return np.array([self.emit[f].sum(axis=0) for f in features])

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best tags of a chain (Viterbi)."""
        scores = self._scores(features)
        best, back = self.follow[3] + scores[0], []
        for s in scores[1:]:
            paths = best[:, None] + self.follow[:3]
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + s
        tags = [int(best.argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]

    def learn(self, features: list[list[int]], tags: list[int], rate: float) -> None:
        """One step up the likelihood of ``tags``: seen less expected counts (forward-backward)."""
        scores, n = self._scores(features), len(tags)
        ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
        ahead[0] = self.follow[3] + scores[0]
        for i in range(1, n):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.follow[:3], axis=0) + scores[i]
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.follow[:3] + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        change = -np.exp(ahead + behind - total)
        change[np.arange(n), tags] += 1
        pair = np.zeros_like(self.follow)
        pair[3] = change[0]
        for i in range(1, n):
            pair[:3] -= np.exp(ahead[i - 1][:, None] + self.follow[:3] + scores[i] + behind[i] - total)
            pair[tags[i - 1], tags[i]] += 1
        for f, c in zip(features, change):
            self.emit[f] += rate * c
        self.follow += rate * pair

    @classmethod
    def fit(cls, examples: list[tuple[list[list[int]], list[int]]], rounds: int = 5) -> Field:
        field = cls(np.zeros((FEATURES, 3)), np.zeros((4, 3)))
        field.follow[[OUTSIDE, 3], INSIDE] = -20.0  # nothing is inside before it has begun
        for r in range(rounds):
            for features, tags in examples:
                field.learn(features, tags, 0.1 / (1 + r))
        return field


def taught_chains(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Chains with the tags that the patterns give them.

    A run that mixes letters and digits and that no pattern covers may be a secret
    or not, so its chain teaches nothing and is left out.
    """
    out, spans = [], pattern_spans(text)
    for places, features in chains(text):
        tags, sure = [], True
        for a, b in places:
            inside = any(s < b and a < e for s, _, e in spans) and b - a >= 6 and bool(DIGIT.search(text, a, b))
            tags.append((INSIDE if tags and tags[-1] != OUTSIDE else BEGIN) if inside else OUTSIDE)
            sure &= inside or not (b - a >= 16 and re.search("[A-Za-z][0-9]|[0-9][A-Za-z]", text[a:b]))
        if sure:
            out.append((features, tags))
    return out


def fit_field(docs: DataFrame, most: int = MOST_CHAINS) -> Field:
    """A random field taught by the patterns on at most ``most`` chains from all documents."""

    def run(batches):
        for batch in batches:
            rows = [x for text in batch["text"].to_pylist() for x in taught_chains(text or "")]
            yield pa.record_batch([pa.array([f for f, _ in rows], pa.list_(pa.list_(pa.int32()))),
                                   pa.array([t for _, t in rows], pa.list_(pa.int32()))], names=["features", "tags"])

    found = docs.select("text").mapInArrow(run, "features array<array<int>>, tags array<int>")
    order = [F.xxhash64("features", "tags"), "features", "tags"]
    return Field.fit([(r.features, r.tags) for r in found.orderBy(*order).limit(most).collect()])


def all_spans(text: str, field: Field) -> list[tuple[int, int, int]]:
    """Spans of the patterns and those the field adds beside them."""
    spans = pattern_spans(text)
    added = []
    for places, features in chains(text):
        last = None
        for (a, b), tag in zip(places, field.decode(features)):
            if tag == OUTSIDE or b - a < 16 or not DIGIT.search(text, a, b):
                last = None
            elif last is not None and tag == INSIDE:
                last[2] = b
            else:
                added.append(last := [a, 3, b])
    return sorted(spans + [tuple(x) for x in added if not any(s < x[2] and x[0] < e for s, _, e in spans)])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``, the spans found in ``text``, to every row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` in characters from 0, end
    exclusive; spans are in order of start, then of ``KINDS``. Null and empty
    texts have none. Other columns stay; one named ``secrets`` is replaced.
    """
    sent = broadcast_by_value(docs.sparkSession, fit_field(docs))
    kept = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        field = pickle.loads(sent.value)
        for batch in batches:
            for a, b in text_slices(batch["text"].fill_null("")):
                found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(t or "", field)]
                         for t in batch["text"][a:b].to_pylist()]
                yield pa.record_batch([*batch.slice(a, b - a).columns, pa.array(found, kind)],
                                      names=[*batch.schema.names, "secrets"])

    schema = kept.withColumn("secrets", F.expr("cast(null AS array<struct<kind: string, start: bigint, end: bigint>>)")).schema
    return kept.mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each secret, or of several that overlap; ``n_chars``, if there, is counted anew.

    Texts without secrets stay as they are, null ones too.
    """
    text = F.expr("""aggregate(secrets, named_struct('at', 0L, 'out', ''), (t, s) -> named_struct(
        'at', greatest(t.at, s.end),
        'out', if(s.start < t.at, t.out, concat(t.out, substring(text, int(t.at + 1), int(s.start - t.at)), '{}'))),
        t -> concat(t.out, substring(text, int(t.at + 1))))""".format(mark.replace("'", "\\'")))
    found = find_secrets(docs)
    changed = found.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        counted = F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", counted)
    return changed.drop("secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(secrets, s -> s.kind != 'learned')"
    counts = {f"n_{k}": F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) AS bigint)") for k in KINDS[:3]}
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *[c.alias(n) for n, c in counts.items()],
        F.sha2(F.expr(joined.format(base)).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))
