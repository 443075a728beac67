"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are learned one after another. Each model sees the words and the
probabilities of the categories before it. In training these probabilities come
from models that did not see the row (out-of-fold), as later they will for new
texts.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm import words
from tabforge.llm.common import documents
from tabforge.llm.words import text_slices
from tabforge.shipping import broadcast_by_value, ship_by_value
from tabforge.sources.tables import read_table

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Labelled rows that the models are fitted on, at most; a hash of the id picks them.
MOST_LABELLED = 12_000
FEATURES = 1 << 16
FOLDS = 3
#: Words that a model may use, at most: those that tell its category best.
TELLING = 256
RIDGE = 1.0

#: ASCII letters in lower case, bytes of other letters as they are, all else as a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def word_features(texts: list[bytes], memo: dict[bytes, int]) -> list[np.ndarray]:
    """The hashed numbers of the distinct words of each text."""
    out = []
    for text in texts:
        found = set(text.translate(_LETTERS).split())
        for word in found:
            if word not in memo:
                memo[word] = crc32(word) % FEATURES
        out.append(np.unique(np.fromiter(map(memo.__getitem__, found), np.int32, len(found))))
        if len(memo) > 1_000_000:
            memo.clear()
    return out


class Rows:
    """Word features of many texts, for sums over each text."""

    def __init__(self, features: list[np.ndarray]):
        size = np.fromiter(map(len, features), np.int64, len(features))
        self.row, self.n = np.repeat(np.arange(len(features)), size), len(features)
        self.word = np.concatenate([*features, np.empty(0, np.int32)])

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.word], self.n)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """For each word, the sum of ``rows`` over the texts that have it."""
        return np.bincount(self.word, rows[self.row], FEATURES)

    def matrix(self, chosen: np.ndarray) -> np.ndarray:
        """One column of 0 and 1 for each chosen word."""
        column = np.full(FEATURES, -1)
        column[chosen] = np.arange(len(chosen))
        out, at = np.zeros((self.n, len(chosen))), column[self.word]
        out[self.row[at >= 0], at[at >= 0]] = 1
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Linear:
    """Logistic regression over words, earlier categories' probabilities and a constant."""

    words: np.ndarray
    dense: np.ndarray

    def probability(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(rows.score(self.words) + np.column_stack([earlier, np.ones(rows.n)]) @ self.dense)

    @classmethod
    def fit(cls, rows: Rows, earlier: np.ndarray, labels: np.ndarray) -> Linear:
        """Pick the words whose share of labelled texts is furthest from chance, then fit them by Newton's method."""
        rate, texts = labels.mean(), rows.counts(np.ones(rows.n))
        chance = np.sqrt(np.maximum(texts * rate * (1 - rate), 1))
        apart = np.abs(rows.counts(labels) - texts * rate) / chance
        chosen = np.argsort(-apart, kind="stable")[:TELLING]
        chosen = chosen[apart[chosen] > 4]
        x = np.column_stack([rows.matrix(chosen), earlier, np.ones(rows.n)])
        w, ridge = np.zeros(x.shape[1]), RIDGE * np.eye(x.shape[1])
        for _ in range(12):
            p = _sigmoid(x @ w)
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - RIDGE * w)
        out = np.zeros(FEATURES)
        out[chosen] = w[:len(chosen)]
        return cls(out, w[len(chosen):])


def fit_chain(features: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> tuple[list[Linear], np.ndarray]:
    """A model for each column of ``labels``, and the out-of-fold probabilities."""
    fold, rows, models = np.arange(len(features)) % folds, Rows(features), []
    known = np.zeros((len(features), 0))
    for target in labels.T:
        models.append(Linear.fit(rows, known, target))
        p = np.zeros(len(features))
        for f in range(folds):
            seen, held = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            model = Linear.fit(Rows([features[i] for i in seen]), known[seen], target[seen])
            p[held] = model.probability(Rows([features[i] for i in held]), known[held])
        known = np.column_stack([known, p])
    return models, known


def labelled_features(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                      most: int = MOST_LABELLED) -> tuple[list[np.ndarray], np.ndarray]:
    """Word features and labels of at most ``most`` labelled documents, the same for the same tables."""

    def run(batches):
        memo: dict[bytes, int] = {}
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                found = word_features(batch["text"][a:b].cast(pa.binary()).to_pylist(), memo)
                yield pa.record_batch([batch["id"][a:b], pa.array(found, pa.list_(pa.int32())), batch["labels"][a:b]],
                                      names=["id", "features", "labels"])

    known = F.array(*[F.col(c).cast("double") for c in categories])
    picked = (labels.select(F.col("doc_id").alias("id"), known.alias("labels"))
              .filter("id IS NOT NULL AND forall(labels, x -> x IS NOT NULL)")
              .orderBy(F.xxhash64("id"), "id", "labels").limit(most))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("id", "text", "labels")
            .mapInArrow(run, "id long, features array<int>, labels array<double>").toArrow().to_pylist())
    rows.sort(key=lambda r: (crc32(b"%d" % r["id"]), r["id"], r["features"]))
    return ([np.array(r["features"], np.int32) for r in rows],
            np.array([r["labels"] for r in rows]).reshape(len(rows), len(categories)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``p_poor``, ``p_toxic`` and ``toxic`` to every row of ``docs``.

    The chain first learns which texts are poor (``quality`` 0), then which are
    toxic. A text is toxic from a probability of one half. Null texts count as
    empty. All other columns stay; columns named like the new ones are replaced.
    Without any labels no text is toxic.
    """
    wanted = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    features, known = labelled_features(docs, wanted, ("poor", "toxic"))
    models, _ = fit_chain(features, known)
    sent = broadcast_by_value(docs.sparkSession, models)
    added = ["p_poor", "p_toxic"]
    kept = docs.drop(*added, "toxic")

    def run(batches):
        memo: dict[bytes, int] = {}
        chain = pickle.loads(sent.value)
        for batch in batches:
            text = batch["text"].fill_null("")
            for a, b in text_slices(text):
                rows = Rows(word_features(text[a:b].cast(pa.binary()).to_pylist(), memo))
                p = np.zeros((rows.n, 0))
                for model in chain:
                    p = np.column_stack([p, model.probability(rows, p)])
                yield pa.record_batch([*batch.slice(a, b - a).columns, *p.T], names=[*batch.schema.names, *added])

    schema = T.StructType([*kept.schema, *[T.StructField(c, T.DoubleType()) for c in added]])
    return kept.mapInArrow(run, schema).withColumn("toxic", F.col("p_toxic") > (0.5 if len(features) else 1.0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of poor quality and toxicity for every document, and the verdict."""
    labels = read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])
    return score_toxicity(documents(spark, folder), labels).drop("text")
