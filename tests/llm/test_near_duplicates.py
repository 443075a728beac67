"""Near duplicates against a comparison of all texts with each other."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import corpus_pipeline
from tabforge.llm import near_dedup

DOCS = "doc_id long, text string"


def runs(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words)


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


def invented(r: random.Random, n: int) -> list[str]:
    return [f"w{r.randrange(10**6)}" for _ in range(n)]


def test_classes_join_all_similar_texts_and_no_others(spark):
    r = random.Random(3)
    passage, texts = invented(r, 60), []
    for i in range(150):
        words = invented(r, 50) + (passage if i % 3 else [])
        texts.append(" ".join(words))
        if i % 5 == 0:
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper())
    texts += texts[:4]
    got = {x.doc_id: x for x in near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert len(got) == len(texts)
    sets = [runs(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        alike = similarity(sets[i], sets[j])
        if alike >= 0.85:
            assert got[i].class_id == got[j].class_id
        elif alike < 0.6:
            assert got[i].class_id != got[j].class_id
    assert all(x.kept == (x.doc_id == x.class_id) for x in got.values())


def test_comparisons_grow_with_the_texts_that_share_a_passage(spark, monkeypatch):
    compared, whole = [], near_dedup.similar

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return whole(pairs, *rest)

    monkeypatch.setattr(near_dedup, "similar", counted)
    r = random.Random(4)
    passage = invented(r, 80)
    # Every fourth text has the passage, and so few words of its own that many of these are candidates.
    texts = [" ".join(invented(r, 8) if i % 4 else passage + invented(r, 3)) for i in range(3200)]
    for n in (1600, 3200):
        compared.append(0)
        near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts[:n])), DOCS))
    assert 400 < compared[0] and compared[1] < 2.5 * compared[0]


def test_repeated_ids_and_empty_tables(spark):
    r = random.Random(5)
    words = invented(r, 100)
    near = [*words[:99], "other"]
    rows = [(1, " ".join(words)), (1, " ".join(near)), (None, " ".join(words)), (2, None), (3, ""), (None, "alone")]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((x.doc_id or 0, x.class_id or 0) for x in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2), (3, 2)]
    assert sum(x.kept for x in got) == 3
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


def test_pipeline_stage_keeps_one_text_of_a_class_and_all_columns(spark):
    r = random.Random(6)
    words = invented(r, 100)
    # Two similar texts share an id; the extra columns have names that the search uses itself.
    rows = [(1, " ".join(words), "a", 1), (1, " ".join([*words[:99], "other"]), "b", 2), (2, None, None, 3), (None, "alone", "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, label long")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = {x.label for x in got.collect()}
    assert len(kept) == 3 and {3, 4} < kept
