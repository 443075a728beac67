"""Token counts, periodic runs and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import periodic_runs, token_counts, whitening

DOCS = "doc_id long, text string"


def test_compiled_tokenizer_counts_as_the_library_does(spark):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path, r = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    parts = [*"abC \n\t'!1é̈İ漢　\x85\x1c٣", "<|endoftext|>", "'s", "'re", "'ll", "'r", "the", " of", "  "]
    rows = [(i, "".join(r.choices(parts, k=r.randrange(60)))) for i in range(2000)]
    # Odd rows: no text, a repeated row, a word longer than any chunk.
    rows += [(None, "a b"), (1, None), rows[0], (5000, "x1" * 4000), (5001, "é" * 3000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_tokens", F.lit("clash"))
    got = sorted(map(tuple, token_counts.count_tokens(docs, path).collect()), key=str)
    library = Tokenizer.from_file(path)
    texts = [t or "" for _, t in rows]
    sizes = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got == sorted(((k, len(t.encode()), n) for (k, _), t, n in zip(rows, texts, sizes)), key=str)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_counts_do_not_depend_on_what_was_compiled_before(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    texts = ["some words, others", "others'll follow   some", ""]
    alone = [token_counts.TokenCounter(source).count([t])[0] for t in texts]
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 5)  # compiled anew each time
    counter = token_counts.TokenCounter(source)
    assert [counter.count(texts).tolist() for _ in range(3)] == [alone] * 3


def repetitive(r: random.Random) -> list[bytes]:
    """A made-up text of few different words with repeated stretches."""
    out: list[bytes] = []
    while r.random() < 0.8:
        out += [r.choice([b"a", b"b", b"c"][:r.choice([1, 2, 3])]) for _ in range(r.randrange(1, 9))] * r.randrange(1, 5)
    return out


def test_runs_equal_those_of_comparing_all_words():
    r = random.Random(2)
    for _ in range(150):
        texts, least = [repetitive(r) for _ in range(6)], r.choice([2, 5, 12])
        for text, found in zip(texts, periodic_runs.find_runs(texts, least)):
            numbers = np.array([w[0] for w in text], np.int64)
            assert found.tolist() == periodic_runs.runs_by_comparison(numbers, least).tolist()


def test_runs_are_the_same_when_words_arrive_one_by_one():
    r = random.Random(3)
    for _ in range(40):
        numbers, catcher = np.array([w[0] for w in repetitive(r)], np.int64), periodic_runs.SquareCatcher()
        for at in range(len(numbers)):
            catcher.append(numbers[at:at + 1])
            if r.random() < 0.2:
                assert catcher.runs(4).tolist() == periodic_runs.runs_by_comparison(numbers[:at + 1], 4).tolist()


def test_a_run_is_reported_and_collapsed(spark):
    cycle = "one two three " * 5
    rows = [(1, f"x {cycle}one y"), (1, f"x {cycle}one y"), (None, None), (3, ""), (4, "a " * 20_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("runs", F.lit("clash"))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(x) for x in got[1].runs] == [(1, 16, 3)] and bytes(got[1].collapsed) == b"x one two three y"
    assert got[None].runs == got[3].runs == [] and bytes(got[4].collapsed) == b"a"
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert report[1][1:6] == (1, 1, 16, 3, 5333) and report[3][1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_whitening_equals_an_eigendecomposition(spark):
    r = np.random.default_rng(4)
    x = r.integers(-900, 900, (300, 6)) * [50, 20, 9, 4, 2, 0] + 100_000  # the last direction is constant
    rows = spark.createDataFrame([(i % 290, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    got = whitening.whiten(rows.withColumn("n", F.lit("clash")), 8).toPandas()
    assert len(got) == 300 * 5 and got.identity_error.max() < 1e-9
    value, vector = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = (x - x.mean(axis=0)) @ vector[:, :0:-1] / np.sqrt(value[:0:-1])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 5)), np.abs(want), atol=1e-8)
    assert got.deviation[::5].tolist() == ((300 * x - x.sum(axis=0))**2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:5], value[:0:-1] / value.sum())


def test_whitening_of_few_equal_or_uneven_vectors(spark):
    white = lambda rows: whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), 8).collect()
    assert white([]) == white([(1, [5, 6])]) == white([(1, [5, 6]), (2, [5, 6])]) == white([(1, [])]) == []
    assert len(white([(1, [5, 6, 1]), (2, [5, 9]), (None, [5, 7, 1])])) == 6
