"""The corpus operators against brute-force versions, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import bpe, language_model, near_dedup, repeats, secrets, toxicity
from tabforge.llm.exact_dedup import exact_duplicates
from tabforge.llm.packing import pack
from tabforge.llm.preferences import preference_examples
from tabforge.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def made_texts(seed: int, n: int = 120) -> list[tuple[int, str | None]]:
    """Made-up texts: random words, shared passages, copies, empty and null ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé ") for _ in range(6)).strip() or "x" for _ in range(300)]
    shared = [" ".join(r.choices(words, k=150)) for _ in range(4)]
    texts: list = [" ".join(r.choices(words, k=r.randrange(0, 60))) + r.choice(["", *shared]) for _ in range(n)]
    return [*enumerate(texts + texts[:9] + texts[:3] + [None, "", "ab" * 900])]


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = made_texts(1)
    rows += rows[:2]  # fully repeated rows
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(got) == len(rows)
    text = dict(rows)
    for _, group in got.groupby(got.doc_id.map(lambda i: text[i] or "")):
        assert set(group.keep_id) == {group.doc_id.max()} and set(group.group_size) == {len(group)} and group.kept.sum() == 1
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_go_and_nothing_else(spark):
    rows = made_texts(2)
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for (key, _), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(got[key].kept) == bytes(np.frombuffer(d, np.uint8)[~gone])


def test_a_passage_in_many_surroundings_is_not_held_by_one_task(spark, monkeypatch):
    # Made-up texts around one passage.
    r, search = random.Random(11), repeats.repeated_starts
    noise = lambda n: "".join(r.choices("abcdefgh", k=n))
    passage = noise(450)
    rows = [(i, noise(300) + passage + noise(300)) for i in range(700)]

    def bounded(data, begin, end):
        assert len(data) < 200_000, "a task holds too many pieces"
        return search(data, begin, end)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    data = [t.encode() for _, t in rows]
    seen = Counter(hash(d[i:i + 400]) for d in data for i in range(len(d) - 399))
    got = {x.doc_id: x for x in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for (key, _), d in zip(rows, data):
        again = [i for i in range(len(d) - 399) if seen[hash(d[i:i + 400])] > 1]
        assert bytes(got[key].kept) == d[:again[0]] + d[again[-1] + 400:]


def test_joined_halves_have_the_ids_of_the_whole(tokenizer_path):
    from tokenizers import Tokenizer

    source, r = bpe.read_tokenizer(tokenizer_path), random.Random(3)
    whole, encoder = Tokenizer.from_str(source), bpe.WordEncoder(source)
    parts = [*"abC \n'!1é̈İ 漢", "<|endoftext|>", "the ", "'ve", "\x1c"]
    for _ in range(400):
        text = "".join(r.choices(parts, k=r.randrange(100)))
        ids, _ = bpe.encode_texts(encoder, [text.encode()], leaf_bytes=r.choice([1, 5, 40]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark, tokenizer_path):
    rows = made_texts(4)
    docs = spark.createDataFrame(rows, DOCS)
    pieces = pack(docs, tokenizer_path).toPandas().sort_values(["doc_id", "start"])
    for row in bpe.encode(docs, tokenizer_path).collect():
        own = pieces[pieces.doc_id == row.doc_id]
        assert np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist() == [*row.ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(g.offset.tolist() == [0, *g.length.cumsum()[:-1]] and g.length.sum() <= 2048 for _, g in placed)


def test_near_duplicates_are_found_through_others(spark):
    r = random.Random(5)
    base = [f"w{r.randrange(10**6)}" for _ in range(200)]
    near, further = [*base[:192], *"abcdefgh"], [*"stuvwxyz", *base[8:192], *"abcdefgh"]
    rows = [(i, " ".join(w)) for i, w in enumerate([base, near, further, base, [f"v{r.randrange(10**6)}" for _ in range(200)]])]
    got = {x.doc_id: x for x in near_dedup.near_duplicate_classes(spark.createDataFrame([*rows, (8, None), (9, "")], DOCS)).collect()}
    assert [got[i].class_id for i in (0, 1, 2, 3, 4, 8, 9)] == [0, 0, 0, 0, 4, 8, 8]
    assert [i for i in got if got[i].kept] and got[0].kept and not got[3].kept


def test_near_copies_of_a_text_with_many_copies_are_found(spark):
    r = random.Random(12)
    words = lambda: [f"w{r.randrange(10**6)}" for _ in range(100)]
    hot = words()
    rows = [(i, " ".join(hot)) for i in range(40)] + [(40, " ".join([*hot[:50], "other", *hot[51:]]))]
    rows += [(i, " ".join(words())) for i in range(41, 61)]
    got = {x.doc_id: x.class_id for x in near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] == (0 if i <= 40 else i) for i in got)


def test_search_equals_all_products(spark):
    x = np.random.default_rng(6).integers(-40, 40, (700, 8)).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    got = top_inner_products(rows, rows.filter("vec_id % 50 = 0"), 5).toPandas().sort_values(["query_id", "rank"])
    for q, group in got.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(700), -(x @ x[q]))) if i != q][:5]
        assert group.vec_id.tolist() == order and group.score.tolist() == (x @ x[q])[order].tolist()


def test_shared_turns_are_rendered_once(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Why?"), ("assistant", "So."), ("assistant", None)
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, good], [good])]
    schema = "pair_id long, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>"
    got = {r.pair_id: r for r in preference_examples(spark.createDataFrame(pairs, schema)).collect()}
    assert got[1].prompt == "<|user|>\nWhy?<|end|>\n" and [got[i].shared_turns for i in (1, 2, 3, 4)] == [1, 1, 0, 0]
    begin, end = got[1].chosen_loss[0]
    assert got[1].chosen[begin:end] == "So.<|end|>\n" and got[2].chosen == "" and got[3].rejected_loss == []


def test_toxicity_is_learned_from_labels(spark):
    # Made-up texts; one word marks the toxic ones.
    r = random.Random(7)
    rows = [(i, " ".join(r.choices("all of this is plain talk".split(), k=20)) + (" scum" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None)], DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    got = {x.doc_id: x.toxic for x in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(400, 600)) and not got[1000]


def test_learned_secrets_are_added_to_those_of_the_patterns(spark):
    # Made-up credentials.
    r = random.Random(8)
    key = lambda chars="0123456789abcdef": "".join(r.choice(chars) for _ in range(40))
    rows = [(i, f"use token = {key()} or card 4{r.randrange(10**14, 10**15)} now") for i in range(300)]
    rows += [(900, f"use bearer {key('0123456789ABCDEF')} now"), (901, None), (902, "secret: token: abcdef")]
    got = {x.doc_id: x.secrets for x in secrets.find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert [s.kind for s in got[0]] == ["assign", "hex"] and [s.kind for s in got[900]] == ["learned"]
    assert got[901] == [] and got[902] == []
    clean = {x.doc_id: x.text for x in secrets.redact_secrets(spark.createDataFrame(rows[:1], DOCS)).collect()}
    assert clean[0].startswith("use [secret] or card 4")


def test_scores_are_probabilities_that_know_the_corpus(spark):
    rows = made_texts(9)
    got = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 1).toPandas()
    seen = Counter(w for i, t in rows if i % 5 != 1 for w in language_model.tokens((t or "").encode()))
    n, v = sum(seen.values()), len(seen)
    for row in got.itertuples():
        found = [seen[w] for w in language_model.tokens((dict(rows)[row.doc_id] or "").encode())]
        assert row.base_score == pytest.approx(sum(np.log10((c + 0.5) / (n + 0.5 * (v + 1))) for c in found))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(c > 0 for c in found), n) and row.score < 0
    held = got[got.held_out]
    assert held.score.sum() / np.log10(2) > -4 * sum(len((dict(rows)[i] or "").encode()) + 1 for i in held.doc_id)


def test_word_context_beats_word_frequencies_on_held_out_texts(spark):
    # Made-up texts in which each word mostly decides the next one.
    r, n = random.Random(10), 200
    rows = []
    for i in range(400):
        at, row = r.randrange(n), []
        for _ in range(60):
            row.append(f"w{at}")
            at = (at * 7 + 3) % n if r.random() < 0.9 else r.randrange(n)
        rows.append((i, " ".join(row)))
    got = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 1).toPandas()
    held = got[got.held_out]
    assert held.score.sum() > 0.6 * held.base_score.sum()


def test_mixers_learn_from_every_bit_of_the_training_texts(spark, monkeypatch):
    r, learned, whole = random.Random(11), [], language_model.Mixer.of
    # Made-up texts of far more words than a small sample would hold; some words occur once and are spelled.
    rows = [(i, " ".join([f"w{r.randrange(300)}" for _ in range(400)] + [f"once{i}"])) for i in range(300)]
    monkeypatch.setattr(language_model.Mixer, "of", lambda counts, learners: learned.append((counts, learners)) or whole(counts, learners))
    language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 5 == 1)
    assert len(learned) == 2
    for counts, learners in learned:
        # Every context has counted each bit once.
        assert sum(int(m.bits.sum()) for m in learners) == sum(x.sum(dtype=np.int64) for x in language_model.zeros_and_ones(counts[0])) > 0


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, None)], DOCS)
    got = language_model.score_texts(docs, F.lit(True)).toPandas()
    assert sorted(got.n_tokens) == [1, 3] and (got.n_known == 0).all() and np.isfinite(got.score).all()
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
