"""Byte-pair encoding and decoding of whole texts by tree concatenation.

A long text is halved until its parts are short, wherever the cut falls, also
inside a word. The parts are encoded side by side. Going back up the tree, a
window around each join is encoded again and grown until its outermost words
have the ids that both sides had for them; then everything outside the window
is right as it stands. The ids are those of the tokenizer for the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.common import documents, tokenizer_folder
from tabforge.llm.words import WordEncoder, text_slices
from tabforge.shipping import ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Texts of more bytes are cut in halves.
LEAF_BYTES = 16_384


def _leaves(text: bytes, leaf_bytes: int) -> list[bytes]:
    """The parts of ``text`` from left to right, a power of two of them."""
    parts = [text]
    while max(map(len, parts)) > leaf_bytes:
        halves = []
        for part in parts:
            cut = len(part) // 2
            while cut < len(part) and part[cut] & 0xC0 == 0x80:  # inside a character
                cut += 1
            halves += [part[:cut], part[cut:]]
        if max(map(len, halves)) == max(map(len, parts)):  # a single character is left
            break
        parts = halves
    return parts


class _Part:
    """Encoded text: its words with their numbers, and whether white space bounds it."""

    def __init__(self, text: bytes, words_: list[bytes], numbers: np.ndarray):
        self.words, self.numbers = words_, numbers
        self.empty = not text
        self.open_left, self.open_right = not text[:1].isspace(), not text[-1:].isspace()

    def join(self, right: _Part, encoder: WordEncoder) -> _Part:
        if self.empty or right.empty:
            return right if self.empty else self
        n, cut_word = 1, bool(self.words and right.words) and self.open_right and right.open_left
        while cut_word:
            a, b = self.words[-n:], right.words[:n]
            window = [*a[:-1], a[-1] + b[0], *b[1:]]
            numbers = encoder.number(window)
            first = len(a) == len(self.words) or numbers[0] == self.numbers[-n]
            last = len(b) == len(right.words) or numbers[-1] == right.numbers[n - 1]
            if first and last:
                self.words[-len(a):] = window
                self.numbers = np.concatenate([self.numbers[:-len(a)], numbers])
                right.words, right.numbers = right.words[len(b):], right.numbers[len(b):]
                break
            n *= 2
        self.words += right.words
        self.numbers = np.concatenate([self.numbers, right.numbers])
        self.open_right = right.open_right
        return self


def encode_texts(encoder: WordEncoder, texts: list[bytes], leaf_bytes: int = LEAF_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids begin."""
    leaves = [_leaves(t, leaf_bytes) for t in texts]
    numbers, size = encoder.read([part for parts in leaves for part in parts])
    found = iter(np.split(numbers, np.cumsum(size)[:-1]))
    out = []
    for parts in leaves:
        if len(parts) == 1:
            out.append(next(found))
            continue
        row = [_Part(part, part.split(), next(found)) for part in parts]
        while len(row) > 1:
            row = [a.join(b, encoder) for a, b in zip(row[::2], row[1::2])]
        out.append(row[0].numbers)
    ids, size = encoder.ids(np.concatenate([*out, np.empty(0, np.int64)]))
    ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, out)])]
    return ids, ends


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_path: str, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document.

    ``ids`` are those of the tokenizer for the whole text without added special
    tokens; ``decoded`` is its text for these ids. A null text counts as empty
    and has no ids. Ids, repeated rows and ties need no care: each row is on its
    own. An empty table gives an empty result.
    """
    source = read_tokenizer(tokenizer_path)

    def run(batches):
        encoder = WordEncoder.of_worker(source)
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                encoder.make_room()
                texts = batch["text"][first:last].cast(pa.binary()).to_pylist()
                ids, ends = encode_texts(encoder, texts, leaf_bytes)
                lists = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([
                    batch["doc_id"][first:last],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(encoder.tokenizer.decode_batch(lists, skip_special_tokens=False), pa.string()),
                ], names=["doc_id", "ids", "decoded"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoded_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return encode(documents(spark, folder), f"{tokenizer_folder()}/word_bpe_49k.json").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
