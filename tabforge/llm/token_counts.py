"""Token counts of whole texts from a tokenizer compiled to finite-state transducers.

A byte-level BPE tokenizer cuts a text into pieces and merges the bytes of each
piece. Both steps are compiled to deterministic transducers:

* The *splitter* reads character classes and marks where pieces begin. It has a
  dozen states, so a stretch of text acts on it as a small map from the state
  before the stretch to the state after it. The text is cut into equal chunks,
  the maps of all chunks are found side by side, and a parallel prefix scan that
  composes them gives the state in which each chunk begins.
* The *merger* reads the bytes of a piece. Its transitions carry the number of
  tokens by which the byte changes the count. A state holds, for each place where
  a token could still be open, the token before it. Transitions are compiled when
  a text first needs them and kept by the Python worker.

No token is ever written out: a text's count is the sum over its transitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import words
from tabforge.llm.bpe import read_tokenizer
from tabforge.llm.common import documents, tokenizer_folder
from tabforge.llm.words import text_slices, worker_memo
from tabforge.shipping import ship_by_value

for module in (__name__, words.__name__):
    ship_by_value(module)

#: Characters that one chunk map covers.
CHUNK = 256
#: A worker's merger is compiled anew beyond this many transitions.
MOST_TRANSITIONS = 1_000_000
#: Fewer pieces than this are followed one by one, more of them side by side.
FEW_PIECES = 24
#: Lone surrogates, which no text holds, stand for the end of a text and for a special token.
END, SPECIAL = "\ud800", "\ud801"

# Classes of characters. The letters of "'s", "'re" and the like have classes of their own.
MARK, SPACE, BLANK, OTHER, QUOTE, DIGIT, LETTER, SHORT, R_OR_V, L, E = range(11)
UNKNOWN = 255
LETTERS = (LETTER, SHORT, R_OR_V, L, E)
# States, named for what was read last. A piece is closed in FRESH; AFTER_* follow a quote that begins a piece.
(FRESH, IN_LETTERS, IN_DIGITS, IN_OTHER, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK,
 AFTER_QUOTE, AFTER_RV, AFTER_L) = range(11)
# What a transition marks: a piece begins at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _splitter() -> tuple[bytes, bytes]:
    """Next state and marks for each class and state, at 11 times the class plus the state."""
    then, marks = bytearray(256), bytearray(256)

    def begin(kind: int) -> int:
        """The state after a character that begins a piece."""
        return {MARK: FRESH, SPACE: ONE_SPACE, BLANK: ONE_BLANK, OTHER: IN_OTHER, QUOTE: AFTER_QUOTE,
                DIGIT: IN_DIGITS}.get(kind, IN_LETTERS)

    def step(state: int, kind: int) -> tuple[int, int]:
        white, more = kind in (SPACE, BLANK), state in (MORE_SPACE, MORE_BLANK)
        if state == FRESH or kind == MARK and state not in (AFTER_RV, AFTER_L):
            return begin(kind), HERE
        if state in (ONE_SPACE, ONE_BLANK) or more:
            if white:  # white space stays together ...
                return (MORE_SPACE if kind == SPACE else MORE_BLANK), 0
            last = BEFORE if more else 0  # ... but for its last character, if something follows
            if state in (ONE_SPACE, MORE_SPACE):  # a space belongs to what follows it
                return (IN_OTHER if kind == QUOTE else begin(kind)), last
            return begin(kind), last | HERE
        if state == AFTER_QUOTE:
            if kind in (SHORT, R_OR_V, L):
                return {SHORT: FRESH, R_OR_V: AFTER_RV, L: AFTER_L}[kind], 0
            state = IN_OTHER
        if state in (AFTER_RV, AFTER_L):
            if kind == (E if state == AFTER_RV else L):
                return FRESH, 0
            after, mark = step(IN_LETTERS, kind)  # no short form after all: the letter begins a piece
            return after, mark | BEFORE
        same = {IN_LETTERS: LETTERS, IN_DIGITS: (DIGIT,), IN_OTHER: (OTHER, QUOTE)}[state]
        return (state, 0) if kind in same else (begin(kind), HERE)

    for kind in range(11):
        for state in range(11):
            then[11 * kind + state], marks[11 * kind + state] = step(state, kind)
    return bytes(then), bytes(marks)


THEN, MARKS = _splitter()


class Classes:
    """The class of each character, learned from how the tokenizer's own splitter treats it."""

    def __init__(self, split):
        self.split, self.known = split, np.full(0x110000, UNKNOWN, np.uint8)
        for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", SHORT), ("rv", R_OR_V), ("l", L), ("e", E)):
            self.known[[ord(c) for c in letters]] = kind
        self.known[[ord(END), ord(SPECIAL)]] = MARK

    def of(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.known[codes]
        if kinds.max(initial=0) == UNKNOWN:
            self._learn(np.unique(codes[kinds == UNKNOWN]))
            kinds = self.known[codes]
        return kinds

    def _learn(self, codes: np.ndarray) -> None:
        self.known[codes] = BLANK
        for sample, kind in (("!", OTHER), ("1", DIGIT), ("a", LETTER)):
            # Each character stands behind a sample of the class, and joins it if it is of the same.
            begins = np.zeros(3 * len(codes), bool)
            begins[[at for _, (at, _) in self.split("".join(f"\n{sample}{chr(c)}" for c in codes))]] = True
            self.known[codes[~begins[2::3]]] = kind


def _look_up(table: bytes, kinds: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.frombuffer((kinds * np.uint8(11) + states).tobytes().translate(table), np.uint8).reshape(states.shape)


def chunk_maps(kinds: np.ndarray) -> np.ndarray:
    """For each column of classes, the state that it leads to from each state."""
    state = np.repeat(np.arange(11, dtype=np.uint8)[:, None], kinds.shape[1], axis=1)
    for row in kinds:
        state = _look_up(THEN, row, state)
    return state


def scan_maps(maps: np.ndarray) -> np.ndarray:
    """The map of everything up to and including each chunk, in a logarithmic number of rounds."""
    done, reach = maps.copy(), 1
    while reach < done.shape[1]:
        done[:, reach:] = np.take_along_axis(done[:, reach:], done[:, :-reach], axis=0)
        reach *= 2
    return done


def piece_begins(kinds: np.ndarray) -> np.ndarray:
    """Positions at which the pieces of a row of characters begin."""
    n = len(kinds)
    chunks = np.full((-(-n // CHUNK), CHUNK), MARK, np.uint8)
    chunks.reshape(-1)[:n] = kinds
    rows = np.ascontiguousarray(chunks.T)
    state = np.full(len(chunks), FRESH, np.uint8)
    state[1:] = scan_maps(chunk_maps(rows))[FRESH, :-1]
    marks = np.empty_like(rows)
    for i, row in enumerate(rows):
        marks[i], state = _look_up(MARKS, row, state), _look_up(THEN, row, state)
    marks = marks.T.reshape(-1)[:n]
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


class Merger:
    """The transducer from bytes of a piece to changes of its token count."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        alphabet = sorted(tokenizer.pre_tokenizer.alphabet())
        # Printable Latin-1 characters stand for their own byte, the others follow in order.
        own = {ord(c): c for c in alphabet if ord(c) < 256}
        spare = iter(c for c in alphabet if ord(c) >= 256)
        self.letters = [own.get(b) or next(spare) for b in range(256)]
        number = {c: b for b, c in enumerate(self.letters)}
        added = set(tokenizer.get_added_tokens_decoder())
        self.text, self.child, self.token = {}, {}, {}
        for text, token in tokenizer.get_vocab().items():
            if token in added:
                continue
            self.text[token], node = text, 0
            for c in text:
                node = self.child.setdefault((node, number[c]), len(self.child) + 1)
            self.token[node] = token
        self.inner = {node for node, _ in self.child}
        self.fits: dict[tuple, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states = {((0, -1, 0),): 0}
        self.open = [((0, -1, 0),)]
        self.size, self.near = 0, {}
        self.keys, self.values = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        bits = int(len(self.keys)).bit_length() - 1
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Keep new transitions in a hash table with open addressing."""
        self.size += len(keys)
        if self.size * 2 > len(self.keys):
            old = self.keys >= 0
            keys, values = np.concatenate([keys, self.keys[old]]), np.concatenate([values, self.values[old]])
            size = 1 << int(4 * self.size).bit_length()
            self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys  # one of those that met on a free slot
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], at[~placed] + 1 & len(self.keys) - 1

    def _follows(self, before: int, token: int) -> bool:
        """Whether the tokenizer leaves these two tokens as they are when they meet."""
        pair = before, token
        if pair not in self.fits:
            text = (self.text[before] if before >= 0 else "") + self.text[token]
            self.fits[pair] = [t.id for t in self.model.tokenize(text)] == [t for t in pair if t >= 0]
        return self.fits[pair]

    def compile(self, key: int) -> int:
        """The transition of a state (upper bits) on a byte (lower 8 bits): next state and change of count."""
        grown, last, count = [], None, 0
        for node, before, tokens in self.open[key >> 8]:
            node = self.child.get((node, key & 255))
            if node is None:
                continue
            token = self.token.get(node)
            if token is not None and last is None and self._follows(before, token):
                last, count = token, tokens + 1
            if node in self.inner:
                grown.append((node, before, tokens))
        # Counts are kept relative to the text read so far, so that equal futures share a state.
        open_ = (*((node, before, tokens - count) for node, before, tokens in grown), (0, last, 0))
        state = self.states.setdefault(open_, len(self.open))
        if state == len(self.open):
            self.open.append(open_)
        return state << 8 | count + 128

    def step(self, keys: np.ndarray) -> np.ndarray:
        """Next states and changes of count, packed as in :meth:`compile`."""
        at = self._slots(keys)
        found, out = self.keys[at], self.values[at]
        open_ = np.flatnonzero(found != keys)
        while len(open_):
            if (missing := open_[found[open_] < 0]).size:
                new = np.unique(keys[missing])
                self._put(new, np.array([self.compile(key) for key in new.tolist()], np.int64))
                out[open_] = self.step(keys[open_])
                return out
            at[open_] = at[open_] + 1 & len(self.keys) - 1
            found[open_], out[open_] = self.keys[at[open_]], self.values[at[open_]]
            open_ = open_[found[open_] != keys[open_]]
        return out

    def count(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece ``data[begin:begin + size]``."""
        order = np.argsort(-size, kind="stable")
        begin, longest = begin[order], size[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        shorter, k = -longest, 0
        while (active := int(np.searchsorted(shorter, -k))) > FEW_PIECES:
            found = self.step(state[:active] << 8 | data[begin[:active] + k])
            state[:active] = found >> 8
            total[:active] += (found & 255) - 128
            k += 1
        for i in range(active):
            total[i] += self._count_on(int(state[i]), data[begin[i] + k:begin[i] + longest[i]].tobytes())
        out = np.empty_like(total)
        out[order] = total
        return out

    def _count_on(self, state: int, rest: bytes) -> int:
        memo, total = self.near, 0
        for byte in rest:
            key = state << 8 | byte
            found = memo.get(key)
            if found is None:
                found = memo[key] = int(self.step(np.array([key], np.int64))[0])
            state, total = found >> 8, total + (found & 255) - 128
        return total


class TokenCounter:
    """Counts the tokens of texts in bulk."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.classes, self.merger = Classes(tokenizer.pre_tokenizer.pre_tokenize_str), Merger(tokenizer)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> TokenCounter:
        memo = worker_memo("tabforge_worker_token_counts")
        if memo.get("source") != tokenizer_json:
            memo.update(source=tokenizer_json, counter=cls(tokenizer_json))
        return memo["counter"]

    def count(self, texts: list[str]) -> np.ndarray:
        if self.merger.size > MOST_TRANSITIONS:
            self.merger.forget()
        whole = END.join(texts) + END
        for text in self.special:
            whole = whole.replace(text, SPECIAL)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        data = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8)
        at = np.flatnonzero(data & 0xC0 != 0x80)  # where each character begins
        first = piece_begins(self.classes.of(codes))
        begin, mark = at[first], codes[first]
        size = np.diff(begin, append=len(data))
        plain = (mark != ord(END)) & (mark != ord(SPECIAL))
        tokens = (mark == ord(SPECIAL)).astype(np.int64)
        tokens[plain] = self.merger.count(data, begin[plain], size[plain])
        ends = np.flatnonzero(mark == ord(END))
        return np.diff(np.cumsum(tokens)[ends], prepend=0)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Counts are those of the tokenizer for the whole text without added special
    tokens; a special token's string inside a text counts as one token. The
    tokenizer is a byte-level BPE one that splits texts by the usual pattern of
    letters, digits, other characters, white space and short forms. A null text
    counts as empty and has no tokens. Repeated rows and ids need no care: each
    row is on its own. An empty table gives an empty result.
    """
    source = read_tokenizer(tokenizer_path)

    def run(batches):
        counter = TokenCounter.of_worker(source)
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                texts = batch["text"][first:last]
                yield pa.record_batch([
                    batch["doc_id"][first:last],
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(counter.count(texts.to_pylist())),
                ], names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


#: Tokens that a document may have before it counts as over the limit.
TOKEN_LIMIT = 512


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a short training sequence."""
    counts = count_tokens(documents(spark, folder), f"{tokenizer_folder()}/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
