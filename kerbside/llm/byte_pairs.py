"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

The automaton reads tokens.  Its states are the last token read, its arcs the
tokens that may follow in a correct encoding.  It starts with one state per
byte and every arc allowed; each merge rule ``a b -> c``, in order of rank,
then adds a gadget:

* a state ``c`` that copies the outgoing arcs of ``b``,
* an arc ``c`` out of every state that has an arc ``a``,
* and the arc ``b`` leaves state ``a``, since that pair is now written ``c``.

A state therefore differs from the one it was copied from by a few removed
arcs only, so the table keeps the origin of each state and arc and the rank at
which it was copied, and rows of the automaton are unfolded when a text needs
them.  Every string has exactly one accepted path, which a single pass over its
bytes finds.  Decoding walks the same arcs and emits their labels.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import read_table
from kerbside.llm.words import SETTLED, find_words
from kerbside.session import ship_package

#: Texts between spaces, and words within such as hold several, whose ids a Python worker keeps; twice as many at most.
KEPT_CHUNKS = 350_000
KEPT_WORDS = 50_000
#: The longest text that is kept.
KEPT_LENGTH = 64
#: Unfolded arcs kept per Python worker.
CACHED_ARCS = 500_000
NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary file writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _SpaceRun(Exception):
    """A space next to other white space: the text must be split by pattern."""


class Automaton:
    """The tokenization automaton of one vocabulary file.

    ``vocabulary`` maps tokens as bytes to ids, ``merges`` lists the pairs of
    tokens in order of rank, ``special`` maps strings that are one token
    wherever they occur.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        size = max([*vocabulary.values(), *special.values()], default=-1) + 1
        self.labels = [b""] * size
        self.longest = max(map(len, vocabulary), default=1)
        for token, i in vocabulary.items():
            self.labels[i] = token
        for text, i in special.items():
            self.labels[i] = text.encode()
        #: Transition table over bytes: a byte leads to the token read so far, or -1, and the table after it.
        self.table: dict[int, tuple[int, dict]] = {}
        for token, i in vocabulary.items():
            table = self.table
            for byte in token[:-1]:
                table = table.setdefault(byte, (-1, {}))[1]
            table[token[-1]] = i, table[token[-1]][1] if token[-1] in table else {}
        # the gadgets: when a token was made, and the tokens whose arcs it copied
        self.made = [-1] * size
        self.left = list(range(size))
        self.right = list(range(size))
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.cut[left, right] = rank
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = rank, left, right
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words = _Kept(self.pack_word, KEPT_WORDS)

    def _follows(self, state: int, token: int) -> bool:
        """Whether the arc ``token`` leaves ``state`` (-1: the start) in the finished automaton."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            # a token can open a path only if its own bytes merge to it
            known = self.made[token] >= 0 or len(self.labels[token]) == 1 if state < 0 else self._unfold(state, token)
            self.arcs[state, token] = known
        return known

    def _unfold(self, state: int, token: int) -> bool:
        """Go back through the copies an arc came from; it is missing if any was cut before it was copied."""
        before = NEVER
        while True:
            if self.cut.get((state, token), NEVER) < before:
                return False
            a, b = self.made[state], self.made[token]
            if a < 0 and b < 0:
                return True
            if a > b:
                # the state copied its arcs as they were before its own rule cut one
                before, state = a, self.right[state]
            else:
                # the arc was added where its left part still led after the cut, so of equal pairs the first merges
                before, token = b + 1, self.left[token]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of the one accepted path through ``word``.

        Takes the longest arc at each place and steps back where the automaton
        has none.  A prefix has one correct encoding, so a place left once never
        leads on and the search stays linear.
        """
        size, arcs = len(word), self.arcs
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        state, at = -1, 0
        while at < size:
            table, end, longest = self.table, at, at
            for byte in word[at:at + self.longest]:
                step = table.get(byte)
                if step is None:
                    break
                end += 1
                if step[0] >= 0:
                    token, longest = step[0], end
                table = step[1]
            if dead and longest in dead or not (arcs.get((state, token)) or self._follows(state, token)):
                while not (found := self._shorter(word, at, longest, state, dead)):
                    dead.add(at)
                    path.pop()
                    longest, at = at, starts.pop()
                    state = path[-1] if path else -1
                token, longest = found
            path.append(token)
            starts.append(at)
            state, at = token, longest
        return path

    def _shorter(self, word: bytes, at: int, limit: int, state: int, dead: set[int]) -> tuple[int, int] | None:
        """The longest arc from ``at`` that ends before ``limit`` at a place not left yet."""
        table, ends = self.table, []
        for end in range(at + 1, limit):
            token, table = table[word[end - 1]]
            if token >= 0 and end not in dead:
                ends.append((token, end))
        return next(((token, end) for token, end in reversed(ends) if self._follows(state, token)), None)

    def pack_word(self, word: str) -> bytes:
        path = self.encode_word(word.encode("utf-8", "replace"))
        return struct.pack(f"<{len(path)}I", *path)

    def encode_plain(self, text: str) -> bytes:
        """Packed ids of a text in which no special token is looked for."""
        words = self.words
        return b"".join([words[w] for w in find_words(text)])

    def decode(self, ids: bytes) -> str:
        """The text whose ids these are; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Kept(dict):
    """Results of ``encode`` by text, the latest ``size`` or more of them."""

    def __init__(self, encode: Callable[[str], bytes], size: int):
        self.encode = encode
        self.size = size
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            packed = self.encode(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = packed
        return packed


class TextEncoder:
    """Encodes texts piece by piece and keeps the pieces' ids.

    ``encode_plain`` gives the packed ids of a text without special tokens,
    ``pack_word`` those of a single word, for which it defaults to the same;
    ``special`` maps the strings that are one token wherever they occur.  A
    single space always opens a word, so the text between two of them encodes
    alike wherever it stands.  Where white space runs on, the text is encoded as
    a whole.
    """

    def __init__(self, encode_plain: Callable[[str], bytes], special: dict[str, int], pack_word: Callable[[str], bytes] | None = None):
        self.encode_plain = encode_plain
        self.pack_word = pack_word or encode_plain
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.chunks = _Kept(self._after_space, KEPT_CHUNKS)

    def _after_space(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise _SpaceRun
        one_word = chunk.isalpha() and max(chunk) < SETTLED
        return self.pack_word(" " + chunk) if one_word else self.encode_plain(" " + chunk)

    def _between_specials(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.encode_plain(first) + b"".join(map(self.chunks.__getitem__, rest))
        except _SpaceRun:
            return self.encode_plain(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.specials and self.specials.search(text):
            return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self._between_specials(part)
                            for part in self.specials.split(text))
        return self._between_specials(text)


def read_tokens(vocabulary_json: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Tokens as bytes, merges by rank and special tokens of a byte-level ``tokenizer.json``."""
    spec = json.loads(vocabulary_json)
    symbols = byte_symbols()
    raw = lambda token: bytes(symbols[c] for c in token)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return vocabulary, [(raw(a), raw(b)) for a, b in pairs], special


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The vocabulary file as text, read through Spark and so from any store it knows."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=1)
def coder(vocabulary_json: str) -> tuple[TextEncoder, Automaton]:
    """Encoder and automaton of a vocabulary, compiled once per Python worker."""
    automaton = Automaton(*read_tokens(vocabulary_json))
    return TextEncoder(automaton.encode_plain, automaton.special, automaton.pack_word), automaton


def share_vocabulary(spark: SparkSession, path: str):
    """Broadcast a vocabulary file; its size does not depend on the corpus."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_vocabulary(spark, path))


def encode_column(text: Column, shared) -> Column:
    """Ids of each text as packed little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(coder(shared.value)[0].encode, texts)), dtype=object)

    return encoded(text)


def decode_column(ids: Column, shared) -> Column:
    """The text of packed ids."""

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return pd.Series([coder(shared.value)[1].decode(i or b"") for i in packed], dtype=object)

    return decoded(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, ``ids`` (packed little-endian unsigned 32-bit) and
    ``decoded``, one row per document.  Null and empty texts have no ids and
    decode to the empty text; repeated rows and null ids stay; an empty table
    gives no rows.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    encoded = docs.select("doc_id", encode_column(F.col("text"), shared).alias("ids"))
    return encoded.select("doc_id", "ids", decode_column(F.col("ids"), shared).alias("decoded"))


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digests of every document's ids and decoded text.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable ``TOKENIZER_DIR``.
    """
    coded = encode_documents(read_table(spark, base_dir, "documents"), vocabulary or default_vocabulary())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
