"""Packing of tokenized documents into training windows.

Documents longer than a window are first cut into full windows.  What remains
of each is packed best-fit decreasing: the longest piece first, each into the
open window with the least room that still holds it.  A segment tree over the
possible amounts of room finds that window in ten steps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.byte_pairs import TextEncoder, default_vocabulary, read_tokens, share_vocabulary
from kerbside.llm.tables import read_table
from kerbside.llm.words import find_words, word_encoder

WINDOW = 1024
#: Id that ends every document.
END_OF_DOCUMENT = 0
#: Documents whose last pieces are packed together; bounds a task's memory.
BLOCK = 20_000
PIECES = "doc_id {id}, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Open windows by the room they have left; finds the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest window with ``length`` free."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """Window number and offset of each piece; no length exceeds ``window``."""
    tree, windows = RoomTree(window), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = window, windows
            windows += 1
        room, number = found
        places[i] = number, window - room
        if room > lengths[i]:
            tree.add(room - lengths[i], number)
    return places


@lru_cache(maxsize=1)
def _encoder(vocabulary_json: str) -> TextEncoder:
    """The vocabulary's compiled encoder; byte-level ids are ranks from 0 on."""
    vocabulary, _, special = read_tokens(vocabulary_json)
    word_ids = word_encoder(vocabulary)

    def encode(text: str) -> bytes:
        ids = [i for word in find_words(text) for i in word_ids(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    return TextEncoder(encode, special)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Tokenize every text, end it with id 0 and place all ids in windows.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``
    (ids of the whole document), ``sequence_id`` and ``offset``.  Null and
    empty texts give one piece holding the end mark; repeated rows and null
    ids are packed like others; an empty table gives no rows.  Every task packs
    the documents it reads, so nothing is shuffled.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    size = 4 * window
    mark = struct.pack("<I", END_OF_DOCUMENT)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(shared.value).encode
        sequence = TaskContext.get().partitionId() << 36
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        ends: list[tuple] = []

        def packed_ends() -> pd.DataFrame:
            nonlocal sequence
            places = best_fit_decreasing([len(e[2]) // 4 for e in ends], window)
            rows = [(*e, sequence + number, offset) for e, (number, offset) in zip(ends, places)]
            sequence += 1 + max((number for number, _ in places), default=-1)
            ends.clear()
            return pd.DataFrame(rows, columns=names)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = encode(text) + mark
                tokens, full = len(ids) // 4, len(ids) - len(ids) % size
                for at in range(0, full, size):
                    rows.append((doc_id, at // 4, ids[at:at + size], tokens, sequence, 0))
                    sequence += 1
                if full < len(ids):
                    ends.append((doc_id, full // 4, ids[full:], tokens))
            yield pd.DataFrame(rows, columns=names)
            if len(ends) >= BLOCK:
                yield packed_ends()
        yield packed_ends()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(pack, PIECES.format(id=id_type))


def packed_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document; see ``pack_documents``."""
    return piece_digests(pack_documents(read_table(spark, base_dir, "documents"), vocabulary or default_vocabulary()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids instead of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
