"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows. The rest, one
piece per document, is placed by best-fit decreasing: pieces in order of falling
length each go to the open window with the least room that still holds them, and
a segment tree over remaining room finds that window. Pieces are packed in groups
of bounded size, so windows never span tasks and memory follows the group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textbytes import IS_WORD, LOWER, RangeHasher, byte_codes, runs, slices, spread
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

PIECE_SCHEMA = "doc_id long, copy long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
# Marks that never join a neighbouring letter in one token; quotes and <|> may.
MARK = np.zeros(256, bool)
MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


class BatchTokenizer:
    """Token ids of whole texts, tokenising each distinct word of a worker once.

    For tokenizers that drop white space and never join letters with the marks
    above. Texts are split there, pieces are hashed, and only pieces not met
    before go through the tokenizer.
    """

    def __init__(self, path: str, remember: int = 2_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.remember = Tokenizer.from_file(path), remember
        self.lower, self.exact = byte_codes(6)[LOWER], byte_codes(7)
        self.ranges = RangeHasher(6)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start, self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, _ = runs(IS_WORD[data], offsets)
        letter = LETTER[data]
        # Letters of the Latin-1 range take two bytes, the first of them C3.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        mark = MARK[data]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & LETTER[data[1:]])) + 1
        marks = np.zeros((2, len(data) + 1), bool)
        marks[0, starts] = marks[1, ends] = marks[:, cuts] = True
        return np.flatnonzero(marks[0]), np.flatnonzero(marks[1])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and where each text's ids start."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends = self._pieces(data, offsets)
        # Special tokens match exactly, so texts that may hold them keep their case.
        codes = self.exact if b"<|" in data.tobytes() else self.lower
        back, pieces = pd.factorize(self.ranges(codes[data], starts, ends))
        at = np.empty(len(pieces), np.int64)
        at[back[::-1]] = np.arange(len(back) - 1, -1, -1)
        entry = np.searchsorted(self.known, pieces)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[entry] != pieces) if len(self.known) else np.arange(len(pieces))
        if len(new):
            if len(self.known) > self.remember:
                self._forget()
                new = np.arange(len(pieces))
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            start = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))])
            known = np.concatenate([self.known, pieces[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.start, self.size = np.append(self.start, start)[order], np.append(self.size, size)[order]
            entry = np.searchsorted(self.known, pieces)
        entry = entry[back]
        size = self.size[entry]
        ends_at = np.append(0, np.cumsum(size))
        return self.ids[spread(self.start[entry], size)], ends_at[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of this Python worker, which keeps its known words from task to task."""
    return BatchTokenizer(path)


class OpenWindows:
    """Open windows by remaining room: a segment tree whose nodes tell where any exist."""

    def __init__(self, room: int) -> None:
        self.base = 1 << room.bit_length()
        self.count = [0] * (2 * self.base)
        self.windows: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.base
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        node = length + self.base
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.base:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.base
        self._change(room, -1)
        return room, self.windows[room].pop()


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """Tokenise whole texts and cut each document into full windows and a rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokenizer(tokenizer_path)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, end, data, offsets in slices(batch.column(2)):
                found, first = tokens(data, offsets)
                copies, out = batch.column(1)[row:end].to_pylist(), []
                for doc, copy, a, b in zip(ids[row:end], copies, first[:-1].tolist(), first[1:].tolist()):
                    own = np.append(found[a:b], np.uint32(end_id)).astype("<u4")
                    out += [(doc, copy, s, len(own[s : s + length]), zlib.crc32(own[s : s + length].tobytes()), len(own))
                            for s in range(0, len(own), length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out)],
                    ["doc_id", "copy", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "copy", "text").mapInArrow(run, PIECE_SCHEMA)


def _best_fit(length: int):
    """Place the pieces of sorted groups; a piece is one row, longest first within its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, windows, made = None, None, 0
        for batch in batches:
            sequences, offsets = [], []
            for g, n in zip(batch.column("pack").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, windows, made = g, OpenWindows(length), 0
                room, window = windows.take(n) or (length, made)
                made += window == made
                if room > n:
                    windows.add(room - n, window)
                sequences.append((g << 32) + window)
                offsets.append(length - room)
            names = ["doc_id", "copy", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*names, "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096,
         group_pieces: int = 100_000) -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens: one row per piece.

    A document is its text's token ids followed by ``end_id``. Columns:
    ``doc_id``, ``copy`` (numbers rows that share a ``doc_id``), ``start`` (ids
    of the document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, without gaps. Null and empty texts are the end
    id alone. About ``group_pieces`` pieces are packed together. The tokenizer
    file must lie at the same path on every executor.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("copy"),
                       F.col("text").cast("string"))
    pieces = cut(token_pieces(rows, tokenizer_path, end_id, length), "pieces")
    groups = 1 + pieces.count() // group_pieces
    pieces = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "copy", "start"), F.lit(groups)))
    return pieces.repartition("pack").sortWithinPartitions("pack", F.desc("length"), "doc_id", "copy", "start").mapInArrow(
        _best_fit(length), PLACED_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the whole document table into sequences of 4096 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(table_path(source_dir, "documents")), path)
