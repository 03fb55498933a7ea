"""Periodic runs of words, such as a sentence said over and over, found and collapsed to one period.

Each slice of texts becomes a run-length grammar by recompression: in turn,
every block of equal symbols and every pair from a random split of the symbols
gets a symbol of its own, until little is left. How such symbols are cut depends
on their neighbours only, so equal stretches are cut alike, and how far two
places agree follows from one walk up and down the levels.

A run of at least three periods ``p`` covers three multiples of ``p``. All
multiples of all periods are a harmonic sum, ``n log n`` places in a text of
``n`` words; where the three words agree, the grammar tells how far the run goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.textbytes import WordHasher, mix, slices, spread

PLACES = 2_000_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Grammar:
    """The levels of a recompressed sequence of 64-bit symbols.

    A level holds its symbols, the block of equal symbols that each lies in,
    and where its boundaries are in the next level (-1 inside a symbol there)
    and in the level below. Symbols are named by hashing what they stand for.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.below: list[np.ndarray] = []
        while len(symbols) > 2:
            new = np.append(True, symbols[1:] != symbols[:-1])
            if not new.all():
                symbols = self._blocks(symbols, new)
            else:
                symbols = self._pairs(symbols)

    def _add(self, symbols: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        up = np.full(len(symbols) + 1, -1, np.int64)
        bounds = np.append(starts, len(symbols))
        up[bounds] = np.arange(len(bounds))
        self.levels.append((symbols, up, begin, end))
        self.below.append(bounds)

    def _blocks(self, symbols: np.ndarray, new: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(symbols)))
        self._add(symbols, starts, np.repeat(starts, sizes), np.repeat(starts + sizes, sizes))
        return np.where(sizes > 1, mix(symbols[starts] + mix(sizes.astype(np.uint64))), symbols[starts])

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        left = mix(symbols ^ np.uint64(len(self.levels) + 1)) >> np.uint64(63) == 0
        second = np.append(False, left[:-1] & ~left[1:])
        starts, one = np.flatnonzero(~second), np.arange(len(symbols))
        self._add(symbols, starts, one, one + 1)
        first = symbols[starts]
        paired = np.append(second, False)[starts + 1]
        return np.where(paired, mix(mix(first) + symbols[np.minimum(starts + 1, len(symbols) - 1)]), first)

    def _step(self, level: int, a: np.ndarray, b: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Whether the next symbols agree, and how many then do up to the end of the shorter block."""
        symbols, _, begin, end = self.levels[level]
        i, j = (a, b) if forward else (a - 1, b - 1)
        size = np.minimum(end[i] - a, end[j] - b) if forward else np.minimum(a - begin[i], b - begin[j])
        return symbols[i] == symbols[j], size

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols agree from the boundaries ``a`` and ``b`` on, or before them.

        The first and last symbol must occur once, and ``a < b``.
        """
        begun, sign = a, 1 if forward else -1
        a, b, query, stopped = a.copy(), b.copy(), np.arange(len(a)), []
        for level, (_, up, _, _) in enumerate(self.levels):
            on = np.ones(len(a), bool)
            inside = np.flatnonzero((up[a] < 0) | (up[b] < 0))
            while len(inside):
                same, size = self._step(level, a[inside], b[inside], forward)
                on[inside[~same]] = False
                inside = inside[same]
                a[inside] += sign * size[same]
                b[inside] += sign * size[same]
                inside = inside[(up[a[inside]] < 0) | (up[b[inside]] < 0)]
            stopped.append((query[~on], a[~on], b[~on]))
            query, a, b = query[on], up[a[on]], up[b[on]]
        # Two symbols are left at most, and they differ.
        for level in range(len(self.levels) - 1, -1, -1):
            a, b = self.below[level][a], self.below[level][b]
            same, size = self._step(level, a, b, forward)
            a, b = a + sign * size * same, b + sign * size * same
            query, a, b = (np.append(x, y) for x, y in zip((query, a, b), stopped[level]))
        found = np.empty(len(begun), np.int64)
        found[query] = sign * (a - begun[query])
        return found


def _grid(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All places i and periods p with i, i + p and i + 2p in one text and i a multiple of p in it."""
    n = np.diff(first)
    most = np.maximum(0, n - 1) // 2
    text = np.repeat(np.arange(len(n)), most)
    period = spread(np.ones(len(n), np.int64), most)
    places = (n[text] - 1) // period - 1
    ends = np.cumsum(places)
    at = 0
    while at < len(places):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES, "right")))
        p = np.repeat(period[at:end], places[at:end])
        yield np.repeat(first[text[at:end]], places[at:end]) + p * spread(np.zeros(end - at, np.int64), places[at:end]), p
        at = end


def word_runs(words: np.ndarray, first: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in texts of hashed words, by start, then period.

    Text i has the words from ``first[i]`` to ``first[i + 1]``.
    """
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Words of different texts never agree, so no run leaves its text.
    symbols = mix(words + mix(doc.astype(np.uint64)))
    found = [np.empty((0, 3), np.int64)]
    grammar = None
    for i, p in _grid(first):
        hit = np.flatnonzero(symbols[i] == symbols[i + p])
        hit = hit[symbols[i[hit]] == symbols[i[hit] + 2 * p[hit]]]
        if not len(hit):
            continue
        grammar = grammar or Grammar(np.concatenate([np.array([1], np.uint64), symbols, np.array([2], np.uint64)]))
        i, p = i[hit] + 1, p[hit]
        start = i - grammar.common(i, i + p, forward=False)
        length = i + p + grammar.common(i, i + p) - start
        run = length >= np.maximum(min_words, min_periods * p)
        found.append(np.unique(np.stack([start[run] - 1, length[run], p[run]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch that also keeps a smaller period is found with that one too.
    same = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(axis=1)) if len(runs) else np.empty(0, bool)
    runs = runs[~same]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def collapse_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3, columns: list[str] | None = None) -> DataFrame:
    """Find periodic runs in whole texts and keep one period of each.

    Words are runs without ASCII white space and compare unchanged. A run is a
    stretch of words that repeats with a smallest period, is at least
    ``min_words`` words and ``min_periods`` (three or more) periods long, and
    cannot be extended. Of every run the words after its first period go.

    Returns per row: ``row`` (``columns``, or all), ``n_words``, ``runs`` (word
    number of the start, length and period in words, in this order) and ``text``
    (the kept words joined by single spaces). Null and empty texts have no words
    and no runs, and an empty ``text``. Rows do not affect each other.
    """
    if min_periods < 3:
        raise ValueError("runs are found from three periods on")

    @F.arrow_udf(f"struct<n_words: bigint, runs: {RUNS}, text: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        hasher, parts = WordHasher(lower=False, seed=13), []
        for _, _, data, offsets in slices(texts):
            words, first, starts, ends = hasher(data, offsets)
            start, length, period = word_runs(words, first, min_words, min_periods)
            drops = np.zeros(len(words) + 1, np.int64)
            np.add.at(drops, start + period, 1)
            np.add.at(drops, start + length, -1)
            keep = np.flatnonzero(np.cumsum(drops)[:-1] == 0)
            # Each kept word takes along the byte after it, as its space; a text's last one goes.
            sizes = ends[keep] - starts[keep] + 1
            kept = np.append(data, np.uint8(32))[spread(starts[keep], sizes)]
            bounds = np.append(0, np.cumsum(sizes))
            kept[bounds[1:] - 1] = 32
            cuts = bounds[np.searchsorted(keep, first)]
            kept = kept.tobytes()
            text = [kept[a : max(a, b - 1)].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            at = np.searchsorted(start, first)
            start = start - first[np.searchsorted(first, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), runs),
                 pa.array(text, pa.string())], ["n_words", "runs", "text"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
            ("text", pa.string())]))

    rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), collapse(F.col("text").cast("string")).alias("new"))
    return rows.select("row", "new.*")
