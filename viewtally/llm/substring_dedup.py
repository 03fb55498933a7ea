"""Removal of long passages that also occur elsewhere, by seeding and extending.

Seeds: every window of ``length`` words owns the smallest hash of its short word
sequences (winnowing), so two equal windows always share a seed at the same
place. Seeds that occur once in the corpus end there. Around the others matches
are extended both ways, to the furthest words that a window with that seed can
reach. Occurrences whose whole surroundings agree are settled together, which
covers the inside of long repeats and any number of copies; only at the ends of
repeats are single windows compared. Texts are shuffled twice, by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textbytes import RangeHasher, WordHasher, mix, slices, spread
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

SEED_WORDS = 6


class Seeds:
    """The windows of a slice of texts, and the seeds that own them."""

    def __init__(self, length: int) -> None:
        self.length, self.k = length, min(SEED_WORDS, length)
        self.words, self.ranges = WordHasher(lower=False, seed=3), RangeHasher(4)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> None:
        codes, self.first, self.starts, self.ends = self.words(data, offsets)
        self.codes, n = codes, len(codes)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        at = np.arange(max(0, n - self.k + 1))
        value, owner = self.ranges(codes, at, at + self.k), at
        span, width = 1, self.length - self.k + 1
        while span < width and len(value):
            step = min(span, width - span)
            less = value[step:] < value[:-step]
            value = np.where(less, value[step:], value[:-step])
            owner = np.where(less, owner[step:], owner[:-step])
            span += step
        windows = np.arange(max(0, n - self.length + 1))
        valid = self.doc[windows] == self.doc[windows + self.length - 1]
        self.window, self.owner = windows[valid], owner[: len(windows)][valid]
        # Seeds, each with its surroundings: all words of any window it can own, inside its text.
        self.seed, self.window_seed = np.unique(self.owner, return_inverse=True)
        doc = self.doc[self.seed]
        reach = self.length - self.k
        left = np.maximum(self.seed - reach, self.first[doc])
        right = np.minimum(self.seed + self.length, self.first[doc + 1])
        self.anchor = self.ranges(codes, self.seed, self.seed + self.k)
        around = self.ranges(codes, left, right)
        self.group = mix(self.anchor ^ mix(around + (self.seed - left).astype(np.uint64)))

    def listed(self, groups: pa.Array) -> np.ndarray:
        """Which seeds are in their own text's list of groups."""
        groups = groups.fill_null([])
        doc = np.repeat(np.arange(len(groups)), np.diff(groups.offsets.to_numpy()))
        wanted = groups.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        own = lambda group, doc: mix(group + mix(doc.astype(np.uint64) + np.uint64(1)))
        return np.isin(own(self.group, self.doc[self.seed]), own(wanted, doc))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _seed_rows(docs: DataFrame, length: int) -> DataFrame:
    """Seeds of every document with the group of their surroundings, and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(length)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in slices(batch.column(1)):
                seeds.find(data, offsets)
                doc = seeds.doc[seeds.seed]
                order = np.lexsort((seeds.group, doc))
                doc, group = doc[order], seeds.group[order]
                new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (group[1:] != group[:-1]))[: len(doc)])
                times = np.diff(np.append(new, len(doc)))
                yield pa.RecordBatch.from_arrays(
                    [_longs(seeds.anchor[order][new]), _longs(group[new]), pa.array(ids[row:end][doc[new]]),
                     pa.array(times.astype(np.int64))], ["anchor", "around", "doc_id", "times"])

    return docs.mapInArrow(run, "anchor long, around long, doc_id long, times long")


def _window_rows(docs: DataFrame, length: int) -> DataFrame:
    """The single windows of the listed seeds: ``w1, w2`` (two hashes), ``doc_id, at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, second = Seeds(length), RangeHasher(5)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in slices(batch.column(1)):
                seeds.find(data, offsets)
                listed = np.flatnonzero(seeds.listed(batch.column(2)[row:end]))
                # One occurrence per document stands for its group.
                _, once = np.unique(np.stack([seeds.doc[seeds.seed[listed]].astype(np.uint64),
                                              seeds.group[listed]]), axis=1, return_index=True)
                chosen = np.zeros(len(seeds.seed), bool)
                chosen[listed[once]] = True
                at = seeds.window[chosen[seeds.window_seed]] if len(seeds.window) else seeds.window
                doc = seeds.doc[at]
                yield pa.RecordBatch.from_arrays(
                    [_longs(seeds.ranges(seeds.codes, at, at + length)), _longs(second(seeds.codes, at, at + length)),
                     pa.array(ids[row:end][doc]), pa.array((at - seeds.first[doc]).astype(np.int64))],
                    ["w1", "w2", "doc_id", "at"])

    return docs.mapInArrow(run, "w1 long, w2 long, doc_id long, at long")


def _remover(length: int):
    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def remove(texts: pa.Array, groups: pa.Array, windows: pa.Array) -> pa.Array:
        seeds, out = Seeds(length), []
        for row, end, data, offsets in slices(texts):
            seeds.find(data, offsets)
            repeated = np.zeros(len(seeds.codes) + length, np.int64)
            at = seeds.window[seeds.listed(groups[row:end])[seeds.window_seed]] if len(seeds.window) else seeds.window
            single = windows[row:end].fill_null([])
            doc = np.repeat(np.arange(end - row), np.diff(single.offsets.to_numpy()))
            at = np.union1d(at, single.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + seeds.first[doc])
            repeated[at] += 1
            repeated[at + length] -= 1
            keep = np.flatnonzero(np.cumsum(repeated)[: len(seeds.codes)] == 0)
            # Copy each kept word and the byte after it, which becomes a space; a text's last one goes.
            sizes = seeds.ends[keep] - seeds.starts[keep] + 1
            kept = np.append(data, np.uint8(32))[spread(seeds.starts[keep], sizes)]
            kept[np.cumsum(sizes) - 1] = 32
            cuts = np.searchsorted(seeds.doc[keep], np.arange(end - row + 1))
            bounds = np.append(0, np.cumsum(sizes))[cuts]
            kept = kept.tobytes()
            new = [kept[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])]
            n = np.diff(seeds.first)
            out.append(pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), pa.array((n - np.diff(cuts)).astype(np.int64)), pa.array(new, pa.string())],
                ["n_words", "n_removed", "text"]))
        return pa.concat_arrays(out)

    return remove


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Drop every word inside a run of ``length`` words that also starts anywhere else.

    Words are runs without ASCII white space and compare unchanged; the other
    place may be in the same document. All windows are judged on the input, so
    every copy of a passage goes. Returns ``doc_id, n_words, n_removed, text``
    per row, the kept words joined by single spaces. Null and empty texts have
    no words; repeated rows are copies of each other; other columns are ignored.
    """
    # Rows without an id are told apart by their texts.
    given = docs.select(F.col("doc_id").cast("long").alias("given_id"), F.col("text").cast("string"))
    given = given.withColumn("doc_id", F.coalesce("given_id", F.xxhash64("text")))
    docs = given.select("doc_id", "text")
    rows = _seed_rows(docs, length)
    again = rows.groupBy("anchor").agg(F.sum("times").alias("total")).where("total > 1").select("anchor")
    rows = cut(rows.join(again, "anchor", "left_semi"), "seeds")
    groups = rows.groupBy("anchor", "around").agg(F.sum("times").alias("total"), F.min("doc_id").alias("doc_id"))
    # Surroundings seen twice settle all their windows; differing ones may still share some.
    settled = rows.join(groups.where("total > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    settled = settled.groupBy("doc_id").agg(F.collect_set("around").alias("groups"))
    differing = groups.groupBy("anchor").count().where("count > 1").select("anchor")
    probes = groups.join(differing, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("around").alias("groups"))
    windows = cut(_window_rows(docs.join(probes, "doc_id").select("doc_id", "text", "groups"), length), "windows")
    twice = windows.groupBy("w1", "w2").count().where("count > 1").select("w1", "w2")
    single = windows.join(twice, ["w1", "w2"], "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("windows"))
    marks = settled.join(single, "doc_id", "full_outer")
    return given.join(marks, "doc_id", "left").select(
        F.col("given_id").alias("doc_id"), _remover(length)("text", "groups", "windows").alias("new")).select("doc_id", "new.*")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document of the document table, with the digest of what stays."""
    done = remove_repeats(spark.read.parquet(table_path(source_dir, "documents")))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
