"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Shingles are ordered from rare to frequent; documents that are similar enough
must then share one among their first few, their prefix. The join runs on groups:

1. documents with equal shingle sets become one class, and classes with equal
   prefixes and sizes one group;
2. each group is first tried against one or two others per prefix shingle, which
   connects large families of near copies with few comparisons;
3. then all group pairs are formed that share prefix shingles and are not yet
   connected, unless sketches of their sets or the places of the shared shingle
   prove that they cannot reach the threshold;
4. the remaining pairs are expanded to their members and verified on whole texts.

Pairs inside a connected family and pairs that the sketches rule out never leave
the join, however many documents are alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components
from viewtally.llm.textbytes import RangeHasher, WordHasher, mix, slices
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

#: Cells of the frequency sketch, and the pieces it is summed in. Its size is fixed, so it can be broadcast.
CELL_BITS, PIECES = 21, 16
#: 64-bit words of a set's parity sketch.
SKETCH = 8


class Shingles:
    """Distinct shingles of the texts of a slice, as 64-bit hashes with the text of each."""

    def __init__(self, words: int) -> None:
        self.n, self.words, self.ranges = words, WordHasher(lower=True, seed=10), RangeHasher(11)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts shorter than a shingle have one, their whole word sequence."""
        codes, first, _, _ = self.words(data, offsets)
        size = np.diff(first)
        doc = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(codes))
        end = at + self.n
        short = np.repeat(size < self.n, size)
        end = np.where(short, first[1:][doc], end)
        own = (end <= first[1:][doc]) & (~short | (at == first[:-1][doc]))
        at, end, doc = at[own], end[own], doc[own]
        hashes = self.ranges(codes, at, end)
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
        return hashes[new], doc[new]


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each hash cell are, in quarter powers of two, over all documents.

    Any order of shingles gives right results; this one keeps frequent shingles
    out of the prefixes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, cells = Shingles(words), np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                cells += np.bincount(cell_of(shingles(data, offsets)[0]), minlength=len(cells))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PIECES), pa.int32()),
             pa.array([zlib.compress(p.astype(np.int32).tobytes(), 1) for p in np.split(cells, PIECES)], pa.binary())],
            ["piece", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = np.frombuffer(zlib.decompress(cells), np.int32).astype(np.int64)
                sums[piece] = sums.get(piece, 0) + cells
        if sums:
            levels = [(4 * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["piece", "cells"])

    schema = "piece int, cells binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(PIECES, "piece").mapInArrow(add, schema).collect()
    levels = np.zeros((PIECES, (1 << CELL_BITS) // PIECES), np.uint8)
    for row in rows:
        levels[row.piece] = np.frombuffer(row.cells, np.uint8)
    return levels.ravel()


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's shingle count, two hashes and a parity sketch of its set, its prefix and a hash of that.

    Each bit of the sketch tells whether an odd number of shingles falls on it, so
    two sets differ in at least as many shingles as their sketches do in bits.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                hashes, doc = shingles(data, offsets)
                n = np.bincount(doc, minlength=end - row)
                start = np.append(0, np.cumsum(n))
                order = np.lexsort((hashes, levels.value[cell_of(hashes)], doc))
                size = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                chosen = np.arange(len(doc)) - start[doc] < size[doc]
                prefix = hashes[order][chosen]
                cuts = np.append(0, np.cumsum(size))

                def sums(values: np.ndarray, at: np.ndarray) -> pa.Array:
                    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                    return pa.array((total[at[1:]] - total[at[:-1]]).view(np.int64))

                bit = (hashes & np.uint64(64 * SKETCH - 1)).astype(np.int64) + 64 * SKETCH * doc
                odd = np.bincount(bit, minlength=64 * SKETCH * len(n)) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)

                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(n.astype(np.int64)), sums(mix(hashes), start),
                     sums(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), start), sums(mix(prefix), cuts),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(prefix.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * SKETCH, pa.int32()), pa.array(sketch))],
                    ["doc_id", "n", "s1", "s2", "p", "prefix", "sketch"])

    return docs.mapInArrow(
        run, "doc_id long, n long, s1 long, s2 long, p long, prefix array<long>, sketch array<long>")


def _similar(words: int, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingles, out = Shingles(words), []
        for a, b in zip(left, right):
            sets = [shingles(d, o)[0] for side in (a, b) for _, _, d, o in slices(pa.array([side.as_py()], pa.string()))]
            both = len(np.intersect1d(*sets, assume_unique=True))
            out.append(100 * both >= percent * (len(sets[0]) + len(sets[1]) - both))
        return pa.array(out, pa.bool_())

    return similar("left_text", "right_text")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Texts are lower-cased (A-Z) and split at ASCII white space; a document's set
    holds its distinct sequences of ``words`` words, or its whole sequence if
    that is shorter. Documents link when the intersection of their sets is at
    least ``percent`` % of the union. ``component_id`` is the smallest
    ``doc_id`` reachable by links. Documents without words, null texts included,
    link with nothing. Rows that share a ``doc_id`` must have equal texts. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = cut(_prefixes(docs, words, percent), "prefixes")
    sets = ["n", "s1", "s2"]
    classes = found.where("n > 0").groupBy(*sets).agg(F.min("doc_id").alias("id"), F.min("p").alias("p"))
    classes = cut(classes, "classes")
    leaders = classes.groupBy("n", "p").agg(F.min("id").alias("leader"))
    members = cut(classes.join(leaders, ["n", "p"]).select("id", "leader", "n"), "members")
    leading = members.where("id = leader").select("leader", F.col("n").alias("size"))
    postings = found.join(leading, found["doc_id"] == leading["leader"]).dropDuplicates(["leader"]).select(
        "leader", "n", F.posexplode("prefix").alias("place", "token")).withColumn("left", F.expr("n - place")).drop("place")

    # Tokens of one group alone find nothing. Sizes within a factor of 1.25 share one of two bands.
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("token")
    postings = cut(postings.join(shared, "token"), "postings")
    band = F.floor(F.log("n") / F.log(F.lit(1.5)))
    centres = postings.groupBy("token", band.alias("band")).agg(F.min("leader").alias("a"), F.max("leader").alias("b")).where("a < b")
    tried = postings.withColumn("band", band).join(centres, ["token", "band"])
    tries = [tried.where(f"leader <> {c}").groupBy("leader", F.col(c).alias("centre")).count()
             .groupBy("leader").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")) for c in "ab"]
    first = tries[0].unionByName(tries[1]).unionByName(
        members.where("id <> leader").select(F.col("id").alias("leader"), F.col("leader").alias("centre")))
    first = cut(first.select(F.least("leader", "centre").alias("left"), F.greatest("leader", "centre").alias("right")).distinct(), "pairs")

    involved = postings.select("leader").distinct().join(members, "leader").select("id").unionByName(
        members.where("id <> leader").select(F.explode(F.array("id", "leader")).alias("id"))).distinct()
    texts = cut(docs.join(involved, F.col("doc_id") == F.col("id")).dropDuplicates(["id"]).select("id", "text"), "texts")

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = texts.toDF("left", "left_text"), texts.toDF("right", "right_text")
        return pairs.join(left, "left").join(right, "right").where(_similar(words, percent)).select("left", "right")

    links = cut(verified(first), "first-links")
    families = connected_components(links)

    # Families of the members of each group; a group in several families meets itself too.
    placed = cut(members.join(families, "id", "left").withColumn("family", F.coalesce("component", "id")).drop("component"), "placed")
    groups = placed.groupBy("leader").agg(F.min("family").alias("family"), (F.min("family") != F.max("family")).alias("mixed"),
                                          (F.count(F.lit(1)) == 1).alias("single"))
    groups = groups.withColumn("family", F.when(F.col("mixed"), -1 - F.col("leader")).otherwise(F.col("family")))
    open_ = cut(postings.join(groups, "leader"), "open-postings")
    several = open_.groupBy("token").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x <> y").select("token")
    # A sketch speaks for its own set only, so groups of several classes go without.
    sketches = found.select(F.col("doc_id").alias("leader"), "sketch").dropDuplicates(["leader"])
    open_ = open_.join(several, "token", "left_semi").join(sketches, "leader").withColumn("sketch", F.expr("if(single, sketch, null)"))
    sides = [open_.select("token", F.col("family").alias(f), F.col("leader").alias(s), F.col("n").alias("n" + s),
                          F.col("left").alias("left" + s), F.col("sketch").alias("sketch" + s)) for f, s in (("f", "1"), ("g", "2"))]
    # All common shingles follow the first one, so enough must be left there in both sets. This also bounds the sizes.
    enough = f"(100 + {percent}) * least(left1, left2) >= {percent} * (n1 + n2)"
    differ = " + ".join(f"bit_count(sketch1[{i}] ^ sketch2[{i}])" for i in range(SKETCH))
    differ = f"coalesce({100 + percent} * ({differ}) <= {100 - percent} * (n1 + n2), true)"
    pairs = sides[0].join(sides[1], "token").where("f < g").where(enough).where(differ).select("1", "2").distinct()
    pairs = pairs.unionByName(groups.where("mixed").select(F.col("leader").alias("1"), F.col("leader").alias("2")))
    one, two = (placed.select(F.col("leader").alias(s), F.col("id").alias("id" + s), F.col("family").alias("f" + s)) for s in "12")
    expanded = pairs.join(one, "1").join(two, "2").where("f1 <> f2").select(
        F.least("id1", "id2").alias("left"), F.greatest("id1", "id2").alias("right")).distinct()
    more = verified(cut(expanded, "more-pairs"))
    components = connected_components(links.unionByName(more)).withColumnRenamed("id", "linked")

    classes = classes.join(components, F.col("id") == F.col("linked"), "left").select(
        *sets, F.coalesce("component", "id").alias("component_id"))
    # Documents without words keep their own id.
    return found.select("doc_id", *sets).join(classes, sets, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return join_similar(spark.read.parquet(table_path(source_dir, "documents")))
