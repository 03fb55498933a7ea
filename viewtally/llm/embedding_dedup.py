"""Near-duplicate embeddings by binary codes of random rotations.

A vector's code is the signs of its coordinates after a random rotation. Slices
of several codes file vectors into buckets, and similar vectors share some
bucket with high probability. Inside a bucket the inner product of two vectors
is estimated without bias from one vector's code and the correction factor
stored with it; only pairs whose confidence interval reaches the threshold are
computed exactly. Large buckets are split into blocks that meet pairwise. Tasks
return link counts and local components, never lists of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.components import connected_components, local_labels
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

BLOCK = 1000
#: Half-width of the confidence interval in standard errors.
WIDTH = 4.0


class Codes:
    """Random rotations of one dimension, and the codes they give."""

    def __init__(self, dimension: int, bits: int, tables: int) -> None:
        random = np.random.default_rng(dimension)
        count = -(-bits * tables // dimension)
        self.bits, self.tables, self.dimension = bits, tables, dimension
        self.rotation = np.concatenate(
            [np.linalg.qr(random.normal(size=(dimension, dimension)))[0] for _ in range(count)], axis=1)

    def buckets(self, rotated: np.ndarray) -> np.ndarray:
        signs = rotated[:, : self.bits * self.tables].reshape(len(rotated), self.tables, self.bits) > 0
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def unit_vectors(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _compare(bits: int, tables: int, threshold: float):
    """Links within one pair of blocks of a bucket, leaving out pairs that an earlier table compares."""

    def run(table: pa.Table) -> pa.Table:
        dimension, number = table["dimension"][0].as_py(), table["table"][0].as_py()
        codes = Codes(dimension, bits, tables)
        table = table.sort_by("vec_id")
        ids, block = table["vec_id"].to_numpy(), table["block"].to_numpy()
        x = unit_vectors(table["embedding"], dimension)
        rotated = x @ codes.rotation
        buckets = codes.buckets(rotated)
        first = rotated[:, :dimension]
        factor = np.abs(first).sum(axis=1) / math.sqrt(dimension)
        estimate = first @ np.where(first > 0, 1.0, -1.0).T / math.sqrt(dimension) / factor
        error = WIDTH * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, dimension - 1))
        near = estimate + error >= threshold
        near |= near.T
        if table["low"][0].as_py() != table["high"][0].as_py():
            near &= block[:, None] != block[None, :]
        left, right = np.nonzero(np.triu(near, 1))
        links = []
        for at in range(0, len(left), 50_000):
            a, b = left[at : at + 50_000], right[at : at + 50_000]
            new = ~(buckets[a, :number] == buckets[b, :number]).any(axis=1)
            a, b = a[new], b[new]
            linked = (x[a] * x[b]).sum(axis=1) >= threshold
            links.append((a[linked], b[linked]))
        a, b = (np.concatenate(side) for side in zip(*links)) if links else (np.zeros(0, int),) * 2
        count = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        some = np.flatnonzero(count)
        return pa.table({"vec_id": ids[some], "links": count[some], "label": ids[local_labels(len(ids), a, b)[some]]})

    return run


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding``.

    Links are pairs with a cosine of at least ``threshold`` in double precision;
    a pair right at the threshold is found with probability ``recall``, closer
    ones more surely. Null, empty and zero vectors, and vectors with null or
    non-finite components or a null id, link with nothing, nor do vectors of
    different lengths. ``component_id`` is the smallest id reachable by links. Code length
    follows the logarithm of the number of vectors. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.col("vec_id").isNotNull() & F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.where(usable).withColumn("dimension", F.size("embedding"))
    bits = max(8, math.ceil(math.log2(max(1, vectors.count()) / 512)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - same))

    @F.arrow_udf("array<bigint>")
    def buckets(embedding: pa.Array) -> pa.Array:
        sizes = np.diff(embedding.offsets.to_numpy())
        out = np.zeros((len(embedding), tables), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            codes = Codes(int(size), bits, tables)
            out[rows] = codes.buckets(unit_vectors(embedding.take(pa.array(rows)), int(size)) @ codes.rotation)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    filed = good.select("vec_id", "embedding", "dimension", F.posexplode(buckets("embedding")).alias("table", "bucket"))
    key = ["dimension", "table", "bucket"]
    sizes = filed.groupBy(*key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count")
    rows = filed.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    found = cut(rows.groupBy(*key, "low", "high").applyInArrow(
        _compare(bits, tables, threshold), "vec_id long, links long, label long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select("vec_id", "label")).withColumnRenamed("id", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of the whole embedding table; the smallest id of a component stays."""
    found = link_embeddings(spark.read.parquet(table_path(source_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
