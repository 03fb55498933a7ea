"""Connected components of a link graph, computed by joins alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.plans.store import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every linked id: the smallest id it is connected with.

    ``edges`` has two long columns. Each pass links the neighbours of every id
    to their smallest one, first the larger and then the smaller neighbours,
    until all components are stars (about log n passes). Every pass is written,
    so its successor does not depend on earlier executors. Self links and
    repeated links are harmless; ids without links have no row.
    """
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = cut(edges.distinct(), "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return edges.toDF("id", "component")
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # An id without larger neighbours keeps its link to the smallest one.
        large = large.unionByName(least.where("m < u").select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(small.withColumnRenamed("a", "u"), F.col("a") == F.col("u")).where("b > m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(rest.unionByName(small.toDF("a", "b")).distinct(), "links")


def local_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest connected position of each of ``n`` positions, for links held in memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
