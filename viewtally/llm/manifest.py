"""A Merkle manifest of a dataset: digests that prove each row's content and place.

Rows of a group are the leaves of one tree, in order, and the groups' roots are
the leaves of the tree above. A leaf's proof is what its siblings add on every
level, so one row can be checked against the root alone.

Aligned blocks of leaves are hashed where they lie. Above them the blocks swap
their subtree roots by butterfly exchange: in each round, blocks that share a
parent send it all they know, and every one of them computes that parent. After
the last round each block holds the root and the upper part of its proofs, and
nothing has to be passed back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from viewtally.plans.store import cut

SIBLINGS = "array<struct<before: string, after: string>>"
HEX = 64
YIELD_ROWS = 256


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined together."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: Column) -> Column:
    """Digest of a row: each value as ``-`` if null, else its UTF-8 byte count, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda n, level: digest(level.before, n, level.after))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` within ``tree``, by ``order`` (nulls first), and ``total``, the rows of the tree.

    Rows are dealt by range, so a large tree is numbered by many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = cut(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    tree = Window.partitionBy("in_tree")
    parts = ranged.groupBy(F.col("tree").alias("in_tree"), part.alias("part")).agg(
        F.min("at").alias("begin"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumns({"before": F.sum("n").over(tree.orderBy("part")) - F.col("n"), "total": F.sum("n").over(tree)})
    found = ranged.join(parts, F.col("in_tree").eqNullSafe(F.col("tree")) & (part == F.col("part")))
    return found.select(*rows.columns, (F.col("at") - F.col("begin") + F.col("before")).alias("position"), "total")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Climb from the blocks of each tree to its root.

    ``blocks`` has ``tree, block, blocks`` (how many the tree has) and ``node``.
    Returns ``tree, block, node``, now the tree's root, and ``proof``. In round
    r, block b and the blocks whose number differs in digit r alone are
    partners. Where the last subtree of a tree has fewer blocks than the others,
    its blocks take turns in serving them.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state = blocks.withColumn("proof", F.expr(f"cast(array() as {SIBLINGS})"))
    width = 1
    while width < most:
        subtree, place = F.floor(F.col("block") / width), F.pmod("block", F.lit(width))
        first = subtree - F.pmod(subtree, F.lit(fanout))
        last = F.least(first + fanout, F.ceil(F.col("blocks") / width)) - 1
        size = lambda s: F.least(F.lit(width), F.col("blocks") - s * width)
        # From this block to each partner subtree: every place there that is its turn.
        partners = F.flatten(F.transform(F.sequence(first, last), lambda s: F.when(
            place < size(s), F.transform(F.sequence(place, size(s) - 1, size(subtree)), lambda i: s * width + i)
        ).otherwise(F.expr("cast(array() as array<bigint>)"))))
        own = F.col("to") == F.col("block")
        sent = state.withColumn("digit", subtree - first).withColumn("to", F.explode(partners))
        met = sent.groupBy("tree", F.col("to").alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("nodes"), F.max("blocks").alias("blocks"),
            F.max(F.when(own, F.col("digit"))).alias("digit"), F.max(F.when(own, F.col("node"))).alias("node"),
            F.first(F.when(own, F.col("proof")), ignorenulls=True).alias("proof"))
        joined = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda x: x.node), "")
        level = F.struct(joined(lambda x: x.digit < F.col("digit")).alias("before"),
                         joined(lambda x: x.digit > F.col("digit")).alias("after"))
        # A tree whose root is found waits for the others.
        climbs = F.col("blocks") > width
        state = cut(met.select(
            "tree", F.col("at").alias("block"), "blocks",
            F.when(climbs, digest(joined(lambda x: F.lit(True)))).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof")), "exchange")
        width *= fanout
    return state.drop("blocks")


def _levels(leaves: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """The runs of a block, joined, on each level: up to ``height`` levels, or the root of a smaller tree."""
    runs = []
    while total > 1 and len(runs) < height:
        runs.append(["".join(leaves[i : i + fanout]) for i in range(0, len(leaves), fanout)])
        leaves, total = [hashlib.sha256(r.encode()).hexdigest() for r in runs[-1]], -(-total // fanout)
    return [*runs, leaves]


def _expand(blocks: DataFrame, row_type: DataType, fanout: int, height: int) -> DataFrame:
    """Give every leaf of a block its proof: its levels inside the block, then those above."""
    schema = StructType([StructField("row", row_type), *(StructField(n, StringType()) for n in ("leaf", "subroot", "root")),
                         StructField("proof", ArrayType(StructType([StructField(n, StringType()) for n in ("before", "after")])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves, total, subroot, root, upper in zip(*batch.columns):
                leaves, upper = leaves.values, upper.as_py()
                nodes = leaves.field("leaf")
                levels = _levels(nodes.to_pylist(), total.as_py(), fanout, height)[:-1]
                size = len(levels) + len(upper)
                for start in range(0, len(nodes), YIELD_ROWS):
                    n = min(YIELD_ROWS, len(nodes) - start)
                    before, after = [], []
                    for i in range(start, start + n):
                        for joined in levels:
                            i, place = divmod(i, fanout)
                            before.append(joined[i][: HEX * place])
                            after.append(joined[i][HEX * (place + 1) :])
                        before += [level["before"] for level in upper]
                        after += [level["after"] for level in upper]
                    siblings = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
                    yield pa.RecordBatch.from_arrays(
                        [leaves.field("row").slice(start, n), nodes.slice(start, n), pa.repeat(subroot, n), pa.repeat(root, n),
                         pa.ListArray.from_arrays(pa.array(range(0, (n + 1) * size, size) if size else [0] * (n + 1), pa.int32()), siblings)],
                        schema.names)

    return blocks.mapInArrow(run, schema)


def build_manifest(docs: DataFrame, leaf_digest: Column, group: str = "source", order: str = "doc_id",
                   columns: list[str] | None = None, fanout: int = 16, block_levels: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``row`` (``columns``, or all), ``leaf, subroot, root, proof``.

    ``leaf_digest`` gives a row's leaf (see :func:`leaf`). Every value of
    ``group`` has a tree of its own, whose leaves ascend by ``order``; rows that
    tie go by their leaf. While several nodes remain, every ``fanout`` neighbours
    become the digest of their joined digests. The ``subroot`` values, by group in
    byte order, likewise lead to ``root``. ``proof`` lists, level by level up to
    the root, the joined digests of the siblings before and after the node on the
    leaf's way. Null groups and null order values come first; repeated rows are
    leaves of their own; an empty table gives no rows.

    Blocks of ``fanout ** block_levels`` leaves are hashed in one piece. Only
    digests and ``columns`` are shuffled.
    """
    rows = docs.select(F.col(group).alias("tree"), F.col(order).alias("key"), leaf_digest.alias("leaf"),
                       F.struct(*(columns or docs.columns)).alias("row"))
    size = fanout**block_levels
    leaves = _numbered(cut(rows, "leaves"), ["key", "leaf"])
    blocks = leaves.groupBy("tree", F.floor(F.col("position") / size).alias("block")).agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("position", "leaf", "row"))).alias("leaves"))

    @F.arrow_udf("string")
    def top(leaves: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array([_levels(own, n, fanout, block_levels)[-1][0] for own, n in zip(leaves.to_pylist(), totals.to_pylist())], pa.string())

    blocks = cut(blocks.withColumn("node", top("leaves.leaf", "total")), "blocks")
    trees = _exchange(blocks.select("tree", "block", F.ceil(F.col("total") / size).alias("blocks"), "node"), fanout)
    groups = trees.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("of"), F.col("node").alias("subroot"))
    groups = _numbered(groups, ["of"])
    above = _exchange(groups.select("tree", F.col("position").alias("block"), F.col("total").alias("blocks"), F.col("subroot").alias("node")), fanout)
    above = above.select(F.col("block").alias("position"), F.col("node").alias("root"), F.col("proof").alias("above"))
    groups = groups.join(above, "position").select("of", "subroot", "root", "above")
    trees = trees.select(F.col("tree").alias("in_tree"), F.col("block").alias("in_block"), "proof")
    found = blocks.join(trees, F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("block") == F.col("in_block"))).join(
        groups, F.col("tree").eqNullSafe(F.col("of"))).select(
        "leaves", "total", "subroot", "root", F.concat("proof", "above").alias("upper"))
    return _expand(found, rows.schema["row"].dataType, fanout, block_levels)
