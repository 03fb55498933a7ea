"""Mixing of document sources to target shares by entropy balancing.

For every source the rates of its documents are as close as possible, in
relative entropy, to taking each document once, while the expected words meet
the source's target. The solution tilts rates exponentially in document size,
``min(limit, exp(tilt * size))``, and the tilt solves a convex dual problem with
one variable per source. Newton steps for all sources run together as Spark
aggregations over counts of equal sizes. Rates are then rounded into copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from viewtally.llm.textbytes import IS_WORD, runs, slices
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space; a null text has none."""
    return pa.array(np.concatenate([np.zeros(0, np.int64)] + [
        np.diff(runs(IS_WORD[data], offsets)[2]) for _, _, data, offsets in slices(texts)]).astype(np.int64))


def source_targets(sources: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Share the total of ``source_size`` among ``source`` rows by weight, as column ``target``.

    Weights repeat over the sources in code point order, null last. No target
    passes ``limit`` times its source's size; what is above goes to the others
    by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = cut(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(limit))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # ends: each pass fills at least one more source
        above = F.col("weight") * F.lit(level) >= F.col("most")
        n, taken, rest = sources.agg(F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
                                     F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not rest:
            return sources.withColumn("target", F.least("most", F.col("weight") * F.lit(level)))
        level, full = (total - taken) / rest, n


def source_tilts(sizes: DataFrame, sources: DataFrame, limit: float, tolerance: float = 1e-4, steps: int = 40) -> DataFrame:
    """Add ``tilt`` to ``sources``: Newton steps on the dual, kept between bounds that close in.

    ``sizes`` holds ``source`` and ``size`` per document. A source is done when
    its expected words are within ``tolerance`` of the target. A target at the
    limit leaves no choice: every rate is the limit and the tilt is infinite.
    """
    counts = cut(sizes.where("size > 0").groupBy(F.col("source").alias("of"), "size").agg(F.count(F.lit(1)).alias("n")), "counts")
    least = counts.groupBy("of").agg(F.min("size").alias("least"))
    state = sources.join(least, F.col("of").eqNullSafe(F.col("source")), "left").drop("of")
    full = F.col("target") >= F.col("most") * (1 - 1e-9)
    # A source without words has no tilt to find: its share is null, and it is done.
    share = F.log(F.try_divide(F.greatest(F.col("target"), F.lit(1e-9)), F.col("source_size")))
    state = state.withColumn("done", F.coalesce(full | F.col("least").isNull(), F.lit(True))).withColumns({
        # The smallest document bounds the tilt from both sides.
        "low": F.least(F.lit(0.0), share / F.col("least")),
        "high": F.when(share <= 0, 0.0).otherwise(F.lit(float(np.log(limit))) / F.col("least")),
        "tilt": F.when(F.col("done"), F.lit(float("inf"))).otherwise(F.lit(0.0))})
    columns = state.columns
    for step in range(steps):
        state = cut(state, "tilts")
        if state.where("not done").isEmpty():
            break
        rate = F.exp(F.col("tilt") * F.col("size"))
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(float(limit)))
        slope = F.when(rate < limit, words * F.col("size")).otherwise(0.0)
        sums = counts.join(state.where("not done"), F.col("of").eqNullSafe(F.col("source"))).groupBy("of").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        miss = F.log(F.col("words") / F.col("target"))
        newton = F.col("tilt") - miss * F.col("words") / F.col("slope")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        near = F.abs(miss) <= tolerance
        open_ = ~F.col("done")
        state = state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left").select(
            *[c for c in columns if c not in ("low", "high", "tilt", "done")],
            (F.col("done") | near).alias("done"),
            F.when(open_, low).otherwise(F.col("low")).alias("low"), F.when(open_, high).otherwise(F.col("high")).alias("high"),
            F.when(open_ & ~near, F.when(inside, newton).otherwise((low + high) / 2)).otherwise(F.col("tilt")).alias("tilt"),
        ).select(*columns)
    return state.select("source", "source_size", "target", "tilt")


def _round_group(limit: int):
    """Round the rates of one bounded group, largest documents first, carrying the error on."""

    def run(table: pa.Table) -> pa.Table:
        size = table["size"].to_numpy()
        tilt = table["tilt"].to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            rate = np.where(np.isinf(tilt), limit, np.minimum(limit, np.exp(tilt * size)))
        order = np.lexsort((table["row_id"].to_numpy(), table["digest"].to_numpy(), table["doc_id"].to_numpy(), -size))
        copies, owed = np.zeros(len(size), np.int64), 0.0
        for i, n, r in zip(order.tolist(), size[order].tolist(), rate[order].tolist()):
            owed += r * n
            copies[i] = min(limit, max(0, round(owed / n))) if n else 1
            owed -= copies[i] * n
        return pa.table({"row_id": table["row_id"], "copies": copies})

    return run


def _slices(sizes: DataFrame, group_rows: int) -> DataFrame:
    """Add ``slice``: 0, but where more than ``group_rows`` rows are equal, these are dealt over several slices.

    Equal rows are interchangeable, so only how many each slice gets must not
    depend on how the input is split. They are numbered within the blocks that
    were written together, after the rows of earlier blocks.
    """
    block = F.shiftright("row_id", 33).alias("block")
    blocks = sizes.where("size > 0").groupBy("digest", block).agg(F.count(F.lit(1)).alias("n"))
    key = Window.partitionBy("digest")
    many = blocks.withColumns({"all": F.sum("n").over(key), "before": F.sum("n").over(key.orderBy("block")) - F.col("n")}).where(
        F.col("all") > group_rows).select(F.col("digest").alias("d"), F.col("block").alias("b"), "before")
    many = cut(many, "equal-rows")
    found = sizes.withColumn("block", block).join(many, (F.col("digest") == F.col("d")) & (F.col("block") == F.col("b")), "left")
    number = F.row_number().over(Window.partitionBy("d", "b").orderBy("row_id")) + F.col("before") - 1
    numbered = found.where("d is not null").withColumn("slice", F.floor(number / group_rows))
    return found.where("d is null").withColumn("slice", F.lit(0).cast("long")).unionByName(numbered).drop("block", "d", "b", "before")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: int = 3, group_rows: int = 20_000,
                columns: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document: ``row`` (``columns`` or all), ``size``, ``source_size``, ``target``, ``copies``.

    A size is the number of words (runs without ASCII white space; a null text
    has none). Targets follow :func:`source_targets`; a null source is a source
    of its own. No document is taken more than ``limit`` times, and documents
    without words once. Rates are rounded in groups of about ``group_rows``
    documents of a source, so the error stays below a small document's size per
    group. Groups follow from ids and texts, not from how the input is split.
    Rows that share a ``doc_id`` are documents of their own. An empty table
    gives no rows.
    """
    rows = cut(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "source",
                           F.xxhash64("doc_id", "text", "source").alias("digest"), word_count("text").alias("size"), F.struct(*(columns or docs.columns)).alias("row")), "sized")
    sizes = rows.select("row_id", "doc_id", "source", "digest", "size")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    groups = F.ceil(F.col("documents") / group_rows)
    targets = source_tilts(sizes, source_targets(sources, weights, limit), limit)
    targets = cut(targets.join(sources.select(F.col("source").alias("of"), groups.alias("groups")),
                               F.col("of").eqNullSafe(F.col("source"))).drop("of").withColumnRenamed("source", "of"), "targets")
    # Documents without words do not change what the others get, so they may go anywhere.
    spread = F.when(F.col("size") > 0, F.xxhash64("digest", "slice")).otherwise(F.xxhash64("row_id"))
    copies = _slices(sizes, group_rows).join(targets, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "part", F.pmod(spread, "groups")).groupBy("of", "part").applyInArrow(
        _round_group(limit), "row_id long, copies long").withColumnRenamed("row_id", "copied")
    found = rows.join(copies, F.col("row_id") == F.col("copied"))
    return found.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the document table, beside its source's target."""
    mixed = mix_sources(spark.read.parquet(table_path(source_dir, "documents")), columns=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
