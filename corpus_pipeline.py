"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the
stage before it kept. ``source_dir`` holds the ``documents`` and ``labels`` tables
that the quality classifier learns from. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import jaccard_join, line_dedup, mixing, packing, quality
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7."""
    return docs.where(quality.quality_scorer(quality.train_quality(spark, source_dir))("text") >= 0.7)


def drop_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that several documents hold, but for the last document with each; no document goes."""
    done = line_dedup.drop_repeated_lines(docs).select("row.*")
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id, null last.

    Every row counts as a document of its own, so rows without an id take part too.
    Of rows without words that share an id, one stays.
    """
    # Written, so that a row keeps its key however often it is read.
    rows = cut(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("row")), "rows")
    groups = jaccard_join.join_similar(rows.select(F.col("row_id").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "member")
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), "row.doc_id", F.xxhash64("row.text", "row.source").alias("digest"), "row_id")
    ranked = rows.select("row_id", order.alias("order")).join(groups, F.col("row_id") == F.col("member"))
    wordless = (F.col("n_shingles") == 0) & F.col("order.doc_id").isNotNull()
    group = [F.when(~wordless, F.col("component_id")).alias("component"), F.when(wordless, F.col("order.doc_id")).alias("id")]
    kept = ranked.groupBy(*group).agg(F.min("order").alias("first")).select(F.col("first.row_id").alias("kept_id"))
    return rows.join(kept, F.col("row_id") == F.col("kept_id"), "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares of all words."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written and read again by the next stage."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
