"""Exact deduplication of texts that stays even when one text makes up much of the corpus.

Equal texts are combined in three steps, and each step groups by the full text
beside its digest, so a digest collision can never merge different texts:

1. every task combines the copies it reads itself (the map side of step 2);
2. groups of (digest, salt) combine over the cluster, so one hot text is
   spread over ``salts`` tasks;
3. the few salt winners of each text combine into one winner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.plans.store import cut
from viewtally.sources.tables import table_path


def _digests(docs: DataFrame, digest_bytes: int, with_text: bool) -> DataFrame:
    """``doc_id`` and the digest of the normalised text, with that text if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(batch.column(1).fill_null(""))
            digests = pa.array([hashlib.sha256(t.as_buffer()).digest()[:digest_bytes] for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), digests] + [texts] * with_text, names)

    names = ["doc_id", "digest"] + ["text"] * with_text
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, digest binary" + ", text string" * with_text)


def find_copies(docs: DataFrame, salts: int = 32, digest_bytes: int = 32) -> DataFrame:
    """One row per document: ``doc_id, digest, keep_id, group_size``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when they match after lower-casing A-Z; a null text counts as empty,
    and all empty texts are one group. The largest ``doc_id`` of a group stays.
    A repeated row counts as one more copy. An empty table gives no rows.
    ``digest`` is the SHA-256 of the normalised text, cut to ``digest_bytes``;
    a short one makes collisions likelier but no result wrong.
    """
    salted = _digests(docs, digest_bytes, True).groupBy(
        "digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = cut(salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("text"), "copies")
    clashes = winners.groupBy("digest").count().where("count > 1").select("digest")
    found = _digests(docs, digest_bytes, False).join(winners, "digest")
    if not clashes.isEmpty():
        # Different texts share a digest: these documents meet their winner by the text itself.
        texts = _digests(docs, digest_bytes, True).join(clashes, "digest", "left_semi")
        kept = texts.join(winners, (texts.doc_id == winners.keep_id) & (texts.digest == winners.digest)).select(
            texts.digest, "text", "keep_id", "group_size").distinct()
        found = found.join(clashes, "digest", "left_anti").unionByName(texts.join(kept, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "digest", "keep_id", "group_size")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy groups of the whole document table, with the document that stays of each group."""
    found = find_copies(spark.read.parquet(table_path(source_dir, "documents")))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


# The same groups in SQL.
EXACT_COPIES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(n) AS text_sha256
FROM t WINDOW w AS (PARTITION BY n)
"""
