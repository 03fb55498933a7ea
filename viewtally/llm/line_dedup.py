"""Line deduplication by a range-partitioned, sorted stream of line hashes.

Only hashes and positions are shuffled. They are range-partitioned by (hash,
document), so a line that a third of all documents hold is spread over many
tasks, and each task reads its rows in order: the first document of a line
comes first. A line that continues from one partition into the next is decided
with a summary of one row per partition. What returns per document is a
compressed bitmap of the lines to drop, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from viewtally.llm.textbytes import IS_WORD, LOWER, RangeHasher, byte_codes, slices
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

LINE_SCHEMA = "h1 long, h2 long, doc_id long, line int"
FOUND_SCHEMA = "part int, h1 long, h2 long, doc_id long, line int, seen long, edge boolean"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Two independent 64-bit hashes of every line's key, for keys of at least ``min_chars`` code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, hashers = [byte_codes(1)[LOWER], byte_codes(2)[LOWER]], [RangeHasher(1), RangeHasher(2)]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in slices(batch.column(1)):
                # Lines start where a text starts and after each newline that does not end its text.
                after = np.flatnonzero(data == 10) + 1
                text_end = np.zeros(len(data) + 1, bool)
                text_end[offsets[1:]] = True
                starts = np.sort(np.concatenate([after[~text_end[after]], offsets[:-1][np.diff(offsets) > 0]]))
                doc = np.searchsorted(offsets[1:], starts, "right")
                ends = np.append(starts[1:], len(data))
                words = np.flatnonzero(IS_WORD[data])
                if not len(words):
                    continue
                a, b = np.searchsorted(words, starts), np.searchsorted(words, ends) - 1
                full = np.flatnonzero(b >= a)
                lo, hi = words[a[full]], words[b[full]] + 1
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = chars[hi] - chars[lo] >= min_chars
                full, lo, hi = full[long], lo[long], hi[long]
                first = np.searchsorted(doc, np.arange(len(offsets) - 1))
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(h(c[data], lo, hi).view(np.int64)) for c, h in zip(codes, hashers)),
                    pa.array(ids[row:end][doc[full]]), pa.array((full - first[doc[full]]).astype(np.int32)),
                ], ["h1", "h2", "doc_id", "line"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, LINE_SCHEMA)


def _stream(min_docs: int):
    """Find repeated lines in one sorted partition, holding back only what is undecided.

    Yields rows to drop. ``seen`` counts the documents of a line in this
    partition up to the row. Rows of the partition's first line, and rows of its
    last one that still miss a further document, come out marked ``edge``; rows
    with line -1 give the number of documents those two lines have here.
    """
    names = ["part", "h1", "h2", "doc_id", "line", "seen", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def out(rows: np.ndarray, seen: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, np.int32)), *(pa.array(rows[:, i]) for i in range(3)),
                 pa.array(rows[:, 3].astype(np.int32)), pa.array(seen), pa.array(edge)], names)

        first, last, held, held_seen = None, None, np.empty((0, 4), np.int64), np.empty(0, np.int64)
        count = first_count = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            before = np.vstack([rows[:1] if last is None else last[None], rows[:-1]])
            new_key = (rows[:, :2] != before[:, :2]).any(axis=1)
            new_doc = new_key | (rows[:, 2] != before[:, 2])
            if last is None:
                first, new_key[0], new_doc[0] = rows[0, :2], True, True
            docs = np.cumsum(new_doc) + count
            base = np.maximum.accumulate(np.where(new_key, docs - 1, 0))
            seen = docs - base
            rows, seen = np.vstack([held, rows]), np.concatenate([held_seen, seen])
            key = np.concatenate([np.zeros(len(held), np.int64), np.cumsum(new_key)])
            total = np.zeros(int(key[-1]) + 1, np.int64)
            np.maximum.at(total, key, seen)
            in_first = (rows[:, :2] == first).all(axis=1)
            if in_first.any():
                first_count = int(seen[in_first].max())
            open_ = (key == key[-1]) & (total[key] < min_docs) & (seen > 1) & ~in_first
            drop = in_first | ((seen > 1) & (total[key] >= min_docs))
            yield out(rows[drop], seen[drop], in_first[drop])
            held, held_seen, last, count = rows[open_], seen[open_], rows[-1], int(seen[-1])
        if last is not None:
            yield out(held, held_seen, np.ones(len(held), bool))
            ends = [(*first, 0, -1, first_count)] + [(*last[:2], 0, -1, count)] * bool((last[:2] != first).any())
            ends = np.array(ends, np.int64)
            yield out(ends[:, :4], ends[:, 4], np.ones(len(ends), bool))

    return run


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines each document loses: ``doc_id, n_dropped, dropped`` (a zlib-compressed bitmap).

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` code points that ``min_docs`` documents hold
    stay only in the largest ``doc_id`` among them. Documents that lose nothing
    have no row. Null and empty texts hold no key; rows that share a ``doc_id``
    count as one document; other columns are ignored.
    """
    spark = docs.sparkSession
    order = ["h1", "h2", F.desc("doc_id")]
    lines = cut(line_hashes(docs.where("doc_id is not null"), min_chars), "lines")
    found = cut(lines.repartitionByRange(*order).sortWithinPartitions(*order, "line")
                .mapInArrow(_stream(min_docs), FOUND_SCHEMA), "repeated-lines")
    # At most two rows per partition: lines that may go on in the next one.
    earlier: dict[tuple[int, int], int] = {}
    edges = []
    for r in found.where("line = -1").orderBy("part").collect():
        edges.append((r.part, r.h1, r.h2, earlier.get((r.h1, r.h2), 0)))
        earlier[r.h1, r.h2] = edges[-1][3] + r.seen
    edges = spark.createDataFrame([(*e, earlier[e[1], e[2]]) for e in edges],
                                  "part int, h1 long, h2 long, earlier long, total long")
    across = found.where("edge and line >= 0").join(F.broadcast(edges), ["part", "h1", "h2"]).where(
        (F.col("total") >= min_docs) & (F.col("earlier") + F.col("seen") > 1))
    drops = found.where("not edge").select("doc_id", "line").unionByName(across.select("doc_id", "line"))

    @F.arrow_udf("binary")
    def bitmap(lists: pa.Array) -> pa.Array:
        out = []
        for lines in lists:
            at = lines.values.to_numpy()
            bits = np.zeros(int(at.max()) + 1, bool)
            bits[at] = True
            out.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        return pa.array(out, pa.binary())

    return drops.groupBy("doc_id").agg(F.collect_set("line").alias("at")).select(
        "doc_id", F.size("at").cast("long").alias("n_dropped"), bitmap("at").alias("dropped"))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_lines", LongType())]))
def _without_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, counts = [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        counts.append(len(lines))
        if bitmap is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=None)
            bits = np.pad(bits, (0, max(0, len(lines) - len(bits))))
            text = "\n".join(line for line, drop in zip(lines, bits.tolist()) if not drop)
        kept.append(text)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n_lines"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without its repeated lines, as ``row`` (all its columns), ``n_lines`` and ``n_dropped``.

    Rules as in :func:`keep_bitmaps`. ``n_lines`` counts lines before dropping; a
    null text has one and stays null.
    """
    maps = keep_bitmaps(docs, min_chars, min_docs).toDF("line_doc_id", "n_dropped", "dropped")
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(maps, F.col("row_id") == F.col("line_doc_id"), "left").select(
        "row", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), _without_lines("row.text", "dropped").alias("new"))
    return joined.select(F.col("row").withField("text", F.col("new.text")).alias("row"), "new.n_lines", "n_dropped")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and the digest of what stays, for every document of the document table."""
    done = drop_repeated_lines(spark.read.parquet(table_path(source_dir, "documents")))
    return done.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


# The same result in SQL.
REPEATED_LINES_SQL = """
WITH t AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS ls FROM documents),
l AS (SELECT doc_id, unnest(ls) AS line, unnest(range(len(ls))) AS i FROM t),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
g AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(keeper) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM k LEFT JOIN g USING (key) GROUP BY doc_id
"""
