"""Streaming broken-link table: an idempotent upsert per micro-batch.

Each micro-batch folds its requests into (url, referrer) rows and writes them
as that batch's delta; a replayed batch overwrites its own delta. The table is
the merge of all deltas (hits add, first and last seen widen), so any split
into batches, and any restart from the checkpoint, gives the batch result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewtally.config import DEFAULT_SITE, Site
from viewtally.operators import rollups
from viewtally.plans import store
from viewtally.plans.maintenance import RollupStore
from viewtally.sources import schemas
from viewtally.sources.tables import table_path
from viewtally.streaming.sources import stream_path


def run_not_found_stream(spark: SparkSession, requests_path: str, root: str, site: Site = DEFAULT_SITE,
                         files_per_batch: int | None = None) -> RollupStore:
    table = RollupStore(spark, root, "not_found")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(str(batch_id), rollups.rollup_not_found(batch, site.home_url))

    reader = spark.readStream.schema(schemas.NOT_FOUND_HITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(stream_path(spark, requests_path))
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_not_found_log(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Stream the missing-page log into the broken-link table and return the table."""
    root = store.new_store(spark, "not-found-stream")
    return run_not_found_stream(spark, table_path(source_dir, "not_found_hits"), root, site).read()
