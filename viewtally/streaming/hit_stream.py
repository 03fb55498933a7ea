"""Streaming ingest of the hit log into the site's stored tables.

Every micro-batch goes through the step that also adds hits in batch jobs
(``plans.ingest.add_hits``): stored hits are left out, late ones change what came
after them, and all tables are published together. Whatever the order of the
files, the split into batches and the number of restarts, the tables therefore
equal those of one batch job, and a batch that is replayed changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewtally.config import DEFAULT_SITE, Site
from viewtally.plans import store
from viewtally.plans.ingest import Rollups, open_rollups, refresh_tables, run_ingest
from viewtally.plans.site_tables import SiteTables
from viewtally.sources import schemas
from viewtally.sources.tables import table_path
from viewtally.streaming.sources import stream_path


def run_hit_stream(spark: SparkSession, hits_path: str, source_dir: str, root: str,
                   site: Site = DEFAULT_SITE, files_per_batch: int | None = None) -> Rollups:
    """Read ``hits_path`` as a stream until caught up, keeping the tables below ``root``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        tables = SiteTables(spark, root)
        if tables.version:
            refresh_tables(tables, source_dir, site, batch)
        else:
            run_ingest(spark, source_dir, site, root, batch)

    reader = spark.readStream.schema(schemas.HITS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(stream_path(spark, hits_path))
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return open_rollups(SiteTables(spark, root))


def stream_hit_log(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Run the streaming ingest over the hit log and return its hourly views rollup."""
    root = store.new_store(spark, "hit-stream")
    return run_hit_stream(spark, table_path(source_dir, "hits"), source_dir, root, site).views.drop("date")
