"""Where jobs keep their tables: a folder below the session's checkpoint dir.

The ingest job writes its rollups once; reports read them back, as a site
reads its pre-aggregated tables. Written tables also cut the lineage of the
stateful folds, so a lost executor re-runs at most one stage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must set it to storage every executor reaches. Only a session
    that leaves it unset (a local run) gets a fresh scratch folder here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewtally-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Hashes and ids as text take half the space of Spark's default codec.
CODEC = "zstd"


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write a table as Parquet, overwriting an earlier attempt at the same path.

    ``sort_by`` orders rows within each file so Parquet row-group statistics
    let later range filters skip data; it adds no shuffle.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def cut(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write ``df`` once below the checkpoint folder and continue from the copy.

    Used after wide row-local parsing, so the plans that follow start from
    plain columns instead of re-optimising the parser at every stage. One
    Parquet write: unlike an RDD checkpoint it does not compute ``df`` twice.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path)


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    files, where = _located(spark, path)
    return files.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isFile()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files and folders in ``path``, sorted; none when it does not exist."""
    files, where = _located(spark, path)
    found = [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []
    return sorted(n for n in found if n[0] not in "._")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which appears at once or not at all."""
    files, where = _located(spark, path)
    files.create(where, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; an error when it exists."""
    files, where = _located(spark, path)
    _, draft = _located(spark, os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}"))
    out = files.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if files.exists(where) or not files.rename(draft, where):
        raise FileExistsError(path)


@contextmanager
def job_conf(spark: SparkSession, **settings: str):
    """Apply SQL settings for the actions run inside the block, then restore them.

    The ingest job turns off constraint propagation: its plans carry wide
    parsing expressions, and inferring constraints over their aliases costs
    the optimizer far more than any filter it could derive.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
