"""Readers for the raw site tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` below ``source_dir`` (a folder or a file)."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return path if "://" in source_dir or os.path.exists(path) else os.path.join(source_dir, name)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one site table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source_dir, name))


def read_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "posts")


def read_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "counters")
