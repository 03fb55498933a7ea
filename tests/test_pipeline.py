"""Stages of the document pipeline on small tables that the tests build."""

from __future__ import annotations

import pytest

pytest.importorskip("viewtally.llm")

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def kept(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(corpus_pipeline.keep_one_of_each(spark, docs, "").collect(), key=str)


def test_rows_without_an_id_take_part_in_near_duplicates(spark):
    rows = [(None, "a text that nothing else resembles at all", "a"), (None, "some other text that stands here alone", "a"),
            (None, "copied words in a row with and without id", "a"), (7, "copied words in a row with and without id", "a"),
            (None, None, "a")]
    assert kept(spark, rows) == sorted((r for i, r in enumerate(rows) if i != 2), key=str)


def test_one_row_of_each_group_stays_however_often_rows_repeat(spark):
    rows = [(3, "this very row was delivered again and again", "a"), (4, "this very row was delivered again and again", "a"),
            (5, "", "a"), (6, None, "b"), (8, "a row that came once and is like no other", "b")]
    assert kept(spark, rows[:4] * 20 + rows[4:]) == sorted((r for i, r in enumerate(rows) if i != 1), key=str)
