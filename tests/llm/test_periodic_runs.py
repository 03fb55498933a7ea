"""Periodic runs against a search through every period, on small texts that the tests build."""

from __future__ import annotations

import random
import re

from viewtally.llm.periodic_runs import collapse_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def runs_of(words, min_words, periods=3):
    found = {}
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(min_words, periods * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    """Invented words: stretches that repeat, touch, overlap and nest, and odd texts."""
    rng = random.Random(2)
    yield from [None, "", " \n\t", "one", "Ä " * 100, " word\tword\n" * 40, "a b " * 11 + "a b a", "long é " * 30_000]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 6)):
            base = [rng.choice(["é", "b", "See", "d e"][: rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
            words += base * rng.randint(1, 14)
        yield rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_and_kept_words(spark):
    rows = [(i if i % 9 else None, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, runs string").repartition(4)
    for min_words in (24, 6):
        done = {(r.row.doc_id, r.row.text): r for r in collapse_runs(docs, min_words).collect()}
        assert len(done) == len(set(r[:2] for r in rows))
        for doc_id, text, _ in rows:
            words, found = WORD.findall(text or ""), done[doc_id, text]
            want = runs_of(words, min_words) if len(words) < 9999 else [(0, len(words), 2)]
            gone = {i for s, n, p in want for i in range(s + p, s + n)}
            assert [tuple(r) for r in found.runs] == want
            assert (found.n_words, found.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
