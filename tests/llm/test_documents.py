"""Document operators against plain Python on small tables that the tests build."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtally.llm import (
    embedding_dedup, exact_dedup, jaccard_join, line_dedup, mixing, packing, personal_data, quality, substring_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, row string, dropped int"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    line, passage = "A line that many of these documents share.", prose(50)
    texts = [None, "", " \n\t ", "\n", "one", "One", prose(6000)]
    for _ in range(12):
        base = prose(rng.randint(3, 150))
        near = base.split()
        near[len(near) // 2] = "changed"
        texts += [base, base.upper() if base.isascii() else base, " ".join(near), base + "\n" + line, f"{passage}\r\n{prose(9)}\n"]
    texts += ["the same text again and again"] * 40
    return [(i, t, rng.choice(["a", "b", "ß", None]), "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def collected(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_exact_copies(docs, rows, digest_bytes):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(UPPER)].append(i)
    want = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert collected(exact_dedup.find_copies(docs, digest_bytes=digest_bytes), "keep_id", "group_size") == want


def test_repeated_lines_across_partitions(spark, docs, rows):
    held = collections.defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        done = line_dedup.drop_repeated_lines(docs).select(
            F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.coalesce("row.text", F.lit("")))
        assert {r[0]: tuple(r[1:]) for r in done.collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_passages(docs, rows):
    length = 35
    split = {i: words(text) for i, text, *_ in rows}
    count = collections.Counter(tuple(w[j : j + length]) for w in split.values() for j in range(len(w) - length + 1))
    want = {}
    for i, w in split.items():
        keep = [True] * len(w)
        for j in range(len(w) - length + 1):
            if count[tuple(w[j : j + length])] > 1:
                keep[j : j + length] = [False] * length
        want[i] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k))
    assert collected(substring_dedup.remove_repeats(docs, length), "n_words", "n_removed", "text") == want


def test_similar_documents(docs, rows):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
            for i, w in ((i, words((text or "").translate(UPPER))) for i, text, *_ in rows)}
    component = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    component[a] = component[b] = min(component[a], component[b])
    want = {i: (len(sets[i]), component[i]) for i in sets}
    assert collected(jaccard_join.join_similar(docs), "n_shingles", "component_id") == want


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, length = Tokenizer.from_file(path), 256
    pieces = collections.defaultdict(list)
    windows = collections.defaultdict(list)
    for r in packing.pack(docs, path, length=length).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for window in windows.values():
        at = 0
        for offset, size in sorted(window):
            assert offset == at
            at += size
        assert at <= length


def test_mixing_meets_targets(docs, rows):
    found = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    taken, target = collections.Counter(), {}
    for r in found:
        assert r.size == len(words(rows[r.doc_id][1])) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size * (1 + 1e-9)
    assert sum(target.values()) == pytest.approx(sum(len(words(r[1])) for r in rows))
    for source, t in target.items():
        assert taken[source] == pytest.approx(t, rel=0.1, abs=20)


def test_mixing_does_not_depend_on_how_the_input_is_split(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, i, i // 3]), "w " * rng.randint(0, 40) + str(i), rng.choice("ab")) for i in range(600)]
    rows += [(5, "one row that came very often", "a")] * 90
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [collections.Counter(mixing.mix_sources(d, group_rows=20).select("row.doc_id", "row.text", "copies").collect())
             for d in (docs.coalesce(1), docs.repartition(7))]
    assert found[0] == found[1] and found[0].total() == len(rows)


def test_embeddings(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + rng.normal(scale=0.1, size=(30, 16)), np.repeat(base[:1], 8, axis=0)])
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist() + odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.link_embeddings(vectors).collect()}
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    for a, b in zip(*np.nonzero(linked)):
        assert found[a].component_id == found[b].component_id
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(x), len(x) + len(odd)))


def test_strict_personal_data():
    # Made-up contact data.
    text = "é a@b.example, 10.0.0.256 10.0.0.25, then 4111 1111 1111 1111 +1 (555) 010-0199 x@y"
    found = [(personal_data.KINDS[kind], text[a:b]) for a, kind, b in personal_data.strict_spans(text)]
    assert found == [("email", "a@b.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]


@pytest.mark.parametrize("text, want", [
    # Made-up contact data.
    ("212-555-0134 646-555-0199", {("phone", "212-555-0134"), ("phone", "646-555-0199")}),
    ("2024 212-555-0134", {("phone", "212-555-0134"), ("card", "2024 212-555-0134")}),
    ("10.0.0.25 (212) 555-0134", {("phone", "(212) 555-0134")}),
    ("at 10[.]0[.]0[.]25 or 10 dot 0 dot 0 dot 26", {("ip", "10[.]0[.]0[.]25"), ("ip", "10 dot 0 dot 0 dot 26")}),
])
def test_proposed_personal_data(text, want):
    found = personal_data.proposals(text, personal_data.strict_spans(text))
    assert want <= {(personal_data.KINDS[kind], text[a:b]) for a, kind, b in found}


def test_rare_kinds_of_personal_data_are_learnt(spark):
    # Made-up card numbers, in one of 100 texts; the others hold order numbers.
    rng = random.Random(4)
    number = lambda: "".join(rng.choice("0123456789") for _ in range(15))
    card = lambda n: next(n + d for d in "0123456789" if personal_data.luhn(n + d))
    rows = [(i, f"paid with card {card(number())} today" if i % 100 == 0 else f"order {number()[:4]}/{number()[:4]}/{number()[:4]} sent")
            for i in range(2000)]
    model = personal_data.fit_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), documents=100)
    new = "/".join(re.findall("....", card(number())))
    test = spark.createDataFrame([(1, f"paid with card {new} today")], "doc_id long, text string")
    assert collected(personal_data.find_personal_data(test, model), "spans") == {1: ("card:15:34",)}


def test_classifiers_learn_and_score_odd_texts(spark, docs, rows):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["sun", "tree", "river", "stone", "cloud", "bird"]) + rng.choice("abcdef") for _ in range(n))
    labelled = [(prose(80) + (". " + prose(2) + " vilest " + prose(3) if i % 2 else "") + ". " + prose(30), i % 2) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, label int"))
    test = spark.createDataFrame([(1, prose(60) + ". so vilest here. " + prose(60)), (2, prose(120))], "doc_id long, text string")
    found = collected(toxicity.score_toxicity(test, model), "score", "worst")
    assert found[1][0] >= 0.7 > found[2][0] and "vilest" in found[1][1]
    junk = [(prose(150) if i % 2 else prose(70) + " @@## %%&&" * 60, i % 2) for i in range(200)]
    good = quality.fit_quality(spark.createDataFrame(junk, "text string, label int"))
    scores = collected(test.unionByName(spark.createDataFrame([(3, "%%&& @@## " * 90)], test.schema)).select(
        "doc_id", quality.quality_scorer(good)("text").alias("score")), "score")
    assert scores[2][0] >= 0.7 > scores[3][0]
    for done in (toxicity.score_toxicity(docs, model), docs.select("doc_id", quality.quality_scorer(good)("text").alias("score"))):
        assert all(0 <= r.score <= 1 for r in done.collect())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (exact_dedup.find_copies, line_dedup.drop_repeated_lines, substring_dedup.remove_repeats,
                jaccard_join.join_similar, mixing.mix_sources):
        assert run(empty).count() == 0, run.__name__
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert personal_data.find_personal_data(empty, personal_data.fit_spans(empty)).count() == 0
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_a_source_without_words_does_not_stop_the_mix(spark):
    rows = [(1, "three words here", "a"), (2, "two words", "b"), (3, None, "empty"), (4, " ", "empty")]
    found = {r.doc_id: (r.size, r.target) for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).select(
        "row.doc_id", "size", "target").collect()}
    assert set(found) == {1, 2, 3, 4} and found[3] == found[4] == (0, 0)
    assert mixing.mix_sources(spark.createDataFrame(rows[2:], "doc_id long, text string, source string")).count() == 2


def test_rows_without_an_id_lose_their_repeated_passages_too(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(None, "first " + passage), (None, passage + " second"), (3, "third"), (None, None)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found) == [(0, 0, ""), (0, 40, "first"), (0, 40, "second"), (3, 0, "third")]


def test_vectors_without_an_id_link_with_nothing(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_embeddings(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), None: (0, None)}


def test_long_clean_texts_are_not_toxic(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    sentence = lambda: " ".join(rng.choice(vocabulary) for _ in range(8)) + "."
    # An invented slur marks toxic texts; some clean texts share words with them by chance.
    rows = [(" ".join([sentence() for _ in range(6)] + ["you zorgblat go away."] * (i % 2)), i % 2, "clash") for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int, doc_id string"))
    long = " ".join(sentence() for _ in range(20_000))
    test = spark.createDataFrame([(1, long), (2, long + " you zorgblat go away.")], "doc_id long, text string")
    found = collected(toxicity.score_toxicity(test, model), "score")
    assert found[1][0] < 0.7 <= found[2][0]
