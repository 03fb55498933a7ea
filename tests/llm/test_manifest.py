"""The distributed manifest against one tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from viewtally.llm.manifest import build_manifest, folded, leaf


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fanout):
    """Root and the siblings before and after each leaf's node, level by level."""
    nodes, proofs = [(n, [i]) for i, n in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            names = [n for n, _ in run]
            for place, (_, members) in enumerate(run):
                for i in members:
                    proofs[i].append(("".join(names[:place]), "".join(names[place + 1 :])))
            above.append((digest(*names), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], proofs


def manifest(rows, fanout):
    groups = {}
    for doc_id, text, source in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, row_digest(doc_id, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    made = [tree([r[2] for r in sorted(groups[g])], fanout) for g in order]
    root, above = tree([subroot for subroot, _ in made], fanout)
    return sorted((doc_id, n, subroot, root, tuple(proof + upper)) for g, (subroot, proofs), upper in zip(order, made, above)
                  for (known, i, n), proof in zip(sorted(groups[g]), proofs) for doc_id in [str(i) if known else ""])


@pytest.mark.parametrize("fanout, block_levels", [(2, 1), (3, 2), (16, 2)])
def test_manifest(spark, fanout, block_levels):
    rng = random.Random(fanout)
    rows = [(rng.choice([None, i, i, i, i // 2]), rng.choice([None, "", f"é {i}"]), rng.choice(["hot"] * 9 + ["a", "é", "", None]))
            for i in range(230)] + [(1, "alone", "Z"), (5, "came twice", "b"), (5, "came twice", "b")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, leaf string").repartition(5)
    made = build_manifest(docs, leaf(F.col("doc_id"), F.col("text")), fanout=fanout, block_levels=block_levels)
    found = made.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(("" if r.row.doc_id is None else str(r.row.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)))
                  for r in found) == manifest(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, None, None)], "doc_id long, text string, source string")
    row = build_manifest(docs, leaf(F.col("doc_id"), F.col("text"))).first()
    assert (row.leaf, row.subroot, row.root, row.proof) == (digest("--"), digest("--"), digest("--"), [])
    assert build_manifest(docs.limit(0), leaf(F.col("doc_id"))).count() == 0
