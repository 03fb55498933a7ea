"""What the document classifiers share: folds, a bounded labelled sample, and fitting."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether ``crc32(doc_id as text)`` leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, folds: int, fold: int, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` documents of each label, outside the held-out fold.

    Chosen by a hash of ``doc_id``, so reruns agree; null labels and null ids are skipped.
    """
    known = labels.where(F.col(column).isNotNull() & ~in_fold(folds, fold)).select(
        F.col("doc_id").alias("labelled_id"), F.col(column).cast("int").alias("label"))
    picks = [known.where(F.col("label") == y).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
             for y in (0, 1)]
    chosen = F.broadcast(picks[0].unionByName(picks[1]))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def adam(params: list[np.ndarray], gradients: Callable[[], list[np.ndarray]], steps: int, rate: float) -> None:
    """Minimise in place with Adam."""
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        for p, g, m, v in zip(params, gradients(), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)


def logit(p: np.ndarray | float) -> np.ndarray:
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return np.log(p / (1 - p))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_shift(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, target: float) -> float:
    """What to add to logits so that the cut with the fewest weighted errors lies at ``target``.

    The cut is set midway in the gap it falls into.
    """
    if not len(scores):
        return 0.0
    z = logit(scores)
    order = np.argsort(z)
    z, y, w = z[order], labels[order], weights[order]
    # errors[i]: with the i lowest scores called 0 and the rest 1.
    errors = np.append(0, np.cumsum(np.where(y == 1, w, -w))) + w[y == 0].sum()
    edges = np.concatenate([[z[0] - 2], (z[1:] + z[:-1]) / 2, [z[-1] + 2]])
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    return float(logit(target) - edges[best[len(best) // 2]])
