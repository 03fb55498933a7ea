"""Toxicity of documents by multiple-instance learning over their sentences.

Only documents carry labels. Each sentence gets a probability of its own, and a
document is toxic when at least one sentence is: noisy-or, ``1 - prod(1 - p)``.
Training pushes the document's error down to the sentences, so the model also
tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import training
from viewtally.llm.textbytes import LOWER, RangeHasher, byte_codes, runs, slices
from viewtally.sources.tables import table_path

BITS = 18
PREFIXES = (4, 6)

IN_WORD = np.zeros(256, bool)
IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[48:58] = IN_WORD[128:] = True
IN_SENTENCE = np.ones(256, bool)
IN_SENTENCE[list(b".!?\n")] = False


class SentenceFeatures:
    """Hashed features of the words in each sentence: the word and its first bytes, A-Z lower-cased."""

    def __init__(self) -> None:
        self.codes, self.ranges = byte_codes(8)[LOWER], RangeHasher(8)

    def __call__(self, data: np.ndarray, offsets: np.ndarray):
        """Feature ids and the sentence of each; each text's first sentence; sentence byte starts and ends."""
        begin, end, first = runs(IN_SENTENCE[data], offsets)
        starts, ends, _ = runs(IN_WORD[data], offsets)
        sentence = np.searchsorted(begin, starts, "right") - 1
        codes = self.codes[data]
        kinds = [self.ranges(codes, starts, ends)] + [
            self.ranges(codes, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIXES]
        ids = np.stack([(k >> np.uint64(64 - BITS)).astype(np.int32) for k in kinds], axis=1)
        return ids.ravel(), np.repeat(sentence, len(kinds)), first, begin, end


class ToxicityModel:
    """Weights of sentence features, fitted to document labels."""

    def __init__(self, weights: np.ndarray, bias: float, shift: float = 0.0, floor: float = 0.0) -> None:
        self.weights, self.bias, self.shift, self.floor = weights, bias, shift, floor

    def sentences(self, ids: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        return training.sigmoid(np.bincount(sentence, self.weights[ids], n) + self.bias)

    def documents(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Noisy-or over each document's sentences, with the cut moved to 0.7.

        Sentences below ``floor`` do not add up, so length alone makes no text
        toxic; where there are no others, the worst of them is the score.
        """
        document = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return training.sigmoid(training.logit(self.noisy_or(p, document, len(first) - 1)) + self.shift)

    def noisy_or(self, p: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
        worst = np.zeros(n)
        np.maximum.at(worst, document, p)
        likely = np.where(p >= self.floor, np.minimum(p, 1 - 1e-9), 0.0)
        return np.maximum(worst, -np.expm1(np.bincount(document, np.log1p(-likely), n)))


def fit_toxicity(sample: DataFrame, steps: int = 120, evidence: float = 3.0, joined: tuple[int, ...] = (30, 500)) -> ToxicityModel:
    """Fit on a bounded sample with ``text`` and ``label``.

    A feature takes part when it occurs in more toxic documents than clean ones
    would explain, by ``evidence`` standard deviations; this keeps the many rare
    words from being learnt by heart. Clean documents serve again joined together,
    as many at a time as ``joined`` says: a long text is no more toxic than its
    parts. Without documents of both labels every score is low.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = SentenceFeatures()
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(0)):
                ids, sentence, first, begin, _ = features(data, offsets)
                cuts = np.searchsorted(sentence, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                     pa.array([(sentence[a:b] - f).astype(np.int32).tobytes() for a, b, f in zip(cuts[:-1], cuts[1:], first)],
                              pa.binary()), batch.column(1)[row:end]], ["ids", "sentence", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "ids binary, sentence binary, label int").toArrow()
    y = rows["label"].to_numpy().astype(float)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -8.0)
    ids = [np.frombuffer(b.as_py(), np.int32) for b in rows["ids"]]
    counts = np.zeros((2, 1 << BITS))
    for own, label in zip(ids, y.astype(int)):
        counts[label, np.unique(own)] += 1
    ratio = (y == 1).sum() / (y == 0).sum()
    telling = counts[1] - ratio * counts[0] >= evidence * np.sqrt(counts[1] + ratio**2 * counts[0] + 0.5)
    parts, document, starts, base = [], [], [], 0
    for i, (own, s) in enumerate(zip(ids, rows["sentence"])):
        s = np.frombuffer(s.as_py(), np.int32)
        parts.append((own[telling[own]], (s + base)[telling[own]]))
        starts.append(base)
        n = int(s[-1]) + 1 if len(s) else 1
        document.append(np.full(n, i))
        base += n
    clean = np.flatnonzero(y == 0)
    for size in joined:
        for at in range(0, len(clean), size):
            for i in clean[at : at + size]:
                own, first = parts[i], document[i]
                start = int(starts[i])
                parts.append((own[0], own[1] - start + base))
                document.append(np.full(len(first), len(y)))
                base += len(first)
            y = np.append(y, 0.0)
    ids, sentence = (np.concatenate(p) for p in zip(*parts))
    document = np.concatenate(document)
    model = ToxicityModel(np.zeros(1 << BITS), -4.0)
    params = [model.weights, np.array([-4.0])]
    scale = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())

    def score() -> tuple[np.ndarray, np.ndarray]:
        p = np.minimum(model.sentences(ids, sentence, base), 1 - 1e-9)
        return p, np.maximum(-np.expm1(np.bincount(document, np.log1p(-p), len(y))), 1e-9)

    def gradients() -> list[np.ndarray]:
        model.bias = float(params[1][0])
        p, whole = score()
        per_document = np.where(y == 1, -(1 - whole) / whole, 1.0) * scale
        slope = p * per_document[document]
        return [np.bincount(ids, slope[sentence], 1 << BITS) + 2e-6 * model.weights, np.array([slope.sum()])]

    training.adam(params, gradients, steps, 0.1)
    model.bias = float(params[1][0])
    # Half of what the worst sentence has in most toxic documents.
    p, worst = model.sentences(ids, sentence, base), np.zeros(len(y))
    np.maximum.at(worst, document, p)
    model.floor = float(np.quantile(worst[y == 1], 0.2)) / 2
    model.shift = training.best_shift(model.noisy_or(p, document, len(y)), y, scale, 0.7)
    model.weights = model.weights.astype(np.float32)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` as ``doc_id``, ``score`` and ``worst``: 0 to 1, and the likeliest offending sentence.

    Null and empty texts have no sentence, a score near 0 and a null ``worst``.
    Every row is scored by its text alone; other columns are ignored.
    """

    @F.arrow_udf("struct<score: double, worst: string>")
    def score(texts: pa.Array) -> pa.Array:
        features, scores, worst = SentenceFeatures(), [], []
        for _, _, data, offsets in slices(texts):
            ids, sentence, first, begin, end = features(data, offsets)
            p = model.sentences(ids, sentence, len(begin))
            scores.append(model.documents(p, first))
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                i = a + int(np.argmax(p[a:b])) if b > a else None
                worst.append(None if i is None else data[begin[i] : end[i]].tobytes().decode())
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *scores])), pa.array(worst, pa.string())],
                                          ["score", "worst"])

    return docs.select("doc_id", score(F.col("text").cast("string")).alias("new")).select("doc_id", "new.*")


def toxic_documents(spark: SparkSession, source_dir: str, per_class: int = 3000) -> DataFrame:
    """Score the whole document table; a third of it never serves for training.

    The model is fitted on at most ``per_class`` labelled documents of each label.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = fit_toxicity(training.labelled_sample(docs, labels, "toxic", 3, 1, per_class))
    return score_toxicity(docs, model).select(
        "doc_id", training.in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "worst")
