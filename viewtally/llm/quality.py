"""Document quality by attention-based multiple-instance learning over passages.

Every passage of a document is encoded from its writing statistics. A gated
attention learns from document labels which passages decide; the document's
score reads the attention-weighted mean of its passage encodings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import training
from viewtally.llm.textbytes import WordHasher, mix, slices
from viewtally.sources.tables import table_path

PASSAGE_WORDS = 64

UPPER, LOWERCASE, DIGIT, STOP = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = LOWERCASE[97:123] = DIGIT[48:58] = True
STOP[list(b".,;:?\"'()-")] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[33:127] = True
SYMBOL &= ~(UPPER | LOWERCASE | DIGIT | STOP)


class PassageFeatures:
    """Statistics of passages of ``PASSAGE_WORDS`` words, all as shares of words or bytes."""

    size = 13

    def __init__(self) -> None:
        self.words = WordHasher(lower=True, seed=9)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features by passage, and each text's first passage. A text without words has one empty passage."""
        codes, first, starts, ends = self.words(data, offsets)
        n = np.diff(first)
        passages = np.maximum(1, -(-n // PASSAGE_WORDS))
        begin = np.append(0, np.cumsum(passages))
        doc = np.repeat(np.arange(len(n)), n)
        passage = begin[doc] + (np.arange(len(codes)) - first[doc]) // PASSAGE_WORDS
        total = int(begin[-1])
        words = np.maximum(1, np.bincount(passage, minlength=total))

        def per(values: np.ndarray) -> np.ndarray:
            return np.bincount(passage, values, total)

        length = (ends - starts).astype(float)
        bytes_ = np.maximum(1, per(length))
        columns = []
        for kind in (UPPER, LOWERCASE, DIGIT, STOP, SYMBOL):
            sums = np.append(0, np.cumsum(kind[data]))
            columns.append(per((sums[ends] - sums[starts]).astype(float)) / bytes_)
        last = data[ends - 1]
        pair = mix(codes ^ mix(passage.astype(np.uint64)))
        _, once = np.unique(pair, return_index=True)
        new = np.zeros(len(codes))
        new[once] = 1
        same = np.append(False, codes[1:] == codes[:-1])[: len(codes)].astype(float)
        columns += [per(new) / words, per(same) / words, per(SYMBOL[last].astype(float)) / words,
                    per((length == 1) & SYMBOL[last]) / words, per(STOP[last].astype(float)) / words,
                    np.log1p(per(length) / words) / 3, np.log1p(words) / 5, per(length > 20) / words]
        return np.stack(columns, axis=1), begin


class QualityModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, inputs: int, hidden: int = 12, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.params = [random.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 else np.zeros(s) for s in (
            (inputs, hidden), (hidden,), (hidden, hidden), (hidden, hidden), (hidden,), (hidden,), (1,))]
        self.params[4] += random.normal(0, 0.3, hidden)
        self.mean, self.scale, self.shift = np.zeros(inputs), np.ones(inputs), 0.0

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        encode, encode_bias, value, gate, attend, read, bias = self.params
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ encode + encode_bias)
        v, g = np.tanh(h @ value), training.sigmoid(h @ gate)
        a = (v * g) @ attend
        size = np.diff(begin)
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, begin[:-1]), size))
        a /= np.repeat(np.add.reduceat(a, begin[:-1]), size)
        z = np.add.reduceat(a[:, None] * h, begin[:-1])
        return {"x": x, "h": h, "v": v, "g": g, "a": a, "z": z, "score": training.sigmoid(z @ read + bias[0])}

    def gradients(self, x: np.ndarray, begin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        f = self.forward(x, begin)
        _, _, value, gate, attend, read, _ = self.params
        error = (f["score"] - y) * weight
        size = np.diff(begin)
        dz = np.repeat(error[:, None] * read, size, axis=0)
        along = (dz * f["h"]).sum(axis=1)
        da = f["a"] * (along - np.repeat(np.add.reduceat(f["a"] * along, begin[:-1]), size))
        dv = da[:, None] * attend * f["g"] * (1 - f["v"] ** 2)
        dg = da[:, None] * attend * f["v"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dv @ value.T + dg @ gate.T) * (1 - f["h"] ** 2)
        found = [f["x"].T @ dh, dh.sum(axis=0), f["h"].T @ dv, f["h"].T @ dg,
                 (f["v"] * f["g"]).T @ da, f["z"].T @ error, np.array([error.sum()])]
        return [g + 1e-4 * p for g, p in zip(found, self.params)]


def fit_quality(sample: DataFrame, steps: int = 250) -> QualityModel:
    """Fit on a bounded sample with ``text`` and ``label``. Without both labels every score is high."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = PassageFeatures()
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(0)):
                x, begin = features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])], pa.binary()),
                     batch.column(1)[row:end]], ["x", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "x binary, label int").toArrow()
    model = QualityModel(PassageFeatures.size)
    y = rows["label"].to_numpy().astype(float)
    if len(set(y.tolist())) < 2:
        model.shift = 8.0
        return model
    bags = [np.frombuffer(b.as_py()).reshape(-1, PassageFeatures.size) for b in rows["x"]]
    x, begin = np.concatenate(bags), np.append(0, np.cumsum([len(b) for b in bags]))
    model.mean, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    training.adam(model.params, lambda: model.gradients(x, begin, y, weight), steps, 0.02)
    model.shift = training.best_shift(model.forward(x, begin)["score"], y, weight, 0.7)
    return model


def quality_scorer(model: QualityModel):
    """A column function from text to a quality score between 0 and 1; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, scores = PassageFeatures(), [np.zeros(0)]
        for _, _, data, offsets in slices(texts):
            found = model.forward(*features(data, offsets))["score"]
            scores.append(training.sigmoid(training.logit(found) + model.shift))
        return pa.array(np.concatenate(scores))

    return score


def train_quality(spark: SparkSession, source_dir: str, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each label, leaving out a fourth of all ids."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return fit_quality(training.labelled_sample(docs, labels, "quality", 4, 2, per_class))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the whole document table by text alone."""
    score = quality_scorer(train_quality(spark, source_dir))
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return docs.select("doc_id", training.in_fold(4, 2).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
