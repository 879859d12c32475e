"""A quality classifier: a linear support vector machine over naive Bayes features.

Each text becomes a set of n-gram indicators. Every indicator is scaled by its log-count ratio, that is by how much more often
it occurs in good texts than in bad ones, and a linear model with hinge loss is fitted to the scaled indicators by dual
coordinate descent. The indicators are trigrams of character classes (a capital, a small letter, each punctuation mark), which
carry over to words never seen in training, n-grams that tell how words repeat, and hashed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table
from gridspark.llm.word_hashes import Words, text_bytes, text_groups, words_of

#: Labelled texts that a model is fitted to at most.
SAMPLE_ROWS = 12_000

_CLASSES = 32
_TRIGRAMS = _CLASSES**3
_REPEATS = 16
_WORDS = 1 << 15
FEATURES = _TRIGRAMS + _REPEATS + _WORDS


def _character_classes() -> np.ndarray:
    """Byte to class: white space, digits, capitals, small letters, other scripts, and the marks one by one."""
    table = np.zeros(256, np.int32)
    marks = "!\"#$%&'()*+,-./:;<=>?@[]_{|}~"
    for k, group in enumerate(["\t\r\v\f ", "\n", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"]):
        table[[ord(c) for c in group]] = k + 1
    table[128:] = 5
    for k, mark in enumerate(marks):
        table[ord(mark)] = min(6 + k, _CLASSES - 1)
    return table


_CLASS_OF = _character_classes()


def feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of each text, ascending. Null and empty texts have none."""
    seen = np.zeros(FEATURES, bool)
    for begin, end in text_groups(texts):
        group = texts[begin:end]
        data, borders = text_bytes(group)
        classes = _CLASS_OF[data]
        trigrams = (classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:]
        words = words_of(group)
        repeats, buckets = _repeat_patterns(words), (words.hashes % np.uint64(_WORDS)).astype(np.int64)
        for i in range(end - begin):
            first, last = words.first[i], words.first[i + 1]
            seen[trigrams[borders[i] : max(borders[i], borders[i + 1] - 2)]] = True
            seen[_TRIGRAMS + repeats[first : max(first, last - 3)]] = True
            seen[_TRIGRAMS + _REPEATS + buckets[first:last]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found


def _repeat_patterns(words: Words) -> np.ndarray:
    """For each run of four words, which of them equal the word before, as a number below 16."""
    same = np.zeros(len(words.hashes) + 4, np.int64)
    same[1 : len(words.hashes)] = words.hashes[1:] == words.hashes[:-1]
    return same[:-4] + 2 * same[1:-3] + 4 * same[2:-2] + 8 * same[3:-1]


def log_count_ratios(sets: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each feature is in texts labelled 1 than in those labelled 0."""
    shares = []
    for label in (1, 0):
        counts = np.zeros(FEATURES, np.int64)
        for features in (s for s, y in zip(sets, labels) if y == label):
            counts[features] += 1  # a text has each feature once
        shares.append((counts + smoothing) / ((labels == label).sum() + 2 * smoothing))
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(
    sets: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, penalty: float = 1.0, epochs: int = 12, seed: int = 5
) -> np.ndarray:
    """Weights that minimise ``|w|^2 / 2 + penalty * sum(hinge loss)`` over unit-length rows; the last weight is the intercept."""
    signs = np.where(labels == 1, 1.0, -1.0)
    rows = [np.append(s, np.int32(FEATURES)) for s in sets]
    values = [unit(scale, s) for s in sets]
    weights, dual = np.zeros(FEATURES + 1), np.zeros(len(sets))
    norms = [float(v @ v) for v in values]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(sets)):
            gradient = signs[i] * float(weights[rows[i]] @ values[i]) - 1.0
            new = min(max(dual[i] - gradient / norms[i], 0.0), penalty)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def unit(scale: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scaled indicators of one text with length one, and a constant for the intercept."""
    values = scale[features]
    length = float(np.sqrt(values @ values)) or 1.0
    return np.append(values / length, 1.0)


def margins(sets: Iterator[np.ndarray], scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[np.append(s, FEATURES)] @ unit(scale, s) for s in sets], float)


def calibrated(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, by Newton's method with smoothed labels."""
    good, bad = (labels == 1).sum(), (labels != 1).sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs = np.column_stack([margin, np.ones(len(margin))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        curvature = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, inputs.T @ (p - wanted) + 1e-3 * (curve - [1.0, 0.0]))
        curve = curve - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


class QualityModel:
    """A fitted classifier: about half a megabyte, whatever the size of the corpus."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        """Four fifths of the texts fit the weights, the others the curve from margins to probabilities."""
        held = np.arange(len(sets)) % 5 == 4
        fit = [s for s, h in zip(sets, held) if not h]
        scale = log_count_ratios(fit, labels[~held])
        weights = dual_coordinate_descent(fit, scale, labels[~held])
        curve = calibrated(margins((s for s, h in zip(sets, held) if h), scale, weights), labels[held])
        self.scale, self.weights, self.curve = scale.astype(np.float32), weights.astype(np.float32), curve

    @classmethod
    def uninformed(cls, labels: np.ndarray) -> QualityModel:
        """A model for labels that are not of both kinds: every text gets the smoothed share of good ones, 0.5 without any label."""
        model = cls.__new__(cls)
        model.scale, model.weights = np.zeros(FEATURES, np.float32), np.zeros(FEATURES + 1, np.float32)
        model.curve = (0.0, float(np.log(((labels == 1).sum() + 1) / ((labels != 1).sum() + 1))))
        return model

    @property
    def informed(self) -> bool:
        """Whether the model tells texts apart at all."""
        return bool(self.weights.any())

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = margins(feature_sets(texts), self.scale, self.weights)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * margin + self.curve[1], -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit to at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; other columns are ignored, as are null ids and labels. Of an id that landed several times one
    text counts. If either label has no text, the model is uninformed.
    """
    known = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.astype(np.int32) for s in feature_sets(batch["text"])], pa.list_(pa.int32()))
            yield pa.record_batch([batch["doc_id"], batch["quality"].cast(pa.int32()), sets], ["doc_id", "quality", "found"])

    sample = texts.mapInArrow(featured, "doc_id long, quality int, found array<int>").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    quality = sample["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        return QualityModel.uninformed(quality)
    order = np.random.default_rng(3).permutation(len(quality))
    sets = [s for chunk in sample["found"].chunks for s in _split(chunk)]
    return QualityModel([sets[i] for i in order], quality[order])


def _split(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(lists) else []


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text would be labelled good. Null and empty texts get the score of no features."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, chosen by checksum, never takes part in fitting. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, by a model that has not seen the held-out ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
