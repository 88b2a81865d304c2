"""Judge the quality of whole texts with a classifier learnt from positive and unlabelled documents.

Trusted documents (label 1) and unlabelled web text are all it learns from.
With the share of good documents, the class prior, known or estimated, the
risk on bad documents is what the unlabelled ones show minus what the good
ones among them explain. That difference cannot be negative, so it is held at
0 or above (non-negative risk), which keeps the model from overfitting.

The features are language-independent: how often one kind of character
follows another, how often a word repeats the one before it, how varied the
words are, how far the text can be compressed, and its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from regflow.llm.shingles import word_hashes

# Bytes by kind: 0 is any other ASCII sign, then each string below, then UTF-8's leading and following bytes.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t", ".", ",", ";:", "!", "?",
          "'\"`", "#", "$%&*", "|", "()[]{}<>", "-_/\\", "=+~^@")
_KIND = np.zeros(256, "i4")
for _number, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _number
_KIND[192:], _KIND[128:192] = len(_KINDS) + 1, len(_KINDS) + 2
_N = len(_KINDS) + 3
FEATURES = _N * _N + 6


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text; an empty or NULL text has zeros only."""
    features = np.zeros(FEATURES, "f4")
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return features
    pairs = np.zeros(_N * _N, "i8")
    for at in range(0, len(data), 1 << 20):  # long texts by the megabyte, each sharing a byte with the next
        kinds = _KIND[np.frombuffer(data, "u1", min((1 << 20) + 1, len(data) - at), at)]
        pairs += np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N)
    packed = len(zlib.compress(data, 1)) / (len(data) + 20)
    features[:-6] = np.sqrt(pairs / max(1, len(data) - 1))
    words = word_hashes(data)
    if len(words):
        repeated = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        features[-6:-3] = np.sqrt(repeated), repeated, len(np.unique(words)) / len(words)
    features[-3:] = packed, np.log1p(len(data)) / 10, packed * np.log1p(len(data)) / 10
    return features


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        value = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03,
                            penalty: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model by Adam, in ever smaller steps.

    The loss is the probability given to the wrong side. It is bounded, so the
    difference between two samples isn't swamped by a few extreme texts, as
    it would be with a logarithmic loss.

    Without good or without unlabelled texts, every text scores the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    start = float(np.log(prior / (1 - prior)))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), start)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(FEATURES), start
    first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        g, u = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) for x in (good, unlabelled))
        bad_risk = u.mean() - prior * g.mean()
        g_slope, u_slope = prior * g * (1 - g) / len(g), u * (1 - u) / len(u)
        if bad_risk >= 0:
            on_good, on_unlabelled = -2 * g_slope, u_slope
        else:  # the bad texts' risk fell below 0: step back from what caused it
            on_good, on_unlabelled = g_slope, -u_slope
        slope = np.append(on_good @ good + on_unlabelled @ unlabelled + penalty * weights, on_good.sum() + on_unlabelled.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, from these two samples alone.

    Where a score is so high that only good texts reach it, the share of
    unlabelled texts above it is the prior times the share of good ones.
    Elsewhere bad texts add to it, so the smallest ratio of the two shares is
    the estimate, with an allowance for the error of small shares. One half
    of each sample fits the scores, the other half is counted.
    """
    if len(good) < 2 or len(unlabelled) < 2:
        return 0.5
    order = np.random.default_rng(0)  # rows may follow a pattern, so the halves are drawn
    good, unlabelled = order.permutation(good), order.permutation(unlabelled)
    model = fit_positive_unlabelled(good[::2], unlabelled[::2], 0.5)
    reached, others = np.sort(model.score(good[1::2])), np.sort(model.score(unlabelled[1::2]))
    above = 1 - np.arange(len(reached)) / len(reached)
    others_above = 1 - np.searchsorted(others, reached, "left") / len(others)
    error = np.sqrt(1 / len(reached)) + np.sqrt(1 / len(others))
    best = np.argmin((others_above + error) / above)
    return float(min(1.0, others_above[best] / above[best]))


def learn_quality(documents: DataFrame, labels: DataFrame, learnable: Column, sample: int = 8000) -> QualityModel:
    """Fit a model on at most ``sample`` good and ``sample`` unlabelled documents, drawn by a hash of their doc_id.

    ``labels`` holds doc_id and ``quality``; ``learnable`` is a condition on
    doc_id. The class prior is the share of good among the labelled documents;
    labels of bad documents serve for nothing else. Without any of them it is
    estimated from the good and the unlabelled texts. If every document is
    labelled, all of them stand for the unlabelled ones.
    """
    known = labels.where(learnable & F.col("quality").isNotNull()).select("doc_id", "quality")
    share = known.agg(F.avg("quality")).first()[0]

    def draw(ids: DataFrame, kind: int) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample).withColumn("kind", F.lit(kind))

    unlabelled = documents.where(learnable).select("doc_id").join(known, "doc_id", "left_anti")
    if unlabelled.isEmpty():
        unlabelled = documents.where(learnable)
    wanted = F.broadcast(draw(known.where("quality = 1"), 1).unionByName(draw(unlabelled, 0)))  # at most 2 x sample ids

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["doc_id", "kind", "features"])

    # A doc_id on several rows counts once, so the sample keeps its bound.
    drawn = documents.select("doc_id", "text").join(wanted, "doc_id").select(F.col("doc_id").cast("long"), "kind", "text")
    table = drawn.mapInArrow(features, "doc_id long, kind int, features binary").dropDuplicates(["doc_id", "kind"]).toArrow()
    matrix = np.frombuffer(b"".join(table["features"].to_pylist()), "f4").reshape(-1, FEATURES)
    kinds = np.array(table["kind"].to_pylist(), int)
    good, others = matrix[kinds == 1], matrix[kinds == 0]
    return fit_positive_unlabelled(good, others, estimate_prior(good, others) if share in (None, 1) else float(share))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, to every document; empty and NULL texts have one too."""
    names = [c for c in documents.columns if c != "score"]
    place = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for at in range(0, batch.num_rows, 512):
                texts = batch.column(place).slice(at, 512)
                scores[at:at + 512] = model.score(np.stack([text_features(t.as_py()) for t in texts]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    kept = documents.select(*names)
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())]))
