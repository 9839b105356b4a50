"""A text-quality classifier: naive Bayes support vectors.

A text is the set of byte n-grams in it. Each n-gram weighs as much as naive
Bayes says: the log ratio of its share among good and among bad texts. A
linear support vector machine is then fitted to these weighted sets by dual
coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.text_arrays import SPACES, slices, span_hashes, text_bytes, word_spans

#: N-grams are hashed into so many features.
FEATURES = 1 << 18
#: Shares of word pairs that are one word twice.
REPEATS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.8])
#: Most labelled texts that a model is fitted to.
TRAINING_ROWS = 6000


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Which features each text has: its bytes, pairs and triples, and how often a word repeats the one before.

    That last one stands for all pairs of equal words, whichever word it is;
    each of ``REPEATS`` that their share reaches is a feature.
    """
    data, starts = text_bytes(column)
    begin, end, words = word_spans(data, starts, ~SPACES)
    hashes = span_hashes(data, begin, end)
    seen = np.zeros(FEATURES + len(REPEATS), bool)
    for k in range(len(column)):
        one, own = data[starts[k] : starts[k + 1]].astype(np.uint32), hashes[words[k] : words[k + 1]]
        seen[one] = True
        if len(one) > 1:
            two = one[:-1] * np.uint32(256) + one[1:]
            seen[(two + np.uint32(256)) % np.uint32(FEATURES)] = True
            seen[((two[:-1] * np.uint32(256) + one[2:]) * np.uint32(2654435761)) >> np.uint32(14)] = True
        if len(own) > 1:
            seen[FEATURES + np.flatnonzero((own[1:] == own[:-1]).mean() >= REPEATS)] = True
        found = np.flatnonzero(seen).astype(np.int32)
        seen[found] = False
        yield found


@dataclass
class QualityModel:
    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[features]).sum()) or 1.0
        return float(self.weights[features].sum() / length + self.bias)

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        margins = np.array([self.margin(found) for found in text_features(column)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -40, 40)))


def _support_vectors(texts: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    counts = [1 + np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [[]]).astype(np.int64), minlength=FEATURES + len(REPEATS)) for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [ratios[t] / (np.sqrt(np.square(ratios[t]).sum()) or 1.0) for t in texts]
    w, bias, dual, sign = np.zeros(len(ratios)), 0.0, np.zeros(len(texts)), np.where(good, 1.0, -1.0)
    norms = np.array([np.square(v).sum() + 1 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(texts)):
            slack = sign[i] * (w[texts[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                w[texts[i]] += step * values[i]
                bias += step
                dual[i] = new
    return QualityModel((w * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, with smoothed targets, by Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    b = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * b)
    return float(b[0]), float(b[1])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to the texts that ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) names.

    At most ``rows`` labelled documents, picked by a hash of ``doc_id``, are
    used; a fifth of them calibrates the scores. Null labels, texts and ids
    are passed over. Without texts of both kinds the model scores every text
    alike: the share of good ones, a half if there are none.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches):
        for batch in slices(batches, "text"):
            found = [x.tobytes() for x in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["quality"].cast(pa.int32()), pa.array(found, pa.binary())], ["doc_id", "quality", "ngrams"])

    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    sample = texts.mapInArrow(run, "doc_id long, quality int, ngrams binary").toPandas().sort_values(["doc_id", "ngrams"])
    good, found = sample["quality"].to_numpy() == 1, [np.frombuffer(x, np.int32) for x in sample["ngrams"]]
    if good.all() or not good.any():
        share = (good.sum() + 1e-9) / (len(good) + 2e-9)
        flat = np.zeros(FEATURES + len(REPEATS), np.float32)
        return QualityModel(flat, flat, 0.0, 0.0, float(np.log(share + 1e-9) - np.log(1 - share + 1e-9)))
    check = np.zeros(len(good), bool)
    for side in (good, ~good):
        check[np.flatnonzero(side)[::5]] = side.sum() > 5
    model = _support_vectors([t for t, c in zip(found, check) if not c], good[~check])
    if check.any():
        model.slope, model.offset = _calibrate(np.array([model.margin(t) for t, c in zip(found, check) if c]), good[check])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document; a null text counts as empty."""

    def run(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(model.score(batch["text"]), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, all columns as they were. Nothing is shuffled."""

    def run(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch["text"]) >= least))

    return docs.mapInArrow(run, docs.schema)
