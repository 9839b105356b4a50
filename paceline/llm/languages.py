"""Language identification, word by word, with a linear-chain conditional random field.

Each word is described by its first and last letters, the letter triples in
it, and whether it is in the lexicon of a language. Weights for these and for
moving from one language to the next are learned together. Forward-backward
then gives every word of a text a probability for each language, so that mixed
texts are labelled part by part; the text's language has the highest mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.text_arrays import LOWER, mix, slices, span_hashes, text_bytes, word_spans

#: Letters as bytes: a-z and all of a non-ASCII character.
LETTERS = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
FEATURES = 1 << 16
#: Words that are worked on together. Longer texts are several such parts, joined exactly.
PART = 128
#: Most texts that a model is fitted to.
TRAINING_ROWS = 1500


def word_features(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lexicon: np.ndarray, meaning: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and where each word's begin.

    Every word has six for its affixes, one for the lexicon, then one for each letter triple.
    """
    last = len(data) - 1
    letter = lambda at: data[np.clip(at, 0, last)].astype(np.uint64)
    inside = lambda at: (at >= begin) & (at < end)
    fixed, front, back = [], np.zeros(len(begin), np.uint64), np.zeros(len(begin), np.uint64)
    for k in range(3):
        front = front * np.uint64(257) + np.where(inside(begin + k), letter(begin + k), 256)
        back = back * np.uint64(257) + np.where(inside(end - 1 - k), letter(end - 1 - k), 256)
        fixed += [front + np.uint64((2 * k + 1) << 40), back + np.uint64((2 * k + 2) << 40)]
    fixed = (mix(np.stack(fixed, axis=1)) % np.uint64(FEATURES)).astype(np.int64)
    hashes = span_hashes(data, begin, end)
    at = np.minimum(np.searchsorted(lexicon, hashes), max(len(lexicon) - 1, 0))
    known = np.where(lexicon[at] == hashes, meaning[at] + 1, 0) if len(lexicon) else np.zeros(len(begin), np.int64)
    triples = np.maximum(end - begin - 2, 0)
    starts = np.concatenate([[0], np.cumsum(triples + 7)])
    out = np.empty(starts[-1], np.int64)
    out[starts[:-1, None] + np.arange(6)] = fixed
    out[starts[:-1] + 6] = FEATURES + known
    within = np.arange(triples.sum()) - np.repeat(np.cumsum(triples) - triples, triples)
    place = np.repeat(begin, triples) + within
    code = (letter(place) << np.uint64(16)) | (letter(place + 1) << np.uint64(8)) | letter(place + 2)
    out[np.repeat(starts[:-1] + 7, triples) + within] = (mix(code) % np.uint64(FEATURES)).astype(np.int64)
    return out, starts[:-1]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, words: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities before and after each word, given scores per word and label.

    ``words`` says where each text begins (one more at the end), ``moves`` are
    transition scores. Texts are cut into parts; the products of all steps in
    each part link the parts exactly, so that all parts advance together.
    Returns forward and backward vectors and the exponentials of ``scores``.
    """
    labels, counts = scores.shape[1], np.diff(words)
    parts = -(-counts // PART)
    first = np.concatenate([[0], np.cumsum(parts)])
    text = np.repeat(np.arange(len(counts)), parts)
    nth = np.arange(first[-1]) - first[text]
    begin = words[text] + nth * PART
    size = np.minimum(PART, words[text + 1] - begin)
    grown = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + 1e-12
    live = np.arange(PART) < size[:, None]
    at = np.where(live, begin[:, None] + np.arange(PART), 0)
    step, move = np.where(live[:, :, None], grown[at] if len(grown) else 1.0, 1.0), np.exp(moves - moves.max())
    whole = np.broadcast_to(np.eye(labels), (len(size), labels, labels)).copy()
    for k in range(PART):
        on = np.flatnonzero(live[:, k])
        new = (whole[on].reshape(-1, labels) @ move).reshape(-1, labels, labels) * step[on, k, None, :]
        whole[on] = new / new.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((2, len(size), labels))
    for k in range(1, int(parts.max(initial=0))):
        on = np.flatnonzero(nth == k)
        enter[on] = _unit(np.einsum("ni,nij->nj", enter[on - 1], whole[on - 1]))
        on = np.flatnonzero(parts[text] - 1 - nth == k)
        leave[on] = _unit(np.einsum("nij,nj->ni", whole[on + 1], leave[on + 1]))
    before, after = np.empty((2, *scores.shape))
    for k in range(PART):
        on = np.flatnonzero(live[:, k])
        enter[on] = before[at[on, k]] = _unit(enter[on] @ move * step[on, k])
    for k in range(PART - 1, -1, -1):
        on = np.flatnonzero(live[:, k])
        after[at[on, k]] = leave[on]
        leave[on] = _unit((leave[on] * step[on, k]) @ move.T)
    return before, after, grown


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    meaning: np.ndarray

    def scores(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, starts = word_features(data, begin, end, self.lexicon, self.meaning)
        return np.add.reduceat(self.weights[found], starts, axis=0) if len(starts) else np.zeros((0, len(self.languages))), found, starts

    def label(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For all words of all texts the probability of each language, and where each text's words begin."""
        data, starts = text_bytes(column)
        data = LOWER[data]
        begin, end, words = word_spans(data, starts, LETTERS)
        before, after, _ = forward_backward(self.scores(data, begin, end)[0], words, self.moves)
        return _unit(before * after), words


def _lexicon(hashes: np.ndarray, texts: np.ndarray, language: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of three texts or more that are nearly always in one language."""
    pairs = np.unique(np.stack([hashes, texts.astype(np.uint64)], axis=1), axis=0)
    values, which = np.unique(pairs[:, 0], return_inverse=True)
    counts = np.bincount(which * labels + language[pairs[:, 1].astype(np.int64)], minlength=len(values) * labels).reshape(-1, labels)
    sure = (counts.sum(axis=1) >= 3) & (counts.max(axis=1, initial=0) >= 0.9 * counts.sum(axis=1))
    return values[sure], counts[sure].argmax(axis=1)


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 4) -> LanguageModel | None:
    """Fit a model to the ``text`` and ``lang`` of ``docs``; every word counts as being in its text's language.

    At most ``rows`` documents, picked by a hash of ``doc_id``, are used, each
    with its whole text. Null texts and languages are passed over; None if
    nothing is left.
    """
    picked = docs.where("lang is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    texts = docs.where("lang is not null and text != ''").select("doc_id", "text", "lang")
    sample = texts.join(F.broadcast(picked), "doc_id").toPandas().sort_values(["doc_id", "text", "lang"])
    languages = sorted(set(sample["lang"]))
    if not languages:
        return None
    labels, language = len(languages), np.array([languages.index(x) for x in sample["lang"]])
    batches = [np.arange(k, len(sample), max(1, len(sample) // 24)) for k in range(max(1, len(sample) // 24))]
    ready, hashes, owner = [], [], []
    for rows_ in batches:
        data, starts = text_bytes(pa.array(sample["text"].iloc[rows_], pa.string()))
        data = LOWER[data]
        begin, end, words = word_spans(data, starts, LETTERS)
        ready.append((data, begin, end, words, np.repeat(language[rows_], np.diff(words))))
        hashes.append(span_hashes(data, begin, end))
        owner.append(np.repeat(rows_, np.diff(words)))
    lexicon, meaning = _lexicon(np.concatenate(hashes), np.concatenate(owner), language, labels)
    model = LanguageModel(languages, np.zeros((FEATURES + labels + 1, labels)), np.zeros((labels, labels)), lexicon, meaning)
    moved, paced = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    for _ in range(rounds):
        for data, begin, end, words, truth in ready:
            if not len(begin):
                continue
            scores, found, starts = model.scores(data, begin, end)
            before, after, grown = forward_backward(scores, words, model.moves)
            error = np.eye(labels)[truth] - _unit(before * after)
            spread = np.repeat(error, np.diff(np.append(starts, len(found))), axis=0)
            slope = np.stack([np.bincount(found, spread[:, k], minlength=len(model.weights)) for k in range(labels)], axis=1) / len(begin)
            later = np.setdiff1d(np.arange(1, len(begin)), words)
            pairs = before[later - 1, :, None] * np.exp(model.moves)[None] * (grown * after)[later, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            turn = (np.diag(np.bincount(truth[later], minlength=labels)) - pairs.sum(axis=0)) / len(begin)
            moved += slope**2
            paced += turn**2
            model.weights += 0.2 * slope / np.sqrt(moved)
            model.moves += 0.2 * turn / np.sqrt(paced)
    model.weights = model.weights.astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The main language of every whole text: ``doc_id``, ``lang_pred`` and ``score``, its mean probability over all words.

    ``und`` with score 0 where the text is null or has no letter, or the model is None.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            names, scores = ["und"] * len(batch), np.zeros(len(batch))
            if model:
                chances, words = model.label(batch["text"])
                sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, axis=0)])
                means = (sums[words[1:]] - sums[words[:-1]]) / np.maximum(np.diff(words), 1)[:, None]
                spoken = batch["spoken"].to_numpy(zero_copy_only=False) & (np.diff(words) > 0)
                names = np.where(spoken, np.array(model.languages, object)[means.argmax(axis=1)], "und")
                scores = np.where(spoken, np.clip(means.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    return docs.select("doc_id", "text", spoken).mapInArrow(run, "doc_id long, lang_pred string, score double")
