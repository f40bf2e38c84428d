"""Severity of toxic language, by cumulative-link ordinal regression on words.

One weight for each word is shared by all thresholds between grades:
``P(grade > j) = sigmoid(w.x - threshold_j)``, where x holds 1 for each word of the text. A text's
severity is its expected grade, the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import bound_batches, document_groups
from sparkmine.llm.windows import word_values, words

#: Words are told apart by so many bits of their hash.
FEATURE_BITS = 22
#: Most labelled texts that a model is fitted on; they are chosen by a hash of their ids.
FIT_TEXTS = 12_000
#: Expected grade from which a text counts as toxic. Short texts with one insult get about this much.
TOXIC_FROM = 0.25
#: What a unit of weight costs, against the mean log loss: words that add nothing get none.
WEIGHT_COST = 1e-4
#: Words enter the model if texts that hold them are toxic more often, by so many standard errors.
LEAST_Z = 4.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words in lower case, without ASCII punctuation, as numbers; and their texts."""
    low = _LOWER[data]
    starts, ends, own = words(low, bounds, _APART)
    values = word_values(low, starts, ends) >> np.uint64(64 - FEATURE_BITS)
    return values.astype(np.int64), np.repeat(np.arange(len(own) - 1), np.diff(own))


def _distinct_features(texts: pa.Array) -> pa.Array:
    out: list[np.ndarray] = []
    for _, data, bounds in document_groups(texts):
        values, document = _features(data, bounds)
        edges = np.searchsorted(document, np.arange(len(bounds)))
        out += [np.unique(values[a:b]).astype(np.int32) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.array(out, pa.list_(pa.int32()))


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, text: Column) -> Column:
        """Expected grade of a text, from 0 to the number of thresholds; a null text is empty."""
        features, weights, thresholds = self.features, self.weights, self.thresholds

        def over(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row, data, bounds in document_groups(texts):
                values, document = _features(data, bounds)
                place = np.searchsorted(features, values)
                place[place == len(features)] = 0
                known = np.flatnonzero(features[place] == values) if len(features) else place[:0]
                pairs = np.unique(document[known] * max(1, len(features)) + place[known])
                document, place = np.divmod(pairs, max(1, len(features)))
                scores[row : row + len(bounds) - 1] += np.bincount(document, weights[place], len(bounds) - 1)
            return pa.array((1 / (1 + np.exp(thresholds - scores[:, None]))).sum(axis=1))

        return F.arrow_udf(over, "double")(text)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights (0 or more) and ascending thresholds of the cumulative-link model, by Adam on the mean
    log loss.

    ``rows`` and ``columns`` name the ones of the text-by-word matrix.
    """
    top = int(grades.max(initial=1))
    cuts = np.concatenate([[1.0], np.zeros(top - 1)])  # the first threshold, then logs of the gaps
    w = np.zeros(width)
    state = [np.zeros(width + top), np.zeros(width + top)]
    index = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        score = np.bincount(rows, w[columns], len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        edges = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        slopes = edges * (1 - edges)
        share = np.maximum(edges[index, grades] - edges[index, grades + 1], 1e-12)
        by_score = -(slopes[index, grades] - slopes[index, grades + 1]) / share
        by_cut = np.zeros((len(grades), top + 2))
        by_cut[index, grades] += slopes[index, grades] / share
        by_cut[index, grades + 1] -= slopes[index, grades + 1] / share
        per_cut = by_cut[:, 1:-1].mean(axis=0)
        later = np.cumsum(per_cut[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], width) / len(grades) + WEIGHT_COST,
            later[:1], later[1:] * np.exp(cuts[1:]),
        ])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
        w, cuts = np.maximum(w - move[:width], 0), cuts - move[width:]
    return w, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def fit_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the model on at most FIT_TEXTS of the texts that ``labels`` (doc_id, toxic) calls toxic or not.

    The labels tell only whether a text is toxic. Grade 0 is for those that are not; toxic texts get
    grade 2 if they hold more telling words than the median toxic text, and else 1. Without labelled
    texts of both kinds nothing is found toxic.
    """
    bound_batches(documents.sparkSession)
    chosen = (
        labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_TEXTS)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select("toxic", F.arrow_udf(_distinct_features, "array<int>")("text").alias("words")).toArrow()
    toxic = np.array(found.column("toxic").to_pylist(), np.int64)
    lists = found.column("words").combine_chunks()
    rows = np.repeat(np.arange(len(toxic)), np.asarray(lists.value_lengths())) if len(toxic) else toxic
    names, columns = np.unique(np.asarray(lists.flatten()), return_inverse=True)
    base = toxic.mean() if len(toxic) else 0.0
    held = np.bincount(columns, minlength=len(names))
    hits = np.bincount(columns, toxic[rows], len(names))
    telling = np.flatnonzero((hits - held * base) > LEAST_Z * np.sqrt(held * base * (1 - base) + 1e-9))
    if not len(telling) or base in (0.0, 1.0):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([30.0, 31.0]))
    keep = np.isin(columns, telling)
    rows, columns = rows[keep], np.searchsorted(telling, columns[keep])
    count = np.bincount(rows, minlength=len(toxic))
    grades = toxic * (1 + (count > np.median(count[toxic == 1])))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(telling))
    return SeverityModel(names[telling].astype(np.int64), weights, thresholds)


def is_toxic(severity: Column) -> Column:
    """Whether a text is to be treated as toxic: from an expected grade of TOXIC_FROM on."""
    return severity >= TOXIC_FROM
