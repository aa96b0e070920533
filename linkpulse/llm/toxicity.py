"""Toxicity scores learned from toxic examples and unlabelled text.

Moderators confirm toxic texts but hardly ever clear the rest, so the
classifier learns from positives and unlabelled text.  Its risk estimate takes
the expected share of toxic text (the class prior) out of the unlabelled loss,
and never lets that difference fall below zero, which would reward
over-fitting.  Features are the words of a text and their first letters, which
also catch inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.words import find_words, text_pieces, word_counts, word_prefixes

FEATURES = 1 << 18
PREFIX_BYTES = 5
LEAST_Z = 5.0
# Weight decays to choose from, strongest first, and the parts of the training texts that they are compared on.
DECAYS = (3e-3, 1e-3, 3e-4, 1e-4)
FOLDS = 3


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text."""
    for data, ends in text_pieces(column):
        starts, lengths, words = find_words(data, ends)
        prefixes = word_prefixes(data, starts, lengths, PREFIX_BYTES)
        last = word_counts(starts, ends)
        for begin, end in zip(np.append(0, last[:-1]), last):
            both = np.concatenate([words[begin:end], prefixes[begin:end]])
            yield np.unique(both[both != 0] % np.uint64(FEATURES)).astype(np.int32)


def _feature_lists(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(_features(batch.column(1))), pa.list_(pa.int32()))],
                names=["toxic", "features"])

    return docs.select("toxic", "text").mapInArrow(run, "toxic boolean, features array<int>")


def telling_features(features: list[np.ndarray], positive: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` features that confirmed examples use clearly more often than other texts, most telling first.

    The measure is the z-score of the difference between the two shares; words
    that merely occur by chance stay below ``LEAST_Z``.
    """
    count = [np.bincount(np.concatenate([np.empty(0, np.int32), *part]), minlength=FEATURES)
             for part in ([f for f, p in zip(features, positive) if p], [f for f, p in zip(features, positive) if not p])]
    sizes = [max(1, int(positive.sum())), max(1, int((~positive).sum()))]
    share = (count[0] + count[1]) / sum(sizes)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes[0] + 1 / sizes[1]))
    z = (count[0] / sizes[0] - count[1] / sizes[1]) / spread
    order = np.argsort(-z, kind="stable")[:most]
    return order[z[order] >= LEAST_Z]


def fit_non_negative_pu(features: list[np.ndarray], positive: np.ndarray, prior: float, decay: float,
                        most_features: int = 1000, rounds: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the non-negative PU risk.

    ``positive`` marks confirmed examples; all others are unlabelled.
    """
    chosen = telling_features(features, positive, most_features)
    column = np.full(FEATURES, -1)
    column[chosen] = np.arange(len(chosen))
    inputs = np.zeros((len(features), len(chosen)), dtype=np.float32)
    for row, present in enumerate(features):
        found = column[present]
        inputs[row, found[found >= 0]] = 1
    weights, bias = np.zeros(len(chosen), np.float32), 0.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    in_positive = positive / max(1, positive.sum())
    in_unlabelled = ~positive / max(1, (~positive).sum())
    for step in range(1, rounds + 1):
        raw = (inputs @ weights).astype(np.float64) + bias
        chance = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        # Logistic loss as negative is log(1 + e^raw); its slope is the chance itself.
        as_negative = np.logaddexp(0, raw)
        rest = in_unlabelled @ as_negative - prior * (in_positive @ as_negative)
        negative_slope = (in_unlabelled - prior * in_positive) * chance
        slope = prior * in_positive * (chance - 1) + negative_slope if rest >= 0 else -negative_slope
        gradient = np.append(slope.astype(np.float32) @ inputs + decay * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = (weights - change[:-1]).astype(np.float32), bias - change[-1]
    everywhere = np.zeros(FEATURES, np.float32)
    everywhere[chosen] = weights
    return everywhere, float(bias)


def non_negative_risk(raw: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """Logistic risk of raw scores, estimated from confirmed examples and unlabelled texts."""
    def mean(losses: np.ndarray) -> float:
        return float(losses.mean()) if len(losses) else 0.0

    rest = mean(np.logaddexp(0, raw[~positive])) - prior * mean(np.logaddexp(0, raw[positive]))
    return prior * mean(np.logaddexp(0, -raw[positive])) + max(0.0, rest)


def choose_decay(features: list[np.ndarray], positive: np.ndarray, prior: float, most_features: int = 1000) -> float:
    """The weight decay with the lowest risk on texts that were left out of the fit, the strongest one on a tie.

    Texts are dealt into parts by their features, so equal texts share a part
    and the choice does not depend on the order of the rows.
    """
    part = np.array([int(f.sum(dtype=np.int64)) % FOLDS for f in features])
    risks = dict.fromkeys(DECAYS, 0.0)
    for left_out in range(FOLDS):
        inside, tested = np.flatnonzero(part != left_out), np.flatnonzero(part == left_out)
        if not len(tested) or not positive[inside].any():
            continue
        for decay in DECAYS:
            weights, bias = fit_non_negative_pu([features[i] for i in inside], positive[inside], prior, decay, most_features)
            raw = np.array([weights[features[i]].sum(dtype=np.float64) for i in tested]) + bias
            risks[decay] += non_negative_risk(raw, positive[tested], prior) * len(tested)
    return min(DECAYS, key=risks.get)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          most_positives: int = 3000, most_unlabelled: int = 9000,
          prior: float | None = None, most_features: int = 1000) -> tuple[np.ndarray, float]:
    """Fit the classifier on bounded samples of confirmed toxic and of other texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 for confirmed examples; 0 and
    null rows are treated as unlabelled).  ``prior`` is the expected share of
    toxic texts; by default the share among the labelled rows.  At most
    ``most_positives`` and ``most_unlabelled`` texts are used, picked by a hash
    of their id, and at most ``most_features`` words and word beginnings, those
    that tell toxic texts best; so the fit has the same size for any corpus.  The weight
    decay is chosen by cross-validation among the same texts.  Without any
    confirmed example every text scores 0.
    """
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("toxic").alias("_toxic"))
    if prior is None:
        prior = min(0.9, known.agg(F.avg(F.col("_toxic").cast("double"))).first()[0] or 0.0)
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    order = F.xxhash64(F.lit("sample"), "id")
    toxic = ids.join(known.filter("_toxic = 1"), ids["id"] == F.col("_labelled"), "left_semi")
    others = ids.join(known.filter("_toxic = 1"), ids["id"] == F.col("_labelled"), "left_anti")
    sample = (toxic.orderBy(order).limit(most_positives).withColumn("toxic", F.lit(True))
              .unionAll(others.orderBy(order).limit(most_unlabelled).withColumn("toxic", F.lit(False))))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = _feature_lists(texts).toArrow()
    positive = rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
    if not positive.any():
        return np.zeros(FEATURES, np.float32), -np.inf
    lists = [part.values.to_numpy() for part in rows.column("features")]
    return fit_non_negative_pu(lists, positive, prior, choose_decay(lists, positive, prior, most_features), most_features)


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row, from its whole text.

    Null and empty texts get the score of a text without any known word.
    """
    weights, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            raw = np.array([known[f].sum(dtype=np.float64) for f in _features(batch.column(1))]) + bias
            with np.errstate(over="ignore"):
                chance = 1 / (1 + np.exp(-raw))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, score double")
