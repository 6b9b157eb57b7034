"""Toxicity scores from two Kneser-Ney language models.

One model is learnt from texts labelled toxic, one from ordinary texts.  Each
predicts a word from the word before it; rare expressions fall back to shared
counts (how many different words an expression follows, in either class), so
they say nothing about the class.  A text is scored by how much better the
toxic model predicts it than the ordinary one, per word: over the whole text
and over its most telling passage, so that a long text does not drown one
abusive line.  A logistic curve fitted on the labelled texts turns both
numbers into a score between 0 and 1.

The models are a classifier fitted on at most ``sample`` labelled texts, which
bounds their size; they are then applied to every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.llm.words import PUNCTUATION, hashed_words, slices, text_bytes, window_hashes

DISCOUNT = 0.75


def _expression_counts(texts: DataFrame, rare: int) -> DataFrame:
    """In how many toxic and ordinary texts each word and word pair occurs.

    Rows ``(before, word, toxic, ordinary)``; ``before`` is 0 for single words.
    Expressions of fewer than ``rare`` texts are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for i, j in slices(offsets):
                words, bounds = hashed_words(data[offsets[i]:offsets[j]],
                                             offsets[i:j + 1] - offsets[i], lower=True,
                                             between=PUNCTUATION)
                before, after, toxic = [], [], []
                for k in range(j - i):
                    own = words[bounds[k]:bounds[k + 1]]
                    _, one = np.unique(own, return_index=True)
                    _, two = np.unique(window_hashes(own, 2), return_index=True)
                    before += [np.zeros(len(one), np.uint64), own[two]]
                    after += [own[one], own[two + 1]]
                    toxic.append(np.full(len(one) + len(two), label[i + k]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(before).view(np.int64)),
                     pa.array(np.concatenate(after).view(np.int64)),
                     pa.array(np.concatenate(toxic).astype(np.int32))],
                    ["before", "word", "toxic"])

    return (texts.select("text", "toxic").mapInArrow(run, "before long, word long, toxic int")
            .groupBy("before", "word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
            .where(F.col("toxic") + F.col("ordinary") >= rare))


def _telling(counts: np.ndarray, texts: np.ndarray, least: float = 25.0) -> np.ndarray:
    """Whether the classes' counts differ beyond chance (log-likelihood ratio test)."""
    expected = counts.sum(axis=0) * (texts / max(texts.sum(), 1))[:, None]
    part = np.where(counts > 0, counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9)), 0)
    return 2 * part.sum(axis=0) >= least


class ClassModels:
    """log ratio of a word's probability in the toxic and the ordinary model."""

    def __init__(self, before: np.ndarray, word: np.ndarray, toxic: np.ndarray,
                 ordinary: np.ndarray, texts: np.ndarray):
        """Counts per expression, and the number of texts of each class."""
        single = before == 0
        self.words, order = np.unique(word[single], return_index=True)
        counts = np.stack([toxic[single][order], ordinary[single][order]]).astype(float)
        pair_word, pair_before = word[~single], before[~single]
        pairs = np.stack([toxic[~single], ordinary[~single]]).astype(float)
        at = np.searchsorted(self.words, pair_word)
        follows = np.bincount(at, minlength=len(self.words)) + 1.0
        shared = follows / follows.sum()
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        taken = np.maximum(counts - DISCOUNT, 0)
        one = taken / total + (1 - taken.sum(axis=1, keepdims=True) / total) * shared
        self.single = np.where(_telling(counts, texts), np.log(one[0]) - np.log(one[1]), 0.0)

        telling = _telling(pairs, texts)
        pair_before, pair_word, at = pair_before[telling], pair_word[telling], at[telling]
        pairs = pairs[:, telling]
        key = self.keys(pair_before, pair_word)
        order = np.argsort(key)
        self.pairs, pairs, at = key[order], pairs[:, order], at[order]
        self.before, of = np.unique(pair_before[order], return_inverse=True)
        taken = np.maximum(pairs - DISCOUNT, 0)
        total = np.stack([np.bincount(of, p, len(self.before)) for p in pairs])
        left = 1 - np.stack([np.bincount(of, t, len(self.before)) for t in taken]) \
            / np.maximum(total, 1)
        two = taken / np.maximum(total[:, of], 1) + left[:, of] * one[:, at]
        self.double = np.log(two[0]) - np.log(two[1])

    @staticmethod
    def keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return before * np.uint64(0x9E3779B97F4A7C15) + word

    def ratios(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log ratio of every word after its predecessor; 0 for unknown words."""
        out = np.zeros(len(words))
        if not len(self.words) or not len(words):
            return out
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        out = np.where(self.words[at] == words, self.single[at], 0.0)
        if len(self.pairs) and len(words) > 1:
            inner = np.ones(len(words), dtype=bool)
            inner[bounds[:-1][bounds[:-1] < len(words)]] = False
            after = np.flatnonzero(inner)
            key = self.keys(words[after - 1], words[after])
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            found = self.pairs[at] == key
            out[after[found]] = self.double[at[found]]
        return out

    def features(self, data: np.ndarray, offsets: np.ndarray, passage: int) -> np.ndarray:
        """Per text: the mean ratio, and the largest mean over ``passage`` words."""
        words, bounds = hashed_words(data, offsets, lower=True, between=PUNCTUATION)
        sums = np.concatenate([[0], np.cumsum(self.ratios(words, bounds))])
        out = np.zeros((len(offsets) - 1, 2))
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b > a:
                out[k, 0] = (sums[b] - sums[a]) / (b - a)
                own = sums[a:b + 1]
                # Shorter texts count as padded with neutral words.
                out[k, 1] = ((own[passage:] - own[:-passage]).max() if b - a > passage
                             else own[-1] - own[0]) / passage
        return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4,
                 steps: int = 30) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "toxic", threshold: float = 0.7,
             sample: int = 40_000, rare: int = 5, passage: int = 40) -> DataFrame:
    """Score every text; learn only from labelled texts that are not ``held_out``.

    Returns ``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).  Only the text enters a score.  NULL and empty texts get
    the score of a text that says nothing.  Of more than ``sample`` labelled
    texts, about that many are chosen by a hash of their id; equal texts are
    learnt once.  Without labels of both classes every score is the share of
    toxic labels (0 without labels).
    """
    texts = docs.select(F.col(id_col).alias("_id"), held_out.alias("held_out"),
                        F.col(text_col).alias("text"))
    known = (labels.where(F.col(label_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
             .groupBy("_id").agg(F.max("toxic").alias("toxic")))
    share = sample / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20))
    fitted = (texts.where(~F.col("held_out")).join(F.broadcast(chosen), "_id")
              .where(F.col("text").isNotNull()))
    once = (fitted.select("_id", F.xxhash64("text").alias("_same")).groupBy("_same")
            .agg(F.min("_id").alias("_id")))
    fitted = fitted.join(F.broadcast(once.select("_id")), "_id", "left_semi")

    sizes = {r[0]: r[1] for r in fitted.groupBy("toxic").count().collect()}
    table = _expression_counts(fitted, rare).toArrow()
    models = ClassModels(*(table.column(c).to_numpy().view(np.uint64) for c in ("before", "word")),
                         *(table.column(c).to_numpy() for c in ("toxic", "ordinary")),
                         np.array([sizes.get(1, 0), sizes.get(0, 0)]))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for i, j in slices(offsets):
                found = shared.value.features(data[offsets[i]:offsets[j]],
                                              offsets[i:j + 1] - offsets[i], passage)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(found[:, 0]),
                     pa.array(found[:, 1])], ["_id", "flag", "mean", "peak"])

    kind = texts.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, flag %s, mean double, peak double"
    seen = fitted.select("_id", "toxic", "text").mapInArrow(measure, schema % "int").toArrow()
    y = seen.column("flag").to_numpy().astype(float)
    x = passage * np.column_stack([seen.column(c).to_numpy() for c in ("mean", "peak")])
    if 0 < y.sum() < len(y):
        weights = fit_logistic(x, y)
    else:
        mean = float(np.clip(y.mean(), 1e-9, 1 - 1e-9)) if len(y) else 1e-9
        weights = np.array([0.0, 0.0, np.log(mean / (1 - mean))])
    power = (F.col("mean") * float(passage * weights[0]) + F.col("peak") * float(passage * weights[1])
             + F.lit(float(weights[2])))
    score = 1 / (1 + F.exp(-power))
    return texts.mapInArrow(measure, schema % "boolean").select(
        F.col("_id").alias(id_col), F.col("flag").alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"), "mean", "peak")
