"""Quality scores learned from trusted documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most about so many trusted and so many unlabelled documents are used to fit the model.
FIT_ROWS = 20_000
#: Documents with a score from here on are good.
THRESHOLD = 0.3
FEATURES = 16
HIDDEN = 12
STEPS = 600


def text_features(text: str) -> list[float]:
    """Shape of the whole text: characters, words, lines and repetition, none of it tied to a language."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, words = max(1, len(raw)), text.split()
    w, lines = max(1, len(words)), text.split("\n")
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    spaces = counts[32] + counts[9:14].sum()
    digits = counts[48:58].sum()
    ends = counts[33] + counts[46] + counts[63]
    distinct = len(set(words))
    seen = counts[counts > 0] / n
    return [
        np.log1p(w),
        letters / n,
        digits / n,
        counts[65:91].sum() / max(1, letters),
        (n - letters - spaces - digits) / n,
        (counts[33] + counts[63]) / w,
        (counts[35:39].sum() + counts[42]) / w,
        (counts[124] + counts[60] + counts[62] + counts[123] + counts[125]) / w,
        (counts[44] + counts[46]) / w,
        ends / w,
        sum(map(eq, words, words[1:])) / w,
        distinct / w,
        np.log1p(w) - np.log1p(distinct),
        len(raw) / w / 10,
        len(set(lines)) / len(lines),
        float(-(seen * np.log2(seen)).sum()) / 8,
    ]


@dataclass(frozen=True)
class QualityModel:
    """A small network on scaled features; its sigmoid is the chance that a document is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(features), self.prior)
        a, b, c, d = self.weights
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ a + b) @ c + d, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    The risk of calling good documents bad is measured on the trusted
    positives. That of calling bad ones good is the risk on unlabelled text
    less the share ``prior`` of it that is good; where this estimate falls
    below zero the model has begun to memorise, and the step goes back up.
    """
    both = np.vstack([positive, unlabelled]) if len(positive) and len(unlabelled) else np.zeros((0, FEATURES))
    if not len(both):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), (), prior)
    mean, scale = both.mean(0), both.std(0) + 1e-6
    x = np.clip((both - mean) / scale, -6, 6)
    n_pos, rng = len(positive), np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    share_p, share_u = np.zeros(len(x)), np.zeros(len(x))
    share_p[:n_pos], share_u[n_pos:] = prior / n_pos, 1 / (len(x) - n_pos)
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        margin = np.clip(hidden @ weights[2] + weights[3], -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        negative_risk = (share_u - share_p) @ np.logaddexp(0, margin)
        slope = (share_u - share_p) * chance
        slope = share_p * (chance - 1) + slope if negative_risk >= 0 else -slope
        back = np.outer(slope, weights[2]) * (1 - hidden**2)
        for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()]))):
            g = g + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, tuple(weights), prior)


def _feature_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``features`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_features(t.as_py() or "") for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), found], names=[*keep, "features"])

    rows = docs.select(*keep, "text")
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keep)
    return rows.mapInArrow(run, f"{schema}, features array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, fit_rows: int = FIT_ROWS) -> QualityModel:
    """A model from ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``, ``usable`` rows only.

    The labelled share of good documents estimates how much of the unlabelled
    text is good. The model is fitted on about ``fit_rows`` trusted documents
    (quality 1) and as many unlabelled ones, drawn by a hash of their ids.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    known = labels.where(usable & F.col("quality").isNotNull())
    good, marked = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    n_docs = docs.where(usable).select("doc_id").count()
    if not good or not n_docs:
        return fit_positive_unlabelled(np.zeros((0, FEATURES)), np.zeros((0, FEATURES)), 0.5 if not marked else good / marked)
    trusted = known.where((F.col("quality") == 1) & (draw < fit_rows / good)).select("doc_id", F.lit(True).alias("trusted"))
    drawn = docs.where(usable).select("doc_id", "text", (draw < fit_rows / n_docs).alias("drawn"))
    drawn = drawn.join(F.broadcast(trusted), "doc_id", "left").where("drawn or trusted")
    drawn = drawn.withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    rows = sorted(_feature_rows(drawn, "doc_id", "trusted", "drawn").collect())
    positive = np.array([r["features"] for r in rows if r["trusted"]]).reshape(-1, FEATURES)
    unlabelled = np.array([r["features"] for r in rows if r["drawn"]]).reshape(-1, FEATURES)
    return fit_positive_unlabelled(positive, unlabelled, good / marked)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1: good) of each row of ``docs``, from the whole text alone.

    Null texts count as empty, and empty texts are scored like any other.
    Equal texts get equal scores; without anything to learn from, every score
    is the share of good documents among the labels, or a half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py() or "") for t in batch.column("text")]).reshape(-1, FEATURES)
            found = model.scores(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text the model calls good, with all their columns."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t or "") for t in texts]).reshape(-1, FEATURES)
        return pd.Series(model.scores(features) >= threshold)

    return docs.where(good("text"))
