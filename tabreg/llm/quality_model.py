"""A text quality classifier learned from good examples and unlabelled text.

Trusted good documents are the positives; ordinary documents of the corpus are
unlabelled, a mixture of good and bad. How much of the mixture is good (the class
prior) is estimated first: a classifier ranks positives above unlabelled text,
and among the highest-ranked parts of the data the lowest ratio of unlabelled to
positive mass is the share of positives in the mixture, since there only
positives are left. The final model minimises the non-negative unbiased risk

    prior * R(positives as good)
      + max(0, R(unlabelled as bad) - prior * R(positives as bad))

with the logistic loss, so its output estimates the probability of being good.

The model sees only measures of the text itself (shares of kinds of characters,
word lengths, repetition), never ids, sources or languages. Their mean and spread and
the class prior are statistics over all documents. The weights are fitted on the
driver from the measures of at most about ``SAMPLE_DOCS`` positives and as many
unlabelled documents, chosen by a hash of their id. Scoring covers every document,
whole texts each.

Null and empty texts are measured as zeros and scored like any other. Without
positives every score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.shared import kept
from tabreg.llm.text import WHITE, add_columns, shingles, texts, word_hashes, words
from tabreg.sources.tables import read_table

SAMPLE_DOCS = 20_000
THRESHOLD = 0.3
STEPS = 600
RATE = 0.05
DECAY = 1e-4


def _kind(chars: bytes) -> np.ndarray:
    kind = np.zeros(256)
    kind[list(chars)] = 1
    return kind


# Kinds of characters whose shares are measured.
CHARACTERS = {
    "capitals": _kind(bytes(range(65, 91))),
    "digits": _kind(b"0123456789"),
    "stops": _kind(b".,;:?"),
    "exclamations": _kind(b"!"),
    "symbols": _kind(b"#*$%&|<>@^~=_{}[]\\"),
    "brackets": _kind(b"()\"'-/"),
    "lines": _kind(b"\n"),
    "beyond_ascii": _kind(bytes(range(128, 256))),
}


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes in each row."""
    order = np.lexsort((hashes, row))
    h, r = hashes[order], row[order]
    first = np.ones(len(h), dtype=bool)
    first[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[first], minlength=rows).astype(float)


def measures(column: pa.Array) -> np.ndarray:
    """One row of measures per text, all about 0 to 1."""
    data, offsets = texts(column)
    rows = len(column)
    size = np.maximum(np.diff(offsets), 1)
    shares = [np.sqrt(_sums(kind[data], offsets) / size) for kind in CHARACTERS.values()]
    start, end, row = words(data, offsets, WHITE)
    n = np.bincount(row, minlength=rows)
    many = np.maximum(n, 1)
    hashes = word_hashes(data, start, end)
    pairs, first = shingles(hashes, row, 2)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    length = np.bincount(row, weights=end - start, minlength=rows) / many
    return np.column_stack([
        *shares,
        np.log1p(n) / 10,
        (n < 10).astype(float),
        (n < 50).astype(float),
        np.minimum(length, 40) / 10,
        np.bincount(row, weights=same, minlength=rows) / many,
        _distinct(hashes, row, rows) / many,
        _distinct(pairs, row[first], rows) / np.maximum(n - 1, 1),
    ])


@dataclass
class QualityModel:
    """A logistic model on standardized measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(x) @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _descend(gradient, size: int) -> np.ndarray:
    """Adam from zero with steps that shrink to nothing."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, STEPS + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= RATE * (1 - t / (STEPS + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return w


# Given weights and cuts, the share of the mixture that the weights rank at or above each cut.
Ranked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _above(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return 1 - np.searchsorted(np.sort(x), cuts, "left") / len(x)


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.2, ranked: Ranked | None = None) -> float:
    """Share of positives in the mixture, from ranks by a positive-against-unlabelled classifier.

    The mixture is ``unlabelled``, or whatever ``ranked`` counts if that is only a sample.
    """
    rank = _descend(
        lambda w: -positive.T @ _sigmoid(-positive @ w) / len(positive) + unlabelled.T @ _sigmoid(unlabelled @ w) / len(unlabelled),
        positive.shape[1],
    )
    p = positive @ rank
    cuts = np.quantile(p, np.linspace(0, 1 - least, 50))
    mixture = ranked(rank, cuts) if ranked else _above(unlabelled @ rank, cuts)
    return float(np.clip((mixture / _above(p, cuts)).min(), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, model: QualityModel, ranked: Ranked | None = None) -> QualityModel:
    """Minimise the non-negative risk; sets the prior, weights and bias of ``model``, which knows mean and scale."""
    ones = lambda x: np.column_stack([model.inputs(x), np.ones(len(x))])
    p, u = ones(positive), ones(unlabelled)
    model.prior = estimated_prior(p, u, ranked=ranked)

    def gradient(w: np.ndarray) -> np.ndarray:
        good, mixture = p @ w, u @ w
        as_bad = np.logaddexp(0, mixture).mean() - model.prior * np.logaddexp(0, good).mean()
        bad_part = u.T @ _sigmoid(mixture) / len(u) - model.prior * p.T @ _sigmoid(good) / len(p)
        if as_bad < 0:  # the risk of the bad class can't be negative: undo the overfitting first
            return -bad_part
        return -model.prior * p.T @ _sigmoid(-good) / len(p) + bad_part + DECAY * w

    w = _descend(gradient, p.shape[1])
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def _sample(measured: DataFrame, sample_docs: int) -> np.ndarray:
    """Measures of about ``sample_docs`` documents at most."""
    part = min(1.0, sample_docs / max(1, measured.count()))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    rows = measured.filter(draw < part).select("x").toArrow()
    return np.array(rows.column("x").combine_chunks().flatten(), dtype=float).reshape(-1, _width())


def _width() -> int:
    return measures(pa.array([""])).shape[1]


def _standard(measured: DataFrame) -> QualityModel:
    """A model without weights that knows the mean and spread of all documents' measures."""
    x = [F.col("x")[i] for i in range(_width())]
    found = np.array(measured.agg(*[F.avg(v) for v in x], *[F.stddev_pop(v) for v in x]).first(), dtype=float)
    mean, scale = found[: len(x)], found[len(x) :]
    return QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(len(x)), 0.0, 0.5)


def _ranked(measured: DataFrame, model: QualityModel) -> Ranked:
    """Ranks all documents, in one aggregation."""

    def shares(weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        rank = F.lit(float(weights[-1]))
        for i, (mean, scale, weight) in enumerate(zip(model.mean.tolist(), model.scale.tolist(), weights.tolist())):
            rank = rank + F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col("x")[i] - mean) / scale)) * weight
        counts = [F.count_if(F.col("rank") >= cut) for cut in cuts.tolist()]
        *above, every = measured.select(rank.alias("rank")).agg(*counts, F.count("*")).first()
        return np.array(above) / every

    return shares


def learn(docs: DataFrame, good: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel | None:
    """Fit on the documents listed in ``good`` (doc_id) against all of ``docs``; None without any."""
    measure = lambda block: [pa.array(list(measures(block.column("text"))), pa.list_(pa.float64()))]
    measured = kept(add_columns(docs.select("doc_id", "text"), "x array<double>", measure, keep=["doc_id"]))
    positive = _sample(measured.join(good.select("doc_id"), "doc_id", "left_semi"), sample_docs)
    if not len(positive):
        return None
    model = _standard(measured)
    return fit(positive, _sample(measured, sample_docs), model, _ranked(measured, model))


def score(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the estimated probability of being good."""

    def predict(block: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(model.scores(measures(block.column("text"))) if model else np.full(block.num_rows, 0.5))]

    return add_columns(docs, "score double", predict, keep)


def held_out() -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those not learned from."""
    docs = read_table(spark, sf_dir, "documents")
    good = read_table(spark, sf_dir, "labels").filter("quality = 1")
    model = learn(docs.filter(~held_out()), good.filter(~held_out()))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )
