"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each document becomes a short vector of transformed text statistics. For either
class a Gaussian with a shrunk covariance is fitted from sums that Spark
aggregates over all labelled rows; a document's score is the logistic of the
difference of the two log densities, computed with cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm import bytewords as bw
from newsloom.llm.frames import add_columns, read_text_table

#: Documents scoring at least this are kept.
THRESHOLD = 0.3

_B = np.arange(256)
_LETTER = ((_B | 32) >= 97) & ((_B | 32) <= 122)
#: Byte classes whose shares of a text are statistics.
_CLASSES = [
    (_B >= 65) & (_B <= 90),
    (_B >= 48) & (_B <= 57),
    np.isin(_B, [ord(c) for c in ".,;:'\"?()-"]),
    (_B > 32) & (_B < 127) & ~_LETTER & ~((_B >= 48) & (_B <= 57)) & ~np.isin(_B, [ord(c) for c in ".,;:'\"?()-"]),
    _B == 10,
    (_B >= 128),
]
N_FEATURES = 13


def features(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty or NULL text gives its fixed row."""
    out = np.zeros((len(texts), N_FEATURES))
    for lo, hi, data, offsets in bw.text_slices(texts):
        size = np.diff(offsets)
        starts, ends, first = bw.word_spans(data, offsets, bw.NOT_SPACE)
        words = np.diff(first)

        def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(values) + 1)
            np.cumsum(values, out=sums[1:])
            return np.diff(sums[at])

        hashes = bw.span_hashes(data, starts, ends)
        lengths = np.minimum(ends - starts, 100).astype(float)
        inner = np.ones(len(starts), bool)
        inner[first[:-1][words > 0]] = False
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(starts)] & inner
        symbols = _CLASSES[3][data[ends - 1]] if len(ends) else np.zeros(0)
        n, w = np.maximum(size, 1), np.maximum(words, 1)
        mean = per_text(lengths, first) / w
        columns = [np.sqrt(per_text(c[data], offsets) / n) for c in _CLASSES]
        columns += [np.log1p(size), mean, np.sqrt(np.maximum(per_text(lengths ** 2, first) / w - mean ** 2, 0)),
                    np.sqrt(per_text(again, first) / w), np.sqrt(per_text(symbols, first) / w),
                    np.sqrt(per_text(lengths <= 1, first) / w),
                    np.log1p(words / (1 + per_text(_CLASSES[4][data], offsets)))]
        out[lo:hi] = np.column_stack(columns)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): prior log weight with the log determinant, mean, inverse Cholesky factor."""

    constants: tuple[float, float]
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        log_density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                       for c, m, f in zip(self.constants, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``statistics``, the vector of each text that models are fitted on."""
    schema = T.StructType([T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return add_columns(docs, text, schema, lambda texts: [pa.array(list(features(texts)), pa.list_(pa.float64()))])


def fit(labelled: DataFrame, label: str = "label", to_pooled: float = 0.3, ridge: float = 1e-3) -> QualityModel:
    """Fits the discriminant on every row of ``statistics`` with a label.

    ``to_pooled`` is the share of the pooled covariance in each class covariance,
    ``ridge`` the share of its mean variance added to the diagonal. Rows whose
    label is neither 0 nor 1 are ignored. Without rows of both classes there is
    nothing to tell apart: every text then scores the known share of class 1, or
    0.5 if no row has a label.
    """
    size = N_FEATURES * (N_FEATURES + 1) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size))
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            x = np.reshape(batch.column(0).flatten().to_numpy(), (-1, N_FEATURES))
            for k in (0, 1):
                own = x[labels == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], size)), pa.array(np.tile(np.arange(size), 2)), pa.array(total.ravel())],
            names=["k", "i", "v"])

    rows = (labelled.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int"))
            .mapInArrow(sums, "k bigint, i bigint, v double")
            .groupBy("k", "i").agg(F.sum("v").alias("v")).collect())
    total = np.zeros((2, size))
    for k, i, v in rows:
        total[k, i] = v
    counts = total[:, 0]
    if not counts.all():
        share = counts / counts.sum() if counts.any() else np.array([0.5, 0.5])
        return QualityModel(tuple(np.log(np.maximum(share, 1e-300))), np.zeros((2, N_FEATURES)),
                            np.zeros((2, N_FEATURES, N_FEATURES)))
    means = total[:, 1:N_FEATURES + 1] / counts[:, None]
    own = total[:, N_FEATURES + 1:].reshape(2, N_FEATURES, N_FEATURES) / counts[:, None, None]
    own -= means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), own, axes=1)
    constants, factors = [], []
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    for k in (0, 1):
        cov = (1 - to_pooled) * own[k] + to_pooled * pooled + ridge * scale + 1e-9 * np.eye(N_FEATURES)
        root = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(root))
        constants.append(float(np.log(counts[k] / counts.sum()) - np.log(np.diag(root)).sum()))
    return QualityModel(tuple(constants), means, np.array(factors))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: class 1 likelier) for every row, empty and NULL texts too."""
    schema = T.StructType([T.StructField("score", T.DoubleType())])
    return add_columns(docs, text, schema, lambda texts: [pa.array(model.score(features(texts)))])


def _fold(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns ``labels.quality`` from the labelled documents outside the held-out fifth."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isNotNull())
    # Texts stay where they are: only their statistics meet the labels.
    learned = add_statistics(docs.select("doc_id", "text").where(_fold() != 0)).select("doc_id", "statistics")
    return fit(learned.join(known, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_text_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_text_table(spark, tables_dir, "labels"))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
