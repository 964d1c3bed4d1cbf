"""Vector maths for similarity search and the graph layers.

Article vectors stay distributed: every kernel here runs inside ``mapInArrow``
on one Arrow batch of article vectors at a time and multiplies it, with BLAS,
against a small broadcast matrix (a bounded batch of request vectors, or layer
weights). Only request batches and weight matrices are broadcast, each after a
size check; the article side is never collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIM = 768

# Largest request batch broadcast at once (rows x 768 doubles = 6 KB per row).
MAX_BROADCAST_ROWS = 20_000


def usable(col: str = "embedding", dim: int = DIM) -> Column:
    """A vector is usable when it is not NULL and has exactly ``dim`` values."""
    return F.col(col).isNotNull() & (F.size(col) == dim)


def cosine(a: Column, b: Column) -> Column:
    """Native cosine of two array columns in double; 0 when either norm is 0.

    Higher-order functions run interpreted, so bulk scoring uses the BLAS
    kernels below; this is for small inputs and checks.
    """
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))


def matrix(batch: pa.RecordBatch, col: str, dim: int) -> np.ndarray:
    """The ``list<float>`` column of an Arrow batch as an ``n x dim`` float64 matrix."""
    arr = batch.column(batch.schema.get_field_index(col))
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(len(arr), dim)


# Most scores one kernel holds at once (rows x requests): 1M doubles = 8 MB, and a few such blocks beside it.
MAX_BLOCK = 1_000_000


def slice_batches(batches, n_requests: int, max_block: int = MAX_BLOCK):
    """Arrow batches cut into row slices so that rows x requests stays within ``max_block``.

    Keeps a kernel's score block bounded whatever the Arrow batch size and the
    request batch size: with 20,000 requests a slice has 50 rows; with a few
    dozen requests batches pass through whole.
    """
    rows = max(1, max_block // max(1, n_requests))
    for b in batches:
        for start in range(0, b.num_rows, rows):
            yield b.slice(start, rows) if b.num_rows > rows else b
            if b.num_rows <= rows:
                break


# Decimals kept of every cosine. BLAS sums in an order that depends on the
# block shape, so the last bits of a product vary with how vectors are batched;
# rounding makes scores, and ties between equal vectors, independent of it.
SCORE_DECIMALS = 12


def cosine_block(a: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Cosines of every row of ``a`` against every row of ``q`` (``n x r``)."""
    # Unlike np.linalg.norm, this makes no copy of all requests.
    na, nq = (np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (a, q))
    den = np.outer(na, nq)
    dots = a @ q.T
    out = np.zeros_like(dots)
    np.divide(dots, den, out=out, where=den > 0)
    return np.round(out, SCORE_DECIMALS, out=out)


def unit_rows(m: np.ndarray) -> np.ndarray:
    """The rows of ``m`` scaled to length 1; zero rows stay zero."""
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def local_top_k(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
    """Per column of ``scores``, the row indexes of the ``k`` best (score desc, id asc).

    Exact under ties: every row tied with the k-th best score is considered and
    the tie broken by the smaller id.
    """
    n, r = scores.shape
    out = []
    if n == 0:
        return out
    kk = min(k, n)
    # One partition along the rows gives every column's k-th best score at once;
    # only rows at or above it (usually exactly k) are sorted per column.
    kth = np.partition(scores, n - kk, axis=0)[n - kk] if n > kk else np.full(r, -np.inf)
    rows, cols = np.nonzero(scores >= kth[None, :])
    order = np.lexsort((ids[rows], -scores[rows, cols], cols))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(cols, np.arange(r))
    ends = np.append(starts[1:], len(cols))
    for j in range(r):
        out.append((j, rows[starts[j]:min(ends[j], starts[j] + kk)]))
    return out


def _runs_summed(n_keys: int):
    """A ``mapInArrow`` kernel: one row for each run of equal keys, with the sum of its vectors.

    Rows are the keys, then the vector. A run may span batches; only its sum is held.
    """
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_run = None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.zeros(batch.num_rows, bool)
            starts[0] = True
            for column in batch.columns[:n_keys]:
                code = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
                starts[1:] |= code[1:] != code[:-1]
            starts = np.flatnonzero(starts)
            vectors = batch.column(n_keys).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            sums, keys = np.add.reduceat(vectors, starts), batch.select(range(n_keys)).take(pa.array(starts))
            if open_run is not None:
                if open_run[0].to_pylist() == keys.slice(0, 1).to_pylist():
                    sums[0] += open_run[1][0]
                else:
                    yield _with_vectors(*open_run, batch.schema)
            if len(sums) > 1:
                yield _with_vectors(keys.slice(0, len(sums) - 1), sums[:-1], batch.schema)
            open_run = keys.slice(len(sums) - 1), sums[-1:]
        if open_run is not None:
            yield _with_vectors(*open_run, batch.schema)

    return kernel


def _with_vectors(keys: pa.RecordBatch, vectors: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1])
    return pa.RecordBatch.from_arrays([*keys.columns, pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))], names=schema.names)


def vector_sum_rows(df: DataFrame, keys: list[str], vec_col: str, out_col: str = "total") -> DataFrame:
    """Element-wise sum of an array column per key; the arrays must be of one length.

    Each task sorts its rows by key and adds up every run of equal keys, first where
    the rows are, then once more after a shuffle by key. A key then sends one vector
    a task, however many rows it has, and no task holds more than one sum.
    """
    rows = df.select(*keys, F.col(vec_col).cast("array<double>").alias(out_col))
    return (rows.sortWithinPartitions(*keys).mapInArrow(_runs_summed(len(keys)), rows.schema)
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_runs_summed(len(keys)), rows.schema))


def merge_partials(df: DataFrame, keys: list[str], vec_col: str, weight_col: str) -> DataFrame:
    """Per key: element-wise sum of ``vec_col`` and the sum of ``weight_col``, in one pass.

    The weight travels as one extra vector element, so the partial rows are
    read once (no self-join of the partials). Returns ``keys, total, n``.
    """
    packed = df.select(*keys, F.concat(F.col(vec_col), F.array(F.col(weight_col).cast("double"))).alias("_p"))
    summed = vector_sum_rows(packed, keys, "_p", "_t")
    return summed.select(*keys, F.slice("_t", 1, F.size("_t") - 1).alias("total"),
                         F.element_at("_t", -1).alias("n"))
