"""Vector code compression: each vector becomes a few small codebook indexes.

Vectors are cut into parts, and each part position has its own codebook, fitted by
rounds of assigning parts to their nearest entry and moving entries to the mean of
their parts. All arithmetic is on integers, so results do not depend on the order
of rows.

Nearest entries are found with pivots. A few fixed parts serve as pivots, and the
distance of every part to them is computed once and stored. In each round the
distances between pivots and entries then bound each part's distance to every
entry from below. Entries are tried by that bound, and those whose bound exceeds
the best distance found are never evaluated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm.frames import read_text_table, without
from newsloom.sources.tables import output_dir, write_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vector components are multiplied by this and rounded down.
SCALE = 1024
#: Fixed parts at each position whose distances give the bounds.
PIVOTS = 8
_ROWS = 1024
#: Bounds are computed in floating point; this share of the distances covers their rounding.
_SLACK = 1e-9


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Integer components as rows x parts x components of a part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(vectors), parts, -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = a - b
    return np.einsum("...i,...i->...", d, d)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the entries that lie far from each other."""
    chosen = [0]
    near = _squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def to_pivots(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each part to each pivot."""
    return np.sqrt(_squared(parts[:, None], pivots[None]).astype(np.float64))


def nearest(parts: np.ndarray, to_pivot: np.ndarray, entries: np.ndarray, entry_to_pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (ties: the lower one) and the squared distance."""
    best = np.empty(len(parts), np.int64)
    least = np.empty(len(parts), np.int64)
    for lo in range(0, len(parts), _ROWS):
        x, far = parts[lo:lo + _ROWS], to_pivot[lo:lo + _ROWS]
        bound = np.zeros((len(x), len(entries)))
        for p in range(far.shape[1]):
            a, b = far[:, p, None], entry_to_pivot[None, :, p]
            np.maximum(bound, np.abs(a - b) - _SLACK * (a + b), out=bound)
        rows = np.arange(len(x))
        distance = np.full(bound.shape, np.iinfo(np.int64).max)
        # The most promising entries first: they set a limit that rules out most others.
        some = min(8, len(entries))
        order = np.argpartition(bound, some - 1, axis=1)[:, :some]
        distance[rows[:, None], order] = _squared(x[:, None], entries[order])
        limit = np.sqrt(distance.min(axis=1).astype(np.float64)) * (1 + _SLACK)
        bound[rows[:, None], order] = np.inf
        r, e = np.nonzero(bound <= limit[:, None])
        distance[r, e] = _squared(x[r], entries[e])
        best[lo:lo + _ROWS] = distance.argmin(axis=1)
        least[lo:lo + _ROWS] = distance[rows, best[lo:lo + _ROWS]]
    return best, least


def _assign(vectors: pa.Array, to_pivot: pa.Array, books: np.ndarray, pivots: np.ndarray, scale: int) -> Iterator[tuple]:
    """For each position: its parts, their nearest entries and squared distances."""
    parts = integer_parts(vectors, len(books), scale)
    far = to_pivot.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(books), -1)
    for i, (book, fixed) in enumerate(zip(books, pivots)):
        yield parts[:, i], *nearest(parts[:, i], far[:, i], book, to_pivots(book, fixed))


def _refit(rows: DataFrame, books: np.ndarray, pivots: np.ndarray, scale: int) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its parts; unused entries stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One total a task: its size depends on the codebooks only.
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for i, (parts, entry, _) in enumerate(_assign(batch.column(0), batch.column(1), books, pivots, scale)):
                np.add.at(total[i], entry, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["slot", "v"])

    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    found = (rows.select("vector", "to_pivot").mapInArrow(sums, "slot bigint, v bigint")
             .groupBy("slot").agg(F.sum("v").alias("v")).toArrow())
    total.ravel()[found["slot"].to_numpy()] = found["v"].to_numpy()
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``codes`` (one index a part) and squared ``error``, and the codebooks (part, entry, component).

    Rows whose vector is NULL, empty, or holds a NULL, NaN or infinite component are
    dropped, as are those of another width than the vector of the smallest id.
    Codebooks start as the parts of the ``entries`` smallest ids (ties by vector);
    with fewer vectors they are smaller, and without any there are no rows. The
    width must be a multiple of ``parts``. Other columns pass through; columns
    named ``codes`` or ``error`` are replaced.
    """
    spark = vectors.sparkSession
    whole = vectors.where((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = whole.select(id, vector).orderBy(id, vector).limit(entries).toArrow()[vector].combine_chunks()
    width = len(first[0]) if len(first) else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = first.filter(pa.compute.equal(pa.compute.list_value_length(first), width))
    books = integer_parts(first, parts, scale).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 1), np.int64)
    fixed = np.array([choose_pivots(b, pivots) for b in books]) if len(first) else books

    kept = without(vectors, ["codes", "error"])
    names = kept.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integer_parts(batch.column(0), parts, scale)
            far = np.stack([to_pivots(x[:, i], p) for i, p in enumerate(fixed)], axis=1).reshape(len(x), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(
                pa.array(far.ravel()), far.shape[1]).cast(pa.list_(pa.float64()))], names=["vector", "row", "to_pivot"])

    same = whole.where(F.size(vector) == width).select(F.col(vector).alias("vector"), F.struct(*[f"`{c}`" for c in names]).alias("row"))
    schema = T.StructType([*same.schema.fields, T.StructField("to_pivot", T.ArrayType(T.DoubleType()))])
    rows = write_table(same.mapInArrow(measure, schema), output_dir(spark, "pivot_distances"))
    for _ in range(rounds if len(first) else 0):
        books = _refit(rows, books, fixed, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assign(batch.column(0), batch.column(2), books, fixed, scale))
            codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), parts).cast(pa.list_(pa.int32())),
                 pa.array(sum(d for _, _, d in found))], names=["row", "codes", "error"])

    out = T.StructType([same.schema["row"], T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return rows.select("vector", "row", "to_pivot").mapInArrow(encode, out).select("row.*", "codes", "error"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` spells each index as two hexadecimal digits, and ``label_error`` is the
    error of all vectors with the same label (NULL counts as one).
    """
    coded, books = compress(read_text_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = write_table(coded.select("vec_id", "label", "error", F.lower(F.array_join(F.transform(
        "codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code")), output_dir(spark, "vector_codes"))
    # Written, so that Spark sees its size: small tables are broadcast, and a frequent label is split otherwise.
    by_label = write_table(coded.groupBy("label").agg(F.sum("error").alias("label_error")), output_dir(spark, "label_errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
