"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The threshold does not depend on the text, so a fingerprint grows with its
document, the union of two fingerprints is the fingerprint of both texts, and
the overlap of a short document with a very long one is taken from comparable
samples. Shingles are runs of a few bytes: even a text of ten words has dozens, so
enough of them stay below the threshold. With ``n`` hashes kept, a likeness ``p``
has a standard error of about ``sqrt(p * (1 - p) / n)``.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import bytewords as bw
from newsloom.llm.frames import read_text_table

#: Bytes of a shingle.
SHINGLE = 10
#: One shingle hash in so many is kept; spelled out, they take less room than the text.
SCALE = 6
#: Rows whose fingerprints are held at once.
_ROWS = 500


def fingerprints(texts: pa.Array, shingle: int = SHINGLE, scale: int = SCALE) -> list[np.ndarray]:
    """The sorted, distinct hashes kept of each text.

    A-Z are lower-cased; a text shorter than a shingle is one shingle. A text of
    which no hash is small enough keeps its smallest one; an empty one keeps none.
    """
    out = []
    for _, _, data, offsets in bw.text_slices(texts):
        runs = bw.WordRuns(bw.LOWER[data].astype(np.uint64) + np.uint64(1))
        size = np.diff(offsets)
        width = np.minimum(size, shingle)
        row = np.repeat(np.arange(len(size)), size - width + (size > 0))
        start = np.cumsum(size - width + (size > 0)) - (size - width + (size > 0))
        at = offsets[row] + np.arange(len(row)) - start[row]
        hashes = runs.at(at, width[row])
        small = hashes <= np.uint64((1 << 64) // scale - 1)
        kept = np.bincount(row[small], minlength=len(size))
        for i in np.flatnonzero((kept == 0) & (size > 0)):
            own = np.arange(*np.searchsorted(row, [i, i + 1]))
            small[own[np.argmin(hashes[own])]] = True
        row, hashes = row[small], hashes[small]
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        row, hashes = row[new], hashes[new]
        out += np.split(hashes, np.searchsorted(row, np.arange(1, len(size))))
    return out


def merge(a: np.ndarray, b: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    both = np.union1d(a, b)
    small = both[both <= np.uint64((1 << 64) // scale - 1)]
    return small if len(small) else both[:1]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of the smaller text that the other one holds, estimated if some are left out; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def spell(sketch: np.ndarray, scale: int = SCALE) -> str:
    """A fingerprint as text: the first 32 bits in which its hashes differ, in Base64."""
    return base64.b64encode((sketch * np.uint64(scale) >> np.uint64(32)).astype(">u4").tobytes()).decode()


def _ranges(ids: DataFrame, parts: int) -> tuple[np.ndarray, dict[int, int]]:
    """Cuts between ranges of ids, and for the largest id of each range the range above it (of the top one, the lowest)."""
    share = [i / parts for i in range(1, parts)]
    cuts = np.unique(np.array(ids.approxQuantile("id", share, 0.2 / parts) if share else [], float).astype(np.int64))
    heads = (ids.select("id", _place("id", cuts, {}).getItem(0).alias("part"))
             .groupBy("part").agg(F.max("id").alias("id")).orderBy(F.desc("part")).collect())
    return cuts, {h.id: heads[i - 1].part for i, h in enumerate(heads)}


def _place(column: str, cuts: np.ndarray, above: dict[int, int]) -> Column:
    """The range of an id, followed by the one that also needs its document, if any."""
    @F.pandas_udf("array<int>")
    def place(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(np.int64), "right").tolist()
        return pd.Series([[p, above[i]] if i in above else [p] for i, p in zip(ids, own)])

    return place(F.col(column))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                       scale: int = SCALE) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited form has the last third of the text replaced by as much of the
    start of the next document, by descending id; after the last one comes the
    first. NULL texts count as empty. Rows without an id come last, rows with
    equal ids follow each other by text.

    Documents are cut into ranges of ids, and each range also gets the document
    that follows its last one: every text moves once, and neighbours meet.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts, above = _ranges(rows.select("id"), parts)
    placed = (rows.select("*", F.posexplode(_place("id", cuts, above)).alias("extra", "part"))
              .repartition(parts, "part").sortWithinPartitions("part", "extra", F.desc("id"), "text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
            # A range can end with a batch: its last row waits for the next one.
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            texts, extra = table["text"].to_pylist(), table["extra"].to_pylist()
            ready = [i for i in range(len(texts) - 1) if not extra[i]]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in ready]
            own = fingerprints(table["text"], shingle, scale)
            changed = fingerprints(pa.array(edited, pa.large_string()), shingle, scale)
            out = [(len(texts[i]), hashlib.sha256(e.encode()).hexdigest(), spell(own[i], scale), spell(c, scale),
                    containment(own[i], c), containment(own[i], own[i + 1])) for i, e, c in zip(ready, edited, changed)]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * len(schema), schema)]
            ids = table["doc_id"].take(pa.array(ready, pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", *schema.names])
            last = batch.slice(len(batch) - 1)

    return placed.select("doc_id", "text", "extra").mapInArrow(
        kernel, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to its neighbour."""
    return compare_with_edits(read_text_table(spark, tables_dir, "documents"))
