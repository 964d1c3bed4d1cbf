"""SimHash near-duplicates: fingerprints that differ in a few bits, found without comparing all pairs.

A fingerprint is cut into blocks, three more than the bits that may differ.
Two close fingerprints then agree on at least three whole blocks, so every
choice of three blocks is a join key (32 bits or so), and only fingerprints
sharing a key are compared. Links become groups by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm.components import connected_components
from newsloom.llm.frames import add_columns, read_text_table, stored

SHINGLE = 3
MAX_BITS = 3
#: Groups of more fingerprints under one key are split by further blocks before they are compared.
GROUP_LIMIT = 4096


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a UTF-8 text: per bit, the majority over its shingles' hashes.

    Words are runs of non-white-space, A-Z lower-cased. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the column ``bits``: each text's fingerprint as a signed 64-bit integer."""
    def kernel(texts: pa.Array) -> list:
        own = (simhash(t.as_py() or b"", shingle) for t in texts.cast(pa.large_binary()))
        return [pa.array(np.fromiter(own, np.uint64, len(texts)).view(np.int64))]

    return add_columns(docs, text, T.StructType([T.StructField("bits", T.LongType())]), kernel)


def _masks(bits: list[int], parts: int, free: int) -> list[int]:
    """Signed 64-bit masks over ``bits``: all but every choice of ``free`` of its ``parts`` runs."""
    runs = [sum(1 << int(b) for b in run) for run in np.array_split(np.array(bits, dtype=object), parts)]
    masks = [sum(r for i, r in enumerate(runs) if i not in left) for left in combinations(range(parts), free)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(group: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect a group exactly as all its close pairs would: each fingerprint to one met before."""
    left, a, b = group, [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            a += [at] * len(found)
            b += found.tolist()
            reached += found.tolist()
            left = left[~near]
    return a, b


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a, b`` whose connected components are those of all pairs at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints in ``bits``. No pairs of a group are
    written out: each group gives fewer links than it has members. A key shared
    by more than ``group_limit`` fingerprints is split by more blocks of the
    bits not yet in the key, which bounds any group by the bits left free.
    """
    masks = _masks(list(range(64)), max_bits + 3, max_bits)
    free = [[b for b in range(64) if not m >> b & 1] for m in masks]
    finer = [_masks(f, max_bits + 5, max_bits) for f in free]
    finer = [[m | f for f in fine] for m, fine in zip(masks, finer)]
    keyed = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("c", "key"))
    shared = keyed.groupBy("c", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(shared, ["c", "key"])
    whole = met.where(F.col("n") <= group_limit).groupBy("c", "key").agg(F.collect_list("bits").alias("group"))
    table = F.array(*[F.array(*[F.lit(m) for m in fine]) for fine in finer])
    split = (met.where(F.col("n") > group_limit)
             .select("bits", "c", F.posexplode(F.transform(F.get(table, F.col("c")),
                                                           lambda m: m.bitwiseAND(F.col("bits")))).alias("d", "key"))
             .groupBy("c", "d", "key").agg(F.collect_list("bits").alias("group")).where(F.size("group") > 1))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            ends = groups.offsets.to_numpy()
            values = groups.values.to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = np.diff(ends)
            at = ends[:-1][sizes == 2]
            near = np.bitwise_count(values[at] ^ values[at + 1]) <= max_bits
            a, b = values[at][near].tolist(), values[at + 1][near].tolist()
            for i in np.flatnonzero(sizes > 2):
                more = _linked(values[ends[i]:ends[i + 1]], max_bits)
                a += more[0]
                b += more[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return whole.select("group").union(split.select("group")).mapInArrow(verify, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Empty and NULL texts share fingerprint 0 and link like any other.
    Equal fingerprints are one node, so a group of copies costs one comparison.
    Rows with a NULL id take part and get the smallest id they reach, if any.
    """
    marked = stored(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     "text", shingle).select("doc_id", "bits"))
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = stored(connected_components(close_links(prints.select("bits"), max_bits)))
    joined = prints.join(roots.withColumnRenamed("node", "bits"), "bits")
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = roots.join(smallest, "root").select(F.col("node").alias("bits"), "component_id")
    classes = (prints.join(grouped, "bits", "left")
               .select("bits", F.coalesce("component_id", "first").alias("component_id")))
    return marked.join(classes, "bits").select("doc_id", "bits", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(docs)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_text_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
