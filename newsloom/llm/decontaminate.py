"""Benchmark decontamination: documents that contain passages of evaluation items.

A containment join of sets of word shingles with prefix filtering. Every window
of an item is a set of shingles; as all of them must occur, the one rarest in
the corpus is the only prefix token needed. Places in documents that hold a
prefix shingle are joined with the windows it stands for; the place fixes the
one position a window could have, position and length bounds discard what
cannot fit, and the words there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.sieve import key_sieve, may_hold
from newsloom.llm import bytewords as bw
from newsloom.llm.frames import read_text_table, stored

WINDOW = 10
SHINGLE = 5
#: The words of a text: letters, digits and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bw.WordRuns]:
    lower = bw.LOWER[data]
    starts, ends, first = bw.word_spans(lower, offsets, bw.ALPHANUMERIC)
    return lower, starts, ends, first, bw.WordRuns(bw.span_hashes(lower, starts, ends))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                 shingle: int = SHINGLE) -> DataFrame:
    """One row per shingle of each window: ``item, n, wide, words, place, part``.

    An item of fewer words than ``window`` is one window of its own length; one
    without words has none. ``part`` is the hash of the ``wide`` words at ``place``.
    """
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                lower, starts, ends, first, runs = _words(data, offsets)
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    n = min(window, b - a)
                    wide = min(shingle, n)
                    if not n:
                        continue
                    spelled = [lower[s:e].tobytes().decode() for s, e in zip(starts[a:b], ends[a:b])]
                    parts = runs.at(np.arange(a, b - wide + 1), wide).view(np.int64).tolist()
                    rows = [(batch.column(0)[lo + i].as_py(), n, wide, spelled[at:at + n], place, parts[at + place])
                            for at in range(b - a - n + 1) for place in range(n - wide + 1)]
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema([("item", pa.string()), ("n", pa.int32()), ("wide", pa.int32()),
                        ("words", pa.list_(pa.string())), ("place", pa.int32()), ("part", pa.int64())])
    return items.select(F.col(item_id).cast("string"), F.col(text)).mapInArrow(
        kernel, "item string, n int, wide int, words array<string>, place int, part bigint")


def _with_counts(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``windows`` with ``seen``: how often the shingle occurs in all of ``docs``."""
    widths = [r.wide for r in windows.select("wide").distinct().collect()]
    sieve = docs.sparkSession.sparkContext.broadcast(key_sieve(windows, "part"))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in bw.text_slices(batch.column(0)):
                runs = _words(data, offsets)[-1]
                for wide in widths:
                    found = runs.every(wide)
                    part, n = np.unique(found[may_hold(sieve.value, found)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(n)], ["part", "n"])

    counts = (docs.select(text).mapInArrow(kernel, "part bigint, n bigint")
              .groupBy("part").agg(F.sum("n").alias("seen")))
    return windows.join(counts, "part", "left").fillna(0, ["seen"])


def contaminated_windows(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                         shingle: int = SHINGLE) -> DataFrame:
    """Every occurrence of an item window in a document: ``doc_id, start, n, item``.

    ``start`` counts the document's words from 0 and ``n`` is the window's
    length. A-Z are lower-cased. Texts that are NULL or hold no word match nothing.
    """
    windows = stored(item_windows(items, item_id, item_text, window, shingle))
    index = stored(_with_counts(windows, docs, text).groupBy("item", "n", "wide", "words")
                   .agg(F.min(F.struct("seen", "part", "place")).alias("rarest"))
                   .select("item", "n", "wide", "words", "rarest.part", "rarest.place"))
    shapes = [(r.wide, r.n) for r in index.groupBy("wide").agg(F.max("n").alias("n")).collect()]
    sieve = docs.sparkSession.sparkContext.broadcast(key_sieve(index, "part"))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                lower, starts, ends, first, runs = _words(data, offsets)
                for wide, n in shapes:
                    parts = runs.every(wide)
                    at = np.flatnonzero(may_hold(sieve.value, parts))
                    row = np.searchsorted(first, at, "right") - 1
                    inside = at + wide <= first[row + 1]
                    at, row = at[inside], row[inside]
                    # All words a window over this place could cover, cut at the ends of the text.
                    left = np.maximum(first[row], at - (n - wide))
                    right = np.minimum(first[row + 1], at + n)
                    near = [[lower[s:e].tobytes().decode() for s, e in zip(starts[a:b], ends[a:b])]
                            for a, b in zip(left.tolist(), right.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(lo + row)), pa.array(parts[at].view(np.int64)),
                         pa.array(at - first[row]), pa.array(at - left), pa.array(near, pa.list_(pa.string()))],
                        names=["doc_id", "part", "at", "before", "near"])

    kind = docs.schema[doc_id].dataType.simpleString()
    places = docs.select(F.col(doc_id).alias("doc_id"), F.col(text)).mapInArrow(
        kernel, f"doc_id {kind}, part bigint, at bigint, before bigint, near array<string>")
    fits = (F.col("before") >= F.col("place")) & (F.size("near") - F.col("before") >= F.col("n") - F.col("place"))
    found = F.slice("near", (F.col("before") - F.col("place") + 1).cast("int"), F.col("n")) == F.col("words")
    return (places.join(index, "part").where(F.when(fits, found))
            .select("doc_id", (F.col("at") - F.col("place")).alias("start"), F.col("n").cast("bigint").alias("n"), "item"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document id with a hit: ``n_hit`` words inside item windows, and the ``items``, sorted as text.

    Rows that share an id (or have none) are reported as one. An item without an
    id marks words but is not named.
    """
    hits = stored(contaminated_windows(docs, items))
    spans = hits.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    reached = F.max("end").over(Window.partitionBy("doc_id").orderBy("start")
                                .rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, "start")))
    covered = spans.select("doc_id", new.alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    named = (hits.select("doc_id", "item").distinct().groupBy("doc_id")
             .agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (covered.alias("c").join(named.alias("i"), F.col("c.doc_id").eqNullSafe(F.col("i.doc_id")))
            .select("c.doc_id", "n_hit", "items"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a window of any item."""
    hit = contaminated_windows(docs, items).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark: covered words, and the items concerned as a digest."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_text_table(spark, tables_dir, "benchmark"))
    words = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    joined = words.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "d.doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
