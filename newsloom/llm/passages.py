"""Substring dedup: passages that earlier documents already hold, by seeds and their extension.

Every window of the threshold length picks an anchor, the short run of words
with the smallest hash in it, so equal windows pick equal anchors. Anchors that
several documents hold are seeds. A seed is extended to both sides over the
whole stretch of windows that picked it; equal stretches meet by hash, and the
earliest document keeps them. Only where stretches around a seed differ, at the
ends of a repeat, are the single windows compared. Joined, the matches are the
maximal repeats over the threshold. No pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.sieve import key_sieve, may_hold
from newsloom.llm import bytewords as bw
from newsloom.llm.frames import read_text_table, stored, without

WINDOW = 50
ANCHOR = 10


def _smallest(keys: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the smallest (first, if several) of the next ``span`` keys stands."""
    value, at, reach = keys, np.arange(len(keys)), 1
    while reach < span:
        step = min(reach, span - reach)
        later = value[step:] < value[:-step]
        at = np.where(later, at[step:], at[:-step])
        value = np.minimum(value[step:], value[:-step])
        reach += step
    return at


def stretches(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``text, start, windows, anchor hash, stretch hash``, and all window hashes.

    ``start`` counts words over all texts.
    """
    starts, ends, first = bw.word_spans(data, offsets, bw.NOT_SPACE)
    runs = bw.WordRuns(bw.span_hashes(data, starts, ends))
    whole = runs.every(window)
    row = bw.rows_of(first)[:len(whole)]
    at = np.flatnonzero(np.arange(len(whole)) + window <= first[1:][row])
    keys = runs.every(anchor)
    chosen = _smallest(keys, window - anchor + 1)[at] if len(at) else at
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[at[1:]] != row[at[:-1]])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(at)))
    low = at[begin]
    stretch = bw.mix(whole[low] * np.uint64(3) + whole[low + count - 1] + count.astype(np.uint64))
    return row[low], low, count, keys[chosen[begin]], stretch, whole, first


def _mark(stretch: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return bw.mix(bw.mix(stretch + doc.view(np.uint64)) + start.astype(np.uint64))


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, start, n``: words of each document covered by windows that also start in one with a smaller id."""
    context = docs.sparkSession.sparkContext

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                row, _, _, key, *_ = stretches(data, offsets, window, anchor)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[lo + row])], ["key", "doc_id"])

    shared = (docs.mapInArrow(seeds, "key bigint, doc_id bigint")
              .groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b"))
    held = context.broadcast(key_sieve(shared, "key"))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                row, low, count, key, stretch, _, first = stretches(data, offsets, window, anchor)
                hit = may_hold(held.value, key)
                doc, start = ids[lo + row[hit]], low[hit] - first[row[hit]]
                columns = [key[hit].view(np.int64), stretch[hit].view(np.int64), doc, start, count[hit],
                           _mark(stretch[hit], doc, start).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["key", "stretch", "doc_id", "start", "count", "mark"]
    found = stored(docs.mapInArrow(extended, ", ".join(f"{n} bigint" for n in names)))
    earliest = stored(found.groupBy("key", "stretch").agg(F.min("doc_id").alias("first")))
    differing = earliest.groupBy("key").agg(F.count("*").alias("ways")).where("ways > 1").select("key", F.lit(True).alias("differs"))
    judged = found.join(earliest.join(differing, "key", "left"), ["key", "stretch"])
    whole = judged.where("first < doc_id").select("doc_id", "start", (F.col("count") + window - 1).alias("n"))
    open_marks = context.broadcast(key_sieve(judged.where("first = doc_id and differs"), "mark"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                row, low, count, _, stretch, every, first = stretches(data, offsets, window, anchor)
                doc, start = ids[lo + row], low - first[row]
                hit = np.flatnonzero(may_hold(open_marks.value, _mark(stretch, doc, start)))
                of = np.repeat(hit, count[hit])
                step = np.arange(len(of)) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
                columns = [every[low[of] + step].view(np.int64), doc[of], start[of] + step]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["words", "doc_id", "start"])

    windows = stored(docs.mapInArrow(single, "words bigint, doc_id bigint, start bigint"))
    known = (windows.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("words", "first"))
    ends = windows.join(known, "words").where("first < doc_id").select("doc_id", "start", F.lit(window).cast("bigint").alias("n"))
    return whole.union(ends)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``text`` cut down to the words kept, ``n_words`` before and ``n_removed``.

    Words are runs of non-white-space, compared as they are; kept words are
    joined by one space. A word goes if a window of ``window`` words covers it
    whose words also start in a document with a smaller ``doc_id``, judged on the
    texts as given. NULL texts have no words. Rows without an id lose nothing and
    take nothing from others; rows with equal ids do not count as each other's copies.
    """
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    spans = (repeated_spans(known, window, anchor).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "n")).alias("repeated_spans")))
    base = without(docs, ["n_words", "n_removed", "repeated_spans"])
    names = [*base.columns, "n_words", "n_removed"]
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            spans = batch.column(len(names) - 2)
            for text, own in zip(batch.column(at).cast(pa.large_binary()), spans):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if own.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, n = own.values.field("start").to_numpy(), own.values.field("n").to_numpy()
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + n, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names)

    added = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return (base.join(spans, "doc_id", "left").select(*base.columns, "repeated_spans")
            .mapInArrow(cut, T.StructType([*base.schema.fields, *added])))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What substring dedup leaves of every document: word counts and a digest of the kept words."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
