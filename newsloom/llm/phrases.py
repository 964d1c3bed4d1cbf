"""Phrase collocations: word sequences that occur together far more often than their parts suggest.

Prefix-free parsing: texts are cut into chunks wherever the words themselves
trigger a cut, so equal passages give equal chunks wherever they stand. Each
distinct chunk is kept once with its frequency, and carries a few words of the
next one. Phrases are then counted inside distinct chunks only, weighted by the
chunk's frequency; a phrase counts where it starts before those borrowed words, so
every occurrence in the corpus counts exactly once.

Phrases of n words are counted only where both phrases of n-1 words inside them
are frequent. That is decided on hashes, which can only admit too many; the final
counts are of the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.sieve import key_sieve, may_hold
from newsloom.llm import bytewords as bw
from newsloom.llm.frames import read_text_table, stored
from newsloom.sources.tables import output_dir, write_table

#: Phrases have 2 to this many words.
MAX_WORDS = 5
#: Phrases that occur less often are not considered.
MIN_COUNT = 100
#: Phrases returned for each language.
TOP = 2000
#: One word pair in this many starts a new chunk.
CHUNK = 16

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, [*b".,;:!?\n\x0b\x0c\r"])
_WORD = ~(_BREAK | np.isin(_BYTES, [*b" \t"]))
_SLICE = 1 << 19


def _gather(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """The spans of ``data``, which may overlap, as strings."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[at])).cast(pa.string())


def _single_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each word starts there (with a final total)."""
    size = ends - starts
    place = np.concatenate([[0], np.cumsum(size + 1)])
    out = np.full(place[-1], 32, np.uint8)
    word = np.repeat(np.arange(len(starts)), size)
    within = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    out[place[word] + within] = data[starts[word] + within]
    return out, place


def distinct_chunks(docs: DataFrame, max_words: int = MAX_WORDS, chunk: int = CHUNK) -> DataFrame:
    """``lang, words, own, times``: each distinct chunk of single-spaced words and how often it occurs.

    Phrases that start at one of its first ``own`` words belong to the chunk; the
    other words, at most ``max_words - 1``, start the next one.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1), _SLICE):
                data = bw.LOWER[data]
                starts, ends, first = bw.word_spans(data, offsets, _WORD)
                if not len(starts):
                    continue
                row = bw.rows_of(first)
                breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
                new_piece = np.concatenate([[True], (breaks[starts[1:]] != breaks[ends[:-1]]) | (row[1:] != row[:-1])])
                pair = bw.WordRuns(bw.span_hashes(data, starts, ends)).every(2)
                trigger = np.concatenate([pair % np.uint64(chunk) == 0, [False]])[:len(starts)]
                begin = np.flatnonzero(new_piece | trigger)
                end = np.append(begin[1:], len(starts))
                piece_end = np.append(np.flatnonzero(new_piece)[1:], len(starts))[np.cumsum(new_piece)[begin] - 1]
                text, place = _single_spaced(data, starts, ends)
                last = np.minimum(end + max_words - 1, piece_end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(lo + row[begin])), _gather(place[begin], place[last] - 1, text),
                     pa.array((end - begin).astype(np.int32))], names=["lang", "words", "own"])

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(parse, "lang string, words string, own int")
            .groupBy("lang", "words", "own").agg(F.count("*").alias("times")))


class _Tally:
    """Sums counts by key, in memory that does not grow with the input: full tables are handed on."""

    def __init__(self, most: int = 1 << 19):
        self.most, self.keys, self.counts, self.size = most, [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > self.most:
            yield from self.flush(self.most // 2)

    def flush(self, keep: int = -1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not self.keys:
            return
        keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, at, np.concatenate(self.counts))
        self.keys, self.counts, self.size = [], [], 0
        if len(keys) > keep:
            yield keys, counts
        else:
            self.keys, self.counts, self.size = [keys], [counts], len(keys)


def _phrase_keys(batch: pa.RecordBatch, lo: int, data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Word spans, a function from n to the key of every n words from each place, and per word what limits phrases there."""
    starts, ends, first = bw.word_spans(data, offsets, _WORD)
    row = bw.rows_of(first)
    _, _, lang_data, lang_offsets = next(bw.text_slices(batch.column(0).slice(lo, len(offsets) - 1), 1 << 40))
    salt = bw.span_hashes(lang_data, lang_offsets[:-1], lang_offsets[1:])[row]
    runs = bw.WordRuns(bw.span_hashes(data, starts, ends))

    def keys(n: int) -> np.ndarray:
        return bw.mix(runs.every(n) ^ salt[:max(0, len(starts) - n + 1)])

    own = batch.column(2).to_numpy()[lo:lo + len(offsets) - 1]
    place = np.arange(len(starts)) - first[row]
    return starts, ends, keys, first[row + 1] - np.arange(len(starts)), place < own[row], \
        batch.column(3).to_numpy()[lo:lo + len(offsets) - 1][row]


def _admitted(keys, left: np.ndarray, n: int, frequent: np.ndarray | None) -> np.ndarray:
    """Places where a phrase of ``n`` words fits its chunk and both shorter phrases in it may be frequent."""
    fits = left[:max(0, len(left) - n + 1)] >= n
    if n > 1:
        part = may_hold(frequent, keys(n - 1))
        fits &= part[:len(fits)] & part[1:len(fits) + 1]
    return fits


def _frequent_keys(chunks: DataFrame, n: int, min_count: int, frequent: Broadcast | None) -> DataFrame:
    """``key`` of every phrase of ``n`` words that may occur ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()

        def rows(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for keys, counts in parts:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1), _SLICE):
                _, _, keys, left, owned, times = _phrase_keys(batch, lo, data, offsets)
                fits = _admitted(keys, left, n, frequent and frequent.value)
                fits &= owned[:len(fits)]
                yield from rows(tally.add(keys(n)[fits], times[:len(fits)][fits]))
        yield from rows(tally.flush())

    return (chunks.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select("key"))


def frequent_phrases(chunks: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, a``: every phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times."""
    context = chunks.sparkSession.sparkContext
    sieves: list[Broadcast] = []
    for n in range(1, max_words + 1):
        sieves.append(context.broadcast(key_sieve(_frequent_keys(chunks, n, min_count, sieves[-1] if sieves else None), "key")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1), _SLICE):
                starts, ends, keys, left, owned, times = _phrase_keys(batch, lo, data, offsets)
                row = np.searchsorted(offsets, starts, "right") - 1
                for n, sieve in enumerate(sieves, 1):
                    key = keys(n)
                    at = np.flatnonzero((left[:len(key)] >= n) & owned[:len(key)] & may_hold(sieve.value, key))
                    _, one, same = np.unique(key[at], return_index=True, return_inverse=True)
                    counts = np.zeros(len(one), np.int64)
                    np.add.at(counts, same, times[at])
                    at = at[one]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(lo + row[at])), _gather(starts[at], ends[at + n - 1], data),
                         pa.array(np.full(len(at), n, np.int32)), pa.array(counts)], names=["lang", "phrase", "words", "a"])

    return (chunks.mapInArrow(spell, "lang string, phrase string, words int, a bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))


def _part(begin: F.Column, size: F.Column) -> F.Column:
    """``size`` words of ``phrase`` from the 0-based word ``begin``."""
    return F.array_join(F.slice(F.split("phrase", " "), begin + 1, size), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame, absorb: int = 100) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for every phrase of two words or more that no longer one absorbs.

    ``phrases`` holds all frequent phrases, single words too, ``totals`` the
    number ``n`` of words of each ``lang``. A phrase is cut in two where that
    explains it best: ``l`` and ``r`` count the two parts there, and ``score`` is
    ``1000 * a * n / (l * r)``, rounded down. A longer phrase absorbs those inside
    it that it covers in at least ``absorb`` percent of their occurrences.
    """
    whole = phrases.where("words > 1")
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    cuts = (whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", _part(F.lit(0), F.col("k"))).withColumn("rest", _part(F.col("k"), F.col("words") - F.col("k")))
            .join(counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    # Decimals of 16 digits: their products stay exact.
    a, n, l, r = (f"cast({c} as decimal(16,0))" for c in "anlr")
    score = F.expr(f"cast(1000 as decimal(4,0)) * ({a} * {n}) div ({l} * {r})")
    best = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("best"))
            .select("lang", "phrase", "best.*"))
    inside = (whole.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))))
              .groupBy("lang", _part(F.col("begin"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    return (best.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("a")))
            .select("lang", "phrase", "a", "l", "r", "n", "score"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``lang`` (NULL counts as ``und``) and ``text`` (NULL has no
    words); other columns are ignored, and repeated rows count each time. Phrases
    do not cross punctuation or line ends. Ties go to the more frequent phrase,
    then to the smaller one in byte order. A language without frequent phrases has no row.
    """
    spark = docs.sparkSession
    chunks = stored(distinct_chunks(docs, max_words))
    phrases = stored(frequent_phrases(chunks, max_words, min_count))
    # Written, so that Spark knows how small it is before it plans the join.
    totals = write_table(chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n")),
                         output_dir(spark, "phrase_totals"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(phrases, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the ``documents`` table by language."""
    return collocations(read_text_table(spark, tables_dir, "documents").select("lang", "text"))
