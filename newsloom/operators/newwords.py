"""Discovery of Chinese words that the segmentation word list lacks.

A character sequence is taken for a word when its characters meet far more often
than chance (cohesion) and when many different characters stand on either side
of it (variety). The first pass counts sequences; only the few that are frequent
and cohesive have their neighbours counted in a second pass. Both passes count
sequences as 64-bit numbers, 16 bits a character, and add up in every task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.sieve import key_sieve, may_hold
from newsloom.sources.tables import output_dir, write_table

NOT_CHINESE = r"[^\x{4E00}-\x{9FA5}]+"
LONGEST = 4

#: Rows whose characters, and places in them whose sequences, are held at once.
_ROWS, _PLACES = 1000, 1 << 20


def chinese_runs(articles: DataFrame, columns: tuple[str, ...] = ("title", "content")) -> DataFrame:
    """``runs``: the maximal Chinese runs of each column, each ended by a line break. NULL texts have none."""
    texts = articles.select(F.explode(F.array(*columns)).alias("text")).where("text is not null")
    return texts.select(F.concat(F.regexp_replace("text", NOT_CHINESE, "\n"), F.lit("\n")).alias("runs"))


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Characters of the first column as numbers, 0 between runs.

    Sequences start at all characters of an array but its first and its last
    ``LONGEST``: those go with the arrays before and after it.
    """
    for batch in batches:
        for i in range(0, len(batch), _ROWS):
            text = "".join(batch.column(0).slice(i, _ROWS).to_pylist()).replace("\n", "\0")
            chars = np.frombuffer(f"\0{text}{chr(0) * LONGEST}".encode("utf-16-le"), "<u2")
            for lo in range(0, len(text), _PLACES):
                yield chars[lo:lo + _PLACES + LONGEST + 1]


def _sequences(chars: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size: the size, where sequences of it start, and the sequences as numbers."""
    at = np.arange(1, len(chars) - LONGEST)
    code = np.zeros(len(at), np.uint64)
    for size in range(1, LONGEST + 1):
        last = chars[at + size - 1]
        inside = last > 0
        at, code = at[inside], code[inside] << np.uint64(16) | last[inside]
        yield size, at, code


def _slots(codes: np.ndarray) -> np.ndarray:
    """Well-mixed hashes of 24 bits."""
    return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)


def _word(code: str) -> Column:
    """The characters of a sequence given as a number."""
    return F.decode(F.unhex(F.hex(code)), "UTF-16BE")


def sequence_counts(runs: DataFrame) -> DataFrame:
    """``word, count`` of every sequence of one to four characters, overlapping occurrences included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chars in _characters(batches):
            for _, _, code in _sequences(chars):
                code, n = np.unique(code, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], names=["code", "n"])

    return (runs.select("runs").mapInArrow(count, "code bigint, n bigint")
            .groupBy("code").agg(F.sum("n").alias("count")).select(_word("code").alias("word"), "count"))


def cohesive(counts: DataFrame, total: DataFrame, min_cohesion: float) -> DataFrame:
    """``word, count, cohesion`` of the sequences whose weakest cut still holds ``min_cohesion``.

    ``counts`` may leave out rare sequences: parts are at least as frequent as the whole.
    """
    word = F.col("word")
    cuts = F.transform(F.sequence(F.lit(1), F.length(word) - 1),
                       lambda k: F.struct(F.substring(word, F.lit(1), k).alias("a"),
                                          F.substring(word, k + 1, F.lit(LONGEST)).alias("b")))
    parts = [counts.select(F.col("word").alias(c), F.col("count").alias(f"n_{c}")) for c in "ab"]
    ratio = F.col("count") * F.col("total").cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (counts.where(F.length(word) >= 2).select("word", "count", F.inline(cuts))
            .join(parts[0], "a").join(parts[1], "b").join(F.broadcast(total))
            .groupBy("word", "count").agg(F.min(ratio).alias("cohesion")).where(F.col("cohesion") >= min_cohesion))


def neighbour_variety(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``word, variety``: the smaller entropy of the characters before and after each of ``words``.

    The edge of a run counts as one more character.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [int.from_bytes(w.encode("utf-16-be")) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(_slots(np.array(codes, np.uint64)).view(np.int64))], names=["key"])

    wanted = runs.sparkSession.sparkContext.broadcast(key_sieve(words.select("word").mapInArrow(keys, "key bigint"), "key"))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chars in _characters(batches):
            for size, at, code in _sequences(chars):
                if size == 1:
                    continue
                held = may_hold(wanted.value, _slots(code))
                at = at[held]
                code, which = np.unique(code[held], return_inverse=True)
                for before, beside in ((True, at - 1), (False, at + size)):
                    pair, n = np.unique(which.astype(np.uint64) << np.uint64(16) | chars[beside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(code[pair >> np.uint64(16)].view(np.int64)), pa.array(np.full(len(n), before)),
                         pa.array((pair & np.uint64(0xFFFF)).astype(np.int32)), pa.array(n)], names=["code", "before", "char", "n"])

    n = F.col("n")
    entropy = F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)
    return (runs.select("runs").mapInArrow(neighbours, "code bigint, before boolean, char int, n bigint")
            .groupBy("code", "before", "char").agg(F.sum("n").alias("n"))
            .groupBy("code", "before").agg(entropy.alias("entropy"))
            .groupBy("code").agg(F.min("entropy").alias("variety"))
            .select(_word("code").alias("word"), "variety").join(words.select("word"), "word", "left_semi"))


def discover_words(articles: DataFrame, lexicon: DataFrame, min_count: int = 10, min_cohesion: float = 30.0,
                   min_variety: float = 1.0) -> DataFrame:
    """``word, count, cohesion, variety`` of words that ``articles`` use and ``lexicon`` lacks.

    Only maximal runs of the characters U+4E00 to U+9FA5 in titles and contents
    count. Words have two to four characters. An archive without Chinese text
    gives no rows.
    """
    root = output_dir(articles.sparkSession, "new_words")
    runs = write_table(chinese_runs(articles), f"{root}/runs")
    counts = write_table(sequence_counts(runs).where(F.col("count") >= min_count), f"{root}/counts")
    total = runs.agg(F.sum(F.length(F.translate("runs", "\n", ""))).alias("total"))
    known = lexicon.select(F.trim("word").alias("word"))
    # Written, so that the join with every place in the text sees how small the table is.
    likely = write_table(cohesive(counts, total, min_cohesion).join(known, "word", "left_anti"), f"{root}/likely")
    variety = neighbour_variety(runs, likely).where(F.col("variety") >= min_variety)
    return likely.join(variety, "word").select("word", "count", "cohesion", "variety")


def extended_lexicon(lexicon: DataFrame, found: DataFrame) -> DataFrame:
    """``word``: the trimmed words of ``lexicon`` and the words found, each once."""
    tables = [lexicon.select(F.trim("word").alias("word")), found.select("word")]
    return reduce(DataFrame.union, tables).where(F.col("word") != "").distinct()
