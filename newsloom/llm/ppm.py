"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts predicts each next byte from the longest context seen in
training. A byte not seen there is reached by an escape to the next shorter
context, whose prediction leaves out the bytes the longer one would have given.
The trie holds every context of the corpus. It is too large for one place, so it
is split by the last bytes of the contexts, and each part predicts the byte
sequences that end there. A document's score is the sum of the log probabilities
of its bytes and its end. Next to it stands a baseline that scores each word by
its corpus frequency alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm import bytewords as bw
from newsloom.llm.frames import read_text_table, stored, without

#: Bytes of the longest context.
ORDER = 5
#: Longest contexts that every part of the trie holds; UTF-8 allows a few million sequences of them and a next byte.
_SHARED = 2
#: Byte sequences in a part of the trie, on average.
_PART = 1 << 18
#: Byte sequences whose predictions travel with the tasks; rarer ones are looked up by a join.
MAX_SEQUENCES = 1 << 20
#: Words whose frequencies travel with the tasks; rarer ones are looked up by a join.
MAX_WORDS = 1 << 18
#: Stands before and after every text; UTF-8 never uses it.
_END = 0xFF
_BUFFER = 4_000_000
#: Ends lookup tables, so that none is empty.
_NO_KEY = (1 << 63) - 1


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of every text and its end, packed behind its ``order`` bytes of context; and the offsets of texts."""
    size = np.diff(offsets)
    padded = np.full(len(data) + order * len(size) + 1, _END, np.uint8)
    padded[np.arange(len(data)) + np.repeat(order * np.arange(1, len(size) + 1), size)] = data
    packed = np.zeros(len(padded) - order, np.uint64)
    for i in range(order + 1):
        packed = packed << np.uint64(8) | padded[i:len(padded) - order + i]
    # Of the padding between two texts only the first byte is predicted: the end of the former.
    at = np.arange(len(data) + len(size)) + np.repeat((order - 1) * np.arange(len(size)), size + 1)
    return packed[at], offsets + np.arange(len(offsets))


def _counted(docs: DataFrame, keys) -> DataFrame:
    """``key, n`` over the texts of ``docs``, for the 64-bit keys that ``keys(data, offsets)`` lists."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def counted() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for _, _, data, offsets in bw.text_slices(batch.column(0)):
                held.append(keys(data, offsets))
                if sum(map(len, held)) > _BUFFER:
                    yield counted()
        if held:
            yield counted()

    return docs.select("text").mapInArrow(kernel, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, count: str, most: int) -> DataFrame:
    """The keys with the highest counts, at most ``most`` of them; keys counted about alike stay or go together."""
    classes = (counts.where(F.col(count) > 0).groupBy(F.floor(F.log2(count) * 16).alias("size"))
               .agg(F.min(count).alias("least"), F.max(count).alias("top"), F.count("*").alias("keys")))
    reached, least = 0, None
    for r in classes.orderBy(F.desc("size")).collect():
        reached += r["keys"]
        if reached > most:
            least = least or r.top + 1
            break
        least = r.least
    return counts.where(F.col(count) >= (least or 1))


@dataclass(frozen=True)
class Level:
    """Contexts of one length, as log10 values.

    ``nodes`` are contexts with a next byte, seen ``count`` times. A context has
    ``total`` weight, ``escape`` is the probability of leaving it for the next
    shorter one, and there ``left`` weight and ``new`` bytes remain once the
    bytes known here are excluded.
    """

    nodes: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    left: np.ndarray
    new: np.ndarray


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def build_levels(tables: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """The trie from the sorted nodes and counts of each context length, shortest first.

    The suffix of every node must be a node as well, at least as frequent.
    """
    levels, above = [], None
    for k, (nodes, count) in enumerate(tables):
        if not len(nodes):
            break
        contexts, first = np.unique(nodes >> np.uint64(8), return_index=True)
        total, kinds = np.add.reduceat(count, first), np.diff(np.append(first, len(nodes)))
        if above is None:
            left = new = 256 - kinds
        else:
            mask = np.uint64((1 << 8 * k) - 1)
            excluded = np.add.reduceat(above[1][_find(above[0], nodes & mask)[0]], first)
            shorter = _find(above[2], contexts & (mask >> np.uint64(8)))[0]
            new = above[4][shorter] - kinds
            left = above[3][shorter] - excluded + new
        levels.append(Level(nodes, np.log10(count), contexts, np.log10(total + kinds),
                            np.log10(kinds) - np.log10(total + kinds), np.log10(np.maximum(left, 1)),
                            np.log10(np.maximum(new, 1))))
        above = nodes, count, contexts, total, kinds
    return levels


def log_probabilities(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each packed gram after the bytes before it."""
    out, todo = np.zeros(len(packed)), np.arange(len(packed))
    # Weight and number of bytes that a longer context left to the next one; NaN if there was none.
    left, new = np.full(len(packed), np.nan), np.zeros(len(packed))
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        keys = packed[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
        node, found = _find(level.nodes, keys)
        context, known = _find(level.contexts, keys >> np.uint64(8))
        first = np.isnan(left[todo])
        weight = np.where(first, level.total[context], left[todo])
        out[todo[found]] += level.count[node[found]] - weight[found]
        escape = np.where(first, level.escape[context], new[todo] - left[todo])
        missed = ~found & known
        out[todo[missed]] += escape[missed]
        left[todo[missed]], new[todo[missed]] = level.left[context[missed]], level.new[context[missed]]
        todo = todo[~found]
    # Bytes that training never showed share evenly what is left.
    out[todo] -= np.where(np.isnan(left[todo]), np.log10(256), left[todo])
    return out


def _by_length(keys: np.ndarray, count: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted endings of the sequences with their summed counts, for each length of context."""
    tables = []
    for k in lengths:
        nodes = keys & np.uint64((1 << 8 * (k + 1)) - 1)
        by_node = np.argsort(nodes)
        nodes = nodes[by_node]
        first = np.flatnonzero(np.diff(nodes, prepend=~nodes[:1]))
        tables.append((nodes[first], np.add.reduceat(count[by_node], first) if len(first) else count))
    return tables


def predictions(sequences: DataFrame, order: int = ORDER) -> DataFrame:
    """``sequences`` with ``score``, the log10 probability of the last byte of each ``key`` after those before it.

    ``n`` says how often training shows a sequence; all that it shows must be
    there. A part of the trie holds all longer contexts with the same last
    three bytes, at most 2**24 sequences with the default order, however large
    the corpus.
    """
    sequences = stored(sequences)
    ends = (sequences.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (_SHARED + 1)) - 1)).alias("key"))
            .agg(F.sum("n").alias("n")).toArrow())
    shared = sequences.sparkSession.sparkContext.broadcast(
        _by_length(ends["key"].to_numpy().view(np.uint64), ends["n"].to_numpy(), range(min(order, _SHARED) + 1)))
    names = [*sequences.columns, "score"]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        part = pa.Table.from_batches(rows)
        keys, n = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy()
        levels = build_levels(shared.value + _by_length(keys[n > 0], n[n > 0], range(_SHARED + 1, order + 1)))
        for batch in rows:
            own = batch.column(names.index("key")).to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(log_probabilities(levels, own))], names)

    last = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (_SHARED + 1)) - 1))
    return (sequences.repartition(sequences.count() // _PART + 1, last)
            .mapInArrow(kernel, T.StructType([*sequences.schema.fields, T.StructField("score", T.DoubleType())])))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = bw.word_spans(data, offsets, bw.NOT_SPACE)
    return bw.span_hashes(data, starts, ends), first


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", order: int = ORDER,
                max_sequences: int = MAX_SEQUENCES, max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with scores of a model and a baseline learned from ``training``.

    A-Z are lower-cased, NULL counts as empty. ``score`` is the log10
    probability of the whole text. The baseline takes words (runs of
    non-white-space) and one end a text as tokens: ``n_tokens``, of which
    ``n_known`` occur in training, ``train_tokens`` in all, and ``base_score``,
    the sum of the log10 of their smoothed frequencies. ``max_sequences`` and
    ``max_words`` bound what is sent to every task, not what the models know.
    """
    spark = docs.sparkSession
    training = training.select(F.coalesce(F.col(text), F.lit("")).alias("text"))

    def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return grams(bw.LOWER[data], offsets, order)[0]

    shown = _counted(training, sequences).select("key", "n", F.lit(0).cast("bigint").alias("asked"))
    asked = _counted(docs.select(F.col(text).alias("text")), sequences).select("key", F.lit(0).cast("bigint"), "n")
    predicted = stored(predictions(shown.union(asked).groupBy("key").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")), order)
                       .where("asked > 0").select("key", "asked", "score"))
    common = _frequent(predicted, "asked", max_sequences).toArrow().sort_by("key")
    likely = spark.sparkContext.broadcast((np.append(common["key"].to_numpy(), _NO_KEY), np.append(common["score"].to_numpy(), 0)))

    counts = stored(_counted(training, lambda data, offsets: _words(bw.LOWER[data], offsets)[0]))
    texts = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, kinds = total.n + texts, total.v + (texts > 0)
    common = _frequent(counts, "n", max_words).toArrow().sort_by("key")
    frequent = spark.sparkContext.broadcast((np.append(common["key"].to_numpy(), _NO_KEY),
                                             np.log10(np.append(common["n"].to_numpy(), 0) + 0.5)))
    added = T.StructType.fromDDL("words bigint, common bigint, common_score double, rare_words array<bigint>, "
                                 "common_bytes double, rare_bytes array<bigint>")
    base = without(docs, [*added.names, "score", "n_tokens", "n_known", "train_tokens", "base_score", "score_row"])
    at, out_names = base.columns.index(text), [*base.columns, *added.names]
    longs = pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), pa.float64(), longs, pa.float64(), longs]

    def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, first: np.ndarray) -> tuple:
        """For each text the number and summed values of its keys in the table, and its other keys."""
        code, distinct = pd.factorize(keys.view(np.int64))
        place, found = _find(table[0], distinct)
        values, found = np.where(found, table[1][place], 0)[code], found[code]
        sums = [np.diff(np.append(0, np.cumsum(v))[first]) for v in (found, values)]
        return *sums, np.split(keys.view(np.int64)[~found], np.append(0, np.cumsum(~found))[first[1:-1]])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in added]
            for _, _, data, offsets in bw.text_slices(batch.column(at)):
                lower = bw.LOWER[data]
                words, first = _words(lower, offsets)
                values = np.diff(first), *looked_up(frequent.value, words, first)
                values += looked_up(likely.value, *grams(lower, offsets, order))[1:]
                for column, value in zip(columns, values):
                    column.extend(value)
            values = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], out_names)

    scored = stored(base.mapInArrow(kernel, T.StructType([*base.schema.fields, *added.fields]))
                    .withColumn("score_row", F.monotonically_increasing_id()))
    times = F.col("times")
    rare_words = (_rare(scored, "rare_words", counts).groupBy("score_row")
                  .agg(F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"),
                       F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known")))
    rare_bytes = _rare(scored, "rare_bytes", predicted).groupBy("score_row").agg(F.sum(times * F.col("score")).alias("rare_bytes_score"))
    n_tokens = F.col("words") + 1
    smoothed = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return scored.join(rare_words, "score_row", "left").join(rare_bytes, "score_row", "left").select(
        *base.columns, n_tokens.alias("n_tokens"),
        (F.col("common") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(texts + 0.5))
         - n_tokens * smoothed).alias("base_score"),
        (F.col("common_bytes") + F.coalesce("rare_bytes_score", F.lit(0.0))).alias("score"))


def _rare(scored: DataFrame, keys: str, table: DataFrame) -> DataFrame:
    """Each row's keys that did not travel with the tasks, how many ``times`` it has them, and what the table says."""
    return (scored.select("score_row", F.explode(keys).alias("key")).groupBy("score_row", "key").agg(F.count("*").alias("times"))
            .join(table, "key", "left"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by models trained on four fifths of them."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return (score_texts(docs, docs.where(fold != 1))
            .select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
