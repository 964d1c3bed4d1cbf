"""Full-text search: an inverted index over articles, and ranked search by shared words.

The index is a table of postings. Each task inverts the articles it reads in
segments of a few thousand, so a row lists the articles of one segment that hold
one word, and a word found in every article is spread over as many rows as there
are segments. Building it takes no shuffle.

A search reads only the rows of the words asked for. All rows of a segment meet in
one place, where each request's few best articles are found; only those are compared
across segments. Pairs of requests and articles are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.segment import cut_runs, load_lexicon, title_runs
from newsloom.operators.keywords import title_tokens
from newsloom.sources.tables import output_dir, write_table

#: Saturation of repeated words, and how much long articles are discounted.
K1, B = 1.2, 0.75
#: Words of requests that travel with the tasks at once; more requests are searched in several rounds.
MAX_REQUEST_WORDS = 1_000_000

_POSTINGS = "segment bigint, word string, articles array<bigint>, counts array<int>, lengths array<int>"
#: Lists every article of a segment; no kept word is empty.
EVERY = ""


def index_postings(articles: DataFrame, lexicon: DataFrame | list[str], fields: tuple[str, ...] = ("title", "content"),
                   segment_size: int = 4096) -> DataFrame:
    """``segment, word, articles, counts, lengths``: who holds a word, how often, and how many words they have.

    ``articles`` has one row per ``article_id``. Words are those that title
    keywords keep, taken from each of ``fields``; NULL has none. The word ``EVERY``
    lists all articles of a segment, also those without words.
    """
    words = lexicon if isinstance(lexicon, list) else load_lexicon(lexicon)
    known = articles.sparkSession.sparkContext.broadcast(frozenset(words))
    longest = max(map(len, words), default=1)
    runs = F.concat(*[F.coalesce(title_runs(F.col(f)), F.array().cast("array<string>")) for f in fields])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = re.compile("[一-龥A-Za-z]{2,}").fullmatch
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo in range(0, len(batch), segment_size):
                part = batch.slice(lo, segment_size)
                postings: dict[str, list[tuple[int, int, int]]] = {EVERY: []}
                for article, texts in zip(part.column(0).to_pylist(), part.column(1)):
                    found = Counter(w for w in cut_runs(texts.as_py(), known.value, longest) if kept(w))
                    length = found.total()
                    postings[EVERY].append((article, 0, length))
                    for word, n in found.items():
                        postings.setdefault(word, []).append((article, n, length))
                order = sorted(postings)
                columns = [pa.array([[p[i] for p in postings[w]] for w in order], pa.list_(kind))
                           for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array([segment] * len(order), pa.int64()), pa.array(order), *columns],
                                                 names=["segment", "word", "articles", "counts", "lengths"])
                segment += 1

    return articles.select("article_id", runs.alias("runs")).mapInArrow(invert, _POSTINGS)


def build_index(articles: DataFrame, lexicon: DataFrame | list[str], path: str) -> DataFrame:
    """Writes the index of ``articles`` to a new folder, sorted so that a search skips most of each file."""
    return write_table(index_postings(articles, lexicon).sortWithinPartitions("word"), path)


def _search_round(index: DataFrame, asked: DataFrame, mean_length: float, k: int) -> DataFrame:
    """The ``k`` best articles of every segment for each request of ``asked`` (``request_id, word, weight``)."""
    asked = asked.toArrow().sort_by([("request_id", "ascending"), ("word", "ascending")])
    requests, first = np.unique(asked["request_id"].to_numpy(), return_index=True)
    words, at = np.unique(asked["word"].to_numpy(), return_inverse=True)
    query = index.sparkSession.sparkContext.broadcast(
        (requests, np.append(first, len(at)), at, {w: i for i, w in enumerate(words)}, asked["weight"].to_numpy()))

    def best(rows: pa.Table) -> pa.Table:
        requests, first, at, place, weights = query.value
        rows = rows.combine_chunks()
        # Postings of the i-th word asked for stand at start[i]:end[i].
        start, end = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        sizes = np.append(0, np.cumsum(rows["articles"].combine_chunks().value_lengths().to_numpy()))
        for i, word in enumerate(rows["word"].to_pylist()):
            start[place[word]], end[place[word]] = sizes[i], sizes[i + 1]
        articles, article = np.unique(rows["articles"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        counts, lengths = (rows[c].combine_chunks().flatten().to_numpy().astype(float) for c in ("counts", "lengths"))
        gain = (K1 + 1) * counts / (counts + K1 * (1 - B) + K1 * B * lengths / mean_length)
        out = [[], [], []]
        for r, lo, hi in zip(requests, first[:-1], first[1:]):
            held = [(start[w], end[w], x) for w, x in zip(at[lo:hi], weights[lo:hi]) if end[w] > start[w]]
            if not held:
                continue
            score = np.bincount(np.concatenate([article[a:b] for a, b, _ in held]),
                                np.concatenate([gain[a:b] * x for a, b, x in held]), len(articles)).round(6)
            hit = np.unique(np.concatenate([article[a:b] for a, b, _ in held]))
            hit = hit[np.lexsort((articles[hit], -score[hit]))[:k]]
            for column, values in zip(out, (np.full(len(hit), r), articles[hit], score[hit])):
                column.append(values)
        kinds = (np.int64, np.int64, float)
        return pa.table([np.concatenate([np.zeros(0, t), *c]) for c, t in zip(out, kinds)], names=["request_id", "article_id", "score"])

    matched = index.join(index.sparkSession.createDataFrame([(str(w),) for w in words], "word string"), "word", "left_semi")
    return (matched.select("segment", "word", "articles", "counts", "lengths").groupBy("segment")
            .applyInArrow(best, "request_id bigint, article_id bigint, score double"))


def search_index(index: DataFrame, requests: DataFrame, lexicon: DataFrame | list[str], k: int = 5,
                 max_words: int = MAX_REQUEST_WORDS) -> DataFrame:
    """The ``k`` articles that best match each request's text: ``request_id, rank, article_id, score``.

    An article scores for each distinct word of the request that it holds, more for
    rare words and repeated ones, less if it is long (Okapi BM25). Scores have six
    decimals; ties go to the smaller ``article_id``. Requests that share no word
    with any article have no row.
    """
    spark = index.sparkSession
    total = index.where(F.col("word") == EVERY).agg(
        F.coalesce(F.sum(F.size("articles")), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda s, x: s + x)), F.lit(0)).alias("words")).first()
    wanted = title_tokens(requests.select(F.col("request_id").alias("article_id"), "text"), lexicon, title_col="text")
    wanted = write_table(wanted.select(F.col("article_id").alias("request_id"), "word").distinct(), output_dir(spark, "request_words"))
    held = index.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum(F.size("articles")).alias("n"))
    weight = F.log(1 + (total.n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = write_table(wanted.join(held, "word").select("request_id", "word", weight.alias("weight")), output_dir(spark, "request_weights"))
    rounds = -(-asked.count() // max_words)
    part = F.pmod(F.xxhash64("request_id"), F.lit(max(rounds, 1)))
    found = spark.createDataFrame([], "request_id bigint, article_id bigint, score double")
    for i in range(rounds):
        found = found.union(_search_round(index, asked.where(part == i), total.words / total.n, k))
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "article_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("request_id", "rank", "article_id", "score"))
