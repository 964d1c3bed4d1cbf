"""Topics: articles grouped by the direction of their vectors, named by their title words.

Spherical k-means. Good starting points are fitted on a bounded sample; every round
then runs over all vectors. Tasks add up the scaled vectors of each topic, so only
one sum a topic reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.vectors import DIM, SCORE_DECIMALS, matrix, merge_partials, unit_rows
from newsloom.operators.ivf import fit_centroids
from newsloom.operators.keywords import title_tokens, top_words_by, word_counts

#: Vectors on which starting points are fitted.
SAMPLE = 4096
#: Random starts tried on the sample.
STARTS = 10
#: Rounds end once the mean similarity grows by less than this.
_GAIN = 1e-4


def _starting_points(vectors: DataFrame, n_topics: int, dim: int) -> np.ndarray:
    """Centres of the best of several runs on a sample, chosen by a hash of the article id."""
    sample = vectors.orderBy(F.xxhash64("article_id"), "article_id").limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return np.zeros((0, dim))
    unit = unit_rows(matrix(sample.combine_chunks().to_batches()[0], "embedding", dim))
    runs = [fit_centroids(unit, n_topics, seed=seed) for seed in range(STARTS)]
    return max(runs, key=lambda centres: (unit @ centres.T).max(axis=1).sum())


def _nearest(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.round(unit @ centres.T, SCORE_DECIMALS).argmax(axis=1)


def _sums(vectors: DataFrame, centres: np.ndarray, dim: int) -> DataFrame:
    """``topic, total, n``: the summed scaled vectors nearest to each centre."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                unit = unit_rows(matrix(batch, "embedding", dim))
                topics, code, n = np.unique(_nearest(unit, shared.value), return_inverse=True, return_counts=True)
                total = (code == np.arange(len(topics))[:, None]).astype(float) @ unit
                yield pa.RecordBatch.from_arrays(
                    [pa.array(topics, pa.int32()), pa.array(list(total), pa.list_(pa.float64())), pa.array(n, pa.int64())],
                    ["topic", "total", "n"])

    partial = vectors.select("embedding").mapInArrow(add_up, "topic int, total array<double>, n bigint")
    return merge_partials(partial, ["topic"], "total", "n")


def group_by_direction(vectors: DataFrame, n_topics: int = 128, dim: int = DIM, max_rounds: int = 30) -> DataFrame:
    """``article_id, topic, similarity`` of every vector ``(article_id, embedding)``, none of them all zero.

    ``similarity`` is the cosine between a vector and the mean of its topic's
    scaled vectors. With at most ``n_topics`` different vectors each may have its own topic.
    """
    means, reached = _starting_points(vectors, n_topics, dim), 0.0
    centres = means
    for _ in range(max_rounds if len(means) else 0):
        centres = means
        sums = _sums(vectors, centres, dim).collect()
        means = centres.copy()
        means[[r.topic for r in sums]] = unit_rows(np.array([r.total for r in sums]))
        # A sum is as long as its vectors' cosines with its direction add up to.
        mean = sum(np.linalg.norm(r.total) for r in sums) / sum(r.n for r in sums)
        if mean - reached < _GAIN:
            break
        reached = mean
    shared = vectors.sparkSession.sparkContext.broadcast((centres, means))

    def assign(batches):
        near, mean = shared.value
        for batch in batches:
            if batch.num_rows:
                unit = unit_rows(matrix(batch, "embedding", dim))
                topic = _nearest(unit, near)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(topic, pa.int32()), pa.array((unit * mean[topic]).sum(axis=1))],
                    ["article_id", "topic", "similarity"])

    return vectors.select("article_id", "embedding").mapInArrow(assign, "article_id bigint, topic int, similarity double")


def topic_table(grouped: DataFrame, titles: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """``topic, n_articles, words``: each topic's size and its ``k`` most frequent title words, best first."""
    counts = word_counts(title_tokens(titles.join(grouped.select("article_id", "topic"), "article_id"), lexicon, keep=["topic"]), ["topic"])
    words = (top_words_by(counts, "topic", k).groupBy("topic")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("ranked")))
    return (grouped.groupBy("topic").agg(F.count("*").alias("n_articles")).join(words, "topic", "left")
            .select("topic", "n_articles", F.coalesce(F.col("ranked.word"), F.array().cast("array<string>")).alias("words")))
