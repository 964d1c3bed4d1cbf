"""Importance over links against a direct solution, and topics against runs of plain k-means."""

import numpy as np

from newsloom.operators import importance, topics
from newsloom.plans import search


def direct(n, links, follow=0.85):
    """The stationary distribution, from the whole transition matrix."""
    p = np.zeros((n, n))
    for u, v in links:
        p[v, u] = 1
    out = p.sum(axis=0)
    p = np.where(out > 0, follow * p / np.maximum(out, 1) + (1 - follow) / n, 1 / n)
    x = np.linalg.solve(np.vstack([(p - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])
    return x


def test_importance_equals_the_direct_solution(spark):
    rng = np.random.default_rng(4)
    random = {(int(u), int(v)) for u, v in rng.integers(0, 40, (90, 2)) if u != v and v > 3}
    for n, links in ((40, random), (3, {(0, 1), (1, 0)}), (5, {(0, 1), (1, 2), (2, 3)}), (2, set())):
        rows = [*links, *list(links)[:2], (0, 0), (0, 999), (999, 1)]
        got = importance.article_importance(spark.createDataFrame([(i, "x") for i in [*range(n), 0]], "article_id long, title string"),
                                            spark.createDataFrame(rows, "src_id long, dst_id long")).collect()
        value = np.array([r.importance for r in sorted(got)])
        np.testing.assert_allclose(value, direct(n, links), rtol=1e-4)
        unlinked = sorted(set(range(n)) - {v for _, v in links})
        assert len(got) == n and abs(value.sum() - 1) < 1e-9
        assert all(value[i] == value.min() for i in unlinked)
    nothing = spark.createDataFrame([], "article_id long"), spark.createDataFrame([(1, 2)], "src_id long, dst_id long")
    assert importance.article_importance(*nothing).collect() == []


def plain_k_means(unit, k, rng):
    centres = unit[rng.choice(len(unit), min(k, len(unit)), replace=False)]
    for _ in range(30):
        near = (unit @ centres.T).argmax(axis=1)
        for c in np.unique(near):
            total = unit[near == c].sum(axis=0)
            centres[c] = total / np.linalg.norm(total)
    return (unit @ centres.T).max(axis=1).mean()


def test_topics_are_as_close_as_the_best_of_ten_runs(spark, sf01):
    got = search.article_topics(spark, sf01).toPandas().set_index("article_id")
    vectors = {r.article_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf01}/article_vectors.parquet").collect()
               if r.embedding is not None and len(r.embedding) == 768 and any(r.embedding)}
    known = {r.article_id for r in spark.read.parquet(f"{sf01}/articles.parquet").select("article_id").collect()}
    ids = sorted(vectors.keys() & known)
    assert sorted(got.index) == ids and got.topic.nunique() <= 128
    unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    topic = got.topic[ids].to_numpy()
    means = {t: unit[topic == t].mean(axis=0) for t in set(topic)}
    np.testing.assert_allclose(got.similarity[ids], [u @ means[t] / np.linalg.norm(means[t]) for u, t in zip(unit, topic)], atol=1e-9)
    rng = np.random.default_rng(1)
    assert got.similarity.mean() >= 0.95 * max(plain_k_means(unit, 128, rng) for _ in range(10))


def test_topic_words_and_empty_input(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 5.0])], "article_id long, embedding array<double>")
    grouped = topics.group_by_direction(vectors, 2, dim=2)
    titles = spark.createDataFrame([(1, "solar wind"), (2, "wind power"), (3, None)], "article_id long, title string")
    lexicon = spark.createDataFrame([("风", 1, None)], "word string, freq long, tag string")
    got = sorted((r.n_articles, r.words) for r in topics.topic_table(grouped, titles, lexicon).collect())
    assert got == [(1, []), (2, ["wind", "power", "solar"])]
    assert topics.group_by_direction(vectors.limit(0), 2, dim=2).collect() == []


def test_steps_are_not_broadcast(spark, monkeypatch):
    plans, stored = [], importance._stored

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(importance, "_stored", seen)
    articles = spark.createDataFrame([(i,) for i in range(4)], "article_id long")
    links = spark.createDataFrame([(0, 1), (1, 2)], "src_id long, dst_id long")
    assert importance.article_importance(articles, links).count() == 4
    assert len(plans) > 3 and not any("BroadcastHashJoin" in p for p in plans)
