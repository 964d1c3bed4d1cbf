import numpy as np
import pytest

from newsloom.functions.vectors import cosine_block
from newsloom.operators import neighbours


def brute(vectors, k):
    scores = cosine_block(vectors, vectors)
    rows = {}
    for i in range(len(vectors)):
        order = sorted((-scores[i, j], j) for j in range(len(vectors)) if j != i)[:k]
        rows |= {(i, rank, j): -s for rank, (s, j) in enumerate(order, 1)}
    return rows


def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "article_id long, embedding array<float>")


@pytest.mark.parametrize("n,zeros,equal", [(400, 3, 90), (4, 0, 0), (1, 0, 0), (70, 70, 0)])
def test_neighbours_match_brute_force(spark, n, zeros, equal):
    rng = np.random.default_rng(n)
    # Made-up vectors: tight groups, a large group of equal ones, and all-zero ones.
    vectors = rng.normal(size=(8, 6))[rng.integers(0, 8, n)] + 0.05 * rng.normal(size=(n, 6))
    vectors[zeros:zeros + equal] = vectors[-1]
    vectors[:zeros] = 0
    vectors = vectors.astype(np.float32).astype(float)
    got = neighbours.nearest_others(table(spark, vectors), 3, dim=6, block=40)
    assert {(r.article_id, r["rank"], r.neighbour_id): r.score for r in got.collect()} == pytest.approx(brute(vectors, 3), abs=1e-9)


def test_far_blocks_never_meet(spark):
    centroids = np.eye(3)
    rows = [(c, 0, 10 * c + i, centroids[c].tolist(), 0.99) for c in range(3) for i in range(2)]
    blocks = spark.createDataFrame(rows, "cluster int, part int, article_id long, embedding array<float>, floor double")
    pairs = neighbours.block_pairs(blocks, centroids, {0: (0.1, 1), 1: (0.1, 1), 2: (1.5, 2)}).collect()
    assert {(p.a.cluster, p.b.cluster) for p in pairs} == {(0, 0), (1, 1), (2, 2), (0, 2), (1, 2)}


def test_blocks_meet_without_a_shuffle_for_each_pair(spark):
    found = neighbours.nearest_others(table(spark, np.random.default_rng(2).normal(size=(90, 6))), 3, dim=6, block=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" in plan and "FlatMapGroups" not in plan
