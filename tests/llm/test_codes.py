import math

import numpy as np
import pytest

from newsloom.llm import codes


def brute(rows, entries, rounds, parts=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    out, books = {i: [[], 0] for i, _ in kept}, []
    for p in range(parts):
        own = [v[p * size:(p + 1) * size] for _, v in kept]
        book = own[:entries]

        def assign():
            return [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)) for x in own]

        for _ in range(rounds):
            near = assign()
            book = [[sum(c) // len(c) for c in zip(*members)] if (members := [x for x, (_, n) in zip(own, near) if n == k]) else e
                    for k, e in enumerate(book)]
        for (i, _), (d, k) in zip(kept, assign()):
            out[i][0].append(k)
            out[i][1] += d
        books.append(book)
    return {i: (tuple(c), e) for i, (c, e) in out.items()}, books


@pytest.mark.parametrize("entries", [5, 16, 500])
def test_codes_match_brute_force(spark, entries):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (6, 8))
    vectors = [(centres[i % 6] + rng.normal(0, 0.05, 8)).astype(np.float32).tolist() for i in range(240)]
    vectors[10:14] = [None, [], [float("nan")] * 8, [1.0] * 7 + [None]]
    vectors[20] = [float("-inf")] * 8
    vectors[30:40] = [vectors[29]] * 10
    vectors[41] = [-1000.5] * 8
    rows = [(1000 - 3 * i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, Error string").repartition(5)
    got, books = codes.compress(df, entries=entries, rounds=3, pivots=3)
    assert got.columns == ["vec_id", "embedding", "codes", "error"]
    want, want_books = brute(rows, entries, 3)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in got.collect()} == want
    assert books.tolist() == want_books


def test_bounds_rule_out_entries_but_never_the_nearest():
    rng = np.random.default_rng(1)
    x, book = rng.integers(-500, 500, (3000, 16)), rng.integers(-500, 500, (64, 16))
    book[40] = book[7]
    pivots = codes.choose_pivots(book, 6)
    entry, distance = codes.nearest(x, codes.to_pivots(x, pivots), book, codes.to_pivots(book, pivots))
    every = ((x[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    got, books = codes.compress(df)
    assert got.collect() == [] and books.size == 0
