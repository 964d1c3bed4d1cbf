import itertools
import random

from newsloom.llm import mixing


def test_targets_fill_up_to_their_limits():
    sizes = {"a": 100, "b": 10, None: 50}
    assert mixing.source_weights(list(sizes)) == {"a": 5, "b": 2, None: 1}
    got = mixing.share_targets(sizes, mixing.source_weights(list(sizes)), 160)
    assert got["b"] == 30 and abs(sum(got.values()) - 160) < 1e-9 and abs(got["a"] - 5 * got[None]) < 1e-9
    assert mixing.share_targets({}, {}, 0) == {}


def cost(supply, taken):
    return sum(max(0, min(taken[p] - k * supply[p], supply[p])) * k for p in supply for k in range(3))


def test_flow_is_the_cheapest_that_fills_quotas():
    rng = random.Random(2)
    for _ in range(60):
        supply = {p: rng.randrange(1, 4) for p in rng.sample([("a",), ("b",), ("a", "b"), ("a", "c"), ("b", "c")], 3)}
        quota = {s: rng.randrange(6) for s in "abc"}
        got = mixing.least_cost_flow(supply, quota)
        best = None
        for amounts in itertools.product(*(range(3 * n + 1) for n in supply.values())):
            taken = dict(zip(supply, amounts))
            # A quantity fits if no set of sources is asked for more than its quota holds.
            fits = all(sum(n for p, n in taken.items() if set(p) <= set(some)) <= sum(quota[s] for s in some)
                       for k in range(1, 4) for some in itertools.combinations("abc", k))
            if fits:
                found = (-sum(amounts), cost(supply, taken))
                best = min(best or found, found)
        assert (-sum(got.values()), cost(supply, got)) == best


def test_mix_meets_quotas_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 100)
    rng = random.Random(4)
    rows = [(i, rng.choice([["a"], ["b"], ["a", "b"], [None], ["b", "a", "a"]]), rng.randrange(1, 60)) for i in range(3000)]
    rows += [(9001, None, 5), (9002, ["a"], None), (9003, ["a"], 0), (None, ["b"], 7), (None, ["b"], 7)]
    df = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int").selectExpr("*", "'x' as COPIES")
    quota = {"a": 50_000, "b": 12_345, None: 30_001}
    got = mixing.mix(df, quota).collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2, 3}
    taken = lambda keep: sum(r.copies * (r["size"] or 0) for r in got if r.sources and keep(set(r.sources)))
    assert abs(taken(lambda s: True) - sum(quota.values())) < 8
    assert abs(taken(lambda s: s == {None}) - 30_001) < 3
    assert next(r.copies for r in got if r.doc_id == 9001) == 0
    again = mixing.mix(df.repartition(7), quota).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_corpus_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, None, None), (3, "", "x"), (4, "d", None)], "doc_id long, text string, source string")
    out = mixing.mixed_corpus(docs)
    assert out.columns == ["doc_id", "text", "source", "copies"] and {1, 4} <= {r.doc_id for r in out.collect()}
    assert mixing.mixed_corpus(docs.limit(0)).collect() == []
