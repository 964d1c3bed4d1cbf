import random

from newsloom.llm import passages


def brute(docs, window):
    words = {i: (t or "").encode().split() for i, t in docs}
    earliest = {}
    for i in sorted(words):
        for a in range(len(words[i]) - window + 1):
            earliest.setdefault(tuple(words[i][a:a + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - window + 1):
            if earliest[tuple(own[a:a + window])] < i:
                gone |= set(range(a, a + window))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def test_kept_words_match_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(30)] + ["é", "A", "a"]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    pool = [fresh(rng.randrange(8, 60)) for _ in range(8)]
    docs = []
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            p = rng.choice(pool)
            a = rng.randrange(len(p))
            parts += fresh(rng.randrange(6)) + p[a:a + rng.randrange(4, 60)]
        docs.append((i * 3, " ".join(parts)))
    docs += [(900, docs[5][1]), (901, None), (902, ""), (903, "same " * 400), (2, "same " * 30), (905, "\n".join(pool[0] * 3))]
    long = fresh(70)
    docs += [(i, " ".join(fresh(9) + long[a:b] + fresh(7))) for i, a, b in ((910, 0, 70), (911, 5, 70), (912, 2, 56), (913, 0, 49))]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, START int")
    for window, anchor in ((12, 4), (50, 10)):
        out = passages.remove_repeated_passages(df, window, anchor)
        assert out.columns == [*df.columns, "n_words", "n_removed"]
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()}
        assert got == brute(docs, window)
        assert sum(1 for x in got.values() if 0 < x[1] < x[0]) > (20 if window == 12 else 1)


def test_rows_without_id_and_empty_table(spark):
    text = "a b c d e f g h i j k l m n"
    df = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert {r.n_removed for r in passages.remove_repeated_passages(df, 12, 4).collect()} == {0}
    assert passages.remove_repeated_passages(df.limit(0)).collect() == []
