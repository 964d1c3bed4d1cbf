import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from newsloom.llm import ppm


def brute_log(texts, text, order):
    """Prediction by partial matching with exclusion, one byte at a time."""
    counts = defaultdict(Counter)
    pad = b"\xff" * order
    for t in texts:
        t = pad + t + b"\xff"
        for i in range(order, len(t)):
            for k in range(order + 1):
                counts[t[i - k:i]][t[i]] += 1
    total, t = 0.0, pad + text + b"\xff"
    for i in range(order, len(t)):
        excluded = set()
        for k in range(order, -1, -1):
            seen = {s: n for s, n in counts.get(t[i - k:i], {}).items() if s not in excluded}
            weight = sum(seen.values()) + len(seen)
            if t[i] in seen:
                total += math.log10(seen[t[i]] / weight)
                break
            if seen:
                total += math.log10(len(seen) / weight)
                excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_scores_match_a_plain_implementation(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("aab Bc é\n") for _ in range(n))
    training = [text(rng.randrange(40)) for _ in range(30)] + ["", None]
    asked = training[:5] + [text(60) for _ in range(10)] + [None, "", "zzz qqq", "new words " * 2_000]
    schema = "id long, text string, RARE int"
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(asked)], schema)
    known = spark.createDataFrame([(0, t, 0) for t in training], schema)
    tokens = Counter(w for t in training for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(tokens.values()), len(tokens)
    for most, order in ((4, 3), (1000, 5), (50, 1)):
        # What travels with the tasks changes no score: the rest is looked up by a join.
        rows = ppm.score_texts(docs, known, order=order, max_words=most, max_sequences=most).collect()
        assert len(rows) == len(asked)
        for r in rows:
            own = (asked[r.id] or "").encode().lower()
            words_of = [*own.split(), None]
            assert math.isclose(r.score, brute_log([(t or "").encode().lower() for t in training], own, order), rel_tol=1e-9)
            assert math.isclose(r.base_score, sum(math.log10((tokens[w] + .5) / (n + .5 * (v + 1))) for w in words_of), rel_tol=1e-9)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words_of), sum(tokens[w] > 0 for w in words_of), n)


def test_probabilities_of_all_next_bytes_sum_to_one(spark):
    rng = random.Random(2)
    data = "".join(rng.choice("abcde") for _ in range(4_000)).encode()
    seen = Counter(data[i:i + 6] for i in range(len(data) - 5))
    rows = [(int.from_bytes(s, "big"), n, None) for s, n in seen.items()]
    contexts = data[:5], b"zabca", b"zzzab", b"zzzzz", b"\x7fabcd"
    rows += [(int.from_bytes(c + bytes([b]), "big"), seen[c + bytes([b])], i) for i, c in enumerate(contexts) for b in range(256)]
    # A sequence counts once, so those of a context that training shows are not listed twice.
    rows = {r[0]: r for r in rows}.values()
    sums = (ppm.predictions(spark.createDataFrame(rows, "key long, n long, context int"), order=5)
            .where("context is not null").groupBy("context").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect())
    assert len(sums) == len(contexts) and all(math.isclose(r.p, 1, rel_tol=1e-9) for r in sums)


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "ab")], "id long, text string")
    r = ppm.score_texts(df, df.limit(0)).first()
    assert math.isclose(r.score, -3 * math.log10(256)) and r.n_known == 0 and r.train_tokens == 0
    assert ppm.score_texts(df.limit(0), df).collect() == []
