import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from newsloom.llm import bytewords as bw
from newsloom.llm import sketches


def shingles(text, n=10):
    data = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
    return {data[i:i + n] for i in range(max(len(data) - n, 0) + 1)} if data else set()


def kept(text, scale=6):
    """Hashes below the threshold, one shingle at a time."""
    hashes = {int(bw.WordRuns(np.frombuffer(x, np.uint8).astype(np.uint64) + np.uint64(1)).every(len(x))[0]) for x in shingles(text)}
    return {h for h in hashes if h <= (1 << 64) // scale - 1} or set(sorted(hashes)[:1])


def held(a, b):
    return len(a & b) / min(len(a), len(b)) if a and b else float(a == b)


def test_neighbours_and_edits_match_brute_force(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["the", "Über", "river", "x\n", "stone"]) + str(rng.randrange(50)) for _ in range(n))
    docs = [(rng.randrange(-10**12, 10**12), text(rng.randrange(200))) for _ in range(150)]
    docs += [(5, None), (6, ""), (7, "one"), (None, "no id"), (8, text(5_000))]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, PART int")
    got = {r.doc_id: r for r in sketches.compare_with_edits(df).collect()}
    order = sorted(docs, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(docs)
    for i, (key, own) in enumerate(order):
        own, after = own or "", order[(i + 1) % len(order)][1] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + after[:third]
        a, b, c = map(kept, (own, edited, after))
        r = got[key]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == sketches.spell(np.array(sorted(a), np.uint64)) and r.near_edited == held(a, b)
        assert r.near_next == held(a, c)


def test_estimates_stay_near_exact_shares_and_fingerprints_merge():
    rng = random.Random(0)
    words = [str(rng.random()) for _ in range(12_000)]
    long, part, other, whole = (" ".join(words[a:b]) for a, b in ((0, None), (4_000, 6_000), (5_500, 7_000), (4_000, 7_000)))
    a, b, c, d = sketches.fingerprints(pa.array([long, part, other, whole]))
    assert sketches.containment(a, b) == 1
    exact = len(shingles(part) & shingles(other)) / len(shingles(other))
    assert abs(sketches.containment(b, c) - exact) < 0.03
    # Only shingles across the seam can be missing.
    assert len(np.setxor1d(sketches.merge(b, c), d)) <= 10
    assert abs(len(a) / len(shingles(long)) - 1 / 6) < 0.01 and len(sketches.spell(a)) < len(long)
    assert sketches.containment(*sketches.fingerprints(pa.array(["", None]))) == 1


def test_short_texts():
    rng = random.Random(3)
    errors = []
    for n in range(10, 40):
        for _ in range(10):
            own = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)]
            edited = own[:n - n // 3] + own[:n // 3][::-1]
            around = [str(rng.random()) for _ in range(300)]
            texts = [" ".join(x) for x in (own, edited, around + own + around)]
            a, b, c = sketches.fingerprints(pa.array(texts))
            x, y, _ = map(shingles, texts)
            assert sketches.containment(a, b) > 0 and sketches.containment(a, c) == 1
            errors.append(sketches.containment(a, b) - len(x & y) / min(len(x), len(y)))
    assert np.sqrt(np.mean(np.square(errors))) < 0.15


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert sketches.compare_with_edits(df).first().near_next == 1
    assert sketches.compare_with_edits(df.limit(0)).collect() == []
