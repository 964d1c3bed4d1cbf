import random
import re

from newsloom.llm import decontaminate as dc


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    for doc, text in docs:
        words, hit, named = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            n = min(10, len(own))
            for a in range(len(own) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == own[a:a + n]:
                        hit |= set(range(b, b + n))
                        named.add(str(item))
        if hit:
            out[doc] = (len(hit), sorted(named))
    return out


def test_hits_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = "the of and Été über stone river 42 lamp x".split()
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 5, 7, 10, 12, 25]))) for i in range(12)] + [(20, ""), (21, None), (22, "--- ..."), (23, "lonely")]
    items.append(items[3])
    docs = [(i, text(30)) for i in range(20)]
    for i in range(100, 200):
        passage = rng.choice(items[:12])[1].upper().split()
        cut = passage[rng.randrange(3):]
        docs.append((i, text(8) + ", " + "; ".join(cut) + ". " + text(6)))
    docs += [(60, None), (61, ""), (62, "lonely"), (63, items[5][1]), (64, "stone " * 3_000)]
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, Item int")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.items) for r in dc.contamination(d, b).collect()}
    want = brute(docs, items)
    assert got == want and len(want) > 20
    clean = dc.without_contaminated(d, b)
    assert clean.columns == d.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - set(want)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert dc.contamination(d, b.limit(0)).collect() == []
    assert dc.contamination(d.limit(0), b).collect() == []
    assert dc.without_contaminated(d, b.limit(0)).count() == 1
