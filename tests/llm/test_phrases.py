import random
import re
from collections import Counter, defaultdict

from newsloom.llm import phrases


def brute(docs, min_count, top, max_words=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        absorbed = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and f[p] >= f[p[i:j]]}
        kept = []
        for p in found:
            if p not in absorbed:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def test_collocations_match_brute_force(spark):
    rng = random.Random(5)
    words = ["New", "york", "été", "the", "of", "city", "a", "b", "x-y", "\x01", "新闻"]
    passage = "the city of New York,  has a\tlong and winding road to the sea and back again."
    docs = []
    for i in range(120):
        body = [rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\r\n", "."]) for _ in range(rng.randrange(60))]
        docs.append((rng.choice(["en", "en", "fr", None]), "".join(body) + (passage if i % 3 else "")))
    docs += [("en", None), ("en", ""), ("fr", " , \n"), ("de", "word " * 40_000), ("de", docs[0][1]), ("de", docs[0][1])]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    for min_count, top in ((5, 1000), (12, 7)):
        got = sorted(tuple(r) for r in phrases.collocations(df, min_count=min_count, top=top).collect())
        assert got == brute(docs, min_count, top)
        assert got


def test_chunks_hold_every_word_once(spark):
    text = "one two three four five six, seven eight " * 50
    df = spark.createDataFrame([("en", text), ("en", text)], "lang string, text string")
    chunks = phrases.distinct_chunks(df, chunk=3).collect()
    assert sum(c.own * c.times for c in chunks) == 2 * 8 * 50
    assert all(c.own <= len(c.words.split()) <= c.own + 4 for c in chunks)
    # Repeated text is kept once, with its frequency.
    assert len(chunks) < 20


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
