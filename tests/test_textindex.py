import math
import os
import random
import re
from collections import Counter

import pytest

from newsloom.functions.segment import cut_runs
from newsloom.operators import textindex
from newsloom.plans import search

LEXICON = ["新闻", "北京", "经济", "经济学"]


def words(*texts):
    found = []
    for text in texts:
        runs = re.findall(r"[一-龥]+|[^\W_一-龥]+", (text or "").lower())
        found += [w for w in cut_runs(runs, frozenset(LEXICON), 3) if re.fullmatch("[一-龥a-z]{2,}", w)]
    return found


def brute(articles, requests, k):
    held = {i: Counter(words(t, c)) for i, t, c in articles}
    n, mean = len(held), sum(c.total() for c in held.values()) / len(held)
    rows = set()
    for r, text in requests:
        scores = {}
        for w in set(words(text)):
            holders = [i for i in held if held[i][w]]
            for i in holders:
                f, length = held[i][w], held[i].total()
                scores[i] = scores.get(i, 0) + math.log(1 + (n - len(holders) + 0.5) / (len(holders) + 0.5)) * 2.2 * f / (
                    f + 0.3 + 0.9 * length / mean)
        for rank, (s, i) in enumerate(sorted((-round(s, 6), i) for i, s in scores.items())[:k], 1):
            rows.add((r, rank, i, round(-s, 4)))
    return rows


@pytest.mark.parametrize("max_words", [1_000_000, 20])
def test_scores_match_brute_force(spark, max_words):
    rng = random.Random(2)
    pool = ["the", "The", "market", "boat", "新闻", "北京经济", "经济学", "a", "x1", "harbour", "ice", "été", "，", "."]

    def text(n):
        return " ".join(rng.choice(pool) for _ in range(rng.randrange(n)))

    articles = [(i * 7 % 101, text(4), text(40) + " everywhere") for i in range(100)]
    articles[3:6] = [(200, None, None), (201, "", "."), (202, articles[0][1], articles[0][2])]
    requests = [(i, text(12)) for i in range(20)] + [(50, None), (51, ""), (52, "unknownword"), (53, "everywhere everywhere")]
    df = spark.createDataFrame(articles, "article_id long, title string, content string").repartition(3)
    index = textindex.index_postings(df, LEXICON, segment_size=16).cache()
    # A word of nearly every article is spread over the segments.
    assert index.where("word = 'everywhere'").count() >= 6
    got = textindex.search_index(index, spark.createDataFrame(requests, "request_id long, text string"), LEXICON, 5, max_words)
    assert {(r.request_id, r["rank"], r.article_id, round(r.score, 4)) for r in got.collect()} == brute(articles, requests, 5)


def test_search_of_an_empty_archive(spark):
    index = textindex.index_postings(spark.createDataFrame([], "article_id long, title string, content string"), LEXICON)
    requests = spark.createDataFrame([(1, "market")], "request_id long, text string")
    assert textindex.search_index(index, requests, LEXICON).collect() == []


def test_articles_are_found_by_their_own_text(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = search.search_articles_by_text(spark, tables).collect()
    assert rows and all(1 <= r["rank"] <= 5 and r.score > 0 for r in rows)
    assert len({(r.request_id, r["rank"]) for r in rows}) == len(rows)
