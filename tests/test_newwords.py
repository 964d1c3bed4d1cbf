"""Word discovery against SQL over the whole archive, and on small texts made up for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from newsloom.operators import newwords
from newsloom.plans import corpus
from newsloom.sources.tables import read_table
from tests.conftest import assert_same


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_words_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(corpus.discover_new_words(spark, folder), folder, corpus.DISCOVER_NEW_WORDS_SQL)


def test_removed_lexicon_words_are_found_again(spark, sf01):
    """At least nine in ten words that meet all limits come back once the word list loses them."""
    articles, lexicon = read_table(spark, sf01, "articles"), read_table(spark, sf01, "seg_lexicon")
    known = {r.word.strip() for r in lexicon.collect() if r.word}
    counts = newwords.sequence_counts(newwords.chinese_runs(articles))
    frequent = {r.word for r in counts.where("count >= 50 and length(word) >= 2").collect()} & known
    removed = set(sorted(frequent)[::5])
    kept = lexicon.where(~lexicon.word.isin(sorted(removed)))
    found = {r.word for r in newwords.discover_words(articles, kept).collect()}
    assert len(removed) > 20 and len(found & removed) >= 0.9 * len(removed)
    again = {r.word for r in newwords.extended_lexicon(kept, kept.limit(0)).collect()}
    assert not again & removed


def test_planted_word_and_odd_texts(spark):
    rng = random.Random(5)
    other = "".join(chr(0x4E00 + i) for i in range(300))

    def noise(n: int) -> str:
        return "".join(rng.choice(other) for _ in range(n))

    texts = [noise(5) + "龙鳞" + noise(5) for _ in range(40)] + [None, "", "no Chinese", "龙鳞" + noise(120_000)]
    rows = [(i, None if i % 2 else t, t, "x") for i, t in enumerate(texts)]
    articles = spark.createDataFrame(rows, "article_id long, title string, content string, word string")
    lexicon = spark.createDataFrame([(None,), ("",), (" 已知 ",)], "word string")
    got = {r.word: r for r in newwords.discover_words(articles, lexicon).collect()}
    assert set(got) == {"龙鳞"} and got["龙鳞"]["count"] == 61 and got["龙鳞"].variety > 1
    listed = spark.createDataFrame([(" 龙鳞 ",)], "word string")
    assert newwords.discover_words(articles, listed).isEmpty()
    assert newwords.discover_words(articles.limit(0), lexicon).isEmpty()
    found = spark.createDataFrame([("龙鳞",)], "word string")
    assert {r.word for r in newwords.extended_lexicon(lexicon, found).collect()} == {"已知", "龙鳞"}


def test_sequences_are_added_up_before_they_become_rows(spark, capsys):
    """A row for every place in the text would cost far more than the counting."""
    counts = newwords.sequence_counts(spark.createDataFrame([("龙鳞龙鳞\n龙\n",), ("龙鳞\n",)], "runs string"))
    assert {r.word: r["count"] for r in counts.collect()} == {
        "龙": 4, "鳞": 3, "龙鳞": 3, "鳞龙": 1, "龙鳞龙": 1, "鳞龙鳞": 1, "龙鳞龙鳞": 1}
    counts.explain()
    assert "Generate" not in capsys.readouterr().out


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    monkeypatch.setattr(newwords, "_PLACES", 7)
    monkeypatch.setattr(newwords, "_ROWS", 2)
    rng = random.Random(3)
    rows = ["".join(rng.choice("一龙龥\n") for _ in range(rng.randrange(40))) + "\n" for _ in range(9)]
    got, want = Counter(), Counter()
    for chars in newwords._characters([pa.RecordBatch.from_arrays([pa.array(rows)], names=["runs"])]):
        for size, at, code in newwords._sequences(chars):
            got.update((int(c), int(chars[i - 1]), int(chars[i + size])) for i, c in zip(at, code))
    for run in "".join(rows).split("\n"):
        for size in range(1, 5):
            for i in range(len(run) - size + 1):
                beside = [ord(x) if x else 0 for x in (run[:i][-1:], run[i + size:i + size + 1])]
                want[int.from_bytes(run[i:i + size].encode("utf-16-be")), *beside] += 1
    assert got == want
