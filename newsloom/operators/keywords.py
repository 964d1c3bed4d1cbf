"""Title keywords: segmentation, word counts and top-word rankings.

Tokens are produced per row (one Arrow-batched pass for the lexicon cut), then
counted with an ordinary ``groupBy``: each task pre-aggregates its words before
the shuffle, so very common words cost nothing extra. Rankings use
``orderBy().limit()`` (a single top-k node, no full sort) or a per-group
``row_number`` filter that Spark turns into a partial window group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.bins import clamp_weight
from newsloom.functions.dates import parse_text_date
from newsloom.functions.segment import keep_word, load_lexicon, segmenter, title_runs


def title_tokens(articles: DataFrame, lexicon: DataFrame | list[str] | None, keep: list[str] | None = None,
                 title_col: str = "title", min_len: int = 2, custom=None) -> DataFrame:
    """One row per kept word occurrence: ``article_id, pos, word`` (+ ``keep`` columns).

    ``pos`` is the 1-based position among all words of the title before the keep
    test. NULL and empty titles give no rows. Chinese runs are cut against
    ``lexicon`` (a table with a ``word`` column or a list), by ``custom`` when
    given, or into bigrams when both are None.
    """
    spark = articles.sparkSession
    if lexicon is None or isinstance(lexicon, list):
        words = lexicon
    else:
        words = load_lexicon(lexicon)
    cut = segmenter(spark, words, custom)
    extra = [c for c in (keep or []) if c != "article_id"]
    # NULL titles never reach Python (the test is pushed into the Parquet scan).
    runs = (articles.where(F.col(title_col).isNotNull())
            .select("article_id", *extra, title_runs(F.col(title_col)).alias("runs")))
    return (runs.select("article_id", *extra, F.posexplode(cut(F.col("runs"))).alias("p", "word"))
            .where(keep_word(F.col("word"), min_len))
            .select("article_id", (F.col("p") + 1).cast("int").alias("pos"), "word", *extra))


def word_counts(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (per ``by`` group when given)."""
    return tokens.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``; ties by word (code point order)."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    # At most k rows: ranking them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", F.col("count").cast("bigint"))


def top_words_by(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each ``by`` group: ``by, rank, word, count``."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("count"), F.asc("word")))
    return (counts.select(by, rank.cast("int").alias("rank"), "word", "count")
            .where(F.col("rank") <= k))


def keyword_weights(top: DataFrame, scale: float = 5000.0, lo: float = 16.0, hi: float = 42.0) -> DataFrame:
    """Word-cloud font size: ``count / scale`` clamped to ``[lo, hi]``."""
    return top.select("rank", "word", "count", clamp_weight(F.col("count"), scale, lo, hi).alias("weight"))


def title_word_counts(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences of every kept title word over all rows, repeats included."""
    return word_counts(title_tokens(articles, lexicon))


def title_keywords(articles: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent title words of the uncleaned archive."""
    return top_words(title_word_counts(articles, lexicon), k)


def yearly_title_keywords(articles: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` title words of each publication year (undated rows left out)."""
    dated = articles.select("article_id", "title", F.year(parse_text_date("date")).alias("year"))
    dated = dated.where(F.col("year").isNotNull())
    counts = word_counts(title_tokens(dated, lexicon, keep=["year"]), by=["year"])
    return top_words_by(counts, "year", k).select(F.col("year").cast("int"), "rank", "word",
                                                  F.col("count").cast("bigint"))


def segmenter_for(spark: SparkSession, lexicon: DataFrame):
    """The title segmenter UDF for ``lexicon`` (runs in, words out)."""
    return segmenter(spark, load_lexicon(lexicon))


def source_title_keywords(articles: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` title words of each publishing site (as stored, NULL its own site).

    Counts are keyed by (source, word) with map-side partial aggregation, so the
    dominant site is counted in parallel; the per-site ranking then sees one row
    per distinct word of the site.
    """
    counts = word_counts(title_tokens(articles.select("article_id", "title", "source"), lexicon, keep=["source"]),
                         by=["source"])
    return top_words_by(counts, "source", k).select("source", "rank", "word", F.col("count").cast("bigint"))
