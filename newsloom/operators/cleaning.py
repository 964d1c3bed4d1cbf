"""Content cleaning: emoji and symbol removal, script filter, paragraph dedup.

Everything here is a native Spark expression (JVM regular expressions and
array functions), so a whole cleaning pass is one codegen stage with no Python
worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import text
from newsloom.functions.dates import parse_text_date


def strip_emoji(articles: DataFrame, column: str = "content", wide: bool = False) -> DataFrame:
    """``article_id, content_no_emoji``: emoji code points deleted, all else in place."""
    return articles.select("article_id", text.strip_emoji(column, wide=wide).alias("content_no_emoji"))


def strip_symbols(articles: DataFrame, column: str = "content") -> DataFrame:
    """``article_id, content_no_symbols``: only letters, numbers, '_' and white space kept."""
    return articles.select("article_id", text.strip_symbols(column).alias("content_no_symbols"))


def script_filter(articles: DataFrame, column: str = "title", strict: bool = False) -> DataFrame:
    """Rows whose ``column`` is written only in CJK, ASCII letters, numbers, '_' and space.

    The empty string passes and NULL does not. ``strict`` allows CJK and ASCII
    letters only.
    """
    return articles.where(text.script_ok(column, strict=strict)).select("article_id", column)


def dedup_paragraphs(articles: DataFrame, column: str = "content") -> DataFrame:
    """``article_id, content_unique, n_removed``: first copy of each exact line kept."""
    return articles.select("article_id", text.dedup_lines(column).alias("content_unique"),
                           text.removed_line_count(column).alias("n_removed"))


def date_parts(articles: DataFrame, column: str = "date") -> DataFrame:
    """``article_id, date, pub_date, year, month``; unparseable dates give NULLs."""
    d = parse_text_date(column)
    return articles.select("article_id", F.col(column).alias("date"), d.alias("pub_date"),
                           F.year(d).alias("year"), F.month(d).alias("month"))


def derive_article_metrics(articles: DataFrame, column: str = "content") -> DataFrame:
    """The three article metrics recomputed from content, beside the shipped word count."""
    return articles.select(
        "article_id",
        text.num_words(column).alias("num_words"),
        text.max_word_length(column).alias("max_word_length"),
        text.symbol_ratio(column).alias("symbol_ratio"),
        F.col("num_words").cast("bigint").alias("shipped_num_words"))


def clean_corpus(articles: DataFrame, keep: list[str] | None = None, wide: bool = False,
                 strict: bool = False) -> DataFrame:
    """Cleaned articles: ``article_id, content_clean, content_unique, year`` (+ ``keep``).

    Content loses emoji and symbols, rows must pass the script test on the
    cleaned text, repeated lines are dropped and the year is parsed from the
    date. NULL content is dropped. Cleaning twice changes nothing. ``keep``
    carries extra input columns through, for statistics over the kept rows.
    """
    clean = text.clean_content("content", wide=wide)
    extra = [c for c in (keep or []) if c not in ("article_id", "content", "year")]
    return (articles.where(F.col("content").isNotNull())
            .select("article_id", clean.alias("content_clean"), "date", *extra)
            .where(text.script_ok("content_clean", strict=strict))
            .select("article_id", "content_clean",
                    text.dedup_lines("content_clean").alias("content_unique"),
                    F.year(parse_text_date("date")).alias("year"), *extra))


def corpus_summary(cleaned: DataFrame) -> DataFrame:
    """Five headline statistics of the cleaned rows, in one aggregate.

    ``cleaned`` must carry ``num_words``, ``max_word_length`` and ``year``.
    """
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.max("num_words").cast("bigint").alias("max_num_words"),
        F.avg("num_words").cast("double").alias("avg_num_words"),
        F.max("max_word_length").cast("bigint").alias("max_word_length"),
        (F.max("year") - F.min("year")).cast("int").alias("year_span"))
