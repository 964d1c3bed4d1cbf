"""Dashboard jobs: headline statistics and distributions of the article archive.

Each job takes the Spark session and the folder holding the archive tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the tables registered as views; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import profile, sketches
from newsloom.sources.tables import read_table

# Parsed publication date of an articles row, for the SQL statements below.
_DATE_SQL = ("CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}([T ].*)?', 's') "
             "THEN CAST(try_strptime(left(date, 10), '%Y-%m-%d') AS DATE) END")


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, word-count and word-length extremes and means, mean symbol ratio."""
    return profile.corpus_stats(_articles(spark, tables_dir))


CORPUS_STATS_SQL = """
SELECT count(*) AS n_rows, max(num_words) AS max_num_words, avg(num_words) AS avg_num_words,
       max(max_word_length) AS max_word_length, avg(max_word_length) AS avg_max_word_length,
       avg(frac_chars_non_alphanumeric) AS avg_symbol_ratio
FROM articles
"""


def year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest publication year and their difference."""
    return profile.year_span(_articles(spark, tables_dir))


YEAR_SPAN_SQL = f"""
SELECT CAST(min(year({_DATE_SQL})) AS INT) AS first_year, CAST(max(year({_DATE_SQL})) AS INT) AS last_year,
       CAST(max(year({_DATE_SQL})) - min(year({_DATE_SQL})) AS INT) AS span
FROM articles
"""


def bin_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram widths from the corpus means."""
    return profile.bin_widths(_articles(spark, tables_dir))


BIN_WIDTHS_SQL = """
SELECT CAST(ceil(avg(num_words) / 10.0) AS BIGINT) AS word_count_width,
       CAST(ceil(avg(max_word_length) / 10.0) AS BIGINT) AS word_length_width,
       round(avg(frac_chars_non_alphanumeric) / 5.0, 3) AS ratio_width
FROM articles
"""


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per word-count bin, ten bins of a tenth of the mean."""
    return profile.word_count_histogram(_articles(spark, tables_dir))


WORD_COUNT_HISTOGRAM_SQL = """
WITH w AS (SELECT CAST(ceil(avg(num_words) / 10.0) AS BIGINT) AS w FROM articles),
b AS (
  SELECT CASE WHEN num_words <= w THEN 1
              WHEN num_words IS NULL OR num_words > 9 * w THEN 10
              ELSE CAST(ceil(num_words / w) AS INT) END AS bin, w
  FROM articles, w WHERE w IS NOT NULL)
SELECT bin, CASE WHEN bin = 1 THEN '0-' || w ELSE ((bin - 1) * w + 1) || '-' || (bin * w) END AS label,
       w AS width, count(*) AS count
FROM b GROUP BY bin, w
"""


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per longest-word-length bin, ten bins of a tenth of the mean."""
    return profile.word_length_histogram(_articles(spark, tables_dir))


WORD_LENGTH_HISTOGRAM_SQL = """
WITH w AS (SELECT CAST(ceil(avg(max_word_length) / 10.0) AS BIGINT) AS w FROM articles),
b AS (
  SELECT CASE WHEN max_word_length <= w THEN 1
              WHEN max_word_length IS NULL OR max_word_length > 9 * w THEN 10
              ELSE CAST(ceil(max_word_length / w) AS INT) END AS bin, w
  FROM articles, w WHERE w IS NOT NULL)
SELECT bin, ((bin - 1) * w) || '-' || (bin * w) AS label, w AS width, count(*) AS count
FROM b GROUP BY bin, w
"""


def symbol_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per symbol-ratio bin, five bins of a fifth of the mean."""
    return profile.symbol_ratio_histogram(_articles(spark, tables_dir))


SYMBOL_RATIO_HISTOGRAM_SQL = """
WITH w AS (SELECT round(avg(frac_chars_non_alphanumeric) / 5.0, 3) AS w FROM articles),
b AS (
  SELECT CASE WHEN x <= 1.0 * w THEN 1 WHEN x <= 2.0 * w THEN 2 WHEN x <= 3.0 * w THEN 3
              WHEN x <= 4.0 * w THEN 4 ELSE 5 END AS bin, w
  FROM (SELECT frac_chars_non_alphanumeric AS x FROM articles), w WHERE w IS NOT NULL)
SELECT bin,
       CASE WHEN bin = 1 THEN '0-' || printf('%.3f', w)
            ELSE printf('%.3f', (bin - 1) * w + 0.001) || '-' || printf('%.3f', bin * w) END AS label,
       w AS width, count(*) AS count
FROM b GROUP BY bin, w
"""


def length_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, medium and long articles by word count."""
    return profile.length_category_counts(_articles(spark, tables_dir))


LENGTH_CATEGORY_COUNTS_SQL = """
SELECT CASE WHEN num_words <= 1000 THEN 'Short' WHEN num_words <= 2000 THEN 'Medium' ELSE 'Long' END AS category,
       count(*) AS count
FROM articles GROUP BY 1
"""


def yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per year 2015 to 2024, empty years as zero."""
    return profile.yearly_counts(_articles(spark, tables_dir))


YEARLY_COUNTS_SQL = f"""
WITH y AS (SELECT year({_DATE_SQL}) AS year FROM articles)
SELECT CAST(r.year AS INT) AS year, count(y.year) AS count
FROM range(2015, 2025) AS r(year) LEFT JOIN y ON y.year = r.year
GROUP BY r.year
"""


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per calendar month over all years, undated as NULL."""
    return profile.monthly_counts(_articles(spark, tables_dir))


MONTHLY_COUNTS_SQL = f"""
SELECT CAST(month({_DATE_SQL}) AS INT) AS month, count(*) AS count FROM articles GROUP BY 1
"""


def distribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each group in its chart, for the count charts and the ratio chart."""
    rows = profile.profile_counts(_articles(spark, tables_dir), ["chart3", "chart4", "chart5", "chart6"])
    return profile.distribution_shares(rows)


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishing site: rows, word-count statistics, covered years and share."""
    return profile.source_profile(_articles(spark, tables_dir))


SOURCE_PROFILE_SQL = f"""
SELECT source, count(*) AS n_rows, avg(num_words) AS avg_num_words, max(num_words) AS max_num_words,
       CAST(min(year({_DATE_SQL})) AS INT) AS first_year, CAST(max(year({_DATE_SQL})) AS INT) AS last_year,
       100.0 * count(*) / (SELECT count(*) FROM articles) AS share
FROM articles GROUP BY source
"""


def approx_num_words_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the word count, rank error within 1% of the rows."""
    return sketches.approx_quantiles(_articles(spark, tables_dir), "num_words")
