"""Cleaning, keyword and report jobs over the article archive.

Jobs that the dashboard publishes also write their output below the session's
checkpoint root (see ``newsloom.sources.tables.output_dir``) and return the rows
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import cleaning, keywords, newwords, profile, sketches, versions
from newsloom.functions.dates import parse_text_date
from newsloom.sources import sinks
from newsloom.sources.tables import output_dir, read_table, write_table

_DATE_SQL = ("CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}([T ].*)?', 's') "
             "THEN CAST(try_strptime(left(date, 10), '%Y-%m-%d') AS DATE) END")

# Emoji class and the symbol and script tests in RE2 syntax, for the SQL statements below.
_EMOJI_RE2 = ("[\\x{1F600}-\\x{1F64F}\\x{1F300}-\\x{1F5FF}\\x{1F680}-\\x{1F6FF}"
              "\\x{1F1E0}-\\x{1F1FF}\\x{2702}-\\x{27B0}\\x{24C2}\\x{1F170}-\\x{1F251}]")
_SYMBOL_RE2 = "[^\\p{L}\\p{N}_\\p{Z}\\x{09}-\\x{0D}\\x{1C}-\\x{1F}\\x{85}]"
_NON_SCRIPT_RE2 = "[^\\x{4E00}-\\x{9FFF}A-Za-z\\p{N}_\\p{Z}\\x{09}-\\x{0D}\\x{1C}-\\x{1F}\\x{85}]"


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def strip_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article content without emoji and pictographs."""
    return cleaning.strip_emoji(_articles(spark, tables_dir))


STRIP_EMOJI_SQL = f"""
SELECT article_id, regexp_replace(content, '{_EMOJI_RE2}', '', 'g') AS content_no_emoji FROM articles
"""


def strip_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article content with only letters, numbers, '_' and white space."""
    return cleaning.strip_symbols(_articles(spark, tables_dir))


STRIP_SYMBOLS_SQL = f"""
SELECT article_id, regexp_replace(content, '{_SYMBOL_RE2}', '', 'g') AS content_no_symbols FROM articles
"""


def script_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose title is written only in Chinese and English letters."""
    return cleaning.script_filter(_articles(spark, tables_dir))


SCRIPT_FILTER_SQL = f"""
SELECT article_id, title FROM articles WHERE NOT regexp_matches(title, '{_NON_SCRIPT_RE2}')
"""


def dedup_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article content with repeated paragraphs removed."""
    return cleaning.dedup_paragraphs(_articles(spark, tables_dir))


DEDUP_PARAGRAPHS_SQL = """
WITH s AS (SELECT article_id, string_split(content, chr(10)) AS p FROM articles)
SELECT article_id,
       array_to_string(list_filter(p, lambda x, i: list_position(p, x) = i), chr(10)) AS content_unique,
       CAST(len(p) - len(list_filter(p, lambda x, i: list_position(p, x) = i)) AS INT) AS n_removed
FROM s
"""


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed publication date, year and month of every article row."""
    return cleaning.date_parts(_articles(spark, tables_dir))


DATE_PARTS_SQL = f"""
SELECT article_id, date, {_DATE_SQL} AS pub_date, CAST(year({_DATE_SQL}) AS INT) AS year,
       CAST(month({_DATE_SQL}) AS INT) AS month
FROM articles
"""


def derive_article_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count, longest word and symbol ratio recomputed from content."""
    return cleaning.derive_article_metrics(_articles(spark, tables_dir))


DERIVE_ARTICLE_METRICS_SQL = """
SELECT article_id,
       CASE WHEN content IS NOT NULL THEN CAST(len(regexp_extract_all(content, '[\\p{L}\\p{N}]+')) AS BIGINT) END AS num_words,
       CASE WHEN content IS NOT NULL THEN CAST(coalesce(list_max([length(x) for x in regexp_extract_all(content, '[\\p{L}\\p{N}]+')]), 0) AS BIGINT) END AS max_word_length,
       length(regexp_replace(content, '[\\p{L}\\p{N}]', '', 'g')) / nullif(length(content), 0) AS symbol_ratio,
       num_words AS shipped_num_words
FROM articles
"""


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned content, deduplicated paragraphs and year of every passing article."""
    return cleaning.clean_corpus(_articles(spark, tables_dir))


_CLEANED_SQL = f"""
SELECT *, regexp_replace(regexp_replace(content, '{_EMOJI_RE2}', '', 'g'), '{_SYMBOL_RE2}', '', 'g') AS content_clean
FROM articles WHERE content IS NOT NULL
"""

CLEAN_CORPUS_SQL = f"""
WITH c AS ({_CLEANED_SQL}),
k AS (SELECT *, string_split(content_clean, chr(10)) AS p FROM c
      WHERE NOT regexp_matches(content_clean, '{_NON_SCRIPT_RE2}'))
SELECT article_id, content_clean,
       array_to_string(list_filter(p, lambda x, i: list_position(p, x) = i), chr(10)) AS content_unique,
       CAST(year({_DATE_SQL}) AS INT) AS year
FROM k
"""


def cleaned_with_metrics(articles: DataFrame) -> DataFrame:
    return cleaning.clean_corpus(articles, keep=["num_words", "max_word_length",
                                                 "frac_chars_non_alphanumeric", "date"])


def corpus_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five statistics of the cleaned corpus; also writes the labelled text report."""
    summary = cleaning.corpus_summary(cleaned_with_metrics(_articles(spark, tables_dir)))
    path = output_dir(spark, "corpus_summary_report")
    written = spark.read.parquet(_write_rows(summary, path + "-rows"))
    sinks.write_summary(written, path)
    return written


CORPUS_SUMMARY_REPORT_SQL = f"""
WITH c AS ({_CLEANED_SQL}),
k AS (SELECT * FROM c WHERE NOT regexp_matches(content_clean, '{_NON_SCRIPT_RE2}'))
SELECT count(*) AS total_articles, max(num_words) AS max_num_words, avg(num_words) AS avg_num_words,
       max(max_word_length) AS max_word_length,
       CAST(max(year({_DATE_SQL})) - min(year({_DATE_SQL})) AS INT) AS year_span
FROM k
"""


def _write_rows(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def corpus_profile_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six distributions of the uncleaned archive; also writes the chart document."""
    rows = profile.profile_counts(_articles(spark, tables_dir)).drop("width")
    path = output_dir(spark, "corpus_profile_charts")
    written = spark.read.parquet(_write_rows(rows, path + "-rows"))
    sinks.write_charts(written, path)
    return written


def profile_cleaned_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six distributions over the rows the cleaner keeps, widths recomputed."""
    kept = cleaned_with_metrics(_articles(spark, tables_dir))
    return profile.profile_counts(kept).drop("width")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seg_lexicon")


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept word occurrence of every title, with its position."""
    return keywords.title_tokens(_articles(spark, tables_dir), _lexicon(spark, tables_dir))


def title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every kept title word over the archive."""
    return keywords.title_word_counts(_articles(spark, tables_dir), _lexicon(spark, tables_dir))


def title_keywords_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent title words; also writes the ranked JSON word list."""
    top = keywords.title_keywords(_articles(spark, tables_dir), _lexicon(spark, tables_dir), 100)
    path = output_dir(spark, "title_keywords_top100")
    written = spark.read.parquet(_write_rows(top, path + "-rows"))
    sinks.write_top_words(written, path)
    return written


def keyword_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud font size of each of the top hundred title words."""
    top = keywords.title_keywords(_articles(spark, tables_dir), _lexicon(spark, tables_dir), 100)
    return keywords.keyword_weights(top)


def yearly_title_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words of each publication year."""
    return keywords.yearly_title_keywords(_articles(spark, tables_dir), _lexicon(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary report, the chart document and the word list from one snapshot.

    The archive is listed once: all three outputs are computed from the same
    DataFrame, whose file index is fixed when it is created.
    """
    articles = _articles(spark, tables_dir)
    lexicon = _lexicon(spark, tables_dir)
    root = output_dir(spark, "dashboard_refresh")

    summary = cleaning.corpus_summary(cleaned_with_metrics(articles))
    summary_written = spark.read.parquet(_write_rows(summary, f"{root}/summary-rows"))
    lines = sinks.write_summary(summary_written, f"{root}/summary")

    charts = spark.read.parquet(_write_rows(profile.profile_counts(articles).drop("width"),
                                            f"{root}/charts-rows"))
    sinks.write_charts(charts, f"{root}/charts")

    top = spark.read.parquet(_write_rows(keywords.title_keywords(articles, lexicon, 100),
                                         f"{root}/top_words-rows"))
    sinks.write_top_words(top, f"{root}/top_words")

    counts = (lines.agg(F.count(F.lit(1)).alias("n")).select(F.lit("summary").alias("name"), "n")
              .unionByName(charts.agg(F.count(F.lit(1)).alias("n")).select(F.lit("charts").alias("name"), "n"))
              .unionByName(top.agg(F.count(F.lit(1)).alias("n")).select(F.lit("top_words").alias("name"), "n")))
    return counts.select("name", F.col("n").cast("bigint").alias("entries"))


def approx_top_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the hundred most frequent title words, from mergeable bounded summaries."""
    tokens = keywords.title_tokens(_articles(spark, tables_dir), _lexicon(spark, tables_dir))
    return sketches.approx_top(tokens, "word", 100, epsilon=0.001)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct title words overall and per publication year."""
    arts = _articles(spark, tables_dir).select("article_id", "title",
                                               F.year(parse_text_date("date")).alias("year"))
    tokens = keywords.title_tokens(arts, _lexicon(spark, tables_dir), keep=["year"])
    return sketches.approx_distinct_by(tokens, "year").select(F.col("year").cast("int"), "distinct_words", "n_tokens")


def source_title_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words of each publishing site."""
    return keywords.source_title_keywords(_articles(spark, tables_dir), _lexicon(spark, tables_dir))


def discover_new_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chinese words of the archive that the word list lacks; also writes the extended word list.

    Each article counts once, by its current version. Title keywords can be cut
    with the written list, so that new names and terms appear among them.
    """
    lexicon = _lexicon(spark, tables_dir)
    current = versions.current_rows(_articles(spark, tables_dir), ("title", "content"))
    path = output_dir(spark, "discover_new_words")
    found = write_table(newwords.discover_words(current, lexicon), f"{path}/words")
    write_table(newwords.extended_lexicon(lexicon, found), f"{path}/lexicon")
    return found


DISCOVER_NEW_WORDS_SQL = """
WITH cur AS (SELECT title, content FROM articles QUALIFY row_number() OVER (
               PARTITION BY article_id ORDER BY ingested_at DESC NULLS LAST, title DESC NULLS LAST, content DESC NULLS LAST) = 1),
r AS (SELECT unnest(regexp_extract_all(t, '[\\x{4E00}-\\x{9FA5}]+')) AS run
      FROM (SELECT title AS t FROM cur UNION ALL SELECT content FROM cur)),
o AS (SELECT substr(run, CAST(i AS INT), CAST(n AS INT)) AS w, CASE WHEN i > 1 THEN substr(run, CAST(i AS INT) - 1, 1) ELSE '' END AS lft,
             substr(run, CAST(i + n AS INT), 1) AS rgt
      FROM (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM r), range(1, 5) AS s(n) WHERE i + n <= length(run) + 1),
c AS (SELECT w, count(*) AS n FROM o GROUP BY w HAVING count(*) >= 10),
k AS (SELECT c.w, c.n, min(c.n * CAST((SELECT sum(length(run)) FROM r) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n)) AS cohesion
      FROM c, range(1, 4) AS s(k), c AS a, c AS b
      WHERE k < length(c.w) AND a.w = left(c.w, k) AND b.w = substr(c.w, k + 1) GROUP BY c.w, c.n),
e AS (SELECT w, 'l' AS side, lft AS ch, count(*) AS n FROM o GROUP BY w, lft
      UNION ALL SELECT w, 'r', rgt, count(*) FROM o GROUP BY w, rgt),
h AS (SELECT w, side, ln(sum(n)) - sum(n * ln(n)) / sum(n) AS h FROM e SEMI JOIN k USING (w) GROUP BY w, side),
v AS (SELECT w, min(h) AS variety FROM h GROUP BY w)
SELECT w AS word, n AS count, cohesion, variety FROM k JOIN v USING (w)
WHERE cohesion >= 30 AND variety >= 1 AND w NOT IN (SELECT trim(word) FROM seg_lexicon WHERE word IS NOT NULL)
"""
