"""Archive maintenance jobs: landing ingestion, quarantine, merges and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.vectors import usable
from newsloom.operators import landing, versions
from newsloom.sources.tables import output_dir, read_table, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def ingest_landing_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the valid landing lines; writes them and the quarantine.

    Both tables are written from one parse of the landing lines: the parsed
    lines are written once, then split, so the JSON is decoded a single time.
    """
    root = output_dir(spark, "ingest_landing_articles")
    parsed = write_table(landing.parse_lines(_lines(spark, tables_dir)).drop("_v"), f"{root}/parsed")
    valid = parsed.where("is_jsonl AND reason IS NULL").select(*landing.RECORD_COLUMNS, "file_name", "line_no",
                                                              "arrived_at")
    bad = parsed.where("is_jsonl AND reason IS NOT NULL").select("file_name", "line_no", "reason", "line")
    write_table(bad, f"{root}/quarantine")
    return write_table(valid, f"{root}/records")


# Type test of a landing line's key in DuckDB's JSON functions.
_ok = "coalesce(json_type(j, '$.{k}') IN ({types}), true)"
_TYPES_OK = " AND ".join(
    [_ok.format(k=k, types="'VARCHAR', 'NULL'") for k in ("title", "content", "date", "source")]
    + [_ok.format(k=k, types="'BIGINT', 'UBIGINT', 'NULL'") for k in ("num_words", "max_word_length")]
    + [_ok.format(k="frac_chars_non_alphanumeric", types="'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'")])

_PARSED_SQL = f"""
SELECT *, CASE
    WHEN t = '' THEN 'empty'
    WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_json'
    WHEN NOT coalesce(json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
                      AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL, false) THEN 'bad_id'
    WHEN NOT ({_TYPES_OK}) THEN 'bad_type' END AS reason
FROM (SELECT *, CASE WHEN json_valid(t) THEN t END AS j
      FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM landing_lines
            WHERE suffix(file_name, '.jsonl')))
"""

INGEST_LANDING_ARTICLES_SQL = f"""
SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS article_id,
       json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.content') AS content,
       json_extract_string(j, '$.date') AS date, CAST(json_extract(j, '$.num_words') AS BIGINT) AS num_words,
       CAST(json_extract(j, '$.max_word_length') AS BIGINT) AS max_word_length,
       CAST(json_extract(j, '$.frac_chars_non_alphanumeric') AS DOUBLE) AS frac_chars_non_alphanumeric,
       json_extract_string(j, '$.source') AS source, file_name, line_no, arrived_at
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""


def quarantine_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line of a JSONL file that cannot be loaded, with the reason."""
    return landing.quarantine(_lines(spark, tables_dir))


QUARANTINE_LANDING_LINES_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL
"""


def landing_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines loaded, quarantined, distinct ids, skipped flag."""
    return landing.batch_report(_lines(spark, tables_dir))


LANDING_BATCH_REPORT_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT l.file_name, min(l.arrived_at) AS arrived_at, count(*) AS n_lines,
       NOT suffix(l.file_name, '.jsonl') AS skipped,
       count(*) FILTER (WHERE p.reason IS NULL AND p.file_name IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE p.reason IS NOT NULL) AS n_invalid,
       count(DISTINCT CASE WHEN p.reason IS NULL THEN CAST(json_extract(p.t, '$.id') AS BIGINT) END) AS n_ids
FROM landing_lines l LEFT JOIN p ON p.file_name = l.file_name AND p.line_no = l.line_no
GROUP BY l.file_name
"""


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article catalogue (id, title, content) from the JSONL landing files."""
    return landing.read_catalog(_lines(spark, tables_dir))


READ_CATALOG_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS article_id,
       CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content
FROM ({_PARSED_SQL}) WHERE reason IS NULL OR reason NOT IN ('empty', 'not_json')
"""


def latest_article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each archived article and its number of versions."""
    return versions.latest_versions(read_table(spark, tables_dir, "articles"))


LATEST_ARTICLE_VERSIONS_SQL = """
SELECT article_id, arg_max_null(title, k) AS title, arg_max_null(content, k) AS content, arg_max_null(date, k) AS date,
       arg_max_null(num_words, k) AS num_words, arg_max_null(max_word_length, k) AS max_word_length,
       arg_max_null(frac_chars_non_alphanumeric, k) AS frac_chars_non_alphanumeric, arg_max_null(source, k) AS source,
       max(ingested_at) AS ingested_at, count(*) AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at, title NULLS FIRST,
                                   content NULLS FIRST, date NULLS FIRST, num_words NULLS FIRST,
                                   max_word_length NULLS FIRST, frac_chars_non_alphanumeric NULLS FIRST,
                                   source NULLS FIRST) AS k
      FROM articles)
GROUP BY article_id
"""


def upsert_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive merged with the valid landed records; written as a new table."""
    merged = versions.upsert(read_table(spark, tables_dir, "articles"), _lines(spark, tables_dir))
    return write_table(merged, output_dir(spark, "upsert_articles"))


UPSERT_ARTICLES_SQL = f"""
WITH r AS ({INGEST_LANDING_ARTICLES_SQL}),
v AS (
  SELECT article_id, ingested_at AS version_at, 0 AS prio, NULL AS file_name, NULL AS line_no,
         title, content, date, num_words, max_word_length, frac_chars_non_alphanumeric, source FROM articles
  UNION ALL
  SELECT article_id, arrived_at, 1, file_name, line_no,
         title, content, date, num_words, max_word_length, frac_chars_non_alphanumeric, source FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY version_at DESC, prio DESC,
                                   file_name DESC NULLS LAST, line_no DESC NULLS LAST, title DESC NULLS LAST,
                                   content DESC NULLS LAST, date DESC NULLS LAST, num_words DESC NULLS LAST,
                                   max_word_length DESC NULLS LAST, frac_chars_non_alphanumeric DESC NULLS LAST,
                                   source DESC NULLS LAST) AS rn FROM v)
SELECT article_id, title, content, date, num_words, max_word_length, frac_chars_non_alphanumeric, source,
       version_at AS updated_at
FROM k WHERE rn = 1
"""


def encoding_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles to encode after the landed records are merged, with the reason and the text."""
    vectors = read_table(spark, tables_dir, "article_vectors")
    encoded = vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0))
    return versions.encoding_backlog(read_table(spark, tables_dir, "articles"), _lines(spark, tables_dir), encoded)


ENCODING_BACKLOG_SQL = f"""
WITH new AS ({UPSERT_ARTICLES_SQL}), old AS ({LATEST_ARTICLE_VERSIONS_SQL}),
r AS (SELECT n.article_id, n.content,
             CASE WHEN o.article_id IS NULL THEN 'new' WHEN n.content IS DISTINCT FROM o.content THEN 'changed'
                  WHEN n.article_id NOT IN (SELECT article_id FROM article_vectors
                                            WHERE len(embedding) = 768 AND list_bool_or([x <> 0 for x in embedding]))
                  THEN 'no_vector' END AS reason
      FROM new n LEFT JOIN old o USING (article_id))
SELECT article_id, reason, content FROM r WHERE reason IS NOT NULL AND regexp_matches(content, '[^\\s\\p{{Z}}]')
"""


def landing_change_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid landed record classified as insert, update, unchanged or superseded."""
    return versions.change_types(read_table(spark, tables_dir, "articles"), _lines(spark, tables_dir))


_SAME = " AND ".join(f"r.{c} IS NOT DISTINCT FROM c.{c}" for c in
                     ("title", "content", "date", "num_words", "max_word_length", "frac_chars_non_alphanumeric",
                      "source"))

LANDING_CHANGE_TYPES_SQL = f"""
WITH r AS ({INGEST_LANDING_ARTICLES_SQL}),
v AS (
  SELECT article_id, ingested_at AS version_at, 0 AS prio, NULL AS file_name, NULL AS line_no,
         title, content, date, num_words, max_word_length, frac_chars_non_alphanumeric, source FROM articles
  UNION ALL
  SELECT article_id, arrived_at, 1, file_name, line_no,
         title, content, date, num_words, max_word_length, frac_chars_non_alphanumeric, source FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY version_at DESC, prio DESC,
                                   file_name DESC NULLS LAST, line_no DESC NULLS LAST, title DESC NULLS LAST,
                                   content DESC NULLS LAST, date DESC NULLS LAST, num_words DESC NULLS LAST,
                                   max_word_length DESC NULLS LAST, frac_chars_non_alphanumeric DESC NULLS LAST,
                                   source DESC NULLS LAST) AS rn FROM v),
w AS (SELECT article_id, file_name AS wf, line_no AS wl FROM k WHERE rn = 1),
c AS (SELECT * FROM k WHERE prio = 0 QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY rn) = 1)
SELECT r.file_name, r.line_no, r.article_id,
       CASE WHEN NOT (w.wf IS NOT DISTINCT FROM r.file_name AND w.wl IS NOT DISTINCT FROM r.line_no) THEN 'superseded'
            WHEN c.article_id IS NULL THEN 'insert'
            WHEN {_SAME} THEN 'unchanged' ELSE 'update' END AS change
FROM r JOIN w ON w.article_id = r.article_id LEFT JOIN c ON c.article_id = r.article_id
"""


def landing_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that repeat an archived version exactly (wasted re-ingestion)."""
    return versions.duplicate_records(read_table(spark, tables_dir, "articles"), _lines(spark, tables_dir))


LANDING_DUPLICATE_LINES_SQL = f"""
WITH r AS ({INGEST_LANDING_ARTICLES_SQL})
SELECT r.file_name, r.line_no, r.article_id, max(a.ingested_at) AS ingested_at
FROM r JOIN articles a ON a.article_id = r.article_id AND {_SAME.replace("c.", "a.")}
GROUP BY r.file_name, r.line_no, r.article_id
"""
