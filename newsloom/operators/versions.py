"""Article versions: current rows of the archive and merges of landed records.

Picking one winner per article id is a ``max`` over a struct whose leading
fields are the ordering keys (version time, source priority, tie-breakers) and
whose trailing fields are the payload. Struct comparison puts NULL lowest, as
the tie rules require. Being an ordinary aggregate it pre-aggregates in every
task before the shuffle, so an article id with very many versions is reduced
map-side instead of landing whole in one task (as a window would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import SPACE
from newsloom.operators.landing import RECORD_COLUMNS, valid_records

PAYLOAD = ("title", "content", "date", "num_words", "max_word_length", "frac_chars_non_alphanumeric", "source")


def latest_versions(articles: DataFrame) -> DataFrame:
    """Current row of each article id: latest ``ingested_at``, then greatest (title, content).

    ``versions`` counts every row of the id, exact repeats included.
    """
    best = F.max(F.struct("ingested_at", *PAYLOAD)).alias("best")
    return (articles.groupBy("article_id").agg(best, F.count(F.lit(1)).alias("versions"))
            .select("article_id", *[F.col(f"best.{c}").alias(c) for c in PAYLOAD],
                    F.col("best.ingested_at").alias("ingested_at"), F.col("versions").cast("bigint")))


def current_rows(articles: DataFrame, columns: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """``article_id`` and ``columns`` of each id's current row (no version count)."""
    best = F.max(F.struct("ingested_at", *PAYLOAD)).alias("best")
    return articles.groupBy("article_id").agg(best).select("article_id", *[F.col(f"best.{c}").alias(c) for c in columns])


def _versions(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Archive rows and landed records as one table of candidate versions."""
    a = articles.select("article_id", F.col("ingested_at").alias("version_at"), F.lit(0).alias("prio"),
                        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
                        *PAYLOAD)
    r = records.select("article_id", F.col("arrived_at").alias("version_at"), F.lit(1).alias("prio"),
                       "file_name", "line_no", *PAYLOAD)
    return a.unionByName(r)


def merge_versions(articles: DataFrame, records: DataFrame) -> DataFrame:
    """One row per article id over the archive and the landed records.

    The latest version wins; at equal time a landed record beats an archive row,
    landed records compare by (file_name, line_no) and archive rows by (title,
    content), NULL lowest. ``updated_at`` is the winner's version time. The
    result depends only on the inputs, so re-running a merge is idempotent.
    """
    key = F.struct("version_at", "prio", "file_name", "line_no", *PAYLOAD)
    return (_versions(articles, records).groupBy("article_id").agg(F.max(key).alias("w"))
            .select("article_id", *[F.col(f"w.{c}").alias(c) for c in PAYLOAD],
                    F.col("w.version_at").alias("updated_at"),
                    F.col("w.file_name").alias("_file_name"), F.col("w.line_no").alias("_line_no")))


def upsert(articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Archive merged with the valid landed records: the current record per id."""
    return merge_versions(articles, valid_records(lines)).drop("_file_name", "_line_no")


def encoding_backlog(articles: DataFrame, lines: DataFrame, encoded: DataFrame) -> DataFrame:
    """Articles of the merged archive whose text must be encoded: ``article_id, reason, content``.

    ``reason`` is 'new' for ids the archive lacks, 'changed' where the text differs
    from the archived one, and 'no_vector' for ids that ``encoded`` lacks. Texts of
    white space only need no encoding.
    """
    old = current_rows(articles, ("content",)).select("article_id", F.col("content").alias("_old"), F.lit(True).alias("_known"))
    vectors = encoded.select("article_id", F.lit(True).alias("_encoded")).distinct()
    reason = (F.when(F.col("_known").isNull(), F.lit("new"))
               .when(~F.col("content").eqNullSafe(F.col("_old")), F.lit("changed"))
               .when(F.col("_encoded").isNull(), F.lit("no_vector")))
    return (upsert(articles, lines).where(F.col("content").rlike(f"[^{SPACE}]")).select("article_id", "content")
            .join(old, "article_id", "left").join(vectors, "article_id", "left")
            .select("article_id", reason.alias("reason"), "content").where(F.col("reason").isNotNull()))


def change_types(articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each valid landed record: superseded, insert, unchanged or update."""
    records = valid_records(lines)
    # Only archive rows of landed ids take part in either comparison.
    articles = articles.join(records.select("article_id").distinct(), "article_id", "left_semi")
    winners = merge_versions(articles, records).select("article_id", "_file_name", "_line_no")
    current = current_rows(articles, tuple(c for c in RECORD_COLUMNS if c != "article_id"))
    cur = current.select("article_id", *[F.col(c).alias(f"cur_{c}") for c in RECORD_COLUMNS if c != "article_id"],
                         F.lit(True).alias("archived"))
    same = None
    for c in RECORD_COLUMNS:
        if c == "article_id":
            continue
        eq = F.col(c).eqNullSafe(F.col(f"cur_{c}"))
        same = eq if same is None else same & eq
    joined = records.join(winners, "article_id", "left").join(cur, "article_id", "left")
    won = (F.col("_file_name") == F.col("file_name")) & (F.col("_line_no") == F.col("line_no"))
    change = (F.when(~F.coalesce(won, F.lit(False)), F.lit("superseded"))
               .when(F.col("archived").isNull(), F.lit("insert"))
               .when(same, F.lit("unchanged"))
               .otherwise(F.lit("update")))
    return joined.select("file_name", "line_no", "article_id", change.alias("change"))


def duplicate_records(articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid landed records that repeat an archived version exactly.

    A record is a repeat when some archive row of its id has the same eight
    fields (NULL equal to NULL). One null-safe equi-join keyed by article id;
    the archive side is first limited to landed ids and reduced to its distinct
    versions. Returns
    ``file_name, line_no, article_id, ingested_at`` with the latest matching
    archive version time.
    """
    records = valid_records(lines)
    fields = [c for c in RECORD_COLUMNS if c != "article_id"]
    # Only archive rows of landed ids matter: the semi join keeps the shuffle of
    # full rows to those ids (the small id side is broadcast when it fits).
    landed_ids = records.select("article_id").distinct()
    archived = (articles.join(landed_ids, "article_id", "left_semi")
                .groupBy("article_id", *fields).agg(F.max("ingested_at").alias("ingested_at"))
                .select(F.col("article_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in fields], "ingested_at"))
    cond = F.col("article_id") == F.col("_id")
    for c in fields:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (records.join(archived, cond, "inner")
            .groupBy("file_name", "line_no", "article_id").agg(F.max("ingested_at").alias("ingested_at")))
