"""The published news site: merged archive, quarantine and everything its dashboard shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import cleaning, keywords, landing, profile, versions
from newsloom.plans.corpus import cleaned_with_metrics
from newsloom.sources import sinks, snapshots
from newsloom.sources.tables import output_dir, read_table, write_table

OUTPUTS = ["articles", "quarantine", "summary", "charts", "top_words", "rows"]


def refresh_site(spark: SparkSession, articles: DataFrame, lines: DataFrame, lexicon: DataFrame, site: str) -> snapshots.Snapshot:
    """Merges landed ``lines`` into ``articles`` and publishes the table with all that is shown from it.

    ``articles`` and ``lines`` must be read from files: if these are the ones that
    the current snapshot was made from, nothing is written. Outputs are the merged
    ``articles``, ``quarantine`` (lines that cannot be loaded), ``summary``,
    ``charts`` and ``top_words`` as text for the page, and ``rows``, the numbers behind them.
    """
    inputs = snapshots.files_read(articles, lines, lexicon)
    before = snapshots.current_snapshot(spark, site)
    if before and before.inputs == inputs:
        return before
    folder = snapshots.new_folder(site)
    parsed = write_table(landing.parse_lines(lines).where("is_jsonl").drop("_v"), f"{folder}/parsed")
    valid = parsed.where("reason is null").select(*landing.RECORD_COLUMNS, "file_name", "line_no", "arrived_at")
    write_table(parsed.where("reason is not null").select("file_name", "line_no", "reason", "line"), f"{folder}/quarantine")
    merged = write_table(versions.merge_versions(articles, valid).drop("_file_name", "_line_no"), f"{folder}/articles")

    charts = profile.profile_counts(merged).select(F.col("chart").alias("output"), "ord", "label", "count")
    top = keywords.title_keywords(merged, lexicon, 100).select(
        F.lit("top_words").alias("output"), F.col("rank").alias("ord"), F.col("word").alias("label"), "count")
    rows = write_table(charts.unionByName(top), f"{folder}/rows")
    sinks.write_summary(cleaning.corpus_summary(cleaned_with_metrics(merged)), f"{folder}/summary")
    sinks.write_charts(rows.where("output != 'top_words'").withColumnRenamed("output", "chart"), f"{folder}/charts")
    sinks.write_top_words(rows.where("output = 'top_words'").select(
        F.col("ord").alias("rank"), F.col("label").alias("word"), "count"), f"{folder}/top_words")
    return snapshots.publish(spark, site, folder, OUTPUTS, inputs)


def refresh_site_after_landing(spark: SparkSession, tables_dir: str, site: str | None = None) -> DataFrame:
    """Brings the archive up to date with the landed batches and regenerates the dashboard: ``output, ord, label, count``.

    ``site`` is the folder that readers use; without one, a new site is published.
    """
    tables = [read_table(spark, tables_dir, name) for name in ("articles", "landing_lines", "seg_lexicon")]
    snapshot = refresh_site(spark, *tables, site or output_dir(spark, "site"))
    return spark.read.parquet(snapshot.paths["rows"])
