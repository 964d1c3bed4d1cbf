"""Continuous loading of landing batches into the article archive.

Landed files are read as a file stream with the declared line schema. Each
micro-batch parses its lines once and writes two logs under its batch id: the
valid typed records and the quarantined lines, each attempt in its own folder.
A replayed batch repeats identical rows, which the merge (a max) and the
quarantine reader (one row per line) absorb, so every record and every invalid
line counts exactly once and nothing is ever deleted. The current archive is the starting table merged with
every logged record by the version rules of ``newsloom.operators.versions``;
that merge is a max over version keys, so the result is the same however the
files were grouped into micro-batches and wherever the stream was stopped and
restarted. ``compact`` folds the log into a new base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.landing import RECORD_COLUMNS, parse_lines
from newsloom.operators.versions import merge_versions
from newsloom.sources.tables import LANDING_SCHEMA
from newsloom.streaming.sinks import attempt_path, read_log


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1, recursive: bool = False) -> DataFrame:
    """Landing-line files in arrival order (oldest first), with the declared schema."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", str(recursive).lower())
            .parquet(landing_dir))


def _merge_batch(state_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).drop("_v").where(F.col("is_jsonl"))
        parsed.persist()
        try:
            (parsed.where(F.col("reason").isNull())
             .select(*RECORD_COLUMNS, "file_name", "line_no", "arrived_at")
             .write.mode("errorifexists").parquet(attempt_path(f"{state_dir}/records", batch_id)))
            (parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
             .write.mode("errorifexists").parquet(attempt_path(f"{state_dir}/quarantine", batch_id)))
        finally:
            parsed.unpersist()
    return run


def start_landing_ingest(lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Starts the ingest stream; the checkpoint under ``state_dir`` tracks processed files."""
    writer = (lines.writeStream.foreachBatch(_merge_batch(state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint").queryName("landing_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_records(spark: SparkSession, state_dir: str) -> DataFrame:
    log = read_log(spark, f"{state_dir}/records")
    if log is None:
        return spark.createDataFrame([], "article_id bigint, title string, content string, date string, "
                                         "num_words bigint, max_word_length bigint, "
                                         "frac_chars_non_alphanumeric double, source string, file_name string, "
                                         "line_no bigint, arrived_at timestamp")
    return log.drop("batch_id")


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    log = read_log(spark, f"{state_dir}/quarantine")
    if log is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, reason string, line string")
    return log.drop("batch_id").dropDuplicates(["file_name", "line_no"])


def current_archive(spark: SparkSession, base: DataFrame, state_dir: str) -> DataFrame:
    """The archive as of the last processed batch: one current record per article id."""
    return merge_versions(base, landed_records(spark, state_dir)).drop("_file_name", "_line_no")


def compact(spark: SparkSession, base: DataFrame, state_dir: str, out_path: str) -> DataFrame:
    """Writes the merged archive as a new base table (``ingested_at`` = version time)."""
    merged = current_archive(spark, base, state_dir).withColumnRenamed("updated_at", "ingested_at")
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
