"""Running dashboard counts over an article stream.

Both jobs are ordinary streaming aggregations: Spark keeps one state row per
group (a chart bin, or a word) in the checkpointed state store, emits the
groups a micro-batch changed (update mode), and the batch log keeps the latest
value of each group. Counts are sums, so the result does not depend on how rows
are grouped into micro-batches, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.bins import length_category_ord
from newsloom.functions.dates import parse_text_date
from newsloom.operators.keywords import title_tokens
from newsloom.operators.profile import CATEGORIES, FIRST_YEAR, LAST_YEAR
from newsloom.sources.tables import ARTICLE_SCHEMA
from newsloom.streaming.sinks import batch_log_writer, latest_per_key, read_log, start_with_state_partitions


def read_article_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1, recursive: bool = False) -> DataFrame:
    """Parquet files of article rows as they arrive, with the declared schema."""
    return (spark.readStream.schema(ARTICLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", str(recursive).lower())
            .parquet(source_dir))


def _start(df: DataFrame, state_dir: str, name: str, available_now: bool,
           state_partitions: int | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{state_dir}/log"))
              .option("checkpointLocation", f"{state_dir}/checkpoint").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, df.sparkSession, state_partitions)


def start_profile_counts(articles: DataFrame, state_dir: str, first_year: int = FIRST_YEAR,
                         last_year: int = LAST_YEAR, available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Running counts of the length-category, year and month charts."""
    d = parse_text_date("date")
    y = F.year(d)
    pairs = F.array(
        F.struct(F.lit("chart3").alias("chart"), length_category_ord(F.col("num_words")).alias("ord")),
        F.struct(F.lit("chart4").alias("chart"), F.when(y.between(first_year, last_year), y).alias("ord")),
        F.struct(F.lit("chart5").alias("chart"), F.month(d).alias("ord")))
    rows = (articles.select(F.inline(pairs))
            .where((F.col("chart") != "chart4") | F.col("ord").isNotNull()))
    counts = rows.groupBy("chart", "ord").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, state_dir, "profile_counts", available_now, state_partitions)


def profile_counts_result(spark: SparkSession, state_dir: str, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Current ``chart, ord, label, count`` rows; every year of the range present."""
    years = spark.range(first_year, last_year + 1).select(F.lit("chart4").alias("chart"),
                                                          F.col("id").cast("int").alias("ord"))
    log = read_log(spark, f"{state_dir}/log")
    if log is None:
        current = spark.createDataFrame([], "chart string, ord int, count bigint")
    else:
        current = latest_per_key(log, ["chart", "ord"], ["count"])
    full = (current.join(years, ["chart", "ord"], "full")
            .select("chart", F.col("ord").cast("int"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    label = (F.when(F.col("chart") == "chart3",
                    F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), F.col("ord")))
              .otherwise(F.col("ord").cast("string")))
    return full.select("chart", "ord", label.alias("label"), "count")


def start_title_word_counts(articles: DataFrame, lexicon: DataFrame, state_dir: str,
                            available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Running occurrence counts of every kept title word."""
    counts = title_tokens(articles, lexicon).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, state_dir, "title_word_counts", available_now, state_partitions)


def title_word_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``word, count`` rows."""
    log = read_log(spark, f"{state_dir}/log")
    if log is None:
        return spark.createDataFrame([], "word string, count bigint")
    return latest_per_key(log, ["word"], ["count"]).select("word", F.col("count").cast("bigint"))
