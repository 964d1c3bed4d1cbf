"""Reading the archive tables and choosing where jobs write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the tables the jobs read. Parquet carries its own schema;
# these are used for JSON and streaming sources, which must not infer one.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("num_words", T.LongType()),
    T.StructField("max_word_length", T.LongType()),
    T.StructField("frac_chars_non_alphanumeric", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

REPLY_FRAME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("conv_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("frame", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and job outputs go below it. When the setting is missing the
    session must be a local one (tests, notebooks); then a private temporary
    folder is created and registered. On a cluster the setting is required,
    because a machine-local folder would not be visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application subfolder; use its parent.
            root = root.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="newsloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/newsloom-out/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder and returns the table read back.

    Reading the written files back cuts the lineage, so later actions never
    recompute the job that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Fields of one archive JSONL record as the upstream crawler writes it.
ARTICLE_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("num_words", T.LongType()),
    T.StructField("max_word_length", T.LongType()),
    T.StructField("frac_chars_non_alphanumeric", T.DoubleType()),
    T.StructField("source", T.StringType()),
])


def read_articles(spark: SparkSession, path: str, schema: T.StructType | None = ARTICLE_JSON_SCHEMA) -> DataFrame:
    """Archive records from a JSONL folder or file on any Hadoop filesystem.

    With a schema (the default) nothing is inferred and malformed values become
    NULL; with ``schema=None`` Spark infers one in an extra pass. The record id
    is exposed as ``article_id``.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    df = (reader.schema(schema) if schema is not None else reader).json(path)
    return df.withColumnRenamed("id", "article_id") if "id" in df.columns else df


def read_catalog_folder(spark: SparkSession, path: str) -> DataFrame:
    """``article_id, title, content`` of every ``*.jsonl`` file directly in a folder.

    Other files (``.jsonl.tmp`` in-progress copies, ``.json.bak`` backups,
    manifests) are skipped by the path filter before any file is opened.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("content", T.StringType())])
    df = spark.read.option("pathGlobFilter", "*.jsonl").schema(schema).json(path)
    return df.select(F.col("id").alias("article_id"), "title", "content")


def read_vectors(spark: SparkSession, path: str, dim: int = 768, id_col: str = "article_id",
                 vec_col: str = "embedding") -> DataFrame:
    """Stored vectors ``(article_id, embedding)``, keeping only those of width ``dim``."""
    df = spark.read.parquet(path)
    return (df.where(F.col(vec_col).isNotNull() & (F.size(vec_col) == dim))
            .select(F.col(id_col).alias("article_id"), F.col(vec_col).alias("embedding")))


def _lines_of_files(files: DataFrame, root: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    # Paths come back as URIs; keep them relative to the landing root when possible.
    rel = F.regexp_replace(path, r"^[a-z]+:(//)?", "")
    rel = F.when(F.locate(prefix.split(":", 1)[-1].lstrip("/"), rel) > 0,
                 F.substring_index(rel, prefix.split(":", 1)[-1].lstrip("/"), -1)).otherwise(path)
    text = F.col("value")
    # A final line break ends the last line; it does not start an empty one.
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    return (files.select(rel.alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"),
                         F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
            .where(~((F.col("i") == 0) & (F.col("line") == "") & (F.length(text) == 0)))
            .select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line", "arrived_at"))


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing files as rows ``file_name, line_no, line, arrived_at``.

    Each file is read whole (``wholetext``), so line numbers are exact; a file
    is bounded by the landing batch size. ``arrived_at`` is the file's
    modification time and ``file_name`` its path below ``root``. Every file is
    read, whatever its suffix; the loaders decide what to skip.
    """
    # ``text()`` has its own wholetext default, so it must be passed there.
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return _lines_of_files(files.select("value", "_metadata"), root)


def read_landing_file_stream(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    """The same rows as ``read_landing_files``, as a stream of newly arriving files."""
    files = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
             .text(root, wholetext=True, recursiveFileLookup=True))
    return _lines_of_files(files.select("value", "_metadata"), root)


def write_bucketed(df: DataFrame, table: str, key: str = "article_id", buckets: int = 64,
                   path: str | None = None) -> DataFrame:
    """Saves ``df`` as a catalog table bucketed and sorted by ``key``; returns the table.

    The archive operators group and join on ``article_id`` (current versions,
    merges, vector candidates). Reading tables bucketed alike on that key lets
    Spark plan those aggregates and joins without a shuffle. ``path`` makes it
    an external table at a shared location; otherwise it lives in the warehouse.
    """
    writer = df.write.bucketBy(buckets, key).sortBy(key).mode("errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
