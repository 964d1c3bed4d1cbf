"""DataFrame plumbing shared by the operators: reading, row-wise kernels, lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.sources.tables import checkpoint_root


#: Rows whose new values are held at once.
ROWS = 1000


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that result columns are about to replace (in any letter case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Lost executors then cost a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def add_columns(df: DataFrame, text: str, schema: T.StructType,
                kernel: Callable[[pa.Array], list]) -> DataFrame:
    """Adds the columns ``kernel`` computes from the text column, one value per row.

    All other columns pass through unchanged, rows neither move nor change
    places, and input columns named like a new one are replaced.
    """
    kept = without(df, [f.name for f in schema.fields if f.name != text])
    position = kept.columns.index(text)
    out = T.StructType([*[f for f in kept.schema.fields if f.name not in schema.names], *schema.fields])
    passed = [i for i, f in enumerate(kept.schema.fields) if f.name not in schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            columns = [batch.column(i) for i in passed] + list(kernel(batch.column(position)))
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return kept.mapInArrow(run, out)


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
