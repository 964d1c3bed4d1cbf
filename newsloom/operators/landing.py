"""Loading raw JSONL landing batches into typed article records.

A landing line is parsed once into a Spark variant. The variant keeps the JSON
type of every value, so a declared schema can be enforced exactly ("id" must
be a JSON integer, "num_words" an integer, "title" a string, JSON null allowed)
with no Python and no schema inference. Invalid lines are set aside with the
first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import SPACE, parse_json_strictly

STRING_FIELDS = ("title", "content", "date", "source")
INTEGER_FIELDS = ("num_words", "max_word_length")
NUMBER_FIELDS = ("frac_chars_non_alphanumeric",)
RECORD_COLUMNS = ("article_id", "title", "content", "date", "num_words", "max_word_length",
                  "frac_chars_non_alphanumeric", "source")

# White space around the record, the ideographic space included.
_EDGE_SPACE = rf"^[{SPACE}]+|[{SPACE}]+$"


def is_jsonl(file_name: Column) -> Column:
    return file_name.endswith(".jsonl")


def _type_of(v: Column, key: str) -> Column:
    """Variant type name of ``key`` ('BIGINT', 'STRING', 'VOID' for null, ...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when valid) and the eight typed fields to landing lines.

    Reasons, first that applies: 'empty' (only white space), 'not_json' (the
    trimmed line is not one JSON object), 'bad_id' (id missing or not a JSON
    integer), 'bad_type' (another known key has the wrong type). Lines of files
    not ending in '.jsonl' get reason NULL and ``is_jsonl`` false.
    """
    trimmed = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    # A generated row holds the parsed value, so that filters and fields don't parse it again.
    lines = lines.select("file_name", "line_no", "line", "arrived_at", F.inline(F.array(F.struct(
        trimmed.alias("_text"), parse_json_strictly(trimmed).alias("_parsed")))))
    trimmed, v = F.col("_text"), F.col("_parsed")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    id_type = _type_of(v, "id")
    ok_string = [F.coalesce(_type_of(v, k).isin("STRING", "VOID"), F.lit(True)) for k in STRING_FIELDS]
    ok_int = [F.coalesce(_type_of(v, k).isin("BIGINT", "VOID"), F.lit(True)) for k in INTEGER_FIELDS]
    ok_num = [F.coalesce(_type_of(v, k).rlike(r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*|VOID)$"), F.lit(True))
              for k in NUMBER_FIELDS]
    types_ok = ok_string[0]
    for c in ok_string[1:] + ok_int + ok_num:
        types_ok = types_ok & c
    reason = (F.when(trimmed == "", F.lit("empty"))
               .when(~is_object, F.lit("not_json"))
               .when(F.coalesce(id_type != "BIGINT", F.lit(True)), F.lit("bad_id"))
               .when(~types_ok, F.lit("bad_type")))
    fields = [F.try_variant_get(v, "$.id", "bigint").alias("article_id")]
    fields += [F.try_variant_get(v, f"$.{k}", "string").alias(k) for k in ("title", "content", "date")]
    fields += [F.try_variant_get(v, f"$.{k}", "bigint").alias(k) for k in INTEGER_FIELDS]
    fields += [F.try_variant_get(v, f"$.{k}", "double").alias(k) for k in NUMBER_FIELDS]
    fields += [F.try_variant_get(v, "$.source", "string").alias("source")]
    jsonl = is_jsonl(F.col("file_name"))
    return lines.select("file_name", "line_no", "line", "arrived_at", jsonl.alias("is_jsonl"),
                        F.when(jsonl, reason).alias("reason"), *fields,
                        F.when(is_object, v).alias("_v"))


def valid_records(lines: DataFrame) -> DataFrame:
    """Typed records of the valid lines of '.jsonl' files, with their origin."""
    p = parse_lines(lines)
    return (p.where(F.col("is_jsonl") & F.col("reason").isNull())
            .select(*RECORD_COLUMNS, "file_name", "line_no", "arrived_at"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines of '.jsonl' files with the reason, the line kept untrimmed."""
    p = parse_lines(lines)
    return p.where(F.col("is_jsonl") & F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def read_catalog(lines: DataFrame) -> DataFrame:
    """Catalogue rows of '.jsonl' lines that are JSON objects: id, title, content.

    Only string values are kept for title and content and only a JSON integer for
    the id; anything else becomes NULL. Empty and non-object lines give no row.
    """
    p = parse_lines(lines).where(F.col("is_jsonl") & F.col("_v").isNotNull())
    v = F.col("_v")
    typed = lambda key, t: F.when(_type_of(v, key) == t, F.try_variant_get(v, f"$.{key}", "string"))
    return p.select("file_name", "line_no",
                    F.when(_type_of(v, "id") == "BIGINT", F.try_variant_get(v, "$.id", "bigint")).alias("article_id"),
                    typed("title", "STRING").alias("title"), typed("content", "STRING").alias("content"))


def batch_report(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, arrival, skipped flag, valid and invalid counts, distinct ids."""
    p = parse_lines(lines)
    valid = F.col("is_jsonl") & F.col("reason").isNull()
    return (p.groupBy("file_name")
            .agg(F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 (~F.first("is_jsonl")).alias("skipped"),
                 F.count_if(valid).alias("n_valid"),
                 F.count_if(F.col("is_jsonl") & F.col("reason").isNotNull()).alias("n_invalid"),
                 F.count_distinct(F.when(valid, F.col("article_id"))).alias("n_ids"))
            .select("file_name", "arrived_at", F.col("n_lines").cast("bigint"), "skipped",
                    F.col("n_valid").cast("bigint"), F.col("n_invalid").cast("bigint"),
                    F.col("n_ids").cast("bigint")))
