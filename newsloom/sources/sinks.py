"""Writers for the dashboard's static outputs.

Each output is assembled inside Spark (aggregates over a handful of rows) and
written with ``write.text`` as one part file, so nothing is formatted on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_LABELS = ("Total number of JSON objects: ", "Maximum number of words: ",
                  "Average number of words: ", "Maximum word length: ", "year: ")


def summary_lines(summary: DataFrame) -> DataFrame:
    """The five labelled report lines, in order, as ``(line_no, line)`` rows."""
    fields = ("total_articles", "max_num_words", "avg_num_words", "max_word_length", "year_span")
    parts = [F.struct(F.lit(i + 1).alias("line_no"),
                      F.concat(F.lit(label), F.coalesce(F.col(f).cast("string"), F.lit("None"))).alias("line"))
             for i, (label, f) in enumerate(zip(SUMMARY_LABELS, fields))]
    return summary.select(F.inline(F.array(*parts)))


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Writes the five-line report; returns its lines."""
    lines = summary_lines(summary)
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)
    return lines


def chart_document(profile: DataFrame, numeric_charts: tuple[str, ...] = ("chart4", "chart5")) -> DataFrame:
    """One-row, one-column DataFrame: the JSON document of chart1..chart6.

    Each chart holds parallel ``labels`` and ``data`` lists ordered by ``ord``
    with NULL first. Year and month labels are written as numbers, as the
    dashboard reads them.
    """
    key = F.coalesce(F.col("ord"), F.lit(-(2 ** 31)))
    per_chart = (profile.groupBy("chart")
                 .agg(F.sort_array(F.collect_list(F.struct(key.alias("k"), "ord", "label", "count"))).alias("rows")))
    fields = []
    for i in range(1, 7):
        name = f"chart{i}"
        rows = F.max(F.when(F.col("chart") == name, F.col("rows")))
        labels = (F.transform(rows, lambda r: r["ord"]) if name in numeric_charts
                  else F.transform(rows, lambda r: r["label"]))
        entry = F.struct(F.coalesce(labels, F.array()).alias("labels"),
                         F.coalesce(F.transform(rows, lambda r: r["count"]), F.array()).alias("data"))
        fields.append(entry.alias(name))
    return per_chart.agg(F.to_json(F.struct(*fields)).alias("value"))


def write_charts(profile: DataFrame, path: str) -> None:
    """Writes the chart document as one JSON text file."""
    chart_document(profile).coalesce(1).write.mode("errorifexists").text(path)


def top_words_json(top: DataFrame, prefix: str = "") -> DataFrame:
    """One-row DataFrame: the ranked ``[{word, count}]`` array as UTF-8 JSON text."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    items = F.transform(ranked, lambda r: F.struct(r["word"].alias("word"), r["count"].alias("count")))
    return top.agg(F.concat(F.lit(prefix), F.coalesce(F.to_json(items), F.lit("[]"))).alias("value"))


def write_top_words(top: DataFrame, path: str, prefix: str = "") -> None:
    """Writes the ranked word list, optionally after a prefix such as ``var jsonData = ``."""
    top_words_json(top, prefix).coalesce(1).write.mode("errorifexists").text(path)


def read_text_output(spark, path: str) -> str:
    """The text of a single-document output written by the functions above."""
    return "\n".join(r.value for r in spark.read.text(path).collect())
