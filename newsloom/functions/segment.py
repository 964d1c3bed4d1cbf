"""Title segmentation into words, Chinese included.

A title is lower-cased and split natively into maximal runs of CJK characters
U+4E00-9FA5 and maximal runs of other letters or numbers. A non-Chinese run is
one word. A Chinese run is cut left to right, each time taking the longest
lexicon word that starts there, else one character. Only that greedy cut needs
Python: it runs in an iterator pandas UDF, batched through Arrow, against a
lexicon broadcast once per executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CJK_LO, CJK_HI = 0x4E00, 0x9FA5

# Maximal runs: CJK U+4E00-9FA5, or letters/numbers outside that range.
RUN_PATTERN = r"[\x{4E00}-\x{9FA5}]+|[\p{L}\p{N}&&[^\x{4E00}-\x{9FA5}]]+"

# A kept word: only CJK U+4E00-9FA5 and ASCII letters (length is checked apart).
NON_KEYWORD_CLASS = r"[^\x{4E00}-\x{9FA5}A-Za-z]"

# Upper bound on lexicon size before it is broadcast (a dictionary, not data).
MAX_LEXICON_WORDS = 2_000_000


def title_runs(col: Column) -> Column:
    """Runs of a lower-cased title, in order; NULL title gives NULL."""
    return F.regexp_extract_all(F.lower(col), F.lit(RUN_PATTERN), 0)


def keep_word(col: Column, min_len: int = 2) -> Column:
    """True for words of ``min_len``+ characters made only of CJK and ASCII letters."""
    return (F.length(col) >= min_len) & ~col.rlike(NON_KEYWORD_CLASS)


def load_lexicon(lexicon: DataFrame, column: str = "word",
                 max_words: int = MAX_LEXICON_WORDS) -> list[str]:
    """Distinct trimmed lexicon words that can match inside a Chinese run.

    Single characters are dropped (the fallback already cuts them) and so are
    words with characters outside the CJK range, which could never match. The
    size is checked before anything is brought to the driver.
    """
    w = F.trim(F.col(column))
    words = (lexicon.select(w.alias("w"))
             .where((F.length("w") >= 2) & ~F.col("w").rlike(r"[^\x{4E00}-\x{9FA5}]"))
             .distinct())
    # One job: fetch at most one row past the bound, so an oversized lexicon is
    # detected without ever bringing it whole to the driver.
    rows = words.limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"lexicon has more than {max_words} words, the broadcast bound")
    return [r.w for r in rows]


def cut_chinese(run: str, lexicon: frozenset, max_len: int) -> list[str]:
    """Greedy longest-match cut of one CJK run."""
    out = []
    i, n = 0, len(run)
    while i < n:
        step = 1
        for size in range(min(max_len, n - i), 1, -1):
            if run[i:i + size] in lexicon:
                step = size
                break
        out.append(run[i:i + step])
        i += step
    return out


def cut_bigrams(run: str) -> list[str]:
    """Overlapping character bigrams of a CJK run; a single character stays whole."""
    return [run] if len(run) < 2 else [run[i:i + 2] for i in range(len(run) - 1)]


def cut_runs(runs, lexicon: frozenset | None, max_len: int, custom=None) -> list[str] | None:
    """Words of a title from its runs: Chinese runs cut, other runs whole.

    A Chinese run is cut by ``custom`` when given (any ``str -> list[str]``
    segmenter), else by greedy longest match against ``lexicon``, else into
    overlapping bigrams.
    """
    if runs is None:
        return None
    words: list[str] = []
    for run in runs:
        if run and CJK_LO <= ord(run[0]) <= CJK_HI:
            if custom is not None:
                words.extend(w for w in custom(run) if w)
            elif lexicon is not None:
                words.extend(cut_chinese(run, lexicon, max_len))
            else:
                words.extend(cut_bigrams(run))
        else:
            words.append(run)
    return words


def segmenter(spark: SparkSession, words: list[str] | None, custom=None):
    """A pandas UDF mapping ``array<string>`` runs to ``array<string>`` words.

    The lexicon goes to the executors once as a broadcast variable; each task
    builds its lookup set once and then processes whole Arrow batches. With
    ``words=None`` Chinese runs become bigrams; ``custom`` (a picklable
    ``str -> list[str]``) replaces the lexicon cut for Chinese runs.
    """
    bc = spark.sparkContext.broadcast(sorted(set(words))) if words is not None else None
    max_len = max((len(w) for w in words), default=1) if words is not None else 1

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = frozenset(bc.value) if bc is not None else None
        for runs in batches:
            yield runs.map(lambda r: cut_runs(r, lexicon, max_len, custom))

    return cut


def register_segmenter(spark: SparkSession, lexicon: DataFrame, name: str = "segment_title") -> str:
    """Registers ``name(title)`` in SQL: the lower-cased title's words, unfiltered."""
    cut = segmenter(spark, load_lexicon(lexicon))
    spark.udf.register(f"{name}_cut", cut)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING) RETURNS ARRAY<STRING> "
              f"RETURN {name}_cut(regexp_extract_all(lower(t), '{RUN_PATTERN.replace(chr(92), chr(92) * 2)}', 0))")
    return name
