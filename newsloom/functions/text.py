"""Native text expressions for cleaning article content.

All of these are JVM regular expressions, so they stay inside whole-stage
codegen and never leave the executor JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Emoji and pictograph code points deleted from content: emoticons U+1F600-1F64F,
# symbols and pictographs U+1F300-1F5FF, transport U+1F680-1F6FF, regional
# indicators U+1F1E0-1F1FF, dingbats U+2702-27B0, and the enclosed characters
# U+24C2 and U+1F170-1F251. The wider span U+24C2-1F251 would also delete Chinese.
EMOJI_CLASS = (r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}"
               r"\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}\x{1F170}-\x{1F251}]")

# Literal variant: the whole span U+24C2-1F251, which includes CJK ideographs.
EMOJI_CLASS_WIDE = (r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}"
                    r"\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]")

# White space: Unicode separators plus the C0/C1 controls that count as space.
SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

# Anything that is not a letter, a number, '_' or white space.
SYMBOL_CLASS = rf"[^\p{{L}}\p{{N}}_{SPACE}]"

# A character outside CJK U+4E00-9FFF, ASCII letters, numbers, '_' and white space.
NON_SCRIPT_CLASS = rf"[^\x{{4E00}}-\x{{9FFF}}A-Za-z\p{{N}}_{SPACE}]"

# Literal variant of the script test: only CJK U+4E00-9FFF and ASCII letters.
NON_SCRIPT_CLASS_STRICT = r"[^\x{4E00}-\x{9FFF}A-Za-z]"

# A word for the article metrics: a maximal run of letters and numbers.
WORD_RUN = r"[\p{L}\p{N}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_emoji(col: Column | str, wide: bool = False) -> Column:
    """Deletes emoji code points; NULL stays NULL."""
    return F.regexp_replace(_c(col), EMOJI_CLASS_WIDE if wide else EMOJI_CLASS, "")


def strip_symbols(col: Column | str) -> Column:
    """Deletes everything but letters, numbers, '_' and white space; inserts nothing."""
    return F.regexp_replace(_c(col), SYMBOL_CLASS, "")


def script_ok(col: Column | str, strict: bool = False) -> Column:
    """True when every character is CJK, an ASCII letter, a number, '_' or space.

    The empty string passes and NULL gives NULL (which a filter drops). With
    ``strict`` only CJK and ASCII letters are allowed.
    """
    return ~_c(col).rlike(NON_SCRIPT_CLASS_STRICT if strict else NON_SCRIPT_CLASS)


def content_lines(col: Column | str) -> Column:
    """Lines of a text split at '\\n', trailing empty line kept."""
    return F.split(_c(col), "\n", -1)


def dedup_lines(col: Column | str) -> Column:
    """Keeps the first copy of each exact line, in order; blank lines count as lines."""
    return F.array_join(F.array_distinct(content_lines(col)), "\n")


def removed_line_count(col: Column | str) -> Column:
    """Number of lines ``dedup_lines`` drops; NULL for NULL text."""
    lines = content_lines(col)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("int")


def clean_content(col: Column | str, wide: bool = False) -> Column:
    """Emoji removal followed by symbol removal."""
    return strip_symbols(strip_emoji(col, wide=wide))


def word_runs(col: Column | str) -> Column:
    return F.regexp_extract_all(_c(col), F.lit(WORD_RUN), 0)


def num_words(col: Column | str) -> Column:
    """Number of maximal letter/number runs; NULL for NULL text."""
    c = _c(col)
    return F.when(c.isNotNull(), F.size(word_runs(c)).cast("bigint"))


def max_word_length(col: Column | str) -> Column:
    """Length in code points of the longest run, 0 when there is none."""
    c = _c(col)
    longest = F.array_max(F.transform(word_runs(c), lambda w: F.length(w)))
    return F.when(c.isNotNull(), F.coalesce(longest, F.lit(0)).cast("bigint"))


def symbol_ratio(col: Column | str) -> Column:
    """Share of characters that are not letters or numbers; NULL for empty text."""
    c = _c(col)
    non_alnum = F.length(F.regexp_replace(c, r"[\p{L}\p{N}]", ""))
    return (non_alnum.cast("double") / F.nullif(F.length(c), F.lit(0))).cast("double")


def parse_json_strictly(col: Column | str) -> Column:
    """The JSON value of a text as a variant; NULL unless the whole text is one JSON value.

    Spark's own parser stops after the first complete value and ignores what
    follows. Here the text is parsed as the first element of an array whose
    second element is the text's hash: anything after the value breaks the array
    or moves the hash. Of a key that an object repeats, the last value counts; the
    active session is set to allow that.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    c = _c(col)
    mark = F.xxhash64(c).cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')))

    def value(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))

    # As the argument of a lambda, the array is parsed once.
    return F.get(F.transform(F.array(whole), value), 0)
