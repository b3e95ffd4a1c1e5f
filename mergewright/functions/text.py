"""Cleaning, splitting and tokenising text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring_index,
    trim,
)


def is_non_empty(text: Column) -> Column:
    """Return true unless `text` is null or empty. The result is never null."""
    return text.isNotNull() & (text != "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"\s+", " ")


def strip_tags(html: Column) -> Column:
    """Replace each HTML tag with a space, preserving entities and any unclosed ``<``."""
    # No tag closes after the last ">", and searching there would take quadratic time.
    tail = substring_index(html, ">", -1)
    return concat(
        regexp_replace(left(html, length(html) - length(tail)), r"<[^>]*+>", " "), tail
    )


def split_list(text: Column) -> Column:
    """Split a comma-separated string, trimming spaces and dropping empty items."""
    # Match a run of spaces only from its start to keep the regex linear-time.
    return array_remove(split(trim(text), "(?:(?<! ) ++)?, *+"), "")


def words(text: Column) -> Column:
    """Split text into lowercase tokens of letters, combining marks and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def remove_accents(text: Column) -> Column:
    """Normalize to NFD and drop combining marks. Uses Arrow because Spark SQL lacks Unicode normalization."""

    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return regexp_replace(normalize_nfd(text), r"\p{M}+", "")


def name_key(name: Column) -> Column:
    """Build a space-separated key of a name's sorted distinct words, ignoring case, accents and punctuation."""
    tokens = regexp_extract_all(lower(remove_accents(name)), lit(r"[\p{L}\p{Nd}]+"), 0)
    return array_join(sort_array(array_distinct(tokens)), " ")


def word_trigrams(spaced_words: Column) -> Column:
    """Return distinct trigrams of space-separated words, each padded with two spaces before and one after."""
    padded = concat(lit("  "), replace(spaced_words, lit(" "), lit("  ")), lit(" "))
    # Adjacent words share padding. The only extra trigram this creates ends in two spaces and is skipped.
    return array_distinct(regexp_extract_all(padded, lit(r"(?=(.(?!  )..))."), 1))
