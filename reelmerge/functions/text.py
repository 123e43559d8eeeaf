"""Fuzzy matching helpers for normalized titles, used to find spelling variants that the join key misses."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that providers inconsistently add, omit or move to the end of a title.
STOP_WORDS = ("the", "a", "an", "and")


def strip_accents(text: Column) -> Column:
    """Apply NFD normalization and remove combining marks. Only non-ASCII text is sent to the Python UDF."""

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    non_ascii = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(F.regexp_replace(decompose(non_ascii), r"\p{M}", ""), text)


def tokenize_title(title: Column, year: Column) -> Column:
    """Split a normalized title into words, removing accents, stop words and a trailing year equal to ``year``."""
    words = F.array_remove(F.split(strip_accents(title), " "), "")
    ends_in_year = F.try_element_at(words, F.lit(-1)).eqNullSafe(year.cast("string"))
    words = F.slice(
        words,
        1,
        F.array_size(words) - F.when(ends_in_year & year.isNotNull(), 1).otherwise(0),
    )
    for stop_word in STOP_WORDS:
        words = F.array_remove(words, stop_word)
    return words


def relaxed_title(title: Column, year: Column) -> Column:
    """Concatenate the title's tokens without a separator, so matching also ignores spacing."""
    return F.array_join(tokenize_title(title, year), "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, where a character is one code point."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection size divided by the union size, or null if both sets are empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )
