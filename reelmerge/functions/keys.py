"""The join key that identifies a film across providers: normalized title and year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmerge.schemas import FIRST_FILM_YEAR

# Characters trimmed from both ends of a title: U+0000 through U+0020.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
# Matches everything except Unicode letters, Unicode numbers and ASCII whitespace. The lookahead
# is only an optimization: it skips the Unicode property lookups for most characters.
_PUNCTUATION_PATTERN = r"(?![a-z0-9 ])[^\p{L}\p{N}\s]"
# Fast path: most titles are ASCII words separated by single spaces and only need lowercasing.
_PLAIN_TITLE_PATTERN = r"\A[A-Za-z0-9]++(?: [A-Za-z0-9]++)*+\z"


def normalize_title(title: Column) -> Column:
    """Lowercase, trim, remove punctuation and collapse whitespace, preserving nulls.

    Trimming runs before punctuation removal, so ``"Up !"`` becomes ``"up "``. ``"!!!"`` becomes an empty string.
    """
    # Plain ``lower`` depends on the JVM locale for non-ASCII text. This collation makes it use Unicode rules.
    lowered = F.collate(F.lower(F.collate(title, "UNICODE")), "UTF8_BINARY")
    stripped = F.regexp_replace(
        F.btrim(lowered, F.lit(_TRIM_CHARS)), _PUNCTUATION_PATTERN, ""
    )
    key = F.when(title.rlike(_PLAIN_TITLE_PATTERN), F.lower(title)).otherwise(
        F.regexp_replace(stripped, r"\s+", " ")
    )
    # This form lets Catalyst rewrite a null check on the key as one on the raw title and push it down
    # to the scan. Otherwise every such filter would re-evaluate the regular expressions.
    return F.when(title.isNotNull(), F.coalesce(key, F.lit("")))


def extract_year(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as an int, or null if there is none or it overflows."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def film_key(title: str = "title", year: str = "year") -> list[Column]:
    """Build the ``unified_title`` and ``year`` key columns from the named raw columns."""
    return [
        normalize_title(F.col(title)).alias("unified_title"),
        extract_year(F.col(year)).alias("year"),
    ]


def has_valid_year() -> Column:
    """Check that the year is present and at least ``FIRST_FILM_YEAR``. Never returns null."""
    return F.coalesce(F.col("year"), F.lit(0)) >= FIRST_FILM_YEAR


def has_complete_key() -> Column:
    """Check that title and year are both non-null, so the row can match in a join."""
    return F.col("unified_title").isNotNull() & F.col("year").isNotNull()


def has_valid_key() -> Column:
    """Check that the key is complete and its year is valid. Never returns null."""
    return F.col("unified_title").isNotNull() & has_valid_year()
