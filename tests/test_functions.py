"""Tests for column expressions: join keys, casts, fuzzy title matching and date arithmetic."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from reelmerge.functions.casts import lenient_cast, strict_amount
from reelmerge.functions.keys import extract_year, normalize_title
from reelmerge.functions.text import relaxed_title, trigrams
from reelmerge.functions.times import utc_date, utc_week_start
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import DOUBLE, INT, STRING, TIMESTAMP, schema_of
from tests import brute_force
from tests.support import at, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def apply(request, spark, settings):
    """Return a function that maps each input string to the result of a column expression."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate(column_fn, texts) -> dict:
        return dict(
            create_local_df(spark, zip(texts), schema_of(text=STRING))
            .select("text", column_fn(F.col("text")))
            .collect()
        )

    return evaluate


def test_normalize_title(apply):
    expected = {
        "Inception": "inception",
        "The Dark Knight,": "the dark knight",
        "Parasite (2019)": "parasite 2019",
        "Movie - With - Spaces": "movie with spaces",
        "  Red   Ring ": "red ring",
        "\x01\tRing\n\x00": "ring",
        "Up !": "up ",
        "# Ring": " ring",
        "Night-Owl": "nightowl",
        "snake_case": "snakecase",
        "a\x0bb": "a b",
        "a\xa0b": "ab",
        "Am\xe9lie": "am\xe9lie",
        "Ame\N{COMBINING ACUTE ACCENT}lie": "amelie",
        "8½": "8½",
        "七人の侍 🎬": "七人の侍 ",
        "ΟΔΟΣ": "οδος",
        "!!!": "",
        "Very " * 50_000 + "Long": "very " * 50_000 + "long",
        "Far" + " " * 200_000 + "Apart": "far apart",
        None: None,
    }
    assert apply(normalize_title, expected) == expected


def test_normalize_title_matches_reference_on_random_text(apply):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("aZ7É𠮷 \t\n\x0b\x00\x1f\xa0\x85 !_-", k=rng.randrange(9)))
        for _ in range(3000)
    }
    assert apply(normalize_title, texts) == {
        text: brute_force.title_key(text) for text in texts
    }


def test_extract_year(apply):
    expected = {
        "(2010)": 2010,
        "FY2010": 2010,
        "2010-07-16": 2010,
        "16/07/2010": 16,
        "-1999": 1999,
        "2,010": 2,
        "000000000002010": 2010,
        "2147483647": 2147483647,
        "2147483648": None,
        "２０１０": None,
        "n/a": None,
        "": None,
        None: None,
    }
    assert apply(extract_year, expected) == expected


def test_lenient_casts(apply):
    expected = {
        " 87 ": (87, 87.0),
        "\x0187.9\x1f": (87, 87.9),
        "-87.9": (-87, -87.9),
        "+5.": (5, 5.0),
        ".5": (0, 0.5),
        "1e2": (None, 100.0),
        "1.5e2": (None, 150.0),
        "2147483647.9": (2147483647, 2147483647.9),
        "2147483648": (None, 2147483648.0),
        "-Infinity": (None, float("-inf")),
        "87%": (None, None),
        "1,000": (None, None),
        "8.2/10": (None, None),
        "８７": (None, None),
        "-": (None, None),
        "": (None, None),
        None: (None, None),
    }
    assert (
        apply(
            lambda text: F.struct(lenient_cast(text, INT), lenient_cast(text, DOUBLE)),
            expected,
        )
        == expected
    )


def test_strict_amounts(apply):
    expected = {
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        " 7": None,
        "7\n": None,
        "7.0": None,
    }
    assert apply(strict_amount, expected) == expected


def test_relaxed_titles(apply):
    texts = [
        "the amélie 2001",
        "2001 2001",
        "2001",
        "a 2001 odyssey",
        " up  and away ",
        "ring 2002",
        "한글 ガ",
        "ǖ and æ",
        "the",
        "",
    ]
    actual = apply(lambda text: relaxed_title(text, F.lit(2001)), [*texts, None])
    assert actual == {text: brute_force.relaxed_title(text, 2001) for text in texts} | {
        None: None
    }


def test_trigrams_use_code_points(apply):
    assert apply(trigrams, ["𠮷野𠮷野𠮷", "a\nbc", "ab"]) == {
        "𠮷野𠮷野𠮷": ["𠮷野𠮷", "野𠮷野"],
        "a\nbc": ["a\nb", "\nbc"],
        "ab": [],
    }


def test_date_and_week_start_use_utc(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    before_epoch = datetime.datetime(1969, 12, 31, 23, 59, tzinfo=datetime.timezone.utc)
    timestamps_df = create_local_df(
        spark,
        [(at(8, 23, 59),), (at(9),), (before_epoch,)],
        schema_of(instant=TIMESTAMP),
    )
    actual = timestamps_df.select(
        utc_date("instant").cast("string"), utc_week_start("instant").cast("string")
    ).collect()
    assert list(map(tuple, actual)) == [
        ("2026-03-08", "2026-03-02"),
        ("2026-03-09", "2026-03-09"),
        ("1969-12-31", "1969-12-29"),
    ]


def test_normalize_title_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    titles_df = spark.sql("VALUES ('IRIS É'), ('IRIS'), ('IRIS!')")
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert collect_rows(titles_df.select(normalize_title(F.col("col1")))) == [
            ("iris é",),
            ("iris",),
            ("iris",),
        ]
    finally:
        locale.setDefault(original_locale)
