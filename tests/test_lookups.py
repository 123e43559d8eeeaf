import pytest
from pyspark.sql import functions as F

from reelmerge.functions.lookups import lookup_word_weight
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import STRING, schema_of
from tests.support import assert_same_rows

EDGE_CASE_WORDS = {"": 0.5, "édition": -1.25, "続編": 2.0, "🎬": 3.0, 'a"b\\': 4.0}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "weights",
    [{}, EDGE_CASE_WORDS, EDGE_CASE_WORDS | {f"word{n}": n / 8 for n in range(2_000)}],
)
def test_lookup_returns_word_weight_or_zero(spark, settings, weights, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    words = [*weights, "unknown", None]
    words_df = create_local_df(
        spark, [(word,) for word in words], schema_of(word=STRING)
    )
    actual = words_df.select(
        "word", lookup_word_weight(F.col("word"), weights).alias("weight")
    )
    assert_same_rows(actual, [(word, weights.get(word, 0.0)) for word in words])
