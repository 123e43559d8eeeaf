"""Test that the similarity join finds all pairs in large LSH buckets at a cost proportional to the number of texts."""

import random

from reelmerge.operators import similarity
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import STRING, schema_of
from tests import brute_force
from tests.support import assert_same_rows

RNG = random.Random(5)
TEXTS = {
    f"the long road to {''.join(RNG.choices('abcd𠮷', k=RNG.randrange(1, 7)))}"
    for _ in range(400)
}
# With many single-hash LSH bands, every similar pair shares a bucket and the buckets are very large.
LARGE_BUCKET_LSH_PARAMS = {"bands": 10, "hashes_per_band": 1, "small_bucket": 8}


def assert_all_pairs_are_found(spark) -> None:
    actual = similarity.similar_pairs(
        create_local_df(spark, zip(TEXTS), schema_of(text=STRING)),
        0.8,
        **LARGE_BUCKET_LSH_PARAMS,
    )
    assert_same_rows(
        actual,
        [
            (*pair, score)
            for pair, score in brute_force.similar_pairs(TEXTS, 0.8).items()
        ],
    )


def test_each_text_is_materialized_once_regardless_of_bucket_size(spark, stored_rows):
    assert_all_pairs_are_found(spark)
    assert stored_rows() == len(TEXTS)


def test_splitting_cell_into_batches_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "POINTS_PER_CELL", 1_000)
    assert_all_pairs_are_found(spark)
