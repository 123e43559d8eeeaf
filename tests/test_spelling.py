"""Test that the edit-distance join finds all matches in large blocks at a cost proportional to the number of texts."""

import random

import pytest
from pyspark.sql import functions as F

from reelmerge.operators import spelling
from reelmerge.operators.frames import create_local_df
from reelmerge.schemas import INT, STRING, schema_of
from tests import brute_force
from tests.support import assert_same_rows

SCHEMA = schema_of(group=INT, text=STRING)


def generate_similar_texts(seed: int, count: int) -> set[tuple[int, str]]:
    rng = random.Random(seed)

    def generate_text() -> str:
        letters = "".join(rng.choices("abc𠮷", k=rng.randrange(7)))
        return rng.choice(["{}", "the road to {}", "{} returns"]).format(letters)

    return {(rng.randrange(2), generate_text()) for _ in range(count)}


def brute_force_matches(
    probes: set[tuple[int, str]], targets: set[tuple[int, str]]
) -> list[tuple]:
    return [
        (group, text, target, distance)
        for group, text in probes
        for target_group, target in targets
        if target_group == group and abs(len(text) - len(target)) <= 2
        if (distance := brute_force.edit_distance(text, target)) <= 2
    ]


def test_large_blocks_are_split_without_materializing_texts(spark, stored_rows):
    probes = generate_similar_texts(1, 250)
    targets = generate_similar_texts(2, 250)
    dfs = [create_local_df(spark, texts, SCHEMA) for texts in (probes, targets)]
    actual = spelling.close_spellings(*dfs, ["group"], small_block=8).distinct()
    assert_same_rows(actual, brute_force_matches(probes, targets))
    assert stored_rows() == 0


@pytest.mark.parametrize("lot", [7, 100])
def test_splitting_cell_into_batches_preserves_all_matches(spark, monkeypatch, lot):
    monkeypatch.setattr(spelling, "PROBES_PER_LOT", 3 * lot)
    monkeypatch.setattr(spelling, "TARGETS_PER_LOT", lot)
    probes = generate_similar_texts(3, 200)
    targets = generate_similar_texts(4, 200)
    rows_with_nulls = {(None, "abc"), (0, None)}
    dfs = [
        create_local_df(spark, texts | rows_with_nulls, SCHEMA)
        for texts in (probes, targets)
    ]
    assert_same_rows(
        spelling.close_spellings(*dfs, ["group"]).distinct(),
        brute_force_matches(probes, targets),
    )
    batches = spelling._assign_cells(*dfs, ["group"]).groupBy(
        "width", "cell", "probe_lot", "target_lot"
    )
    assert (
        batches.agg(F.count_if("is_target").alias("targets"))
        .filter(F.col("targets") > 2 * lot)
        .isEmpty()
    )
