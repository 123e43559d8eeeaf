"""Near-duplicate groups against the comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest

from reelmerge.llm import jobs, near_duplicates, shingles
from reelmerge.llm.crowds import find_prunable_members
from reelmerge.llm.lines import find_repeated_runs
from reelmerge.llm.near_duplicates import (
    drop_near_duplicates,
    exclude_near_duplicate_runs,
    near_duplicate_groups,
)
from reelmerge.llm.shingles import Resemblance
from reelmerge.specs import sql_spec
from tests.llm.support import (
    make_df,
    random_text,
    run_corpus_sql,
    thue_morse,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_sample_data_dir


def brute_force_duplicate_groups(docs: list[tuple], rule: Resemblance) -> list[tuple]:
    def shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        width = min(rule.shingle_words, len(words))
        return (
            {
                tuple(words[start : start + width])
                for start in range(len(words) - width + 1)
            }
            if words
            else set()
        )

    sets = [shingles(text) for _, text in docs]
    group = [{row} for row in range(len(docs))]
    for a, b in itertools.combinations(
        [row for row, (doc_id, _) in enumerate(docs) if doc_id is not None], 2
    ):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(
            sets[a] | sets[b]
        ):
            merged = group[a] | group[b]
            for row in merged:
                group[row] = merged
    smallest = [min(docs[other][0] for other in rows) for rows in group]
    return [
        (doc_id, len(held), first, doc_id == first)
        for (doc_id, _), held, first in zip(docs, sets, smallest)
    ]


def edited(text: str, edits: int, generator: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[generator.randrange(len(words))] = f"edit{generator.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicate_docs() -> list[tuple]:
    """Copies on both sides of the threshold, a chain of edits, and a passage that unrelated documents quote."""
    generator = random.Random(4)
    original = random_text(1, 200)
    passage = random_text(2, 80)
    texts = [edited(original, generator.randint(0, 9), generator) for _ in range(60)]
    texts += [edited(text, 1, generator) for text in texts[:30]]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: edited(text, 3, generator),
        initial=random_text(3, 250),
    )
    texts += [f"{passage} {random_text(100 + number, number)}" for number in range(40)]
    texts += [random_text(200 + number, 60) for number in range(20)]
    return list(zip(generator.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("rule", "block_members"),
    [(Resemblance(), 512), (Resemblance(), 7), (Resemblance(3, 85), 3)],
)
def test_groups_are_those_of_all_pairs_however_small_the_blocks(
    spark, rule, block_members
):
    docs = generate_near_duplicate_docs()
    expected = brute_force_duplicate_groups(docs, rule)
    assert 20 < sum(kept for *_, kept in expected) < len(docs) - 20
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), rule, block_members), expected
    )


@pytest.fixture
def dealt(monkeypatch) -> dict[str, list[int]]:
    """How many sketches and how many texts each step of the search hands to tasks."""
    counts = {"_screen": [], "_confirm": []}

    def counting(step):
        return lambda rows, *rest: counts[step.__name__].append(rows.count()) or step(
            rows, *rest
        )

    for name in counts:
        monkeypatch.setattr(
            near_duplicates, name, counting(getattr(near_duplicates, name))
        )
    return {"sketches": counts["_screen"], "texts": counts["_confirm"]}


def test_mixtures_of_the_same_passages_are_split_and_few_of_their_texts_are_dealt(
    spark, dealt
):
    generator = random.Random(6)
    texts = [
        " ".join(
            random_text(4 * place + generator.randrange(4), 25) for place in range(10)
        )
        for _ in range(700)
    ]
    docs = list(
        enumerate(
            texts
            + [
                text.rsplit(" ", 25)[0] + " " + random_text(36, 25)
                for text in texts[:60]
            ]
        )
    )
    expected = brute_force_duplicate_groups(docs, Resemblance())
    assert sum(not kept for *_, kept in expected) >= 60
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), block_members=8), expected
    )
    # Each block against each other would deal every sketch 95 times.
    assert (
        dealt["sketches"][-1] < 40 * len(docs) and sum(dealt["texts"]) < len(docs) / 2
    )


def test_words_with_the_same_polynomial_hash_are_told_apart(spark):
    one, other = thue_morse("ab"), thue_morse("ba")
    docs = [(1, one), (2, other), (3, f"{one} {other}")]
    found = near_duplicate_groups(make_df(spark, docs), Resemblance(shingle_words=1))
    assert_same_rows(found, [(1, 1, 1, True), (2, 1, 2, True), (3, 2, 3, True)])


def test_links_are_confirmed_on_the_words_even_if_their_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(
        shingles, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    docs = [
        (1, random_text(1, 90)),
        (2, random_text(2, 90)),
        (3, random_text(1, 89)),
        (4, "ab c"),
        (5, "a bc"),
    ]
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs)).select("component_id"),
        zip([1, 2, 1, 4, 5]),
    )


def test_pages_that_are_mostly_one_frame_are_not_compared_with_each_other(spark, dealt):
    generator = random.Random(5)
    page_frame = random_text(8, 200)
    texts = [
        f"{page_frame} {random_text(300 + number, generator.randint(55, 90))}"
        for number in range(200)
    ]
    for family in (9, 10):
        texts += [
            edited(f"{page_frame} {random_text(family, 70)}", 1, generator)
            for _ in range(50)
        ]
    docs = list(enumerate(texts))
    found = near_duplicate_groups(make_df(spark, docs), block_members=8)
    assert_same_rows(found, brute_force_duplicate_groups(docs, Resemblance()))
    assert dealt["sketches"][-1] < len(docs)


def test_only_members_without_any_partner_in_reach_are_ruled_out(spark):
    def words(stem: str, count: int) -> str:
        return " ".join(f"{stem}{number}" for number in range(count))

    texts = {
        1: words("w", 16),
        2: words("w", 16) + " a b c d",
        3: words("w", 16) + " e f g h i",
        4: words("x", 16),
    }
    texts |= {5: words("y", 16), 6: words("y", 16) + " j"}
    # In circle 0, nodes 1 and 2 share exactly 80%, and 5 and 6 are one group already. Circle 9 lacks node 1.
    members = [(0, node, min(node, 5)) for node in texts] + [(9, 2, 2), (9, 3, 3)]
    members = [(*member, len(texts[member[1]].split())) for member in members]
    ruled_out = find_prunable_members(
        make_df(
            spark, members, "circle bigint, node bigint, root bigint, n_shingles bigint"
        ),
        make_df(spark, texts.items(), "node bigint, text string"),
        Resemblance(shingle_words=1),
    )
    assert_same_rows(ruled_out, [(0, 3), (0, 4), (0, 5), (0, 6), (9, 2), (9, 3)])


def test_the_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(20)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    found = near_duplicate_groups(
        make_df(spark, docs), Resemblance(shingle_words=1, percent=85)
    )
    assert_same_rows(found, [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)])


EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b\x0c\r"),
        (None, "Two words"),
        (5, "two\nWORDS "),
        (6, "Two words"),
    ],
    *[
        (7, "É a"),
        (8, "é a"),
        (9, "a\xa0b"),
        (10, "a b"),
        (10, "a b"),
        (11, "a a a a a"),
        (12, "a " * 50),
    ],
    *[
        (13, random_text(5, 200_000)),
        (14, random_text(5, 199_000)),
        (15, random_text(6, 30)),
        (15, random_text(7, 30)),
        (0, random_text(7, 30)),
    ],
]


def test_odd_rows(spark):
    found = near_duplicate_groups(
        with_clashing_columns(make_df(spark, EDGE_CASE_DOCS), "kept", "digest")
    )
    assert_same_rows(found, brute_force_duplicate_groups(EDGE_CASE_DOCS, Resemblance()))


def test_dropping_leaves_one_row_of_each_group_with_its_columns(spark):
    docs = with_clashing_columns(make_df(spark, EDGE_CASE_DOCS), "kept")
    kept = drop_near_duplicates(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert_same_rows(
        kept.select("doc_id"), zip([None, 0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 13, 15])
    )


def test_only_the_runs_that_a_copy_has_from_its_original_are_spared(spark):
    passage = random_text(1, 60)
    rest = random_text(2, 200)
    original = f"{passage}\n{rest}"
    near_copy = f"{passage}\n{edited(rest, 4, random.Random(1))}"
    texts = [
        original,
        original,
        near_copy,
        f"{passage}\n{random_text(3, 200)}",
        passage,
        "\n".join([random_text(4, 50)] * 2),
    ]
    docs = make_df(spark, enumerate(texts))
    left = exclude_near_duplicate_runs(find_repeated_runs(docs), docs).selectExpr(
        "key.doc_id", "source.doc_id AS source"
    )
    assert_same_rows(left, [(3, 0), (4, 0), (5, 5)])


def test_no_documents_give_no_groups(spark):
    assert near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_a_sketch_must_be_large_enough_for_the_threshold():
    assert (
        30 < Resemblance().min_shared < Resemblance(percent=85).min_shared < 0.85 * 64
    )
    with pytest.raises(ValueError, match="sketch"):
        Resemblance(percent=10)


def test_the_sample_corpus_matches_its_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_corpus_sql(sql_spec("near_duplicate_groups"), data_dir)
    assert_same_rows(jobs.find_near_duplicates(spark, data_dir), expected)
