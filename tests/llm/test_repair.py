"""Test conversation repair against a brute-force search of edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from reelmerge.llm import jobs, viterbi
from reelmerge.llm.corpus import SCHEMAS
from reelmerge.llm.repair import audit_repairs, plan_repairs, apply_repairs
from reelmerge.llm.viterbi import EditCosts, Trellis
from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

TURN_SCHEMA = SCHEMAS["conversations"]


def brute_force_min_cost_repair(
    turns: list[tuple], defects: list[str | None], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Search edit sequences by cost, breaking ties lexicographically and validating role order with a regex."""
    heap, min_costs = [(0, "", 0, ())], {}
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_codes) or cost > min_costs.setdefault(
            (position, role_codes[-1:]), cost
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, repaired
        steps = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            (role, text), defect = turns[position], defects[position]
            steps.append((costs.delete, "D", 1, []))
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                steps.append((penalty, "K", 1, [(role or "", text)]))
                steps += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, added_turns in steps:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + n_consumed,
                    (*repaired, *added_turns),
                ),
            )


def brute_force_audits(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    audits = []
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    for conv_id, group in itertools.groupby(rows, lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*group)
        turns = list(zip(roles, texts))
        defects = []
        turn_numbers = set(turn_numbers) - {None}
        for position, (role, text) in enumerate(turns):
            last_char = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in turns[:position],
                "truncated": last_char not in ".!?",
            }
            defects.append(
                next(
                    (defect for defect, is_present in checks.items() if is_present),
                    None,
                )
            )
        role_codes = [(role or "?")[0] for role in roles]
        n_invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in zip(role_codes, role_codes[1:])
        )
        cost, edit_script, repaired = brute_force_min_cost_repair(turns, defects, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        audits.append(
            (
                conv_id,
                n_missing_turns,
                *defect_counts,
                n_invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return audits


def generate_random_turns(
    seed: int, n_conversations: int, max_turns: int
) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id in range(n_conversations):
        for turn in rng.sample(range(max_turns + 2), rng.randint(1, max_turns)):
            (role,) = rng.choices(["system", "user", "assistant", "tool"], [2, 5, 5, 1])
            (text,) = rng.choices(
                [f"Line {turn}.", "Again!", f"Cut {turn}", " "], [6, 2, 1, 1]
            )
            rows.append((conv_id, turn, role, text))
    return rows


@pytest.mark.parametrize(
    ("costs", "chunk_turns"),
    [(EditCosts(), 128), (EditCosts(), 3), (EditCosts(2, 3, 1, 2), 2)],
)
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(
    spark, costs, chunk_turns
):
    rows = generate_random_turns(chunk_turns, 300, 6)
    expected = brute_force_audits(rows, costs)
    assert any("I" in audit[7] for audit in expected) == (costs.insert == 1)
    assert_same_rows(
        audit_repairs(
            plan_repairs(make_df(spark, rows, TURN_SCHEMA), costs, chunk_turns)
        ),
        expected,
    )


def test_rerun_stops_when_cost_vectors_differ_by_a_constant():
    trellis = Trellis(EditCosts())
    roles = "ua" * 50
    defects = "-" * 100
    speculative = trellis.run_backwards(roles, defects)
    exact = trellis.run_backwards(roles, defects, [0, 0, -2, 0])
    assert exact[-1] != speculative[-1] and exact[:-6] == speculative[:-6]
    with_sentinel = [(9, 9, 9, 9), *speculative[1:]]
    assert trellis.run_backwards(roles, defects, [0, 0, -2, 0], with_sentinel) == [
        (9, 9, 9, 9),
        *exact[1:],
    ]


def test_pass_count_is_bounded_for_non_converging_conversation(spark, monkeypatch):
    labels = []
    original_materialize = viterbi.materialize
    monkeypatch.setattr(
        viterbi,
        "materialize",
        lambda df, label: labels.append(label) or original_materialize(df, label),
    )
    rows = [
        (length, turn, "user", f"Line {turn}.")
        for length in (120, 121)
        for turn in range(length)
    ]
    assert_same_rows(
        audit_repairs(plan_repairs(make_df(spark, rows, TURN_SCHEMA), chunk_turns=3)),
        brute_force_audits(rows),
    )
    assert (
        viterbi.MAX_FIXUP_PASSES + 1
        < labels.count("chunks")
        <= viterbi.MAX_FIXUP_PASSES + 3
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (1, None, "user", "Hi."),
        (1, 4, "", "Yes?\r\n"),
        (2, 0, "system", "Alone."),
    ]
    rows += [
        (None, 7, "assistant", "Tied."),
        (None, 7, "user", "Tied."),
        (None, -2, "user", "é\xa0"),
    ]
    rows += [
        *[(3, 0, "user", "Same.")] * 40,
        (3, 1, "agent", random_text(1, 300_000) + "."),
        (4, None, "user", ""),
    ]
    edits_df = plan_repairs(
        with_clashing_columns(
            make_df(spark, rows, TURN_SCHEMA), "place", "edit", "cost"
        ),
        chunk_turns=16,
    )
    assert_same_rows(audit_repairs(edits_df), brute_force_audits(rows))
    repaired = collect_rows(apply_repairs(edits_df).orderBy("turn").drop("turn"))
    assert repaired[-4:] == [
        (1, "user", "Hi."),
        (1, "assistant", "Yes?\r\n"),
        (3, "user", "Same."),
        (3, *rows[-2][2:]),
    ]


def test_empty_input_returns_no_audit_and_zero_edit_cost_is_rejected(spark):
    assert audit_repairs(plan_repairs(make_df(spark, [], TURN_SCHEMA))).isEmpty()
    with pytest.raises(ValueError, match="cost something"):
        EditCosts(insert=0)


def test_repaired_sample_conversations_alternate_roles(spark):
    turns = collect_rows(
        jobs.repair_conversations(spark, get_sample_data_dir("sf0.01")).orderBy("turn")
    )
    role_sequences = [
        "".join(row[2][0] for row in rows)
        for _, rows in itertools.groupby(turns, lambda row: row[0])
    ]
    assert len(role_sequences) > 50 and all(
        re.fullmatch("s?(ua)+", role_codes) for role_codes in role_sequences
    )
