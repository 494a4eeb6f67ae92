"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest

from gleanery.llm import conversation_repair, turn_grammar
from gleanery.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from gleanery.llm.jobs import conversation_repairs
from gleanery.llm.re_pair import compress_re_pair
from gleanery.llm.turn_grammar import (
    END,
    START,
    EditCosts,
    leaves,
    compute_transfer_matrices,
)
from tests.llm.plain_repair import find_best_repair, reference_report
from tests.llm.support import (
    assert_clashing_columns_kept,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_dir, create_df, settings

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "agent", "User", "", None]
)
TEXTS = ["Hi.", "Why?\n", "No! ", "cut off", "Grüße 🙂", "end.\xa0", " \t\v", "", None]


def generate_random_turns(
    rng: Random, conv_id: int | None, n_turns: int
) -> list[tuple]:
    turn_numbers = [None, *range(-2, 2 * n_turns)]
    texts = TEXTS + [f"Line {n}{rng.choice('..,')}" for n in range(3 * n_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(n_turns)
    ]


def test_re_pair_round_trips_and_leaves_no_repeated_pairs():
    rng = Random(1)
    sequences = [
        [],
        [0] * 1001,
        [0, 1] * 500,
        *(rng.choices(range(3), k=rng.randrange(40)) for _ in range(200)),
    ]
    rules, compressed = compress_re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        [terminal for symbol in seq for terminal in expansions[symbol]]
        for seq in compressed
    ] == sequences
    assert (
        max(Counter(pair for seq in compressed for pair in pairwise(seq)).values()) == 1
    )
    assert rules[0] == (0, 0)


def test_all_short_conversations_match_brute_force():
    sequences = [
        symbols
        for length in (1, 2, 3)
        for symbols in product(range(END), repeat=length)
    ]
    for symbols, matrix in zip(
        sequences,
        compute_transfer_matrices(
            [bytes([*seq, END]) for seq in sequences], EditCosts()
        ),
    ):
        roles = [
            ("system", "user", "assistant", "tool")[symbol // 3] for symbol in symbols
        ]
        texts = [(f"{i}.", f"{i}", "")[symbol % 3] for i, symbol in enumerate(symbols)]
        cost, audit, _ = find_best_repair(
            list(zip(roles, texts)),
            exhaustive=len(symbols) < 3 or sum(symbols) % 7 == 0,
        )
        assert (matrix[START][0].cost, "".join(leaves(matrix, START, START))[::2]) == (
            cost,
            audit,
        )


def test_rule_matrix_products_are_reused_across_conversations(monkeypatch):
    calls, original = [], turn_grammar.multiply
    monkeypatch.setattr(
        turn_grammar, "multiply", lambda *factors: calls.append(1) or original(*factors)
    )
    matrices = compute_transfer_matrices(
        [bytes([3, 6] * n_pairs + [END]) for n_pairs in range(500, 600)], EditCosts()
    )
    assert all(matrix[START][0].cost == 0 for matrix in matrices) and len(calls) < 400


@pytest.mark.parametrize("piece_turns", [1, 3, 4096])
def test_edge_case_conversations_match_reference_for_any_chunk_size(piece_turns):
    rng = Random(2)
    rows = [
        row
        for conv_id in [None, *range(300)]
        for row in generate_random_turns(rng, conv_id, rng.randint(1, 12))
    ]
    rows += [
        *rows[:40],
        (-1, 0, "user", "long " * 400_000 + "."),
        (-1, 2**62, "assistant", " " * 1_000_000),
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        edits = repair_conversations(
            create_df(rng.sample(rows, len(rows)), TURNS_SCHEMA),
            piece_turns=piece_turns,
        )
        assert_same_rows(build_repair_report(edits), reference_report(rows))


def test_skewed_conversation_is_repaired_in_bounded_chunks(monkeypatch):
    captured = []
    original = conversation_repair._pieces
    monkeypatch.setattr(
        conversation_repair,
        "_pieces",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    rows = (
        generate_random_turns(Random(3), 1, 1500)
        + [(1, 7, "user", "Again.")] * 1500
        + generate_random_turns(Random(4), 2, 5)
    )
    with settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    ):
        assert_same_rows(
            build_repair_report(
                repair_conversations(create_df(rows, TURNS_SCHEMA), piece_turns=200)
            ),
            reference_report(rows),
        )
    assert captured[0].selectExpr(
        "max(size(turns))", "count(DISTINCT shiftright(piece, 33))"
    ).first() == (200, 7)


def test_repaired_turns_preserve_other_columns():
    rows = [
        ("x", 1, "assistant", "Hello."),
        ("x", 2, "user", "Hi"),
        ("x", 3, "tool", "Yes."),
        ("x", 4, "user", "Hi"),
    ]
    df = with_clashing_columns(
        create_df(rows, "chat STRING, number INT, who STRING, body STRING")
    )
    df = df.selectExpr("*", "'mine' AS step", "'mine' AS edits", "'replaced' AS edit")
    edits = repair_conversations(
        df, conversation="chat", turn="number", role="who", text="body"
    )
    assert edits.orderBy("position").select(
        "number", "fault", "is_illegal", "edit", "cost"
    ).collect() == [
        (None, None, False, "Insert", 2),
        (1, None, False, "Keep", 0),
        (2, "truncated", False, "Keep", 1),
        (3, None, True, "Rerole", 2),
        (4, "duplicate", True, "Delete", 3),
    ]
    repaired = get_repaired_turns(edits, "who").orderBy("position").collect()
    assert [(row.chat, row.who, row.body, row.step) for row in repaired] == [
        ("x", "user", "", None),
        ("x", "assistant", "Hello.", "mine"),
        ("x", "user", "Hi", "mine"),
        ("x", "assistant", "Yes.", "mine"),
    ]
    assert_clashing_columns_kept(repaired[1:])


def test_parquet_input_is_repaired_without_copying_text(spark, tmp_path):
    rows = generate_random_turns(Random(5), 1, 20) * 2 + generate_random_turns(
        Random(6), None, 5
    )
    boundary_rows = [
        (2, -(2**63), "user", "First."),
        (2, 2**63 - 1, "assistant", "Last."),
    ]
    create_df(rows + boundary_rows, TURNS_SCHEMA).repartition(3).write.parquet(
        path := str(tmp_path / "turns")
    )
    report = build_repair_report(repair_conversations(df := spark.read.parquet(path)))
    assert set(df.inputFiles()) <= set(report.inputFiles())
    assert_same_rows(
        report,
        [*reference_report(rows), (2, None, *reference_report(boundary_rows)[0][2:])],
    )


def test_costs_determine_chosen_edits():
    single_user_turn = [bytes([3, END])]
    assert leaves(
        compute_transfer_matrices(single_user_turn, EditCosts())[0], START, START
    ) == ["Ku", "Ia"]
    assert leaves(
        compute_transfer_matrices(single_user_turn, EditCosts(insert=4))[0],
        START,
        START,
    ) == ["D-", ""]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_returns_no_rows():
    assert (
        build_repair_report(repair_conversations(create_df([], TURNS_SCHEMA))).collect()
        == []
    )


def test_job_matches_reference(spark):
    expected = reference_report(
        query_supplied_tables("SELECT conv_id, turn, role, text FROM conversations")
    )
    assert_same_rows(conversation_repairs(spark, get_data_dir("sf0.01")), expected)
