"""Repair conversations so that they consist of an optional system turn followed by user/assistant pairs.

The repair is planned without the text column. Turns are numbered by a global sort, encoded as one symbol each and
split into segments of bounded length, so even a single huge conversation is distributed across many tasks.
`turn_grammar` solves thousands of segments per batch. For a multi-segment conversation, only one small transfer matrix
per segment is grouped with the others to resolve the boundary states.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    left,
    lit,
    right,
    rtrim,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.llm.frames import materialize_with_row_ids, pack_with_ids
from gleanery.llm.ragged import chunk_texts
from gleanery.llm.text import null_to_empty
from gleanery.llm.turn_grammar import (
    CONDITIONS,
    END,
    ROLES,
    START,
    EditCosts,
    TransferMatrix,
    Path,
    leaves,
    multiply,
    compute_transfer_matrices,
)
from gleanery.operators.keyed import find_hot_keys, skew_join
from gleanery.sources.folders import scratch_table

FAULT_TYPES = ("blank", "duplicate", "truncated")
_WHITE_SPACE = " \t\n\v\f\r"
_OUTPUT_COLUMNS = ("position", "fault", "is_illegal", "edit", "repaired_role", "cost")
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_REPORT_FIELDS = {
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "audit": "string",
    "repaired_sha256": "string",
}
_SYMBOLS_PER_GRAMMAR = 1 << 17
_REPORTS_PER_BATCH = 1000


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    piece_turns: int = 4096,
) -> DataFrame:
    """Annotate every row with its ``edit`` in the minimum-cost repair, and add a row for each inserted turn.

    Edits are ``Keep``, ``Rerole``, ``Delete`` and ``Insert``; ties between equal-cost repairs are broken
    lexicographically. Each edit has a ``cost``, a ``position`` that increases within its conversation and, except for
    deletions, a ``repaired_role``. Inserted rows have empty text and nulls in all other input columns except the
    conversation ID.

    ``fault`` is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier turn in the conversation) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    turns are always deleted. Roles are identified by their initials s, u and a, and ``is_illegal`` flags an invalid
    transition from the previous role.

    Rows are ordered by turn (nulls first), then by role, the first 32 characters of the text and the text's hash.
    Repeated rows are flagged as duplicates. A null role or text is treated as empty, and all rows with a null
    conversation ID form one conversation. Text length is unlimited. Other columns pass through, and empty input
    produces empty output.
    """
    packed_df = pack_with_ids(turns)
    keys_df = packed_df.select(
        "row_id", *(col("row")[name] for name in (conversation, turn, role, text))
    )
    keys_df = keys_df.toDF("source_row", "conversation", "turn", "role", "text")
    text_col = null_to_empty("text")
    metadata_df = keys_df.withColumns(
        {
            "conversation": struct("conversation"),
            "role": null_to_empty("role"),
            "opening": left(text_col, lit(32)),
            "digest": substring(unhex(sha2(text_col, 256)), 1, 16),
            "ending": right(rtrim(text_col, lit(_WHITE_SPACE)), lit(1)),
        }
    )
    sort_keys = ("conversation", "turn", "role", "opening", "digest", "source_row")
    sorted_df = materialize_with_row_ids(
        metadata_df.drop("text").orderBy(*sort_keys).drop("turn", "opening")
    ).withColumnRenamed("row_id", "place")
    plan_df = scratch_table(_plan(_pieces(_flag_faults(sorted_df), piece_turns), costs))

    # Unpack the struct before the join so that column pruning keeps unused columns out of the shuffle.
    input_cols = {
        name.lower(): col(f"column_{index}") for index, name in enumerate(turns.columns)
    }
    unpacked_cols = (
        col("row")[name].alias(f"column_{index}")
        for index, name in enumerate(turns.columns)
    )
    joined_df = packed_df.select("row_id", *unpacked_cols).join(plan_df, "row_id")
    steps_df = joined_df.selectExpr(
        "*", "posexplode(regexp_extract_all(edits, '..', 0)) AS (number, step)"
    )
    is_inserted = col("step").startswith("I")
    insert_values = {
        conversation.lower(): input_cols[conversation.lower()],
        text.lower(): lit(""),
    }
    output_cols = {
        name: when(is_inserted, insert_values.get(name)).otherwise(column)
        for name, column in input_cols.items()
    }
    expected_role = expr("decode(right(step, 1), 'u', 'user', 'a', 'assistant')")
    penalty_sql = f"IF(fault = 'truncated', {costs.truncated}L, 0L)"
    cost_cases_sql = f"'K', {penalty_sql}, 'R', {penalty_sql} + {costs.rerole}, 'D', {costs.delete}L, {costs.insert}L"
    return steps_df.select(
        *(
            output_cols[name.lower()].alias(name)
            for name in turns.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        expr("8 * place + number AS position"),
        when(~is_inserted, col("fault")).alias("fault"),
        (~is_inserted & col("is_illegal")).alias("is_illegal"),
        expr(
            "decode(left(step, 1), 'K', 'Keep', 'R', 'Rerole', 'D', 'Delete', 'Insert') AS edit"
        ),
        when(col("step").startswith("K"), input_cols[role.lower()])
        .otherwise(expected_role)
        .alias("repaired_role"),
        expr(f"decode(left(step, 1), {cost_cases_sql}) AS cost"),
    )


def get_repaired_turns(edits_df: DataFrame, role: str = "role") -> DataFrame:
    """Apply the edits from `repair_conversations`, returning the input columns plus ``position`` as the sort key."""
    return (
        edits_df.where("edit != 'Delete'")
        .withColumn(role, col("repaired_role"))
        .drop(*_OUTPUT_COLUMNS[1:])
    )


def build_repair_report(
    edits_df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    text: str = "text",
) -> DataFrame:
    """Summarize the output of `repair_conversations` per conversation.

    Reports the ``gaps`` in turn numbers, the count of each fault and of ``illegal`` role transitions, the total
    ``cost``, the edit initials as ``audit``, and ``repaired_sha256`` over the repaired ``role:text`` lines. The hash
    must be computed sequentially, so each conversation streams through one task, which buffers only its audit string.
    Counts are computed in the same pass and are null if they overflow a bigint.
    """
    renamed_df = edits_df.select(conversation, turn, text, *_OUTPUT_COLUMNS).toDF(
        "id", "turn", "text", *_OUTPUT_COLUMNS
    )
    steps_df = renamed_df.selectExpr(
        *("id", "position", "bigint(turn) AS turn", "fault", "is_illegal", "cost"),
        "ascii(edit) AS initial",
        "binary(concat(repaired_role, ':', text)) AS line",
    )
    sorted_df = (
        steps_df.repartition("id").sortWithinPartitions("position").drop("position")
    )
    schema = renamed_df.selectExpr(
        "id",
        *(f"{data_type}(NULL) AS {name}" for name, data_type in _REPORT_FIELDS.items()),
    ).schema
    return sorted_df.mapInArrow(
        partial(_build_report_batches, to_arrow_schema(schema)), schema
    ).toDF(conversation, *_REPORT_FIELDS)


def _flag_faults(sorted_df: DataFrame) -> DataFrame:
    dedup_keys = ["conversation", "role", "digest"]
    occurrences_df = sorted_df.groupBy(*dedup_keys).agg(
        expr("min(place) AS first"), expr("max(place) AS last")
    )
    fault_sql = """
        CASE WHEN ending = '' THEN 'blank' WHEN place > first THEN 'duplicate'
             WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    initial_sql = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x') AS initial"
    first_occurrences_df = scratch_table(
        occurrences_df.where("first < last").drop("last")
    )
    joined_df = skew_join(
        sorted_df,
        first_occurrences_df,
        dedup_keys,
        hot=find_hot_keys(sorted_df, dedup_keys),
        salt="place",
    )
    return joined_df.selectExpr(
        "conversation", "place", "source_row", initial_sql, fault_sql
    )


def _pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Split conversations into segments of ``turns``, with ``symbols`` and the preceding role initial (``before``)."""
    condition_sql = "CASE WHEN turn.fault IS NULL THEN 0 WHEN turn.fault = 'truncated' THEN 1 ELSE 2 END"
    symbol_sql = f"char((instr('{ROLES}', turn.initial) - 1) * {len(CONDITIONS)} + {condition_sql})"
    symbols_sql = f"array_join(transform(turns, turn -> {symbol_sql}), '') || IF(is_last, char({END}), '')"
    window_sql = "OVER (PARTITION BY conversation ORDER BY piece)"
    return scratch_table(
        turns.groupBy("conversation", expr(f"place DIV {piece_turns}"))
        .agg(
            expr("min(place) AS piece"),
            expr(
                "sort_array(collect_list(struct(place, source_row, initial, fault))) AS turns"
            ),
        )
        .selectExpr(
            *("conversation", "piece", "turns"),
            f"lag(element_at(turns, -1).initial) {window_sql} AS before",
            f"lead(piece) {window_sql} IS NULL AS is_last",
        )
        .selectExpr("*", f"binary({symbols_sql}) AS symbols")
    )


def _plan(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return (row_id, place, fault, is_illegal, edits) for each turn. ``edits`` includes adjacent insertions."""

    @arrow_udf("string")
    def summarize_segments(symbols: pa.Array) -> pa.Array:
        return pa.array(
            [
                json.dumps([[path[:2] for path in row] for row in matrix])
                for matrix in _compute_segment_matrices(symbols, costs)
            ]
        )

    @arrow_udf("array<string>")
    def compute_edits(
        symbols: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    leaves,
                    _compute_segment_matrices(symbols, costs),
                    start_states.to_pylist(),
                    end_states.to_pylist(),
                )
            )
        )

    multi_segment_df = segments_df.where("before IS NOT NULL OR NOT is_last")
    summaries_df = multi_segment_df.select(
        "conversation", "piece", summarize_segments("symbols").alias("paths")
    )
    boundaries_df = summaries_df.groupBy("conversation").applyInArrow(
        _resolve_boundary_states, "piece long, start long, end long"
    )
    joined_df = segments_df.join(scratch_table(boundaries_df), "piece", "left").fillna(
        START, ["start", "end"]
    )
    edits_df = joined_df.withColumn("edits", compute_edits("symbols", "start", "end"))
    turns_df = edits_df.selectExpr(
        "turns", "before", "edits", "posexplode(turns) AS (number, turn)"
    )
    transition_sql = (
        "IF(number = 0, before, get(turns, number - 1).initial) || turn.initial"
    )
    trailing_edits_sql = "IF(number = size(turns) - 1, get(edits, number + 1), NULL)"
    return turns_df.selectExpr(
        *("turn.source_row AS row_id", "turn.place", "turn.fault"),
        f"({transition_sql} NOT IN ('su', 'ua', 'au')) IS TRUE AS is_illegal",
        f"concat_ws('', edits[number], {trailing_edits_sql}) AS edits",
    )


def _compute_segment_matrices(
    symbols: pa.Array, costs: EditCosts
) -> Iterator[TransferMatrix]:
    """Yield each segment's transfer matrix. Segments in a chunk share a grammar, and identical ones share a matrix."""
    for chunk in chunk_texts(symbols, _SYMBOLS_PER_GRAMMAR):
        encoded = chunk.dictionary_encode()
        matrices = compute_transfer_matrices(encoded.dictionary.to_pylist(), costs)
        yield from (matrices[index] for index in encoded.indices.to_pylist())


def _resolve_boundary_states(parts: pa.Table) -> pa.Table:
    """Return the start and end state of each segment in one conversation's minimum-cost repair."""
    parts = parts.sort_by("piece")
    matrices = (
        [
            [Path(end, cost, f"{end}") for end, cost in row]
            for row in json.loads(paths.as_py())
        ]
        for paths in parts["paths"]
    )
    end_states = list(map(int, leaves(reduce(multiply, matrices), START, START)))
    return pa.table(
        {"piece": parts["piece"], "start": [START, *end_states[:-1]], "end": end_states}
    )


def _build_report_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    steps = (
        step
        for batch in batches
        for step in zip(*(column.to_pylist() for column in batch.columns))
    )
    for report_rows in batched(
        (
            (key, *_summarize_edits(group))
            for key, group in groupby(steps, itemgetter(0))
        ),
        _REPORTS_PER_BATCH,
    ):
        yield pa.record_batch(list(map(list, zip(*report_rows))), schema=schema)


def _summarize_edits(steps: Iterator[tuple]) -> tuple:
    """Compute the `_REPORT_FIELDS` values from the ordered edit steps of one conversation."""
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    counts, last_turn = Counter(), None
    for _, turn, fault, is_illegal, cost, edit_initial, line in steps:
        if turn is not None:
            counts["gaps"] += 0 if last_turn is None else max(turn - last_turn - 1, 0)
            last_turn = turn
        counts[fault] += 1
        counts["illegal"] += is_illegal
        counts["cost"] += cost
        audit.append(edit_initial)
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return (
        *(counts[name] if counts[name] < 2**63 else None for name in _COUNT_COLUMNS),
        audit.decode(),
        digest.hexdigest(),
    )
