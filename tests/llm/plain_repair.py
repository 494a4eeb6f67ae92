"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

WHITE_SPACE = " \t\n\v\f\r"
SPEAKERS = ("user", "assistant")


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in turns:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        truncation_fault = None if last_char in ".!?" else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))
    return faults


def choices(turns: list[tuple]) -> list[list[tuple]]:
    """List the possible edits for each gap and each turn as (cost, audit, resulting turns)."""
    insertions = [
        (2 * n, "I" * n, tuple((role, "") for role in roles))
        for n in range(3)
        for roles in product(SPEAKERS, repeat=n)
    ]
    steps = [insertions]
    for (role, text), fault in zip(turns, find_turn_faults(turns)):
        penalty = fault == "truncated"
        keep_edits = [
            (penalty, "K", ((role, text),)),
            *((2 + penalty, "R", ((new_role, text),)) for new_role in SPEAKERS),
        ]
        steps += [
            [(3, "D", ()), *([] if fault in ("blank", "duplicate") else keep_edits)],
            insertions,
        ]
    return steps


def get_role_initials(turns) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def find_best_repair(turns: list[tuple], exhaustive: bool = False) -> tuple:
    """Return the cheapest (cost, audit, repaired turns). Unless exhaustive, keep only the best prefix per last role."""
    prefixes = [(0, "", (), "")]
    for step in choices(turns):
        extended = (
            (
                cost + edit_cost,
                audit + edits,
                result + added,
                roles + get_role_initials(added),
            )
            for cost, audit, result, roles in prefixes
            for edit_cost, edits, added in step
        )
        prefixes = [
            prefix for prefix in extended if re.fullmatch("s?(ua)*u?", prefix[3])
        ]
        if not exhaustive and step[0][1] == "D":
            prefixes = list(
                {
                    prefix[3][-1:]: prefix for prefix in sorted(prefixes, reverse=True)
                }.values()
            )
    return min(
        prefix[:3] for prefix in prefixes if re.fullmatch("(s?(ua)+)?", prefix[3])
    )


def reference_report(rows: list[tuple]) -> list[tuple]:
    """Build the expected repair report from (conv_id, turn, role, text) rows."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(get_role_initials(turns))
        )
        cost, audit, repaired = find_best_repair(turns)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append((conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, digest))
    return report
