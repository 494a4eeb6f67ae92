"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?`` using min-plus transfer matrices.

A four-state automaton accepts valid role sequences. The transfer matrix of a span of turns stores the minimum cost
and its edits for each pair of start and end states. Matrices of adjacent spans compose by multiplication, so a Re-Pair
grammar over many conversations needs only one product per rule, regardless of how often the rule occurs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from gleanery.llm.re_pair import compress_re_pair

# A turn is encoded as role index * number of conditions + condition index. Role x stands for any other role.
ROLES = "suax"
CONDITIONS = ("sound", "truncated", "unusable")
END = len(ROLES) * len(CONDITIONS)
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# Maps each state to the role assigned to an inserted or relabelled turn, and the next state.
_EXPECTED_TRANSITIONS = {
    state: ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)
    for state in _STATES
}

# A string, or a pair of ropes representing their concatenation. Concatenating ropes does not copy data.
Rope = str | tuple


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated turns that are not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and a truncated turn cannot earn anything"
            )


class Path(NamedTuple):
    """An edit path to state ``end``. ``audit`` encodes each edit as the initials of its type and resulting role."""

    end: int
    cost: int
    audit: Rope


# For each start state, the minimum-cost path to each reachable state, sorted lexicographically by audit string.
TransferMatrix = list[list[Path]]


def compute_transfer_matrices(
    sequences: Sequence[bytes], costs: EditCosts
) -> list[TransferMatrix]:
    """Compute the matrix of each non-empty symbol sequence. A full conversation ending in `END` returns to `START`."""
    matrices = [
        _build_turn_matrix(role, condition, costs)
        for role, condition in product(ROLES, CONDITIONS)
    ]
    matrices.append(_build_end_matrix(costs))
    rules, compressed = compress_re_pair(sequences, len(matrices))
    for left, right in rules:
        matrices.append(multiply(matrices[left], matrices[right]))
    return [
        reduce(multiply, (matrices[symbol] for symbol in sequence))
        for sequence in compressed
    ]


def multiply(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Compute the min-plus product, breaking ties by the lexicographically smallest audit string.

    Tie-breaking needs no rope traversal. All audit strings in a row end with an edit of the same turn, so none is a
    prefix of another, and appending to them preserves their order.
    """
    return [
        _select_min_cost_paths(
            (end, cost + next_cost, (audit, next_audit))
            for via, cost, audit in row
            for end, next_cost, next_audit in second[via]
        )
        for row in first
    ]


def leaves(matrix: TransferMatrix, start: int, end: int) -> list[str]:
    """Flatten the rope between two states. In a transfer matrix, each leaf holds the edits before and of one symbol."""
    texts = []
    stack = [path.audit for path in matrix[start] if path.end == end]
    while stack:
        if isinstance(rope := stack.pop(), str):
            texts.append(rope)
        else:
            stack += reversed(rope)
    return texts


def _select_min_cost_paths(paths: Iterable[tuple]) -> list[Path]:
    """Keep the first minimum-cost path to each state, preserving input order."""
    best_by_state = {}
    for path in paths:
        if path[0] not in best_by_state or path[1] < best_by_state[path[0]][1]:
            best_by_state.pop(path[0], None)
            best_by_state[path[0]] = path
    return list(map(Path._make, best_by_state.values()))


def _iter_insertion_paths(state: int, costs: EditCosts) -> Iterator[Path]:
    """Yield paths that insert zero, one or two turns. A third would only return to the state after the first."""
    audit = ""
    for n_inserted in range(3):
        yield Path(state, n_inserted * costs.insert, audit)
        role, state = _EXPECTED_TRANSITIONS[state]
        audit += f"I{role}"


def _build_turn_matrix(role: str, condition: str, costs: EditCosts) -> TransferMatrix:
    def iter_paths(start: int) -> Iterator[Path]:
        for state, cost, audit in _iter_insertion_paths(start, costs):
            yield Path(state, cost + costs.delete, f"{audit}D-")
            if condition == "unusable":
                continue
            expected_role, next_state = _EXPECTED_TRANSITIONS[state]
            cost += costs.truncated * (condition == "truncated")
            if role == expected_role or (role, state) == ("s", START):
                yield Path(
                    next_state if role == expected_role else _AFTER_SYSTEM,
                    cost,
                    f"{audit}K{role}",
                )
            if role != expected_role:
                yield Path(next_state, cost + costs.rerole, f"{audit}R{expected_role}")

    return [
        _select_min_cost_paths(sorted(iter_paths(start), key=lambda path: path.audit))
        for start in _STATES
    ]


def _build_end_matrix(costs: EditCosts) -> TransferMatrix:
    return [
        _select_min_cost_paths(
            (START, *rest)
            for state, *rest in _iter_insertion_paths(start, costs)
            if state in (START, _AFTER_ASSISTANT)
        )
        for start in _STATES
    ]
