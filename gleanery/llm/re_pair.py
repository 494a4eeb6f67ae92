"""Re-Pair grammar compression, based on Larsson and Moffat, "Off-line dictionary-based compression" (1999)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

_SEQUENCE_BOUNDARY = -1


def compress_re_pair(
    sequences: Iterable[Sequence[int]], n_terminals: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice across all sequences.

    Returns the rules and the compressed sequences. Rule ``i`` is the pair that symbol ``n_terminals + i`` expands to,
    and references only earlier symbols.
    """
    symbols = [_SEQUENCE_BOUNDARY]
    for sequence in sequences:
        symbols += [*sequence, _SEQUENCE_BOUNDARY]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)

    def build_heap_entries(
        pairs: Iterable[tuple[int, int]],
    ) -> list[tuple[int, tuple[int, int]]]:
        return [
            (-len(pair_positions[pair]), pair)
            for pair in pairs
            if len(pair_positions[pair]) > 1 and _SEQUENCE_BOUNDARY not in pair
        ]

    def replace_pair(pair: tuple[int, int], symbol: int) -> set[tuple[int, int]]:
        new_pairs = set()
        # Pairs overlap in a run of identical symbols, so replacing one occurrence invalidates the next.
        for left in filter(
            pair_positions[pair].__contains__, sorted(pair_positions[pair])
        ):
            right = next_pos[left]
            for pos in (prev_pos[left], left, right):
                pair_positions[symbols[pos], symbols[next_pos[pos]]].remove(pos)
            symbols[left], next_pos[left], prev_pos[next_pos[right]] = (
                symbol,
                next_pos[right],
                left,
            )
            for pos in (prev_pos[left], left):
                new_pairs.add(new_pair := (symbols[pos], symbols[next_pos[pos]]))
                pair_positions[new_pair].add(pos)
        return new_pairs

    rules = []
    heapify(heap := build_heap_entries(pair_positions))
    while heap:
        priority, pair = heappop(heap)
        changed_pairs = {pair}
        if len(pair_positions[pair]) == -priority:
            changed_pairs = replace_pair(pair, n_terminals + len(rules))
            rules.append(pair)
        for entry in build_heap_entries(changed_pairs):
            heappush(heap, entry)

    compressed, pos = [], 0
    while pos < len(symbols) - 1:
        if symbols[pos] == _SEQUENCE_BOUNDARY:
            compressed.append([])
        else:
            compressed[-1].append(symbols[pos])
        pos = next_pos[pos]
    return rules, compressed
