"""Probabilistic automata over small alphabets, and their inference from example strings.

Inference uses ALERGIA, from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method" (1994): build a prefix tree from the examples, then merge states whose suffix
distributions are indistinguishable under a Hoeffding test.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import cached_property

# End-of-string marker.
END_SYMBOL = "$"

Transition = tuple[int, str, int, int]


class Automaton:
    """A deterministic automaton with initial state 0, built from (state, symbol, next state, count) transitions."""

    def __init__(self, transitions: Iterable[Transition]):
        transitions, visits = list(transitions), Counter()
        for state, _, _, count in transitions:
            visits[state] += count
        self._steps = {
            (state, symbol): (target, math.log2(count / visits[state]))
            for state, symbol, target, count in transitions
        }

    def log_likelihood(self, symbols: str) -> float:
        """Return the base-2 log probability of a string, or negative infinity if the automaton rejects it."""
        state, log_prob = 0, 0.0
        for symbol in symbols + END_SYMBOL:
            transition = self._steps.get((state, symbol))
            if transition is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob


class _State:
    """A prefix tree node whose children are built lazily.

    Nodes for the suffixes of long examples therefore exist only while being merged into the automaton.
    """

    def __init__(self, examples: list[tuple[str, int]], depth: int = 0):
        self._depth = depth
        self._examples = defaultdict(list)
        for example in examples:
            self._examples[example[0][depth : depth + 1] or END_SYMBOL].append(example)
        self.counts = {
            symbol: sum(count for _, count in group)
            for symbol, group in self._examples.items()
        }

    @cached_property
    def targets(self) -> dict[str, "_State"]:
        return {
            symbol: _State(group, self._depth + 1)
            for symbol, group in self._examples.items()
            if symbol != END_SYMBOL
        }


def infer_transitions(
    examples: Iterable[str], significance: float = 0.01
) -> Iterator[Transition]:
    """Yield the transitions of an automaton that accepts every example. A lower significance merges more states."""
    root = _State(sorted(Counter(examples).items()))
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    frontier = deque(_frontier_edges(state_ids))
    while frontier:
        parent, symbol = frontier.popleft()
        state = parent.targets[symbol]
        merge_target = next(
            (
                retained
                for retained in state_ids
                if _are_compatible(retained, state, tolerance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.targets[symbol] = merge_target
            _merge_states(state, merge_target)
        frontier = frontier or deque(_frontier_edges(state_ids))
    for state, state_id in state_ids.items():
        for symbol, count in state.counts.items():
            yield state_id, symbol, state_ids[state.targets.get(symbol, root)], count


def _frontier_edges(state_ids: dict[_State, int]) -> list[tuple[_State, str]]:
    """Return the edges from retained states to unprocessed tree nodes, by descending count."""
    edges = [
        (state, symbol)
        for state in state_ids
        for symbol, target in state.targets.items()
        if target not in state_ids
    ]
    return sorted(edges, key=lambda edge: -edge[0].counts[edge[1]])


def _are_compatible(retained: _State, candidate: _State, tolerance: float) -> bool:
    pairs = [(retained, candidate)]
    while pairs:
        left, right = pairs.pop()
        left_total, right_total = sum(left.counts.values()), sum(right.counts.values())
        bound = tolerance * (left_total**-0.5 + right_total**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        freq_diffs = (
            left.counts.get(symbol, 0) / left_total
            - right.counts.get(symbol, 0) / right_total
            for symbol in symbols
        )
        if max(map(abs, freq_diffs)) > bound:
            return False
        # Counts never increase with depth, so below this threshold no descendant can fail the test.
        if right_total > tolerance**2:
            pairs += [
                (left.targets[symbol], right.targets[symbol])
                for symbol in right.targets
                if symbol in left.targets
            ]
    return True


def _merge_states(candidate: _State, retained: _State) -> None:
    pairs = [(retained, candidate)]
    while pairs:
        dest, source = pairs.pop()
        for symbol, count in source.counts.items():
            dest.counts[symbol] = dest.counts.get(symbol, 0) + count
        while source.targets:
            symbol, child = source.targets.popitem()
            if symbol in dest.targets:
                pairs.append((dest.targets[symbol], child))
            else:
                dest.targets[symbol] = child
