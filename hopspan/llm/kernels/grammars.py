"""Infer probabilistic automata from example strings by merging states (ALERGIA)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = "$"
UNSEEN_PSEUDOCOUNT = 0.01


@dataclass(eq=False)
class _State:
    """A state's outgoing symbol counts, including ``END_SYMBOL``, and its successor per symbol."""

    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A transition table of (next state, log2 probability) per state and symbol. Starts at state 0."""

    moves: list[dict[str, tuple[int, float]]]

    @classmethod
    def infer(
        cls, examples: Iterable[str], alphabet: str, significance: float = 0.01
    ) -> Automaton:
        """Build the prefix tree of ``examples`` and merge statistically compatible states.

        States are visited breadth first. Each is merged into the first compatible red (finalized)
        state, or else promoted to red. Symbols unseen in a state become self-loops with a small
        smoothed probability, so without examples all symbols are equally likely.
        """
        red_states = [_build_prefix_tree(examples)]
        while frontier := _frontier_edges(red_states):
            for parent, symbol in frontier:
                child = parent.children[symbol]
                merge_target = next(
                    (s for s in red_states if _are_compatible(s, child, significance)),
                    None,
                )
                if merge_target is None:
                    red_states.append(child)
                else:
                    parent.children[symbol] = merge_target
                    _merge_states(merge_target, child)

        def build_transition(state: _State, symbol: str) -> tuple[int, float]:
            total = state.counts.total() + UNSEEN_PSEUDOCOUNT * (len(alphabet) + 1)
            target = red_states.index(state.children.get(symbol, state))
            return target, math.log2(
                (state.counts[symbol] + UNSEEN_PSEUDOCOUNT) / total
            )

        return cls(
            [
                {
                    symbol: build_transition(s, symbol)
                    for symbol in alphabet + END_SYMBOL
                }
                for s in red_states
            ]
        )

    def log_likelihood(self, symbols: str) -> float:
        """Return the log2 probability of generating exactly ``symbols``."""
        state, total = 0, 0.0
        for symbol in symbols + END_SYMBOL:
            state, log_prob = self.moves[state][symbol]
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END_SYMBOL] += 1
    return root


def _frontier_edges(red_states: list[_State]) -> list[tuple[_State, str]]:
    return [
        (parent, symbol)
        for parent in red_states
        for symbol in sorted(parent.children)
        if parent.children[symbol] not in red_states
    ]


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Return whether the two states and their corresponding successors pass Hoeffding's test."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = margin * (n**-0.5 + m**-0.5)
        symbols = left.counts | right.counts
        if any(abs(left.counts[s] / n - right.counts[s] / m) > bound for s in symbols):
            return False
        # Below this sample size, no difference deeper in the subtree can be significant.
        if m > margin**2:
            stack += [
                (left.children[s], c)
                for s, c in right.children.items()
                if s in left.children
            ]
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    """Add the counts of ``subtree`` to ``state`` and its successors, attaching any new branches."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
