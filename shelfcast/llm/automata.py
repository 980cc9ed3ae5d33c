"""Probabilistic automata learned from example strings by merging the states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, 1994). Transitions are labelled by character class, so random
strings with the same format share a path. Each state also counts individual characters, which
distinguishes a fixed prefix from the random body that follows it.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# Probability, per frequency compared, that the compatibility test wrongly rejects two equivalent states.
SIGNIFICANCE = 0.001
# Characters in the same class share a transition. Every other character gets its own.
CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Assumed alphabet size when scoring a character whose class a state has never observed.
UNSEEN_ALPHABET_SIZE = 100
# States that are compatible up to this depth are merged, so a long uniform body collapses into a loop.
MAX_LOOKAHEAD = 64
# Examples are never truncated, but characters past this length are down-weighted to at most this total weight.
# Otherwise a single very long value would dominate the counts.
FULL_WEIGHT_CHARACTERS = 128

_END_SYMBOL = ""
_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in CHARACTER_CLASSES
    for character in char_class
}


def class_of(character: str) -> str:
    return _CLASS_BY_CHARACTER.get(character, character)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with costs in bits. Each field is indexed by state, and 0 is the start state.

    ``arcs`` maps a character to its cost and next state, and ``endings`` holds the termination cost. A character
    with no arc incurs the fallback cost in ``surprises`` and leaves the state unchanged.
    """

    arcs: tuple[dict[str, tuple[float, int]], ...]
    endings: tuple[float, ...]
    surprises: tuple[float, ...]

    def bits(self, text: str, max_bits: float = math.inf) -> float:
        """Return the negative log2 likelihood of ``text``, or infinity once the running cost exceeds ``max_bits``."""
        total_bits, state = 0.0, 0
        for character in text:
            cost, state = self.arcs[state].get(character) or (
                self.surprises[state],
                state,
            )
            total_bits += cost
            if total_bits > max_bits:
                return math.inf
        return total_bits + self.endings[state]

    def advance(self, total_bits: float, state: int, text: str) -> tuple[float, int]:
        """Consume ``text`` starting from ``total_bits`` and ``state``, and return the updated cost and state."""
        for character in text:
            cost, state = self.arcs[state].get(character) or (
                self.surprises[state],
                state,
            )
            total_bits += cost
        return total_bits, state


@dataclass(eq=False)
class _State:
    """A prefix tree node. ``seen`` holds weighted counts of the next symbol: a character or end of string."""

    visits: float = 0
    seen: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def classes(self) -> Counter:
        class_counts = Counter()
        for character, count in self.seen.items():
            class_counts[class_of(character)] += count
        return class_counts


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Learn an automaton for the format of ``examples``. The result is independent of input order."""
    root = _build_prefix_tree(sorted(examples))
    margin = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (p, label)
        for p in state_ids
        for label, child in p.children.items()
        if child not in state_ids
    ]:
        parent, label = max(frontier, key=lambda edge: edge[0].children[edge[1]].visits)
        state = parent.children[label]
        # Low-count states are compatible with most others, so prefer the most visited match over the first one.
        matches = (
            other
            for other in sorted(state_ids, key=lambda s: -s.visits)
            if _are_compatible(other, state, margin)
        )
        if merge_target := next(matches, None):
            parent.children[label] = merge_target
            _merge_subtree(merge_target, state)
        else:
            state_ids[state] = len(state_ids)
    return Automaton(
        *zip(
            *(_compute_state_costs(state, state_ids) for state in state_ids),
            strict=True,
        )
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        tail_ratio = max(len(example) / FULL_WEIGHT_CHARACTERS - 1, 1)
        for position, character in enumerate([*example, _END_SYMBOL]):
            weight = 1 if position < FULL_WEIGHT_CHARACTERS else 1 / tail_ratio
            state.visits += weight
            state.seen[character] += weight
            if character != _END_SYMBOL:
                if (label := class_of(character)) not in state.children:
                    state.children[label] = _State()
                state = state.children[label]
    return root


def _are_compatible(target: _State, candidate: _State, margin: float) -> bool:
    """Apply the Hoeffding test to the symbol frequencies of two states and their corresponding descendants."""
    stack = [(target, candidate, 0)]
    while stack:
        left, right, depth = stack.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        if margin * right.visits**-0.5 >= 1:
            continue  # No frequency difference can exceed the bound, here or in any descendant.
        for left_counts, right_counts in (
            (left.seen, right.seen),
            (left.classes(), right.classes()),
        ):
            if any(
                abs(left_counts[key] / left.visits - right_counts[key] / right.visits)
                > bound
                for key in left_counts.keys() | right_counts
            ):
                return False
        shared_labels = (
            left.children.keys() & right.children if depth < MAX_LOOKAHEAD else ()
        )
        stack += [
            (left.children[label], right.children[label], depth + 1)
            for label in shared_labels
        ]
    return True


def _merge_subtree(target_root: _State, source_root: _State) -> None:
    """Add the source subtree's counts to the corresponding target states, and attach any missing branches."""
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.seen.update(source.seen)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                stack.append((target.children[label], child))


def _compute_state_costs(
    state: _State, state_ids: dict[_State, int]
) -> tuple[dict[str, tuple[float, int]], float, float]:
    """Return a state's arcs, termination cost and fallback cost.

    Smoothing adds one pseudocount per state for unseen symbols, and one per class spread across its characters.
    """
    arcs, visits = {}, state.visits + 1
    for char_class, count in state.classes().items():
        for character in char_class:
            prob_in_class = (state.seen[character] + 1 / len(char_class)) / (count + 1)
            arcs[character] = (
                -math.log2(count / visits * prob_in_class),
                state_ids[state.children[char_class]],
            )
    return (
        arcs,
        -math.log2((state.seen[_END_SYMBOL] + 0.5) / visits),
        -math.log2(0.5 / visits / UNSEEN_ALPHABET_SIZE),
    )
