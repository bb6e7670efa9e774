"""Fuzzy lexicon lookup by edit distance."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

# Allow one edit for terms of at least 4 characters, and two for terms of at least 9.
_EDIT_LENGTH_THRESHOLDS = (4, 9)
# Reset the automaton's state and transition cache beyond this many entries (about 150 MB).
_MAX_CACHE_ENTRIES = 1_000_000


def max_edit_distance(term: str) -> int:
    """Return how many insertions, deletions, substitutions and transpositions `term` allows."""
    return sum(len(term) >= length for length in _EDIT_LENGTH_THRESHOLDS)


class _TrieNode:
    """A term prefix, with the maximum edit distance allowed by any term that starts with it.

    For transpositions, `swaps` maps the second character of a pair to an intermediate node
    (`owes=True`) that must consume the first character next.
    """

    __slots__ = ("children", "edits", "owes", "swaps", "term")

    def __init__(self, owes: bool = False) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.swaps: dict[str, _TrieNode] = {}
        self.owes = owes
        self.edits = 0
        self.term: str | None = None


class _AutomatonState:
    """The trie nodes reachable from the input so far, each with its minimum edit distance."""

    __slots__ = ("match", "moves", "reached")

    def __init__(self, distances: dict[_TrieNode, int]):
        self.reached = distances
        self.moves: dict[str, _AutomatonState] = {}
        candidates = [
            (edits, node.term) for node, edits in distances.items() if node.term
        ]
        self.match = min(
            (pair for pair in candidates if pair[0] <= max_edit_distance(pair[1])),
            default=None,
        )


class FuzzyLexicon:
    """A fuzzy matcher that intersects a Levenshtein automaton with a trie of terms.

    The DFA is built lazily during lookups, so most characters cost one dictionary lookup, and
    matching stops as soon as no term is within its allowed edit distance.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for i, (first, second) in enumerate(pairwise(term)):
                path.append(path[i].swaps.setdefault(second, _TrieNode(owes=True)))
                path[-1].children[first] = path[i + 2]
            for node in path:
                node.edits = max(node.edits, max_edit_distance(term))
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return `(distance, term)` for the closest term within its edit limit, or None.

        Ties are broken lexicographically.
        """
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._n_entries = 0
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        self._n_entries += 1
        if self._n_entries > _MAX_CACHE_ENTRIES:
            self._forget_states()
        candidates = []
        for node, edits in state.reached.items():
            if char in node.children:
                candidates.append((node.children[char], edits))
            if edits < node.edits and not node.owes:
                targets = (node, node.swaps.get(char, node), *node.children.values())
                candidates += [(target, edits + 1) for target in targets]
        state.moves[char] = self._state(candidates)
        return state.moves[char]

    def _state(self, candidates: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the epsilon closure of `candidates` (deletions from terms)."""
        distances: dict[_TrieNode, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < distances.get(node, node.edits + 1):
                distances[node] = edits
                if edits < node.edits and not node.owes:
                    candidates += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        key = frozenset(distances.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(distances)
            self._n_entries += len(distances)
        return self._states[key]
