"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Iterable

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Minimum term lengths for allowing one and two edits, respectively.
_ONE_EDIT, _TWO_EDITS = 5, 9

Match = tuple[str, int]
# Minimum edit distance from the input consumed so far to each active trie node.
_EditsByNode = dict[int, int]


def allowed_edits(term: str) -> int:
    """How far a spelling may be from a term. Short terms have too many innocent neighbours."""
    return (len(term) >= _ONE_EDIT) + (len(term) >= _TWO_EDITS)


def normalize_leetspeak(word: str) -> str:
    """Replace leetspeak digits and symbols with the corresponding letters."""
    return word.translate(_LEETSPEAK_TABLE)


class FuzzyLexicon:
    """A Levenshtein automaton intersected with a trie of terms.

    Each state of the product automaton is a set of (trie node, edit count) pairs. States are built
    lazily and cached, so once the cache is warm a lookup takes one transition per character,
    regardless of lexicon size. A lookup exits early when no term can match.
    """

    def __init__(self, terms: Iterable[str], max_states: int = 100_000) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._term_at: dict[int, str] = {}
        for term in sorted(terms):
            self._insert(term)
        self._max_states = max_states
        self._forget_states()

    def closest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit and its distance, or None.

        Ties are broken lexicographically.
        """
        if len(self._reaches) > self._max_states:
            self._forget_states()
        state, transitions = self._start, self._moves
        for char in normalize_leetspeak(word):
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._state(
                    self._after(state, char)
                )
            if not next_state:
                return None
            state = next_state
        return self._matches[state]

    def _insert(self, term: str) -> None:
        """Add a term to the trie. A node's budget is the highest edit limit in its subtree."""
        path = [0]
        for char in normalize_leetspeak(term):
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        self._term_at.setdefault(path[-1], term)

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._reaches: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[Match | None] = []
        # State 0 is the dead state.
        self._state({})
        self._start = self._state(self._closed([(0, 0)]))

    def _state(self, edits_by_node: _EditsByNode) -> int:
        key = frozenset(edits_by_node.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._reaches)
            self._reaches.append(key)
            self._moves.append({})
            candidates = [
                (edits, self._term_at[node])
                for node, edits in key
                if node in self._term_at
            ]
            best = min(
                (c for c in candidates if c[0] <= allowed_edits(c[1])), default=None
            )
            self._matches.append(best and best[::-1])
        return self._numbers[key]

    def _after(self, state: int, char: str) -> _EditsByNode:
        """Consume one character as an insertion, a substitution or an exact match."""
        successors = []
        for node, edits in self._reaches[state]:
            children = self._children[node]
            if edits < self._budget[node]:
                successors += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if char in children:
                successors.append((children[char], edits))
        return self._closed(successors)

    def _closed(self, stack: list[tuple[int, int]]) -> _EditsByNode:
        """Compute the epsilon closure over deletions, pruning nodes over their edit budget."""
        edits_by_node: _EditsByNode = {}
        while stack:
            node, edits = stack.pop()
            if edits < edits_by_node.get(node, self._budget[node] + 1):
                edits_by_node[node] = edits
                if edits < self._budget[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return edits_by_node
