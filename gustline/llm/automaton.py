"""Fuzzy matching of words against a lexicon."""

from collections.abc import Callable, Sequence

MAX_EDITS = 2
# Maps leetspeak digits and symbols to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
WILDCARD = "*"
_MAX_CACHED_STATES = 50_000

# Maps (trie node, letter needed to complete a transposition or "") to the minimum edit count for that position.
Positions = dict[tuple[int, str], int]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. For short terms, even one edit matches too many ordinary words."""
    return min(MAX_EDITS, max(0, len(term) - 1) // 4)


class _State(dict):
    """A DFA state that maps each character to the next state. Transitions are computed lazily and cached."""

    def __init__(
        self, positions: Positions, match: tuple[int, int] | None, advance: Callable
    ):
        super().__init__()
        self.positions = positions
        self.match = match
        self._advance = advance

    def __missing__(self, character: str) -> "_State | None":
        self[character] = next_state = self._advance(self.positions, character)
        return next_state


class FuzzyTrie:
    """The intersection of a Levenshtein automaton with the trie of ``terms``.

    An edit is an insertion, deletion, substitution or adjacent transposition; homoglyphs and the wildcard cost
    nothing. The DFA is built lazily as words are matched, so a word takes one lookup per character regardless
    of lexicon size, and most words are rejected after three characters.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget_below = [0]
        self._term_at: dict[int, tuple[int, int]] = {}
        for index, term in enumerate(terms):
            path = [0]
            for letter in term:
                path.append(
                    self._children[path[-1]].setdefault(letter, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._budget_below.append(0)
            for node in path:
                self._budget_below[node] = max(
                    self._budget_below[node], max_edit_distance(term)
                )
            self._term_at[path[-1]] = index, max_edit_distance(term)
        self._restart()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return ``(distance, index)`` of the closest term within its edit limit, or None. Ties go to the first."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._restart()
        state = self._start
        for character in word:
            state = state[character]
            if state is None:
                return None
        return state.match

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        positions: Positions = {}
        self._reach(positions, 0, 0)
        self._start = self._state(positions)

    def _advance(self, positions: Positions, character: str) -> _State | None:
        next_positions: Positions = {}
        equivalents = character + HOMOGLYPHS.get(character, "")
        for (node, owed), edits in positions.items():
            if owed:
                if owed in equivalents:
                    self._reach(next_positions, node, edits)
                continue
            self._reach(next_positions, node, edits + 1)
            for letter, child in self._children[node].items():
                self._reach(
                    next_positions,
                    child,
                    edits + (letter not in equivalents and character != WILDCARD),
                )
                if character in self._children[child]:
                    self._reach(
                        next_positions,
                        self._children[child][character],
                        edits + 1,
                        owed=letter,
                    )
        return self._state(next_positions) if next_positions else None

    def _reach(
        self, positions: Positions, node: int, edits: int, owed: str = ""
    ) -> None:
        """Add a position and its epsilon closure: all positions reachable by deleting letters from a term."""
        if edits <= self._budget_below[node] and edits < positions.get(
            (node, owed), MAX_EDITS + 1
        ):
            positions[node, owed] = edits
            if not owed:
                for child in self._children[node].values():
                    self._reach(positions, child, edits + 1)

    def _state(self, positions: Positions) -> _State:
        key = frozenset(positions.items())
        if key not in self._states:
            ends = [
                (edits, node)
                for (node, owed), edits in positions.items()
                if not owed and node in self._term_at
            ]
            matches = [
                (edits, self._term_at[node][0])
                for edits, node in ends
                if edits <= self._term_at[node][1]
            ]
            self._states[key] = _State(
                positions, min(matches, default=None), self._advance
            )
        return self._states[key]
