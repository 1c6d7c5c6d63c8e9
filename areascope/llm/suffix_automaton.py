"""Find periodic runs in a word sequence using a suffix automaton that tracks each suffix's last end position.

The suffixes of the input read so far lie on one path of the automaton's suffix-link tree. A link-cut tree splits that
tree into preferred paths whose states share a colour: the last end position of their strings. Appending a word
recolours the whole path to the root and visits O(log n) preferred paths, amortised. If the distance to a path's previous
end position is at most the length of its strings, the two occurrences are adjacent or overlap, which implies a
square (tandem repeat).
"""

from array import array
from collections.abc import Iterator, Sequence

_NONE, _ROOT = 0, 1


def find_maximal_runs(words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, smallest period) for each maximal run that spans at least two periods."""
    automaton, size = SuffixAutomaton(), len(words)
    for end, word in enumerate(words, 1):
        for suffix_length, previous_end in automaton.append(word):
            period = end - previous_end
            # A common suffix longer than the period belongs to a run that was already reported at its first square.
            if period == suffix_length:
                run_end = end
                while run_end < size and words[run_end] == words[run_end - period]:
                    run_end += 1
                yield end - 2 * period, run_end - end + 2 * period, period


class SuffixAutomaton:
    """Online suffix automaton. Each preferred path is a splay tree ordered by length, with its colour at the root.

    A state is an index into parallel arrays. Most states have a single transition, which is stored in those arrays;
    only additional transitions need a dictionary.
    """

    def __init__(self) -> None:
        self._columns = [array("i", [_NONE, _NONE]) for _ in range(7)]
        (
            self._length,
            self._link,
            self._target,
            self._parent,
            self._left,
            self._right,
            self._colour,
        ) = self._columns
        self._word = [None, None]
        self._further_moves = {}
        self._last = _ROOT

    def append(self, word: int) -> list[tuple[int, int]]:
        """Append a word and return (longest suffix length, previous end position) for each recoloured path."""
        length, link = self._length, self._link
        state = self._new_state(length[self._last] + 1)
        suffix = self._last
        while suffix and not (target := self._move(suffix, word)):
            self._set_move(suffix, word, state)
            suffix = link[suffix]
        target = target or _ROOT
        if length[target] > length[suffix] + 1:
            target = self._split(target, suffix, word)
        link[state] = self._parent[state] = target
        self._last = state
        return self._access(state)

    def _new_state(self, length: int) -> int:
        state = len(self._word)
        if state == len(self._length):
            for column in self._columns:
                column.extend(array("i", [_NONE]) * (state // 4 + 64))
        self._word.append(None)
        self._length[state] = length
        return state

    def _move(self, state: int, word: int) -> int:
        if self._word[state] == word:
            return self._target[state]
        return (
            self._further_moves[state].get(word, _NONE)
            if state in self._further_moves
            else _NONE
        )

    def _set_move(self, state: int, word: int, target: int) -> None:
        if self._word[state] in (None, word):
            self._word[state], self._target[state] = word, target
        else:
            self._further_moves.setdefault(state, {})[word] = target

    def _split(self, state: int, suffix: int, word: int) -> int:
        """Move a state's shorter strings to a clone, inserted as its predecessor on the preferred path."""
        link = self._link
        parent = self._parent
        left = self._left
        clone = self._new_state(self._length[suffix] + 1)
        self._word[clone], self._target[clone] = self._word[state], self._target[state]
        if state in self._further_moves:
            self._further_moves[clone] = self._further_moves[state].copy()
        while suffix and self._move(suffix, word) == state:
            self._set_move(suffix, word, clone)
            suffix = link[suffix]
        link[clone], link[state] = link[state], clone
        left[clone], left[state] = left[state], clone
        parent[left[clone]], parent[clone] = clone, state
        return clone

    def _access(self, leaf: int) -> list[tuple[int, int]]:
        """Make the path from a new leaf to the root one preferred path. Detached subpaths keep their old colour."""
        parent = self._parent
        right = self._right
        colour = self._colour
        visited_paths, child = [], leaf
        while state := parent[child]:
            self._splay(state)
            visited_paths.append((self._length[state], colour[state]))
            colour[right[state]] = colour[state]
            right[state], child = child, state
        colour[child] = self._length[leaf]
        return visited_paths

    def _splay(self, state: int) -> None:
        """Splay the state to the root of its tree. A root's parent is a one-way path-parent pointer to another tree."""
        parent = self._parent
        left = self._left
        right = self._right
        while state in (left[parent_state := parent[state]], right[parent_state]):
            grandparent = parent[parent_state]
            if parent_state in (left[grandparent], right[grandparent]):
                self._rotate(
                    parent_state
                    if (left[grandparent] == parent_state)
                    == (left[parent_state] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parent = self._parent
        left = self._left
        right = self._right
        parent_state = parent[state]
        grandparent = parent[parent_state]
        if left[grandparent] == parent_state:
            left[grandparent] = state
        elif right[grandparent] == parent_state:
            right[grandparent] = state
        outer, inner = (left, right) if left[parent_state] == state else (right, left)
        outer[parent_state], inner[state] = inner[state], parent_state
        parent[outer[parent_state]], parent[parent_state], parent[state] = (
            parent_state,
            state,
            grandparent,
        )
        self._colour[state] = self._colour[parent_state]
