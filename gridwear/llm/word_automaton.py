"""A word-level Aho-Corasick automaton stored in flat arrays.

A 13-word window needs at most 13 states of 16 bytes each. States are numbered breadth-first, so
the transitions form one sorted array, and state i is reached by the transition at index i - 1.
A state depends on no more context than the longest window. A text of any length can therefore be
split into chunks that overlap by that much context, and all chunks are scanned in lockstep.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gridwear.llm import ragged

STATE_BYTES = 16
# Out-of-vocabulary word ID. It resets the automaton to the root, so it also separates texts.
UNKNOWN = -1

_ROOT_STATE = 0
_WORDS_PER_LANE = 64


@dataclass(frozen=True)
class WordAutomaton:
    """A trie of word windows with failure links, over word IDs 0 to `alphabet` - 1.

    `transitions` stores state * alphabet + word. `longest` maps each state to the longest window
    ending there, and `shorter` maps each window to the longest window that is a proper suffix of
    it. Both use -1 for no match.
    """

    alphabet: int
    transitions: np.ndarray
    failure: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple["WordAutomaton", np.ndarray]:
        """Build an automaton from non-empty windows of `words` and return it with the window IDs.

        Duplicate windows share an ID.
        """
        alphabet = int(words.max(initial=0)) + 1
        states = np.zeros(len(starts), np.int64)
        levels = [np.zeros(0, np.int64)]
        num_states = 1
        for depth in range(sizes.max(initial=0)):
            active = sizes > depth
            keys = states[active] * alphabet + words[starts[active] + depth]
            level, position = np.unique(keys, return_inverse=True)
            states[active] = num_states + position
            levels.append(level)
            num_states += len(level)
        ends, first_idx, window_ids = np.unique(
            states, return_index=True, return_inverse=True
        )
        automaton = cls(
            alphabet,
            transitions=np.concatenate(levels),
            failure=np.full(num_states, _ROOT_STATE, np.int32),
            longest=np.full(num_states, -1, np.int32),
            shorter=np.empty(len(ends), np.int32),
            sizes=sizes[first_idx].astype(np.int32),
        )
        automaton._link(
            1 + ragged.offsets_from_lengths([len(level) for level in levels[1:]]), ends
        )
        return automaton, window_ids

    def _link(self, level_bounds: np.ndarray, end_states: np.ndarray) -> None:
        """Compute the failure and output links level by level, in breadth-first order."""
        self.longest[end_states] = np.arange(len(end_states))
        for start, end in pairwise(level_bounds[1:]):
            parents, words = np.divmod(
                self.transitions[start - 1 : end - 1], self.alphabet
            )
            self.failure[start:end] = suffixes = self._step(
                self.failure[parents], words
            )
            matches = self.longest[start:end]
            self.longest[start:end] = np.where(
                matches >= 0, matches, self.longest[suffixes]
            )
        self.shorter[:] = self.longest[self.failure[end_states]]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links as needed."""
        next_states = np.full(len(states), _ROOT_STATE, np.int32)
        pending = np.flatnonzero((words != UNKNOWN) & (words < self.alphabet))
        states = states[pending]
        while len(pending):
            keys = states.astype(np.int64) * self.alphabet + words[pending]
            position = np.searchsorted(self.transitions, keys)
            exists = self.transitions.take(position, mode="clip") == keys
            next_states[pending[exists]] = position[exists] + 1
            needs_fallback = ~exists & (states != _ROOT_STATE)
            pending = pending[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states

    def scan(self, words: np.ndarray) -> np.ndarray:
        """Return the ID of the longest window ending at each word, or -1 if there is none."""
        if not len(self.sizes):
            return np.full(len(words), -1, np.int32)
        overlap = int(self.sizes.max()) - 1
        num_lanes = -(-len(words) // _WORDS_PER_LANE)
        padded = np.full(overlap + num_lanes * _WORDS_PER_LANE, UNKNOWN, np.int32)
        padded[overlap : overlap + len(words)] = words
        states = [np.full(num_lanes, _ROOT_STATE, np.int32)]
        for offset in range(overlap + _WORDS_PER_LANE):
            states.append(
                self._step(states[-1], padded[offset::_WORDS_PER_LANE][:num_lanes])
            )
        return self.longest[
            np.column_stack(states[-_WORDS_PER_LANE:]).ravel()[: len(words)]
        ]

    def with_suffixes(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the distinct IDs of the given windows and all windows that are their suffixes."""
        matches = [np.unique(window_ids)]
        while len(matches[-1]):
            suffix_ids = self.shorter[matches[-1]]
            matches.append(np.unique(suffix_ids[suffix_ids >= 0]))
        return np.unique(np.concatenate(matches))
