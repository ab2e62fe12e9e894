"""A frequent-word lexicon as a minimal acyclic transducer over bytes.

Words that share endings share states. Each transition carries a number, and their sum
along a word is the word's place in the sorted lexicon, where its token ids stand. The
whole structure is one flat integer array, so executors memory-map the file and all
Python workers of a machine share its pages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardrisk.llm.words import bytes_of, ranges


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer that maps each word to its ids, as one array of int64."""
    register: dict[tuple, int] = {}
    open_states: list[tuple[bool, list]] = [(False, [])]
    previous = b""

    def close(word: bytes, depth: int) -> None:
        while len(open_states) > depth + 1:
            final, edges = open_states.pop()
            state = register.setdefault((final, tuple(edges)), len(register))
            open_states[-1][1].append((word[len(open_states) - 1], state))

    words = sorted(entries)
    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        close(previous, shared)
        open_states += [(i == len(word), []) for i in range(shared + 1, len(word) + 1)]
        previous = word
    close(previous, 0)
    final, edges = open_states[0]
    register[(final, tuple(edges), "root")] = len(register)

    reach: list[int] = []
    keys, targets, outputs = [], [], []
    for state, (final, edges, *_) in enumerate(register):
        below = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(below)
            below += reach[target]
        reach.append(below)
    finals = [int(final) for final, *_ in register]
    ids = [entries[word] for word in words]
    parts = [keys, targets, outputs, finals, np.cumsum([0, *map(len, ids)]), np.concatenate([[], *ids])]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Looks up many words at once, one byte of each per step."""

    def __init__(self, flat: np.ndarray):
        sizes = flat[:6]
        ends = np.cumsum(sizes) + 6
        self.keys, self.targets, self.outputs, self.finals, self.bounds, self.ids = (
            flat[end - size : end] for size, end in zip(sizes, ends, strict=True)
        )

    def places(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the lexicon, or -1."""
        data, bounds = bytes_of(words)
        starts, lengths = bounds[:-1], np.diff(bounds)
        found = np.full(len(words), -1, np.int64)
        alive = np.flatnonzero(lengths > 0)
        state = np.full(len(alive), len(self.finals) - 1)
        place = np.zeros(len(alive), np.int64)
        depth = 0
        while len(alive) and len(self.keys):
            key = state << 8 | data[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            alive, edge, place = alive[hit], edge[hit], place[hit] + self.outputs[edge[hit]]
            state = self.targets[edge]
            depth += 1
            ended = lengths[alive] == depth
            accepted = ended & (self.finals[state] == 1)
            found[alive[accepted]] = place[accepted]
            alive, state, place = alive[~ended], state[~ended], place[~ended]
        return found

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places, joined, and how many each has."""
        lengths = self.bounds[places + 1] - self.bounds[places]
        return self.ids[ranges(self.bounds[places], lengths)], lengths
