"""A lexicon mapping words to id sequences, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Words share prefixes as in a trie. Outputs are emitted as early as possible, so that words with the
same suffix and the same remaining ids also share states. The transducer is serialised as flat arrays
in a single file. Readers memory-map it, so all workers on a machine share one copy.
"""

from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np

from tapwatch.llm.batches import lengths_to_offsets, ranges

# This byte never occurs in valid UTF-8, so it is safe to use as a word terminator.
_END_MARKER = b"\xff"


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build and serialise a transducer that maps each word to its ids. Words must be unique."""
    state_ids: dict[tuple, int] = {}
    # States on the path of the latest word are still mutable. Each is a list of arcs [byte, output, target].
    path: list[list[list]] = [[]]

    def freeze_states(depth: int) -> int:
        """Deduplicate the mutable states from ``depth`` onwards against known states, registering any new ones."""
        state_id = 0
        while len(path) > depth:
            state_id = state_ids.setdefault(
                tuple(map(tuple, path.pop())), len(state_ids)
            )
            if path:
                path[-1][-1][2] = state_id
        return state_id

    previous_word = b""
    for word, output in sorted(
        (word + _END_MARKER, tuple(ids)) for word, ids in entries
    ):
        prefix_length = len(commonprefix([previous_word, word]))
        freeze_states(prefix_length + 1)
        for state, next_state in zip(path, path[1:]):
            arc = state[-1]
            if arc[1] != output[: len(arc[1])]:
                common_output = commonprefix([arc[1], output])
                for next_arc in next_state:
                    next_arc[1] = arc[1][len(common_output) :] + next_arc[1]
                arc[1] = common_output
            output = output[len(arc[1]) :]
        for byte in word[prefix_length:]:
            path[-1].append([byte, output, None])
            path.append([])
            output = ()
        previous_word = word
    start_state = freeze_states(0)

    arcs = [
        (state_id << 8 | byte, target, output)
        for state, state_id in state_ids.items()
        for byte, output, target in state
    ]
    keys, targets, outputs = zip(*arcs, (len(state_ids) << 8, 0, ()))
    offsets = lengths_to_offsets(np.array([len(output) for output in outputs])).tolist()
    return np.array(
        [
            start_state,
            len(keys),
            *keys,
            *targets,
            *offsets,
            *(i for ids in outputs for i in ids),
        ],
        "<i4",
    ).tobytes()


class Lexicon:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, self.n_arcs = content[:2].tolist()
        split_indices = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, self._offsets, self._ids = np.split(
            content[2:], split_indices
        )

    def look_up(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the known words and the id count per word (0 for unknown words).

        Traversal is vectorised across all words and consumes one byte per step.
        """
        data = np.frombuffer(_END_MARKER.join([*words, b""]), np.uint8)
        word_ends = np.flatnonzero(data == _END_MARKER[0])
        active_words = np.arange(len(words))
        positions = np.concatenate([[0], word_ends + 1])[:-1]
        states = np.full(len(words), self._start, np.int32)
        is_known = np.zeros(len(words), bool)
        emissions = [(active_words[:0], active_words[:0])]
        while len(active_words):
            lookup_keys = states << 8 | data[positions]
            arcs = np.searchsorted(self._keys, lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            has_output = has_arc & (self._offsets[arcs + 1] > self._offsets[arcs])
            emissions.append((active_words[has_output], arcs[has_output]))
            is_last = positions == word_ends[active_words]
            is_known[active_words[has_arc & is_last]] = True
            is_active = has_arc & ~is_last
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        word_indices, arcs = map(np.concatenate, zip(*emissions))
        order = np.flatnonzero(is_known[word_indices])
        order = order[word_indices[order].argsort(kind="stable")]
        starts = self._offsets[arcs[order]]
        lengths = self._offsets[arcs[order] + 1] - starts
        return self._ids[ranges(starts, lengths)], np.bincount(
            word_indices[order], lengths, len(words)
        ).astype(np.int64)
