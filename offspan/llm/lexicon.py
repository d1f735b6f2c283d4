"""A minimal acyclic transducer from words to token ids, stored in flat arrays so that it can be memory-mapped.

Each arc consumes one byte and emits the common prefix of the remaining ids of all words that pass through it (Mihov
and Maurel, 2001). Emitting ids as early as possible lets words with the same ending share their suffix states.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from offspan.llm import ragged

_END_OF_WORD = 256
_N_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class Lexicon:
    """A transducer stored as arcs sorted by ``key`` (state * 257 + label). State 0 is final; the last is initial."""

    arcs: pa.RecordBatch

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Lexicon:
        """Build the transducer from distinct words. States are registered bottom-up, so equivalent states merge."""
        state_ids: dict[tuple, int] = {(): 0}

        def build_state(state_entries: list[_Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(state_entries, lambda entry: entry[0][depth]):
                arc_entries = list(group)
                prefix = (
                    arc_entries[0][1]
                    if len(arc_entries) == 1
                    else commonprefix([ids for _, ids in arc_entries])
                )
                target = (
                    0
                    if label == _END_OF_WORD
                    else build_state(arc_entries, depth + 1, len(prefix))
                )
                arcs.append((label, target, prefix[n_emitted:]))
            return state_ids.setdefault(tuple(arcs), len(state_ids))

        build_state(
            sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in entries), 0, 0
        )
        rows = [
            (state * _N_LABELS + label, *rest)
            for arcs, state in state_ids.items()
            for label, *rest in arcs
        ]
        arc_type = pa.struct(
            {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
        )
        return cls(pa.RecordBatch.from_struct_array(pa.array(rows, arc_type)))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a lexicon file. The read is zero-copy, so all workers on a machine share its pages."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, self.arcs.schema) as writer:
            writer.write_batch(self.arcs)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return self.arcs["key"][-1].as_py() // _N_LABELS + 1 if len(self.arcs) else 1

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the accepted words and their token ids. Vectorized across words, one byte per step."""
        keys = self.arcs["key"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        sizes = ragged.lengths(words)
        labels = np.insert(
            ragged.flat_bytes(words).astype(np.int16),
            ragged.offsets(sizes)[1:],
            _END_OF_WORD,
        )
        offsets = ragged.offsets(sizes + 1)
        path = np.full(len(labels), -1)
        cursors = offsets[:-1] if len(keys) else offsets[:0]
        states = np.full(len(cursors), self.n_states - 1)
        while len(cursors):
            search_keys = states * _N_LABELS + labels[cursors]
            arcs = np.searchsorted(keys[:-1], search_keys)
            exists = keys[arcs] == search_keys
            path[cursors[exists]] = arcs[exists]
            active = exists & (targets[arcs] != 0)
            cursors = cursors[active] + 1
            states = targets[arcs[active]]

        accepted = path[offsets[1:] - 1] >= 0
        outputs = self.arcs["output"].take(path[np.repeat(accepted, sizes + 1)])
        n_ids = ragged.row_sums(ragged.lengths(outputs), sizes[accepted] + 1)
        return accepted, ragged.to_list_array(outputs.flatten(), n_ids)
