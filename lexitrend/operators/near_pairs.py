"""Counts of nearby pairs of words, summed for many lines at once before they move between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokens whose pairs are summed at once, at least; the lines of a batch stay together.
HELD_TOKENS = 1 << 21
# Rows that are passed on at once.
ROWS = 1 << 17

COUNTED = "word binary, other binary, n long"


def _counted(tokens: pa.Array, max_distance: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    coded = tokens.flatten().cast(pa.binary()).dictionary_encode(null_encoding="encode")
    words, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    line = np.repeat(np.arange(len(sizes)), sizes)
    pairs = [(word[:-d] * len(words) + word[d:])[line[:-d] == line[d:]] for d in range(1, max_distance + 1)]
    found, n = np.unique(np.concatenate(pairs), return_counts=True)
    for at in range(0, len(found), ROWS):
        first, second = np.divmod(found[at : at + ROWS], len(words))
        columns = [words.take(pa.array(first)), words.take(pa.array(second)), pa.array(n[at : at + ROWS], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "other", "n"])


def count(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Lists of tokens -> ``COUNTED`` rows; a pair may have several, whose counts add up."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += pc.sum(pc.list_value_length(held[-1])).as_py() or 0
        if size >= HELD_TOKENS:
            yield from _counted(pa.concat_arrays(held), max_distance)
            held, size = [], 0
    if size:
        yield from _counted(pa.concat_arrays(held), max_distance)
