"""Comparing blocks of rows of bounded size within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups_of_rows(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.Table]:
    """Sorted rows as one table for each value of the column ``name``."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        pair = held.column(name).to_numpy()
        cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield held.slice(start, end - start)
        held = held.slice(cuts[-1]).combine_chunks()  # its rows may go on in the next batch
    if held is not None and held.num_rows:
        yield held


def smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray, close: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest that it reaches over the links ``close`` between the
    places ``left`` and ``right``."""
    root, high = ids.copy(), np.iinfo(np.int64).max
    while True:
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(close, root[right][None, :], high).min(1))
        root[right] = np.minimum(root[right], np.where(close, root[left][:, None], high).min(0))
        if (root == before).all():
            return root
