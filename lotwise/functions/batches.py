"""Arrow batches of a sorted partition, regrouped so that no group is split."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row begins a group of equal ``keys``, which must not be null."""
    starts = np.ones(len(table), bool)
    if len(table) > 1:
        starts[1:] = False
        for key in keys:
            column = table[key]
            starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return starts


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows_at_once: int) -> Iterator[pa.Table]:
    """Tables of whole groups, of about ``rows_at_once`` rows or as many as the largest group has.

    Rows must arrive sorted by ``keys``.
    """
    held, rows, wanted = [], 0, rows_at_once
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = int(np.flatnonzero(group_starts(table, keys))[-1])
        if last:
            yield table.slice(0, last)
        held, rows = table.slice(last).to_batches(), len(table) - last
        wanted = max(rows_at_once, 2 * rows)  # a large group is put together a few times only
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()
