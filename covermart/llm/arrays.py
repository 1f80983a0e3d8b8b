"""Helpers for representing ragged data as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_array(list_offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``list_offsets``."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    item_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(item_offsets, item_offsets[start] + limit, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
