"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths, the number of its run and its place in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most ``budget``, or else hold a single element."""
    spent = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of a binary array that bound the memory of working on it. No text is cut."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list array, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)
