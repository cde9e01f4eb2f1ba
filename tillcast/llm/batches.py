"""Helpers for the Arrow batches and flat arrays that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so a task takes this much text at a time.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of items of at most ``limit`` in total; a larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(fitting))
        yield slice(start, stop)
        start = stop


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of whole texts of about ``limit`` bytes.

    A Python worker outlives its task, and its allocators would keep the most memory that any
    earlier task needed. What is free is therefore handed back before and after the texts.
    """
    _release_free_memory()
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), limit)
    _release_free_memory()


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` column holds about ``limit`` bytes."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], limit):
            yield batch[rows]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8. Bytes split at ASCII white space and change case in A-Z only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_all(values: Sequence[bytes | str]) -> np.ndarray:
    """A 64-bit hash of each value that is the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(lengths)), np.asarray(lengths, np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch of rows in which none of the columns changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Flat values as one Arrow list for each of the lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each Arrow list; 0 for a null one."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()
