"""NumPy and Arrow helpers shared by executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_B = np.uint64(0xD6E8FEB86659FD93)

# The mask at index n selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER_A
    values ^= values >> 32
    values *= _HASH_MULTIPLIER_B
    values ^= values >> 29
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, including the end offset, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test set membership with a hash lookup, avoiding the sort in ``np.isin``."""
    return np.asarray(pc.is_in(values, pa.array(value_set)))


def group_min(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, given zero-based group ids."""
    minimums = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. Empty runs sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    if (non_empty := lengths > 0).any():
        sums[..., non_empty] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][non_empty], axis=-1
        )
    return sums


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` integers."""
    values, hashes = values.astype(np.uint64, copy=False), np.zeros(
        max(len(values) - window_size + 1, 0), np.uint64
    )
    for offset in range(window_size):
        hashes = mix64(hashes + values[offset : offset + len(hashes)])
    return hashes


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def group_into_lists(
    keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return one row per distinct ``key``, collecting each column's values into a list.

    Shuffling a few rows of lists is much cheaper than shuffling millions of small records.
    """
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(mark_run_starts(keys[order]))
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values).take(order))
        for name, values in columns.items()
    }
    return pa.record_batch({"key": keys[order[starts]].astype(np.int64), **lists})


def flatten_list_column(table: pa.Table, name: str) -> pa.Array:
    """Flatten a list column into a single array."""
    return table[name].combine_chunks().flatten()
