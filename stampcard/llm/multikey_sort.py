"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings stored in a single buffer.

Each step does a three-way partition of a group around a pivot key, and only the equal partition
advances to the next key. All active groups are processed together to vectorise the work in NumPy.
"""

import numpy as np

from stampcard.llm.buffers import lengths_to_offsets, concat_ranges

# A key is seven data bytes followed by the remaining length. A length of 8 means more bytes follow.
KEY_BYTES = 7
CONTINUATION_MARKER = 8
PADDING = np.zeros(8, np.uint8)
PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * min(n, KEY_BYTES)) for n in range(9)], np.uint64
)


def sort_strings(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and whether each sorted string differs from its predecessor.

    ``data`` must include ``PADDING`` after the last string. If ``group_sizes`` is given, it splits
    the strings into consecutive groups that are sorted independently.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts), bool)
    cursors = starts.astype(np.int64)
    ends = starts + lengths
    rng = np.random.default_rng(0)

    def read_next_keys(selected: np.ndarray) -> np.ndarray:
        positions = cursors[selected]
        cursors[selected] = positions + KEY_BYTES
        remaining = np.minimum(ends[selected] - positions, CONTINUATION_MARKER)
        return words[positions] & PREFIX_MASKS[remaining] | remaining.view(np.uint64)

    indices = np.arange(len(starts))
    keys = read_next_keys(indices)
    sizes = np.array([len(indices)]) if group_sizes is None else group_sizes
    out_starts = lengths_to_offsets(sizes)[:-1]
    while len(indices):
        bounds = lengths_to_offsets(sizes)
        group_pivots = keys[bounds[:-1] + rng.integers(2**62) % sizes]
        pivots = np.repeat(group_pivots, sizes)
        partitions = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        n_less, n_equal, n_greater = (
            np.diff(np.searchsorted(part, bounds)) for part in partitions
        )
        sizes = np.concatenate((n_less, n_equal, n_greater))
        out_starts = np.concatenate(
            (out_starts, out_starts + n_less, out_starts + n_less + n_equal)
        )
        needs_next_key = (n_equal > 1) & (group_pivots & 0xFF == CONTINUATION_MARKER)
        is_active = np.concatenate((n_less > 1, needs_next_key, n_greater > 1))

        selection = np.concatenate(partitions)
        is_pending = np.repeat(is_active, sizes)
        is_done = ~is_active & (sizes > 0)
        order[concat_ranges(out_starts[is_done], sizes[is_done])] = indices[
            selection[~is_pending]
        ]
        is_run_start[out_starts[is_done]] = True

        selection = selection[is_pending]
        sizes = sizes[is_active]
        out_starts = out_starts[is_active]
        indices, keys = indices[selection], keys[selection]
        equal_start = n_less[n_less > 1].sum()
        equal_slice = slice(equal_start, equal_start + n_equal[needs_next_key].sum())
        keys[equal_slice] = read_next_keys(indices[equal_slice])
    return order, is_run_start
